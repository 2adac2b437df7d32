"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from querytrail.llm.arrays import bounded_slices
from querytrail.sources.files import distribute_library, unique_name

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text processed per kernel call. Bounds task memory regardless of the Arrow batch size.
SLICE_BYTES = 1 << 20

Kernel = Callable[..., Mapping[str, object]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is wrapped in ``explode`` so that a downstream filter does not re-evaluate it.
    """
    temp_col = f"fields_{unique_name()}"
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    field_names = df.schema[temp_col].dataType.names
    return df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def map_texts(
    docs: DataFrame,
    kernel: Kernel,
    schema: pa.Schema,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel(texts, *extra_cols)`` as an Arrow UDF and add its outputs as columns.

    The kernel receives whole texts as non-null bytes. All other columns stay in the JVM.
    """
    distribute_library(docs.sparkSession)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(schema))]
        for row_slice in bounded_slices(
            pc.binary_length(columns[0]).to_numpy(), slice_bytes
        ):
            fields = kernel(*[column[row_slice] for column in columns])
            results.append(pa.RecordBatch.from_pydict(fields, schema).to_struct_array())
        return pa.concat_arrays(results)

    kernel_udf = F.arrow_udf(apply_in_slices, from_arrow_schema(schema))
    return with_struct_fields(docs, kernel_udf(text_bytes(), *extra_cols))
