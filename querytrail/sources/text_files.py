"""Read and write events and query results as UTF-8 text files, in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions import wire


def export_json_lines(events_df: DataFrame, path: str) -> None:
    """Write events in the wire format of the HTTP transport. The path must not exist yet."""
    wire.with_json_line(events_df).select("line").write.text(path, lineSep="\n")


def load_json_lines(
    spark: SparkSession, path: str | list[str], *extra_exprs: str
) -> DataFrame:
    """Read wire-format files as events, matching JSON keys by name.

    A malformed line fails the read; use ``operators.posts`` for untrusted input.
    """
    wire_df = spark.read.schema(wire.WIRE_SCHEMA).json(
        path, mode="FAILFAST", lineSep="\n"
    )
    return wire_df.selectExpr(*wire.from_wire(), *extra_exprs)


def tsv_header(df: DataFrame) -> str:
    """Return the header line that ``export_tsv`` writes to each file."""
    return "\t".join(df.columns)


def export_tsv(df: DataFrame, path: str) -> None:
    """Write rows as tab-separated files, each with a header. The path must not exist yet."""
    line = F.concat_ws("\t", *[wire.escape_tsv_field(df[name]) for name in df.columns])

    # The CSV writer is used only to add the header. Every character that would trigger quoting is
    # set to carriage return, which never appears in an escaped line.
    df.select(line.alias(tsv_header(df))).write.options(
        header=True,
        sep="\r",
        quote="\r",
        comment="\r",
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a single ``line`` column, without trailing line feeds."""
    return spark.read.text(path, lineSep="\n").toDF("line")
