"""Lookup joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

BROADCAST_BYTES = 8 << 20

_NUM_SALTS = 1024


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to check whether it is small enough to broadcast."""

    def estimate_bytes(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            value = F.to_json(value)
        elif not isinstance(field.dataType, StringType | BinaryType):
            return F.lit(8)
        return F.zeroifnull(F.octet_length(value)) + 8

    return (
        table.agg(F.sum(sum(map(estimate_bytes, table.schema)))).first()[0] or 0
    ) <= BROADCAST_BYTES


def salted_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``rows`` to ``table``, salting the join keys with a hash of the ``spread_by`` column.

    A table row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)))
    replicated = salted.select(*keys, "salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "salt"], "left").drop("salt")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``rows`` to ``table``, with a broadcast join if it is small and a salted join otherwise."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), "left")
    return salted_left_join(rows, table, keys, spread_by)
