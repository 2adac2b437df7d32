"""Track each connection's latest running totals in Spark's keyed state.

A batch only touches the state of its own connections, regardless of how many others are idle.
Each task pre-aggregates its input to the latest rows per connection before the shuffle, so even a
heavily skewed connection contributes only a few rows. Servers assign connection IDs sequentially,
so each state key holds a page of adjacent IDs, which reduces calls to the state function.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from querytrail.schema import SESSION_COUNTERS
from querytrail.sources.files import distribute_library

PAGE_BITS = 8

# pandas casts nullable integers to floats, losing precision, so null totals are encoded as 0.
# The ``present`` bitmask has one bit per non-null counter, plus one that is always set.
_NUMERIC_COLUMNS = ["connection_id", "seq", "present", *SESSION_COUNTERS]
_COUNTER_BITS = {name: 2 << index for index, name in enumerate(SESSION_COUNTERS)}


def lookup_previous_totals(totals: DataFrame) -> DataFrame:
    """For each connection in a micro-batch of totals, emit its latest rows from earlier batches.

    These are its latest row overall and the latest row with a non-null total for each counter.
    """
    distribute_library(totals.sparkSession)
    flags = " + ".join(
        f"if({name} IS NULL, 0, {bit})" for name, bit in _COUNTER_BITS.items()
    )
    counters = [f"coalesce({name}, 0) AS {name}" for name in SESSION_COUNTERS]
    packed = totals.selectExpr(
        "source_id", *_NUMERIC_COLUMNS[:2], f"1L + {flags} AS present", *counters
    )
    previous_totals = (
        packed.mapInArrow(_reduce_to_last_rows, packed.schema)
        .withColumn("page", F.shiftright("connection_id", PAGE_BITS))
        .groupBy("source_id", "page")
        .applyInPandasWithState(
            _update_page_state,
            packed.schema,
            "rows binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    unpacked = [
        f"if(present & {bit} = 0, NULL, {name}) AS {name}"
        for name, bit in _COUNTER_BITS.items()
    ]
    return previous_totals.selectExpr("source_id", *_NUMERIC_COLUMNS[:2], *unpacked)


def _last_row_indices(
    keys: list[np.ndarray], seq: np.ndarray, present: np.ndarray
) -> np.ndarray:
    """Return the indices of the latest row per key for each bit set in ``present``."""
    order, selected = np.lexsort([seq, *keys]), []
    for bit in (1, *_COUNTER_BITS.values()):
        indices = order[present[order] & bit != 0]
        is_last = np.ones(len(indices), bool)
        is_last[:-1] = np.any(
            [key[indices[:-1]] != key[indices[1:]] for key in keys], axis=0
        )
        selected.append(indices[is_last])
    return np.unique(np.concatenate(selected))


def _reduce_to_last_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        source = batch["source_id"].dictionary_encode().indices.to_numpy()
        connection, seq, present = (
            batch[name].to_numpy() for name in _NUMERIC_COLUMNS[:3]
        )
        yield batch.take(_last_row_indices([connection, source], seq, present))


def _update_page_state(
    key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store a page's latest rows and emit the previous rows of the connections in this batch."""
    previous = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_NUMERIC_COLUMNS)
    )
    page = previous
    is_active = np.zeros(len(previous), bool)
    for chunk in chunks:
        rows = chunk[_NUMERIC_COLUMNS].to_numpy()
        is_active |= np.isin(previous[:, 0], rows[:, 0])
        page = np.concatenate([page, rows])
        page = page[_last_row_indices([page[:, 0]], page[:, 1], page[:, 2])]
    state.update((bytearray(page.astype("<i8").tobytes()),))
    yield pd.DataFrame(previous[is_active], columns=_NUMERIC_COLUMNS).assign(
        source_id=key[0]
    )
