"""Stream admission control. Capture toggles and load shedding use arrival time, not flush time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import MILLISECOND, utc_date
from querytrail.operators.split_window import SkewSafeWindow, total
from querytrail.schema import BIGINT, DATE, STRING, build_schema
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.streaming.ledger import DROPPED, OUTGOING, REJECTED

_QUEUE_KEY = ["source_id", "interval_utime"]

# A change to the capture setting: (timestamp in microseconds, enabled).
CaptureToggle = tuple[int, bool]


def enabled_on_arrival(history: list[CaptureToggle]) -> Column:
    """Return whether capture was enabled on arrival. The first toggle also covers earlier rows."""
    cases = [
        f"WHEN arrival_utime >= {utime} THEN {enabled}"
        for utime, enabled in reversed(history)
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE {history[0][1]} END")


class AdmissionTracker(StoredTable):
    """Tracks admission counts per flush, server and arrival interval.

    An interval can span several flushes, so these counts carry its queue usage between them.
    """

    def __init__(self, spark: SparkSession, path: str):
        count_types = dict.fromkeys(["fed", "rejected", "dropped", "admitted"], BIGINT)
        schema = build_schema(
            flush=STRING,
            source_id=STRING,
            interval_utime=BIGINT,
            **count_types,
            arrival_date=DATE,
        )
        super().__init__(spark, path, schema, partition_by="arrival_date")

    def shed(self, rows: DataFrame, batch: Batch) -> DataFrame:
        """Set ``fate`` to dropped for outgoing rows that exceed their ``queue_capacity``.

        A queue holds one server's arrivals in one ``flush_interval_ms``, ordered by flush and seq.
        """
        arrival = F.col("arrival_utime")
        is_outgoing = F.col("fate") == OUTGOING
        interval = F.col("flush_interval_ms") * MILLISECOND
        current_df = rows.withColumns(
            {
                "interval_utime": arrival - F.pmod(arrival, interval),
                "turn": F.lit(1),
                "places": is_outgoing.cast("bigint"),
            }
        )
        min_utime, max_utime = (
            current_df.agg(F.min("interval_utime"), F.max("interval_utime"))
            .fillna(0)
            .first()
        )
        prior_counts_df = (
            self.read_days(min_utime, max_utime)
            .filter(
                F.col("interval_utime").between(min_utime, max_utime)
                & (F.col("flush") != batch.key)
            )
            .select(*_QUEUE_KEY, F.col("admitted").alias("places"))
            .withColumns({"turn": F.lit(0), "seq": F.lit(0)})
        )
        positions_df = SkewSafeWindow(
            _QUEUE_KEY, ["turn", "seq"], like=current_df
        ).preceding(
            current_df.unionByName(prior_counts_df, allowMissingColumns=True),
            ahead=total(F.col("places")),
        )
        exceeds_capacity = is_outgoing & (F.col("ahead") >= F.col("queue_capacity"))
        row_status = F.when(exceeds_capacity, DROPPED).otherwise(F.col("fate"))
        return (
            positions_df.filter("turn = 1")
            .withColumn("fate", row_status)
            .drop("turn", "places", "ahead")
        )

    def record(self, rows: DataFrame, batch: Batch) -> None:
        """Append admission counts for the rows returned by ``shed``."""
        statuses = {"rejected": REJECTED, "dropped": DROPPED, "admitted": OUTGOING}
        counts_df = rows.groupBy(F.lit(batch.key).alias("flush"), *_QUEUE_KEY).agg(
            F.count("*").alias("fed"),
            *[
                F.count_if(F.col("fate") == status).alias(name)
                for name, status in statuses.items()
            ],
        )
        self.append(
            counts_df.withColumn("arrival_date", utc_date(F.col("interval_utime"))),
            batch,
        )
