"""Spark session setup, default settings and execution helpers.

No result depends on the session's time zone: all calendar arithmetic is done in UTC.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Thread

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Maximum file bytes read per task. In memory, events take over ten times their size on disk.
_MAX_PARTITION_BYTES = 16 << 20

# Applied to a session unless the setting is already configured.
PREFERRED_SETTINGS = {
    # A flush caches and sorts a task's entire input, which can reach gigabytes with the default.
    "spark.sql.files.maxPartitionBytes": str(_MAX_PARTITION_BYTES),
    # The legacy INT96 encoding has no statistics, which prevents data skipping on time ranges.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing one retention period of daily partitions on the driver is faster than starting a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Above that threshold, Spark would otherwise start one task per path, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streams that accept arbitrarily late events keep more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MAX_CONCURRENT_ACTIONS = 16
_OBSERVATION_TIMEOUT_SECS = 30
_ROW_GROUP_BYTES = 128 << 20
_MIN_PARTITION_BYTES = 512 << 10


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the preferred settings without overriding any that are already set."""
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def create_session(options: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session whose temporary directories are removed when the process exits."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every expression slows down wide projections.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Whole-stage codegen over all event columns yields a method too large to JIT-compile
        # promptly, which runs up to four times slower. Narrower plans still use it.
        "spark.sql.codegen.maxFields": "26",
        # Flushes reuse the same generated classes. By default Spark caches only
        # 100 of them, and isolates them per streaming session.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Batches are cached only briefly, so compression is not worth the cost.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
    }
    builder = SparkSession.builder.appName("querytrail").config(
        map=defaults | (options or {})
    )
    return configure_session(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_with_metrics[T](
    rows: DataFrame, metrics: list[Column], action: Callable[[DataFrame], T]
) -> tuple[T, dict]:
    """Run an action on ``rows`` and return its result with the metrics observed in the same pass.

    The action must not shuffle the rows: retried tasks count once only in a job's final stage.
    """
    observation = Observation()
    metrics_future = Future()
    result = action(rows.observe(observation, *metrics))
    # Metrics are delivered through the listener bus, which drops events when it is overloaded.
    Thread(
        target=lambda: metrics_future.set_result(observation.get), daemon=True
    ).start()
    try:
        return result, metrics_future.result(_OBSERVATION_TIMEOUT_SECS)
    except TimeoutError:
        return result, rows.agg(*metrics).first().asDict()


def _estimate_input_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a medium-sized input, which may be one row group read by a single task.

    The size is estimated from the input files. Very small and large inputs are not shuffled.
    """
    size_bytes = _estimate_input_bytes(rows)
    num_partitions = min(
        size_bytes // _MIN_PARTITION_BYTES,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes < _ROW_GROUP_BYTES
        else rows
    )


def repartition_for_write(rows: DataFrame, *keys: str) -> DataFrame:
    """Apply ``repartition_for_parallelism``, or else coalesce to avoid one task per small file."""
    if (repartitioned := repartition_for_parallelism(rows, *keys)) is not rows:
        return repartitioned
    size_bytes = _estimate_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        size_bytes // _MIN_PARTITION_BYTES,
        max(cores, size_bytes // _MAX_PARTITION_BYTES),
        2**30,
    )
    return rows.coalesce(max(num_partitions, 1))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()
