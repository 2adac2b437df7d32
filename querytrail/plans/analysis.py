"""Workload analyses of the statement archive and the statement feed."""

from pyspark.sql import DataFrame, SparkSession

from querytrail.reports import (
    baskets,
    connections,
    errors,
    index_proposals,
    indexes,
    latency,
    locks,
    search,
    sketches,
    tables,
    trends,
    workload,
)
from querytrail.sources.files import scratch_folder
from querytrail.sources.stored_table import StoredTable
from querytrail.sources.tables import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_archive")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_feed")


def _write_and_read_back(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    table = StoredTable(spark, scratch_folder(spark, "sketches"), df.schema)
    table.append(df)
    return table.read()


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived statements that match each monitored marker pattern."""
    patterns = read_table(spark, data_dir, "marker_patterns")
    return search.count_matches(_read_history(spark, data_dir), patterns)


def digest_presence(
    spark: SparkSession, data_dir: str, pattern: str = "%marker%"
) -> DataFrame:
    """Report whether each archived marker statement has a digest."""
    matches = search.find_statements(_read_history(spark, data_dir), pattern)
    return matches.select("event_time", "query", "digest_present")


def audit_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that repeated executions of a statement report the same non-zero scan counter."""
    return search.audit_counters(_read_history(spark, data_dir))


def digest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize statement cost by schema and digest."""
    return workload.digest_summary(_read_history(spark, data_dir))


def top_digests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten digests by server time for each day."""
    return workload.top_digests_per_day(_read_history(spark, data_dir))


def workload_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up execution time, rows and traffic by schema, account and command."""
    return workload.workload_rollup(_read_history(spark, data_dir))


def cost_by_comment_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute statement cost to application routes using SQL comment tags."""
    return workload.cost_by_comment_tag(_read_history(spark, data_dir))


def unindexed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each schema's digests by rows scanned without a usable index."""
    return workload.unindexed_statements(_read_history(spark, data_dir))


def sort_and_temp_spills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the digests that spill sorts or temporary tables to disk, by week."""
    return workload.sort_and_temp_spills(_read_history(spark, data_dir))


def heavy_statement_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: exact query texts that make up at least 0.1% of all statements."""
    return workload.heavy_hitter_statements(_read_history(spark, data_dir))


def slowest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest executions of each digest."""
    return latency.slowest_statements(_read_history(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail latency of each digest."""
    return latency.latency_percentiles(_read_history(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a latency histogram with log2 buckets for each schema and command."""
    return latency.latency_histogram(_read_history(spark, data_dir))


def latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the digests whose median latency at least doubled week over week."""
    return latency.latency_regressions(_read_history(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by schema, error code and message pattern."""
    return errors.error_summary(_read_history(spark, data_dir))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly error spikes per schema, using the preceding week as the baseline."""
    return errors.error_spikes(_read_history(spark, data_dir))


def load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series of hourly load."""
    return trends.load_timeline(_read_history(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent statements per schema and day."""
    return trends.peak_concurrency(_read_history(spark, data_dir))


def index_use_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a digest stopped or resumed using an index."""
    return trends.index_usage_changes(_read_history(spark, data_dir))


def explain_load_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten digests that contributed most to each week's change in server time."""
    return trends.explain_load_change(_read_history(spark, data_dir))


def reconstruct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild transactions from their statements."""
    return connections.reconstruct_transactions(_feed(spark, data_dir))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link deadlocks and lock timeouts to their retries."""
    return connections.retry_chains(_feed(spark, data_dir))


def repeated_statement_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients that send many consecutive statements with the same digest."""
    return connections.repeated_statement_runs(_read_history(spark, data_dir))


def cacheable_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings from a one-minute result cache."""
    return connections.cacheable_reads(_read_history(spark, data_dir))


def new_client_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that connect from an address they have not used in 30 days."""
    return connections.new_client_addresses(_read_history(spark, data_dir))


def lock_wait_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the writes that overlapped each long lock wait."""
    return locks.lock_wait_suspects(_feed(spark, data_dir))


def lock_wait_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each lock wait chain to its root blocking statement."""
    return locks.lock_wait_roots(_feed(spark, data_dir))


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reads, writes, account counts and access times per table."""
    return tables.table_usage(_read_history(spark, data_dir))


def table_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables that are referenced by the same statements."""
    return tables.table_affinity_groups(_read_history(spark, data_dir))


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive table lineage from statements that copy data between tables."""
    return tables.table_lineage(_read_history(spark, data_dir))


def frequent_digest_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of digests that run on the same connection."""
    return baskets.frequent_digest_sets(_read_history(spark, data_dir))


def recommend_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the indexes that would reduce scanning most, excluding existing indexes."""
    existing_indexes = read_table(spark, data_dir, "table_indexes")
    return index_proposals.propose_indexes(
        _read_history(spark, data_dir), existing_indexes
    )


def advise_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest indexes from the statements alone, including their subqueries and OR branches."""
    return indexes.advise_indexes(_read_history(spark, data_dir))


def find_droppable_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant or unused indexes and the writes they slow down."""
    existing_indexes = read_table(spark, data_dir, "table_indexes")
    return indexes.droppable_indexes(existing_indexes, _read_history(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily latency sketches and estimate weekly percentiles from them alone."""
    daily = _write_and_read_back(
        sketches.daily_latency_sketches(_read_history(spark, data_dir))
    )
    return sketches.weekly_latency_percentiles(daily)


def approx_weekly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate trailing-week distinct counts from them alone."""
    daily = _write_and_read_back(
        sketches.daily_distinct_sketches(_read_history(spark, data_dir))
    )
    return sketches.trailing_distinct_counts(daily)
