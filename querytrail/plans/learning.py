"""Models trained on the statement archive. Predictions use a time-based holdout set."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import to_utime
from querytrail.models import anomalies, clusters, failure, forecast, latency
from querytrail.sources.files import checkpoint, scratch_folder
from querytrail.sources.tables import read_table

HOLD_OUT_FROM = datetime(2025, 3, 24, tzinfo=UTC)
FORECAST_FROM = datetime(2025, 4, 7, tzinfo=UTC)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_archive")


def _split_by_time(events: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("event_time") < F.timestamp_micros(F.lit(to_utime(cutoff)))
    return events.filter(is_before_cutoff), events.filter(~is_before_cutoff)


def _model_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'learning')}/model"


def predict_statement_latency(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Train and save a model of latency given work performed, then score the holdout set."""
    train_df, holdout_df = _split_by_time(_read_history(spark, data_dir), hold_out_from)
    path = _model_path(spark)
    latency.fit_latency_model(train_df, path)
    return latency.score_latency(holdout_df, path)


def predict_statement_failure(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Train and save a statement failure model, then score the holdout set."""
    train_df, holdout_df = _split_by_time(_read_history(spark, data_dir), hold_out_from)
    path = _model_path(spark)
    failure.fit_failure_model(train_df, path)
    return failure.score_failure(holdout_df, path)


def cluster_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statement digests into eight workload clusters and save the centroids."""
    features = checkpoint(
        clusters.build_digest_features(_read_history(spark, data_dir))
    )
    path = _model_path(spark)
    clusters.fit_centres(features, path)
    return clusters.assign_clusters(features, path)


def forecast_hourly_load(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Forecast each schema's hourly statement count for one week."""
    return forecast.forecast_hourly_load(_read_history(spark, data_dir), start)


def detect_unusual_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each connection by its deviation from its account's baseline."""
    return anomalies.detect_unusual_connections(_read_history(spark, data_dir))
