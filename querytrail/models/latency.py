"""Predict statement latency from execution counters, to detect unexpectedly slow statements.

Latency grows with work roughly as a power law, so a log-log ridge regression fits well. It
is solved from the normal equations, in one pass over all training rows.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import seconds_to_micros
from querytrail.functions.statements import WRITE_COMMANDS
from querytrail.schema import EVENT_COLUMNS, INTEGER_COLUMNS, ColumnKind
from querytrail.sources import files

_COUNTER_COLUMNS = [
    name for name in INTEGER_COLUMNS if name not in ("connection_id", "port", "status")
]
_FLAG_COLUMNS = [
    name for name, kind in EVENT_COLUMNS.items() if kind is ColumnKind.FLAG
]
_COMMANDS = [
    "SELECT",
    *WRITE_COMMANDS,
    "BEGIN",
    "COMMIT",
    "ROLLBACK",
    "SET",
    "SHOW",
    "CALL",
]

# Fixed overhead dominates at low row counts. These knots let the slope change as row cost takes over.
_SPLINE_KNOTS = [10, 100, 1_000, 10_000]
_RIDGE_PENALTY = 1e-3


def _build_feature_vector() -> Column:
    features = [
        *[f"log1p({name})" for name in _COUNTER_COLUMNS],
        *[
            f"log1p({name} / {knot})"
            for name in ("rows_examined", "rows_affected", "rows_sent")
            for knot in _SPLINE_KNOTS
        ],
        *[f"cast({name} AS double)" for name in _FLAG_COLUMNS],
        *[f"cast(sql_command = '{command}' AS double)" for command in _COMMANDS],
    ]
    return array_to_vector(F.expr(f"array({', '.join(features)})"))


def _build_labeled_examples(events: DataFrame) -> DataFrame:
    execution_micros = F.greatest(
        seconds_to_micros() - seconds_to_micros("lock_time_secs"), F.lit(0)
    )
    successful = events.filter("status = 0")
    return successful.withColumns(
        {"features": _build_feature_vector(), "actual": F.log1p(execution_micros)}
    )


def fit_latency_model(history: DataFrame, path: str) -> None:
    """Train on successful statements and save the model. Nothing is saved if there are none."""
    examples = _build_labeled_examples(history).select("features", "actual")
    if not examples.isEmpty():
        estimator = LinearRegression(
            labelCol="actual",
            predictionCol="predicted",
            solver="normal",
            regParam=_RIDGE_PENALTY,
        )
        estimator.fit(examples).save(path)


def score_latency(events: DataFrame, path: str) -> DataFrame:
    """Return the ``actual`` and ``predicted`` log execution time of successful statements.

    Execution time is elapsed time minus lock time, in microseconds. Without a saved model the
    prediction is 0.
    """
    if files.exists(events.sparkSession, path):
        scored = LinearRegressionModel.load(path).transform(
            _build_labeled_examples(events)
        )
    else:
        scored = _build_labeled_examples(events).withColumn("predicted", F.lit(0.0))
    return scored.select(
        "event_time", "connection_id", "digest_hash", "actual", "predicted"
    )
