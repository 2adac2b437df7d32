"""Predict the probability that a statement fails from its user, schema, command and digest.

Events are pre-aggregated into counts per combination of inputs and label. The logistic regression
is then trained on those weighted rows, whose number barely grows with traffic.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.sources import files

_INPUT_COLUMNS = ["user", "schema", "sql_command", "digest_hash"]
_FEATURE_CROSSES = {
    "user_command": ["user", "sql_command"],
    "schema_command": ["schema", "sql_command"],
}

# Feature hashing needs no vocabulary, so unseen users and digests need no special handling.
HASH_BUCKETS = 2**16

# L2 regularisation strength on the summed loss. Shrinks predictions toward the overall failure rate.
_PRIOR_PRECISION = 3.0


def _add_hashed_features(df: DataFrame, num_buckets: int) -> DataFrame:
    crosses = {
        name: F.concat_ws("\n", *cols) for name, cols in _FEATURE_CROSSES.items()
    }
    input_cols = [*_INPUT_COLUMNS, *crosses]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=num_buckets
    )
    return hasher.transform(df.withColumns(crosses))


def fit_failure_model(
    history: DataFrame, path: str, num_buckets: int = HASH_BUCKETS
) -> None:
    """Train the model on ``history`` and save it to ``path``. Nothing is saved for empty input."""
    label = (F.col("status") != 0).cast("double").alias("label")
    training_df = files.checkpoint(history.groupBy(*_INPUT_COLUMNS, label).count())
    if num_statements := training_df.agg(F.sum("count")).first()[0]:
        estimator = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=_PRIOR_PRECISION / num_statements,
            standardization=False,
            maxIter=30,
        )
        estimator.fit(_add_hashed_features(training_df, num_buckets)).save(path)


def score_failure(events: DataFrame, path: str) -> DataFrame:
    """Return each statement's ``failed`` flag and predicted ``risk`` (0 if no model is saved)."""
    if files.exists(events.sparkSession, path):
        model = LogisticRegressionModel.load(path)
        scored = model.transform(_add_hashed_features(events, model.numFeatures))
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    else:
        scored = events.withColumn("risk", F.lit(0.0))
    failed = (F.col("status") != 0).alias("failed")
    return scored.select("event_time", "connection_id", "digest_hash", failed, "risk")
