"""Train a text quality classifier on labelled examples and use it to score a corpus.

The model is the byte-level network in ``byte_network``. It is trained on a bounded sample that
stays on the executors: in each round, every shard of the sample runs several Adam steps from the
shared weights, and the results are averaged. Scoring is a single pass with no shuffle.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querytrail.llm.byte_network import ByteNetwork
from querytrail.llm.frames import map_texts, text_bytes
from querytrail.sources.files import (
    checkpoint,
    create_text,
    distribute_library,
    read_text,
)

# Adam's decay rates for the first and second moments of the gradients (beta1 and beta2).
_MOMENTUM, _MEMORY = 0.9, 0.99
# Maximum number of passes over a small shard in one round.
_EPOCHS_PER_ROUND = 5
# Limit the number of thresholds, because they are all compared in a single task.
_MAX_STEPS = 100_000

_SCORE_SCHEMA = pa.schema({"score": pa.float64()})


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample contains at most ``max_texts`` untruncated texts and stops growing once it reaches
    ``max_bytes``. ``label_noise`` is the assumed probability that a label is wrong; this label
    smoothing keeps scores away from 0 and 1. The weights depend only on this config and the
    labelled texts, not on the cluster or the input partitioning.
    """

    max_texts: int = 8_000
    max_bytes: int = 64 << 20
    texts_per_shard: int = 1_000
    rounds: int = 6
    steps_per_round: int = 40
    texts_per_step: int = 24
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    label_noise: float = 0.005
    seed: int = 42


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Fit the network to the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Text is the only feature, and a null text is treated as empty. Rows with a null id or any other
    label are ignored. Duplicate texts count once, with their labels averaged. If an id has several
    different texts, only one is used. With no training data, every text scores 0.5.
    """
    distribute_library(docs.sparkSession)
    num_shards = max(math.ceil(training.max_texts / training.texts_per_shard), 1)
    sample = _sharded_sample(docs, labels, label, training)
    sample = checkpoint(sample.repartitionById(num_shards, "shard"))
    weights = ByteNetwork.untrained(training.seed).weights
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
    for round_no in range(training.rounds):
        train = partial(_train_shard, state=state, round_no=round_no, training=training)
        results = sample.mapInArrow(train, "shard int, state binary")
        shard_states = [
            np.frombuffer(row.state, np.float32) for row in sorted(results.collect())
        ]
        if not shard_states:
            break
        state = np.mean(shard_states, axis=0).reshape(state.shape)
    return ByteNetwork(state[0])


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``: the predicted probability, from 0 to 1, that the text has label 1.

    Null and empty texts are scored as a single chunk of padding. Identical texts, including
    duplicate rows, get identical scores, and empty input gives an empty result. An existing
    ``score`` column is replaced. Texts are never truncated and are read a few chunks at a time.
    """
    return map_texts(
        docs, lambda texts: {"score": network.probabilities(texts)}, _SCORE_SCHEMA
    )


def compare_thresholds(
    scored: DataFrame, labels: DataFrame, label: str = "quality", steps: int = 100
) -> DataFrame:
    """Evaluate the filter ``score >= threshold`` at ``steps`` + 1 thresholds from 0 to 1.

    ``documents`` and ``n_bytes`` measure how much of the corpus is retained. ``precision`` and
    ``recall`` are for label 1, so pass held-out labels; each is null if its denominator is 0.
    Labels are interpreted as in training, and an id with both labels counts proportionally towards
    each. Rows without a score in [0, 1] are never retained, duplicate rows are each counted, and
    empty input gives zero counts.
    """
    if not 1 <= steps <= _MAX_STEPS:
        raise ValueError(f"steps must lie between 1 and {_MAX_STEPS}")
    score = F.when(F.col("score").between(0, 1), F.col("score"))
    nearest_step = F.round(score * steps).cast("long")
    step = F.coalesce(
        nearest_step - (score < nearest_step / steps).cast("long"), F.lit(-1)
    ).alias("step")
    size_aggs = F.count("*").alias("documents"), F.sum(F.length(text_bytes())).alias(
        "n_bytes"
    )
    per_id = scored.groupBy("doc_id", step).agg(*size_aggs)
    labelled = per_id.join(_targets(labels, label), "doc_id", "left").withColumns(
        {
            "good": F.expr("documents * target"),
            "bad": F.expr("documents * (1 - target)"),
        }
    )
    all_steps = scored.sparkSession.range(steps + 1).toDF("step")
    sum_columns = ["documents", "n_bytes", "good", "bad"]
    histogram = labelled.unionByName(all_steps, allowMissingColumns=True).groupBy(
        "step"
    )
    histogram = histogram.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in sum_columns]
    )

    global_window = Window.partitionBy(F.lit(0))
    cumulative_sums = [
        F.sum(name).over(global_window.orderBy(F.desc("step"))).alias(name)
        for name in sum_columns
    ]
    totals = histogram.select(
        "step", *cumulative_sums, F.sum("good").over(global_window).alias("all_good")
    )
    return totals.filter("step >= 0").select(
        (F.col("step") / steps).alias("threshold"),
        "documents",
        "n_bytes",
        F.expr("try_divide(good, good + bad) AS precision"),
        F.expr("try_divide(good, all_good) AS recall"),
    )


def save_classifier(spark: SparkSession, network: ByteNetwork, path: str) -> None:
    """Save a trained network to a new file, so that later deliveries are scored consistently."""
    if not create_text(spark, path, json.dumps({"weights": network.weights.tolist()})):
        raise FileExistsError(path)


def load_classifier(spark: SparkSession, path: str) -> ByteNetwork:
    """Load a network written by ``save_classifier``."""
    weights = np.array(json.loads(read_text(spark, path))["weights"], np.float32)
    if weights.shape != ByteNetwork.untrained(0).weights.shape:
        raise ValueError(f"{path} holds a network of another shape")
    return ByteNetwork(weights)


def _targets(labels: DataFrame, label: str) -> DataFrame:
    """Return the mean of the valid labels for each ``doc_id`` as ``target``."""
    raw_targets = labels.select("doc_id", F.col(label).cast("double").alias("target"))
    return (
        raw_targets.filter("target IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
    )


def _sharded_sample(
    docs: DataFrame, labels: DataFrame, label: str, training: TrainingConfig
) -> DataFrame:
    """Sample the labelled texts with the smallest hashes and assign them to shards.

    Selection runs on ids and hashes; the texts themselves are joined back afterwards.
    """
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    min_text_key = F.min(F.struct("draw", F.length("text").alias("size")))
    candidates = (
        texts.groupBy("doc_id")
        .agg(min_text_key.alias("own"))
        .join(_targets(labels, label), "doc_id")
        .groupBy("own.draw", "own.size")
        .agg(
            F.min("doc_id").alias("doc_id"), F.round(F.avg("target"), 6).alias("target")
        )
        .orderBy("draw", "size")
        .limit(training.max_texts)
    )
    global_window = Window.partitionBy(F.lit(0))
    ordered_window = global_window.orderBy("draw", "size")
    num_shards = F.ceil(F.count("*").over(global_window) / training.texts_per_shard)
    selected = checkpoint(
        candidates.withColumn(
            "bytes_before", F.sum("size").over(ordered_window) - F.col("size")
        )
        .filter(F.col("bytes_before") < training.max_bytes)
        .withColumn(
            "shard", (F.row_number().over(ordered_window) % num_shards).cast("int")
        )
    )
    sample = texts.join(F.broadcast(selected), ["doc_id", "draw"])
    return sample.select("shard", "draw", "text", "target").distinct()


def _train_shard(
    batches: Iterable[pa.RecordBatch],
    state: np.ndarray,
    round_no: int,
    training: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    """Run one training round on a shard. ``state`` holds the weights and Adam's two moments."""
    if not (batches := list(batches)):
        return
    shard = pa.Table.from_batches(batches).sort_by("draw")
    texts = shard["text"].combine_chunks()
    targets = shard["target"].to_numpy()
    targets = targets + training.label_noise * (1 - 2 * targets)
    batch_size = min(training.texts_per_step, len(texts))
    steps = min(training.steps_per_round, _EPOCHS_PER_ROUND * len(texts) // batch_size)
    rng = np.random.default_rng([training.seed, round_no])
    order = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(_EPOCHS_PER_ROUND)]
    )

    weights, first_moment, second_moment = state = state.copy()
    for step, batch in enumerate(
        order[: steps * batch_size].reshape(steps, -1), round_no * steps
    ):
        gradient = ByteNetwork(weights).gradient(texts.take(batch), targets[batch])
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (np.square(gradient) - second_moment)
        denominator = np.sqrt(second_moment / (1 - _MEMORY ** (step + 1))) + 1e-6
        update = first_moment / (1 - _MOMENTUM ** (step + 1)) / denominator
        learning_rate = training.learning_rate * (1 - step / (training.rounds * steps))
        weights -= learning_rate * (update + training.weight_decay * weights)
    yield pa.record_batch(
        {"shard": batches[0]["shard"][:1], "state": [state.tobytes()]}
    )
