"""Detect connections that deviate from their account's baseline, e.g. SQL injection or bulk export.

Each connection is compared with the account's other connections (leave-one-out), so it cannot
mask its own anomaly. Accounts with little history are smoothed toward the fleet-wide baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import DAY, HOUR, event_utime, floor_div
from querytrail.operators.joins import lookup
from querytrail.schema import CONNECTION_KEY
from querytrail.sources.files import checkpoint

_SESSION_KEYS = ["user", *CONNECTION_KEY]
_SIGNALS = ["rare_shapes", "odd_hours", "errors", "data_volume"]

# Weight of the fleet-wide prior, as an equivalent number of the account's own connections.
_FLEET_WEIGHT = 5

# Signals are log-scaled. This floor keeps tiny deviations in low-variance accounts from being flagged.
_MIN_STDDEV = 0.3

# Pseudo-count of typical behaviours per connection, so that a single rare one has limited effect.
_PRIOR_TYPICAL_BEHAVIORS = 2
_HOURS_PER_SLOT = 3

# Lock timeout, deadlock and execution timeout are attributed to the server rather than the client.
_SERVER_ERROR_CODES = [1205, 1213, 3024]


def _compute_rarity_scores(
    behaviors: DataFrame, accounts: DataFrame, total_connections: int
) -> DataFrame:
    """Score each connection by how much rarer its behaviours are than the account's average."""
    account_counts = checkpoint(
        behaviors.groupBy("user", "habit").agg(F.count("*").alias("in_account"))
    )
    fleet_counts = account_counts.groupBy("habit").agg(
        F.sum("in_account").alias("in_fleet")
    )
    matching_peer_count = (
        F.col("in_account") - 1 + _FLEET_WEIGHT * F.col("in_fleet") / total_connections
    )
    peer_count = F.col("connections") - 1 + _FLEET_WEIGHT
    counts = lookup(
        account_counts.join(fleet_counts, "habit"),
        accounts,
        ["user"],
        spread_by="habit",
    )
    rarities = counts.withColumn("rarity", F.log(peer_count / matching_peer_count))
    baselines = rarities.groupBy("user").agg(
        (F.sum(F.col("rarity") * F.col("in_account")) / F.sum("in_account")).alias(
            "usual"
        )
    )
    rarities = checkpoint(lookup(rarities, baselines, ["user"], spread_by="habit"))
    return (
        lookup(behaviors, rarities, ["user", "habit"], spread_by="connection_id")
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.sum(F.col("rarity") - F.col("usual"))
            / (F.count("*") + _PRIOR_TYPICAL_BEHAVIORS)
        )
    )


def _compute_anomaly_signals(events: DataFrame) -> DataFrame:
    """Return one row per connection with its totals and four signals (higher is more anomalous)."""
    time_slot = floor_div(F.pmod(event_utime(), F.lit(DAY)), _HOURS_PER_SLOT * HOUR)
    sessions = checkpoint(
        events.groupBy(*_SESSION_KEYS).agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("statements"),
            F.count_if(F.col("status") != 0).alias("failed"),
            F.count_if(~F.col("status").isin(0, *_SERVER_ERROR_CODES)).alias("refused"),
            F.sum("rows_sent").alias("rows_sent"),
            F.collect_set(time_slot).alias("times_of_day"),
        )
    )
    accounts = sessions.groupBy("user").agg(F.count("*").alias("connections"))
    total_connections = sessions.count()
    digests = events.select(
        *_SESSION_KEYS, F.xxhash64("digest_hash").alias("habit")
    ).distinct()
    active_slots = sessions.select(
        *_SESSION_KEYS, F.explode("times_of_day").alias("habit")
    )
    digest_rarity = _compute_rarity_scores(
        checkpoint(digests), accounts, total_connections
    ).toDF(*_SESSION_KEYS, "rare_shapes")
    slot_rarity = _compute_rarity_scores(
        active_slots, accounts, total_connections
    ).toDF(*_SESSION_KEYS, "odd_hours")
    return (
        sessions.drop("times_of_day")
        .join(digest_rarity, _SESSION_KEYS)
        .join(slot_rarity, _SESSION_KEYS)
        .withColumn("errors", F.log1p(F.pow("refused", 2) / F.col("statements")))
        .withColumn("data_volume", F.log1p("rows_sent"))
    )


def detect_unusual_connections(events: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return each connection with an anomaly ``score``, its main ``reason`` and an ``unusual`` flag.

    Each signal is reported as a z-score against the account's baseline. ``score`` sums
    log(1 + z^2) over the positive z-scores, so several elevated signals outrank a single outlier.
    A connection is flagged if its score or any single z-score exceeds ``threshold``.
    """
    sessions = checkpoint(_compute_anomaly_signals(events))
    moments = {name: F.col(name) for name in _SIGNALS} | {
        f"{name}_squared": F.pow(name, 2) for name in _SIGNALS
    }
    fleet_means = sessions.agg(
        *[F.zeroifnull(F.avg(value)).alias(name) for name, value in moments.items()]
    ).first()
    accounts = sessions.groupBy("user").agg(
        F.count("*").alias("connections"),
        F.struct(*[F.sum(value).alias(name) for name, value in moments.items()]).alias(
            "sums"
        ),
    )

    def peer_mean(name: str) -> Column:
        peer_sum = F.col("sums")[name] - moments[name]
        return (peer_sum + _FLEET_WEIGHT * fleet_means[name]) / (
            F.col("connections") - 1 + _FLEET_WEIGHT
        )

    def z_score(name: str) -> Column:
        variance = peer_mean(f"{name}_squared") - F.pow(peer_mean(name), 2)
        return (F.col(name) - peer_mean(name)) / F.sqrt(
            F.greatest(variance, F.lit(_MIN_STDDEV**2))
        )

    score = sum(F.log1p(F.pow(F.greatest(name, F.lit(0)), 2)) for name in _SIGNALS)
    top_signal = F.greatest(
        *[
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in _SIGNALS
        ]
    )
    is_unusual = F.greatest(score, top_signal["size"]) > threshold
    return (
        lookup(sessions, accounts, ["user"], spread_by="connection_id")
        .withColumns({name: z_score(name) for name in _SIGNALS})
        .withColumns(
            {"score": score, "reason": top_signal["name"], "unusual": is_unusual}
        )
        .drop("connections", "sums")
    )
