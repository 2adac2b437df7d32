"""Derive the fields that some servers omit, and mask passwords.

Derivation never overwrites a value from the feed. Derived digests and hashes follow this
library's rules, so they may differ from what a server would have sent for the same statement.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions import statements


def _query_or_empty() -> Column:
    return F.coalesce("query", F.lit(""))


def is_non_empty(name: str) -> Column:
    """Check that a string column is neither null nor empty. Never null."""
    return F.coalesce(F.col(name) != "", F.lit(False))


def _fill_missing(events: DataFrame, name: str, derived: Column) -> DataFrame:
    return events.withColumn(
        name, F.when(is_non_empty(name), F.col(name)).otherwise(derived)
    )


def redact_statements(
    events: DataFrame, rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Mask the password literals in ``query``, then apply any {Java regex: replacement} rules."""
    query = statements.mask_secrets(_query_or_empty())
    for pattern, replacement in (rules or {}).items():
        query = F.regexp_replace(query, pattern, replacement)
    return events.withColumn("query", query)


def digest_statements(events: DataFrame) -> DataFrame:
    """Derive a missing ``digest_text`` from ``query``."""
    return _fill_missing(
        events, "digest_text", statements.digest_text(_query_or_empty())
    )


def hash_digests(events: DataFrame) -> DataFrame:
    """Derive a missing ``digest_hash`` from ``digest_text``."""
    return _fill_missing(
        events, "digest_hash", statements.digest_hash(F.col("digest_text"))
    )


def classify_commands(events: DataFrame) -> DataFrame:
    """Derive a missing ``sql_command`` from ``query``."""
    return _fill_missing(
        events, "sql_command", statements.command_class(_query_or_empty())
    )


def enrich_events(events: DataFrame) -> DataFrame:
    """Mask passwords, then derive missing digests, hashes and commands from the masked text."""
    return classify_commands(hash_digests(digest_statements(redact_statements(events))))
