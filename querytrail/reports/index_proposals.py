"""Propose missing indexes for unindexed statements, checked against the existing indexes.

A single regex extracts a digest's tables, columns and condition keywords in order. Events are
aggregated by digest first, so each digest text is searched only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querytrail.operators.joins import lookup

_IDENTIFIER_PATTERN = r"`([^`]++)`"
_REFERENCE_PATTERN = "|".join(
    [
        rf"(?:\AUPDATE | FROM | JOIN | INTO )(?:{_IDENTIFIER_PATTERN} \. )?{_IDENTIFIER_PATTERN}(?: {_IDENTIFIER_PATTERN})?",
        r" (WHERE|ON)(?= )",
        rf"(?: (=|ORDER BY) )?(?:{_IDENTIFIER_PATTERN} \. )*{_IDENTIFIER_PATTERN}(?=(?: (=|IN|[<>]=?|BETWEEN)(?: |\z))?)",
        "``",
    ]
)
# Capture groups of the pattern above. Groups that do not apply to a match are empty.
_REFERENCE_FIELDS = [
    "database",
    "table",
    "alias",
    "keyword",
    "before",
    "qualifier",
    "column",
    "after",
]

_UNINDEXED_CONDITION = "no_index_used OR no_good_index_used OR select_full_join > 0 OR select_range_check > 0"
_TABLE_KEYS = ["schema", "table_name"]


def propose_indexes(events: DataFrame, indexes: DataFrame) -> DataFrame:
    """Return one row per missing index, ranked within its schema by full-scan reads.

    Each table in a successful but unindexed statement gets a candidate index: its equality
    columns, then its first range column or else its first sort column. A candidate is dropped if
    its table is not in ``indexes``, it is a prefix of an existing index, or its equality columns
    cover a unique index.
    """
    cost_aggs = F.count("*").alias("statements"), F.sum("read_rnd_next").alias(
        "scan_reads"
    )
    unindexed_events = events.filter("status = 0").filter(_UNINDEXED_CONDITION)
    digests = unindexed_events.groupBy(
        F.struct("schema", "digest_text").alias("shape")
    ).agg(*cost_aggs)

    # A table has few indexes, so the collected sets stay small.
    existing_indexes = F.collect_set(F.struct("column_names", "is_unique")).alias(
        "existing"
    )
    candidates = lookup(
        _build_index_candidates(digests),
        indexes.groupBy(_TABLE_KEYS).agg(existing_indexes),
        _TABLE_KEYS,
        "shape",
    )

    def satisfies_candidate(index: Column) -> Column:
        has_candidate_prefix = F.slice(
            index["column_names"], 1, F.size("columns")
        ) == F.col("columns")
        is_covered = F.size(F.array_except(index["column_names"], "equalities")) == 0
        return has_candidate_prefix | (index["is_unique"] & is_covered)

    index_columns = F.array_join("columns", ",").alias("index_columns")
    proposals = (
        candidates.filter(~F.exists("existing", satisfies_candidate))
        .select(*_TABLE_KEYS, index_columns, *digests.columns)
        .distinct()
        .groupBy(*_TABLE_KEYS, "index_columns")
        .agg(*[F.sum(name).alias(name) for name in ("statements", "scan_reads")])
    )
    rank_window = Window.partitionBy("schema").orderBy(F.desc("scan_reads"))
    return proposals.withColumn("rank", F.rank().over(rank_window))


def _build_index_candidates(digests: DataFrame) -> DataFrame:
    """Return ``equalities`` and candidate ``columns`` for each table reference in a digest."""
    refs = F.col("mentions")
    table_refs = F.filter(refs, lambda ref: ref["table"] != "")
    conditions_start = F.array_min(
        F.filter(refs, lambda ref: ref["keyword"] != "")["place"]
    )
    resolved_refs = F.transform(
        refs, lambda ref: ref.withField("owner", _resolve_column_table(ref, table_refs))
    )
    tables = (
        digests.withColumn(
            "mentions",
            F.explode(F.array(_extract_references(F.col("shape.digest_text")))),
        )
        .withColumns({"mentions": resolved_refs, "conditions_from": conditions_start})
        .withColumn("reference", F.explode(table_refs))
    )

    column_refs = F.filter(refs, lambda ref: ref["owner"] == F.col("reference.place"))
    predicate_refs = F.filter(
        column_refs, lambda ref: ref["place"] > F.col("conditions_from")
    )
    equality_refs = F.filter(
        predicate_refs,
        lambda ref: (ref["before"] == "=") | ref["after"].isin("=", "IN"),
    )
    range_refs = F.filter(
        predicate_refs, lambda ref: ref["after"].isin("<", "<=", ">", ">=", "BETWEEN")
    )
    sort_refs = F.filter(column_refs, lambda ref: ref["before"] == "ORDER BY")
    equality_cols = F.array_sort(equality_refs["column"])
    trailing_col = F.slice(F.concat(range_refs, sort_refs)["column"], 1, 1)
    return tables.select(
        *digests.columns,
        F.coalesce(F.nullif("reference.database", F.lit("")), "shape.schema").alias(
            "schema"
        ),
        F.col("reference.table").alias("table_name"),
        equality_cols.alias("equalities"),
        F.array_distinct(F.concat(equality_cols, trailing_col)).alias("columns"),
    )


def _extract_references(digest_text: Column) -> Column:
    """Extract a digest's tables, columns and condition keywords, with positions in ``place``."""
    groups = [
        F.regexp_extract_all(digest_text, F.lit(_REFERENCE_PATTERN), group).alias(name)
        for group, name in enumerate(_REFERENCE_FIELDS, start=1)
    ]
    return F.transform(
        F.arrays_zip(*groups), lambda ref, position: ref.withField("place", position)
    )


def _resolve_column_table(column_ref: Column, table_refs: Column) -> Column:
    """Return the position of the table reference a column resolves to, or null if there is none.

    If the qualifier is ambiguous, prefer a matching alias or an unaliased table, then the nearest
    preceding reference, then the nearest following one.
    """
    qualifier = column_ref["qualifier"]

    def is_candidate_table(table_ref: Column) -> Column:
        matches_qualifier = (qualifier == table_ref["alias"]) | (
            qualifier == table_ref["table"]
        )
        return F.when(
            qualifier == "", table_ref["place"] < column_ref["place"]
        ).otherwise(matches_qualifier)

    def build_sort_key(table_ref: Column) -> Column:
        distance = table_ref["place"] - column_ref["place"]
        has_different_alias = (
            (qualifier != "")
            & (table_ref["alias"] != "")
            & (table_ref["alias"] != qualifier)
        )
        return F.struct(
            has_different_alias,
            distance > 0,
            F.abs(distance),
            table_ref["place"].alias("place"),
        )

    return F.array_min(
        F.transform(F.filter(table_refs, is_candidate_table), build_sort_key)
    )["place"]
