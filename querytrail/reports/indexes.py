"""Index recommendations: indexes to add for full-scan statements, and existing ones to drop.

Columns are extracted from the server's normalized digest text with regexes rather than a SQL
parser, so the output is a ranked list for manual review.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import event_date
from querytrail.functions.statements import (
    WRITE_COMMANDS,
    qualified_table,
    extract_table_names,
)
from querytrail.operators.joins import lookup
from querytrail.sources.files import checkpoint

RECENT_DAYS = 7

# Capture groups: table name, alias.
_TABLE_PATTERN = (
    r"(?:\AUPDATE | FROM | JOIN )`([^`]++(?:` \. `[^`]++)?)`(?: (?:AS )?`([^`]++)`)?"
)

# Capture groups: table qualifier, column name.
_COLUMN_PATTERN = r"(?:`([^`]++)` \. )?`([^`]++)`"

# These patterns run on query blocks, where parentheses have been replaced with square brackets.
_CONDITION_PREFIX_PATTERN = r"(?: WHERE | AND | ON )(?:\[ )*+"
_PREDICATE_PATTERNS = {
    "equality": rf"{_CONDITION_PREFIX_PATTERN}{_COLUMN_PATTERN} (?:= (?:- )?\?|IN \[|IS NULL)",
    "range": rf"{_CONDITION_PREFIX_PATTERN}{_COLUMN_PATTERN} (?:[<>]=? (?:- )?\?|BETWEEN )",
    "join_left": rf"{_CONDITION_PREFIX_PATTERN}{_COLUMN_PATTERN} = `",
    "join_right": rf"{_CONDITION_PREFIX_PATTERN}`[^`]++` \. `[^`]++` = {_COLUMN_PATTERN}",
}
_SORT_LIST_PATTERN = (
    rf" (?:ORDER|GROUP) BY ((?:{_COLUMN_PATTERN}(?: ASC| DESC)?(?: , )?)++)"
)

# Capture groups: text up to and including WHERE, filter condition, trailing clauses.
_CLAUSES_PATTERN = (
    r"(?s)\A(.*? WHERE )(.*?)((?: (?:GROUP BY|HAVING|ORDER BY|LIMIT) .*)?)\z"
)
_JOIN_WITH_OR_PATTERN = (
    r" ON (?:(?! JOIN | WHERE | X?OR ).)*+ X?OR (?:(?! JOIN | WHERE ).)*+"
)

# Innermost parenthesized groups: subqueries, non-sargable predicates, and all others.
_SUBQUERY_PATTERN = r"\( (SELECT [^()]*) \)"
_NON_SARGABLE_GROUP_PATTERN = (
    r"NOT \((?! SELECT )[^()]*+\)|\((?! SELECT )[^()]*? X?OR [^()]*+\)"
)
_CONJUNCTIVE_GROUP_PATTERN = r"(?<!NOT )\((?! SELECT )(?![^()]*? X?OR )([^()]*+)\)"

_DIGEST_KEYS = ["schema", "digest_text"]


def _extract_name_pairs(text: Column, pattern: str) -> Column:
    """Return both capture groups of every match as (first, second) structs."""
    groups = [F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)]
    return F.arrays_zip(groups[0].alias("first"), groups[1].alias("second"))


def _compute_digest_costs(events: DataFrame, recent_days: int) -> DataFrame:
    """Compute each digest's wasted reads and whether most of its recent executions still scan."""
    is_scan = F.expr("no_index_used OR no_good_index_used OR select_full_join > 0")
    wasted_reads = F.expr("greatest(read_rnd_next - rows_sent - rows_affected, 0)")
    daily_stats = (
        events.filter("status = 0")
        .groupBy(*_DIGEST_KEYS, event_date())
        .agg(
            F.count("*").alias("executions"),
            F.count_if(is_scan).alias("scans"),
            F.sum(F.when(is_scan, wasted_reads)).alias("reads"),
            F.sum(F.when(is_scan, F.col("query_time_secs"))).alias("secs"),
        )
    )
    age_days = F.date_diff(
        F.max("event_date").over(Window.partitionBy(*_DIGEST_KEYS)), "event_date"
    )
    scan_margin = F.when(
        age_days < recent_days, 2 * F.col("scans") - F.col("executions")
    )
    return (
        daily_stats.withColumn("lead", scan_margin)
        .groupBy(*_DIGEST_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in ("executions", "reads", "secs")],
            (F.sum("lead") > 0).alias("still_scans"),
        )
    )


def _extract_query_blocks(digest_text: Column) -> Column:
    """Split a digest into query blocks, keeping only the predicates every row must satisfy.

    Parentheses are resolved innermost first: each subquery becomes a separate block, and
    disjunctions and negations are replaced with ``?``.
    """

    def resolve_innermost(state: Column, _: Column) -> Column:
        subqueries = F.regexp_extract_all(state["text"], F.lit(_SUBQUERY_PATTERN), 1)
        text = F.regexp_replace(
            F.regexp_replace(state["text"], _SUBQUERY_PATTERN, "[ ? ]"),
            _NON_SARGABLE_GROUP_PATTERN,
            "?",
        )
        text = F.regexp_replace(text, _CONJUNCTIVE_GROUP_PATTERN, "[$1]")
        return F.struct(
            text.alias("text"), F.concat(state["done"], subqueries).alias("done")
        )

    def split_unions(state: Column) -> Column:
        texts = F.array_append(state["done"], state["text"])
        return F.flatten(F.transform(texts, lambda text: F.split(text, "(?=SELECT )")))

    initial_state = F.struct(
        digest_text.alias("text"), F.array().cast("array<string>").alias("done")
    )
    iterations = F.array_repeat(F.lit(0), F.regexp_count(digest_text, F.lit(r"\(")))
    return F.aggregate(iterations, initial_state, resolve_innermost, split_unions)


def _split_or_branches(block: Column) -> Column:
    """Return one block per top-level OR branch, provided that every branch is sargable."""
    block = F.regexp_replace(block, _JOIN_WITH_OR_PATTERN, "")
    head, condition, tail = (
        F.regexp_extract(block, _CLAUSES_PATTERN, group) for group in (1, 2, 3)
    )
    branches = F.transform(
        F.split(condition, " X?OR "), lambda branch: F.concat(head, branch)
    )
    all_sargable = F.forall(
        branches,
        lambda branch: branch.rlike(
            f"{_PREDICATE_PATTERNS['equality']}|{_PREDICATE_PATTERNS['range']}"
        ),
    )
    unfiltered = F.array(F.concat(head, F.lit("?"), tail))
    return (
        F.when(F.size(branches) == 1, F.array(block))
        .when(all_sargable, branches)
        .otherwise(unfiltered)
    )


def _build_index_candidates(digests: DataFrame) -> DataFrame:
    """Build a candidate per table and block: equality columns, then one range or the sort columns."""
    block = F.col("block")
    tables = (
        digests.withColumn(
            "block", F.explode(_extract_query_blocks(F.col("digest_text")))
        )
        .withColumn("block", F.explode(_split_or_branches(block)))
        .withColumns(
            {
                usage: _extract_name_pairs(block, pattern)
                for usage, pattern in _PREDICATE_PATTERNS.items()
            }
        )
        .withColumn(
            "order",
            _extract_name_pairs(
                F.regexp_extract(block, _SORT_LIST_PATTERN, 1), _COLUMN_PATTERN
            ),
        )
        .select(
            "*",
            F.posexplode(_extract_name_pairs(block, _TABLE_PATTERN)).alias(
                "place", "table"
            ),
        )
    )
    is_driving_table = F.col("place") == 0
    table_qualifiers = [
        F.col("table.second"),
        F.substring_index("table.first", "`", -1),
    ]

    def get_table_columns(usage: str) -> Column:
        """Return the table's columns for ``usage``, assigning unqualified ones to the first table."""
        column_refs = F.filter(
            usage,
            lambda pair: F.when(pair["first"] == "", is_driving_table).otherwise(
                pair["first"].isin(*table_qualifiers)
            ),
        )
        return column_refs["second"]

    # The first (driving) table is accessed by its filters; the others are looked up by join key.
    join_keys = F.when(is_driving_table, F.array()).otherwise(
        F.concat(get_table_columns("join_left"), get_table_columns("join_right"))
    )
    equality_cols = F.array_sort(F.concat(join_keys, get_table_columns("equality")))
    # Index order is usable only up to the first range column, so later columns do not help.
    filter_cols = F.concat(equality_cols, F.slice(get_table_columns("range"), 1, 1))
    can_sort_by_index = (F.size(get_table_columns("range")) == 0) & (
        F.size(get_table_columns("order")) == F.size("order")
    )
    saves_reads = (
        (F.size(filter_cols) > 0)
        | block.contains(" LIMIT ")
        | ~block.contains(" WHERE ")
    )
    sort_cols = F.when(
        can_sort_by_index & saves_reads, get_table_columns("order")
    ).otherwise(F.array())
    candidates = tables.select(
        *digests.columns,
        qualified_table(F.col("table.first"), F.col("schema")).alias("table_name"),
        F.array_distinct(F.concat(filter_cols, sort_cols)).alias("columns"),
    )
    return candidates.filter(F.size("columns") > 0).distinct()


def advise_indexes(events: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Recommend new indexes, ranked per table by the full-scan reads they would have saved.

    This does not need a list of existing indexes; if one is available, see ``index_proposals``.

    A digest's wasted reads are split equally among its candidates. An index is assumed to exist
    already if most of the statements that would use it run without scanning. A candidate that is
    a prefix of a longer one is merged into it, since the longer index serves both.
    """
    candidate_count = F.count("*").over(Window.partitionBy(*_DIGEST_KEYS))
    still_scans = F.col("still_scans")
    candidates = checkpoint(
        _build_index_candidates(_compute_digest_costs(events, recent_days))
        .withColumns(
            {
                "reads": F.col("reads") / candidate_count,
                "secs": F.col("secs") / candidate_count,
            }
        )
        .groupBy("table_name", "columns")
        .agg(
            F.count_if(still_scans).alias("shapes"),
            F.sum(F.when(still_scans, F.col("executions"))).alias("executions"),
            F.sum("executions").alias("all_executions"),
            F.sum(F.when(still_scans, F.floor("reads"))).alias("saved_reads"),
            F.sum(F.when(still_scans, F.col("secs"))).alias("scan_secs"),
        )
        .filter("saved_reads > 0 AND executions * 2 > all_executions")
    )
    prefixes = F.transform(
        "columns", lambda _, position: F.slice("columns", 1, position + 1)
    )
    precedence = F.struct(F.size("columns"), "saved_reads", "columns")
    best_index_by_prefix = (
        candidates.withColumn("start", F.explode(prefixes))
        .groupBy("table_name", "start")
        .agg(F.max_by("columns", precedence).alias("index"))
        .withColumnRenamed("start", "columns")
    )
    metric_cols = ["shapes", "executions", "saved_reads", "scan_secs"]
    indexes = (
        candidates.join(best_index_by_prefix, ["table_name", "columns"])
        .groupBy("table_name", F.array_join("index", ", ").alias("index_columns"))
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )
    rank_window = Window.partitionBy("table_name").orderBy(
        F.desc("saved_reads"), "index_columns"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return indexes.select("table_name", rank, "index_columns", *metric_cols)


def droppable_indexes(indexes: DataFrame, events: DataFrame) -> DataFrame:
    """Return redundant or unused non-unique indexes, with workload metrics for their tables.

    An index is redundant if its columns are a prefix of another that is longer, unique or older.
    It is unused if no successful statement on its table references its leading column after a
    WHERE, ON, GROUP BY or ORDER BY keyword.
    """
    table_keys = ["schema", "table_name"]
    columns = F.col("column_names")
    prefixes = F.transform(
        columns, lambda _, position: F.slice(columns, 1, position + 1)
    )
    precedence = F.struct(-F.size(columns), ~F.col("is_unique"), "index_id")
    best_index_by_prefix = (
        indexes.withColumn("start", F.explode(prefixes))
        .groupBy(*table_keys, "start")
        .agg(F.min_by("index_id", precedence).alias("keeper"))
        .withColumnRenamed("start", "column_names")
    )
    non_unique_indexes = indexes.filter("NOT is_unique").withColumns(
        {
            "table": F.concat_ws(".", *table_keys),
            "leading": F.concat(F.lit("`"), columns[0], F.lit("`")),
        }
    )
    table_refs = checkpoint(_count_table_references(events))
    workload_cols = ["statements", "writes", "rows_affected"]
    table_workloads = table_refs.groupBy("table").agg(
        *[F.sum(name).alias(name) for name in workload_cols]
    )

    # A table has few columns, so the collected sets stay small.
    leading_columns = non_unique_indexes.groupBy("table").agg(
        F.collect_set("leading").alias("leading")
    )
    clauses = F.regexp_extract(
        "digest_text", "(?s) (?:WHERE|ON|GROUP BY|ORDER BY) (.*)", 1
    )
    referenced_column = F.explode(
        F.filter("leading", lambda column: F.col("clauses").contains(column))
    )
    used_columns = (
        lookup(
            table_refs.withColumn("clauses", clauses),
            leading_columns,
            ["table"],
            "digest_text",
        )
        .select("table", referenced_column.alias("leading"), F.lit(True).alias("used"))
        .distinct()
    )
    reason = F.when(F.expr("keeper != index_id"), "redundant").when(
        F.isnull("used"), "unused"
    )
    return (
        non_unique_indexes.join(best_index_by_prefix, [*table_keys, "column_names"])
        .join(used_columns, ["table", "leading"], "left")
        .join(table_workloads, "table", "left")
        .select(
            "index_id",
            *table_keys,
            "index_name",
            reason.alias("reason"),
            *workload_cols,
        )
        .filter("reason IS NOT NULL")
        .fillna(0)
    )


def _count_table_references(events: DataFrame) -> DataFrame:
    """Count statements per digest and referenced table, attributing writes to the first table."""
    is_write = F.col("sql_command").isin(WRITE_COMMANDS)
    digest_stats = (
        events.filter("status = 0")
        .groupBy(*_DIGEST_KEYS)
        .agg(
            F.count("*").alias("statements"),
            F.count_if(is_write).alias("writes"),
            F.sum(F.when(is_write, F.col("rows_affected"))).alias("rows_affected"),
        )
    )
    tables = F.array_distinct(
        extract_table_names(F.col("digest_text"), F.col("schema"))
    )
    return digest_stats.select(
        "*", F.posexplode(tables).alias("place", "table")
    ).withColumns(
        {
            name: F.when(F.col("place") == 0, F.col(name))
            for name in ("writes", "rows_affected")
        }
    )
