"""Threshold-based quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.llm.frames import WORD_PATTERN, let, text_or_empty, with_struct_fields

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be but by for from has have in is it not of on or that the this to was with
    auch auf das dem den der des die ein eine es für im ist mit nicht sich und von zu
    au avec ce dans de du en est et il la le les par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
""".split()


class Threshold(NamedTuple):
    """The allowed range for a quality signal, applied to texts of at least ``from_words`` words."""

    signal: str
    minimum: float | None = None
    maximum: float | None = None
    from_words: int = 0


THRESHOLDS = (
    Threshold("n_words", minimum=10),
    Threshold("mean_word_length", minimum=2, maximum=12),
    Threshold("symbols_per_word", maximum=0.25),
    Threshold("letterless_word_ratio", maximum=0.3),
    Threshold("stop_word_ratio", minimum=0.02, from_words=50),
    Threshold("repeat_word_ratio", maximum=0.2),
    Threshold("duplicate_line_ratio", maximum=0.4),
    Threshold("bullet_line_ratio", maximum=0.9, from_words=50),
    Threshold("ellipsis_line_ratio", maximum=0.5, from_words=50),
    Threshold("words_per_line", minimum=3, from_words=50),
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio to its (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, ratios, ``failed_rules`` and ``kept`` (true if no rule failed).

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters in ``#*$%&|<>``; ``n_dup_lines``, the lines that contain a word and duplicate an
    earlier line; and ``n_repeat_words``, the words covered by 5-grams that occur more than once.
    A null text has no words, and a ratio with a zero denominator is 0. Thresholds are inclusive.
    Texts are never truncated, and memory use is proportional to text length.
    """
    unknown = {rule.signal for rule in thresholds} - {*_COUNT_COLUMNS, *_RATIOS}
    if unknown:
        raise ValueError(f"no such signals: {', '.join(sorted(unknown))}")

    def evaluate_rules(counts: Column) -> Column:
        signals = {name: counts[name] for name in _COUNT_COLUMNS} | {
            name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
            for name, (numerator, denominator) in _RATIOS.items()
        }
        violations = [
            F.when(_breaks(rule, signals), rule.signal) for rule in thresholds
        ]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return _named_struct(**signals, failed_rules=failed, kept=F.size(failed) == 0)

    text = text_or_empty()
    tokenized = _named_struct(
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = let(
        tokenized,
        lambda doc: _compute_counts(text, doc["words"], doc["lines"], stop_words),
    )
    return with_struct_fields(docs, let(counts, evaluate_rules))


def _breaks(rule: Threshold, signals: dict[str, Column]) -> Column:
    value = signals[rule.signal]
    out_of_range = (value < F.lit(rule.minimum)) | (value > F.lit(rule.maximum))
    return out_of_range & (signals["n_words"] >= rule.from_words)


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    # Lowercasing is expensive and never shortens a word, so skip it for words too long to match.
    max_stop_word_length = max(map(len, stop_words), default=0)

    def is_stop_word(word: Column) -> Column:
        return (F.length(word) <= max_stop_word_length) & F.lower(word).isin(
            *stop_words
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_stop_words": F.size(F.filter(words, is_stop_word)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return _named_struct(**{name: count.cast("long") for name, count in counts.items()})


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by hash first; only those with a duplicate hash are compared as strings.
    """

    def count_covered_words(positions: Column) -> Column:
        def count_newly_covered(position: Column, index: Column) -> Column:
            return F.least(position - F.get(positions, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(positions, count_newly_covered),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def ngram_at(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(REPEAT_WINDOW)]

    def key_by_text(position: Column) -> Column:
        return _named_struct(key=F.concat_ws(" ", *ngram_at(position)), place=position)

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = F.transform(
            hashes, lambda key, position: _named_struct(key=key, place=position)
        )
        repeated = _duplicate_key_positions(
            F.transform(_duplicate_key_positions(indexed_hashes), key_by_text)
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(repeated), count_covered_words)
        )

    positions = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(positions, lambda position: F.xxhash64(*ngram_at(position)))
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def _duplicate_key_positions(items: Column) -> Column:
    """Return the ``place`` of each item with a duplicate ``key``, in O(n log n) by sorting."""

    def find_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                F.get(sorted_items, index + offset)["key"] for offset in (-1, 1)
            )
            return (item["key"] == prev_key) | (item["key"] == next_key)

        return F.filter(sorted_items, is_duplicate)["place"]

    return let(F.sort_array(items), find_duplicates)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
