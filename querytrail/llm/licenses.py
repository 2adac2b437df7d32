"""License detection using the Dice coefficient of word bigrams between passages and templates.

The scan is a single projection of built-in functions and needs no shuffle. A passage with s
bigrams, of which k occur in any template, can share at most min(k, t) with a template of t bigrams.
These size bounds prune the templates twice: first for the whole text, which usually eliminates all
of them, and then for each passage.
"""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.llm.frames import let, text_or_empty, with_struct_fields
from querytrail.llm.license_texts import TEMPLATES

# Templates are embedded in the query plan as literals, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 8 << 20

_COPYRIGHT_LINE = (
    r"(?m)^\W{0,8}(?:copyright|©|\(c\))[ (c)©]*\d{4}.*?(?=all rights reserved|$)"
)
_URL_PATTERN = r"https?://\S+"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END = r"\n|[.!?]\s"

# Licenses in the same family differ mainly in their version and these variant keywords.
_VERSION_PATTERNS = [
    r"\b(?:version|v)\W*(\d+(?:\.\d+)*)",
    r"(\d+(?:\.\d+)+|\d(?=\W?clause))",
]
_VARIANT_PATTERN = r"\b(?:lesser|library(?=\W+general)|affero|sa|sharealike|nc|noncommercial|nd|noderiv\w+)\b"

# SPDX prefix for anything not on the SPDX License List, such as a bare "all rights reserved".
_LICENSE_REF_PREFIX = "LicenseRef-"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column listing each license whose template best matches some passage.

    A passage is a sentence, a line, a paragraph, the whole text, or a maximal run of sentences
    that each have at least half of their bigrams in the templates. A template that specifies a
    version only matches passages with the same ``extract_edition`` result, regardless of similarity.

    Each license is reported with its highest ``dice`` score, which is at least ``min_dice``.
    Results are sorted by descending score and then by name, with ``LicenseRef-`` entries last; ties
    between templates are also broken by name. The ``license`` and ``dice`` columns hold the first
    result. Texts with no match, including null and empty ones, get an empty list and nulls. Texts
    are never truncated, so memory use is proportional to text length.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    compiled = _compile_templates(docs.sparkSession, templates)
    fields = "license: string, edition: string, bigrams: array<string>"
    template_array = F.from_json(
        F.lit(json.dumps(compiled)), f"array<struct<{fields}>>"
    )
    vocabulary = {bigram for template in compiled for bigram in template["bigrams"]}
    is_known_bigram = _member_of(vocabulary)
    starts_known_bigram = _member_of(bigram.partition(" ")[0] for bigram in vocabulary)

    def find_candidate_templates(text: Column) -> Column:
        def prune_templates(known_bigrams: Column) -> Column:
            def can_match(overlap: Column, template: Column) -> Column:
                return _dice_coefficient(overlap, overlap, template) >= min_dice

            size_filtered = F.filter(
                template_array,
                lambda t: can_match(_max_bigram_overlap(known_bigrams, t), t),
            )
            return F.filter(
                size_filtered, lambda t: can_match(_bigram_overlap(known_bigrams, t), t)
            )

        return let(
            F.array_distinct(
                F.filter(_filtered_bigrams(text, starts_known_bigram), is_known_bigram)
            ),
            prune_templates,
        )

    def compute_passage_stats(passage: Column) -> Column:
        def build_stats(bigrams: Column) -> Column:
            known_bigrams = F.filter(bigrams, is_known_bigram).alias("known")
            return F.struct(
                F.size(bigrams).alias("size"), known_bigrams, passage.alias("text")
            )

        return let(word_bigrams(passage), build_stats)

    def is_license_text(sentence: Column) -> Column:
        return let(
            compute_passage_stats(sentence),
            lambda stats: 2 * F.size(stats["known"]) >= stats["size"],
        )

    def find_matches(text: Column) -> Column:
        def match_passages(candidates: Column) -> Column:
            passages = F.transform(
                _candidate_passages(text, is_license_text), compute_passage_stats
            )
            best_matches = F.transform(
                passages,
                lambda passage: _best_template_match(passage, candidates, min_dice),
            )
            accepted = F.filter(best_matches, lambda match: -match["rank"] >= min_dice)
            return F.when(
                F.size(candidates) > 0, _sort_listed_first(accepted)
            ).otherwise(F.array())

        return let(find_candidate_templates(text), match_passages)

    def summarize_matches(matches: Column) -> Column:
        def is_first_occurrence(match: Column, index: Column) -> Column:
            return F.array_position(matches["license"], match["license"]) == index + 1

        def to_output_fields(match: Column) -> list[Column]:
            return [match["license"].alias("license"), (-match["rank"]).alias("dice")]

        licenses = F.transform(
            F.filter(matches, is_first_occurrence),
            lambda match: F.struct(*to_output_fields(match)),
        )
        return F.struct(
            *to_output_fields(F.get(matches, 0)), licenses.alias("licenses")
        )

    return with_struct_fields(
        docs, let(let(normalize(text_or_empty()), find_matches), summarize_matches)
    )


def normalize(text: Column) -> Column:
    """Lowercase the text, standardize the spelling of "license", and strip URLs and copyright holders."""
    lowered = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_replace(
        F.regexp_replace(lowered, _URL_PATTERN, ""), _COPYRIGHT_LINE, ""
    )


def extract_edition(text: Column) -> Column:
    """Extract the first version and any variant keywords from normalized text; null if unversioned.

    A number following "version" or "v" takes precedence, and 2.0 is treated as 2.
    """
    version_matches = [
        F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
        for pattern in _VERSION_PATTERNS
    ]
    version = F.regexp_replace(F.coalesce(*version_matches), r"(?:\.0)+$", "")
    variants = F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_VARIANT_PATTERN), 0))
    )
    return F.concat(version, F.lit(" "), F.array_join(variants, " "))


def word_bigrams(text: Column) -> Column:
    """Return the distinct word bigrams, where a word is a run of letters and digits."""
    return F.array_distinct(_filtered_bigrams(text))


def _filtered_bigrams(
    text: Column, predicate: Callable[[Column], Column] = lambda _: F.lit(True)
) -> Column:
    """Return the bigrams whose first word satisfies ``predicate``."""

    def build_bigrams(words: Column) -> Column:
        def to_bigram(word: Column, index: Column) -> Column:
            return F.when(
                predicate(word), F.concat(word, F.lit(" "), F.get(words, index + 1))
            )

        return F.filter(
            F.transform(words, to_bigram), lambda bigram: bigram.isNotNull()
        )

    return let(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), build_bigrams)


def _candidate_passages(
    text: Column, is_license_text: Callable[[Column], Column]
) -> Column:
    sentences = F.split(text, _SENTENCE_END)
    masked_sentences = F.transform(
        sentences, lambda s: F.when(is_license_text(s), s).otherwise("\n")
    )
    sentence_runs = F.split(F.array_join(masked_sentences, " "), "\n")
    layout_passages = [
        F.array(text),
        F.split(text, _PARAGRAPH_END),
        F.split(text, "\n"),
    ]
    return F.array_distinct(F.concat(*layout_passages, sentences, sentence_runs))


def _best_template_match(passage: Column, templates: Column, min_dice: float) -> Column:
    """Return the best template within the passage's size bounds; ``rank`` is the negated Dice score."""
    size = passage["size"]
    known_bigrams = passage["known"]

    def score_template(template: Column) -> Column:
        rank = -_dice_coefficient(
            _bigram_overlap(known_bigrams, template), size, template
        )
        return F.struct(rank.alias("rank"), template["license"].alias("license"))

    def matches_edition(template: Column) -> Column:
        return template["edition"].isNull() | (
            template["edition"] == extract_edition(passage["text"])
        )

    size_filtered = F.filter(
        templates,
        lambda t: _dice_coefficient(_max_bigram_overlap(known_bigrams, t), size, t)
        >= min_dice,
    )
    return F.array_min(
        F.transform(F.filter(size_filtered, matches_edition), score_template)
    )


def _sort_listed_first(matches: Column) -> Column:
    def to_sort_key(match: Column) -> Column:
        fields = [match[name].alias(name) for name in ("rank", "license")]
        return F.struct(
            match["license"].startswith(_LICENSE_REF_PREFIX).alias("unlisted"), *fields
        )

    return F.sort_array(F.transform(matches, to_sort_key))


def _dice_coefficient(overlap: Column, size: Column, template: Column) -> Column:
    return 2 * overlap / (size + F.size(template["bigrams"]))


def _bigram_overlap(bigrams: Column, template: Column) -> Column:
    return F.size(F.array_intersect(template["bigrams"], bigrams))


def _max_bigram_overlap(bigrams: Column, template: Column) -> Column:
    return F.least(F.size(template["bigrams"]), F.size(bigrams))


def _member_of(values: Iterable[str]) -> Callable[[Column], Column]:
    literals = [F.lit(value) for value in sorted(set(values))]
    return lambda value: value.isin(literals)


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's edition and bigrams with the same expressions used for documents."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates hold more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    templates_df = spark.range(0, 1, 1, 1).select(
        F.explode(template_array).alias("template")
    )
    name = F.col("template")[0]
    text = normalize(F.col("template")[1])
    compiled_df = templates_df.select(name, extract_edition(text), word_bigrams(text))
    compiled_df = compiled_df.toDF("license", "edition", "bigrams")
    return [row.asDict() for row in compiled_df.collect() if row.bigrams]
