"""Small corpora and helpers for testing the corpus operators. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql

SYLLABLES = {
    "en": "th ing er an wh ly ed sh ou st".split(),
    "de": "sch ung keit ä ö ver pf ein ß ge".split(),
    "fr": "eau é ç oi eux ê ment ai qu è".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two Words",
    "\x00nul\x00",
    "no break space \u0085 next",
    "😀𐀀 漢字。かな ÄÖ İ ﬁ",
    "<s>special</s> <|endoftext|> <0x41> ▁mark",
    "12345 !!! 678",
    " " * 300 + "indented",
    "a" * 3000,
    "ab" * 1500,
]


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate deterministic text of pseudo-words, with sentence and line breaks."""
    rng = random.Random(f"{seed}{lang}")

    def generate_word() -> str:
        if lang == "en" and rng.random() < 0.2:
            return rng.choice(["the", "of", "and"])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    separators = rng.choices([" ", ". ", ".\n"], [30, 2, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def documents(spark: SparkSession, texts, ids=None, langs=None) -> DataFrame:
    """Build a documents DataFrame from texts. IDs are sequential from 0 by default."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or ["en"] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def sort_by_doc_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = """fingerprint component_id salt root key block variant spans removed kept ids score
        rejected lang_pred secrets redacted n_tokens n_words license licenses dice shard place
        vector radius cell new_text column_0 odd.name own bigram form output n_units prefix_chars
        draw target size term query segment rank counts""".split()
    return df.withColumns({name: F.lit("extra") for name in names})


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches SQL over ``documents`` and ``benchmark`` in ``data_dir``."""
    ctes = [
        f"{name} AS (FROM '{data_dir}/{name}.parquet')"
        for name in ("documents", "benchmark")
    ]
    assert_matches_sql(result_df, f"WITH {', '.join(ctes)} FROM ({sql})", data_dir)
