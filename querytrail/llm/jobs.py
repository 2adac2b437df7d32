"""Jobs that run each corpus operator with production settings on a directory of input tables.

Each job takes (spark, data_dir) and returns its full result. Large outputs, such as texts and
packed token ids, are replaced by a digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.llm import (
    language,
    licenses,
    neighbours,
    packing,
    pieces,
    quality,
    simhash,
)
from querytrail.llm.fill_in_middle import fill_in_middle, restore_text
from querytrail.llm.frames import text_bytes, text_or_empty
from querytrail.llm.lexical_index import build_index
from querytrail.llm.lexical_search import search
from querytrail.llm.quality_classifier import fit_quality_classifier, score_quality
from querytrail.llm.repeated_passages import remove_repeated_passages
from querytrail.llm.secret_scan import BASE_RULES, scan_secrets
from querytrail.llm.token_counts import add_token_counts
from querytrail.llm.vocabularies import tokenizer_path
from querytrail.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096
MIN_QUALITY_SCORE = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_held_out(fold: int = 1, folds: int = 3) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training."""
    doc_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return doc_fold.eqNullSafe(fold)


def with_languages(docs: DataFrame) -> DataFrame:
    """Fit a language identifier on the training folds and apply it to all documents."""
    identifier = language.fit_language_identifier(docs.filter(~is_held_out()))
    return language.identify_languages(docs, identifier)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's ids and their checksum."""
    packed_df = packing.pack_documents(docs, tokenizer_path(BYTE_PAIR_MODEL))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    scanned_df = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned_df.select("doc_id", "license", "dice", "licenses")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose SimHash fingerprints differ in at most three bits."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 4,096-token limit."""
    counts_df = add_token_counts(
        read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of document pieces within 1,024-token training sequences."""
    return packed_pieces(read_documents(spark, data_dir)).drop("ids")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    predictions_df = with_languages(read_documents(spark, data_dir))
    held_out = is_held_out().alias("held_out")
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's four best segmentations and check that the best one round-trips."""
    model_path = tokenizer_path(PIECE_MODEL)
    encoded_df = pieces.encode_pieces(read_documents(spark, data_dir), model_path)
    round_trip = pieces.decode_pieces(F.col("ids"), model_path) == text_or_empty()
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id",
        n_tokens,
        "ids",
        "score",
        "alternatives",
        round_trip.alias("round_trip"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and list the rules it fails."""
    quality_df = quality.apply_quality_rules(read_documents(spark, data_dir))
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and summarise what remains."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir))
    kept_bytes = F.array_join(F.col("kept").cast("array<string>"), "").cast("binary")
    return deduped_df.select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - F.length(kept_bytes)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(kept_bytes, 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document and count the matches for the three base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(fold=0, folds=5)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored_df = score_quality(
        docs, fit_quality_classifier(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half the documents, and hash the output and restored text."""
    restored = restore_text(F.col("output"), F.col("form"))
    return fill_in_middle(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top ten documents by BM25 score for each benchmark item."""
    benchmark_df = spark.read.parquet(table_path(data_dir, "benchmark"))
    return search(
        build_index(read_documents(spark, data_dir)), benchmark_df, query_id="item_id"
    )


def _n_bytes() -> Column:
    return F.length(text_bytes()).cast("long").alias("n_bytes")
