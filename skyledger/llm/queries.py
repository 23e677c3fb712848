"""Queries that run each operator on the full tables in a data directory, hashing large outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bpe import decode_tokens, encode_texts
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.jaccard import group_near_duplicates
from skyledger.llm.licenses import scan_licenses, train_license_model
from skyledger.llm.quality_model import score_quality, train_quality_model
from skyledger.llm.quality_rules import judge_quality
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.token_counts import count_tokens, load_word_pieces
from skyledger.llm.vocabulary import get_tokenizer_path
from skyledger.sources.filesystem import Location

BPE_FILE = "word_bpe_49k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
QUALITY_SCORE_THRESHOLD = 0.3
NUM_FOLDS = 5

_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning a single small file to avoid processing it in one task."""
    df = read_corpus_table(spark, data_dir, table_name)
    location = Location(spark, f"{data_dir}/{table_name}.parquet")
    if location.is_file() and location.size() < _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the selector path it was extracted from."""
    return extract_main_text(read_texts(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "content_path",
        "by_consensus",
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    word_pieces = load_word_pieces(get_tokenizer_path(WORD_PIECE_FILE))
    token_counts = count_tokens(read_texts(spark, data_dir), word_pieces)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown_words")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it meets its language and source thresholds."""
    return judge_quality(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a hash of the remaining bytes."""
    return remove_repeats(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document, holding out a fifth for evaluation."""
    documents = read_texts(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    labels = read_corpus_table(spark, data_dir, "labels").where(fold != 0)
    model = train_quality_model(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )
    return score_quality(documents, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    documents = read_texts(spark, data_dir)
    grouped = group_near_duplicates(documents, shingle_words=4, min_percent=85)
    return grouped.select("doc_id", "n_shingles", "component_id")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    bpe_file = get_tokenizer_path(BPE_FILE)
    encoded = encode_texts(read_texts(spark, data_dir), bpe_file)
    return decode_tokens(encoded, bpe_file).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a hash of the matched item ids."""
    documents = read_texts(spark, data_dir)
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence and its highest paragraph probability and similarity."""
    documents = read_texts(spark, data_dir)
    return scan_licenses(documents, train_license_model(documents)).select(
        "doc_id",
        "license",
        F.array_join("license_families", ",").alias("license_families"),
        F.size("license_findings").cast("long").alias("n_findings"),
        F.array_max("license_findings.probability").alias("probability"),
        F.array_max("license_findings.similarity").alias("similarity"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        page_main_texts,
        word_piece_counts,
        quality_verdicts,
        repeated_passages,
        quality_scores,
        near_duplicate_groups,
        token_digests,
        benchmark_overlaps,
        document_licenses,
    )
}
