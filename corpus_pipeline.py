"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Input columns
other than ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` are dropped to avoid name
collisions. Empty input produces empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bpe import decode_tokens, encode_texts
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.quality_rules import judge_quality
from skyledger.llm.queries import BPE_FILE, read_corpus_table, read_texts
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.steps import save_result, saved_steps
from skyledger.llm.vocabulary import get_tokenizer_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Keep duplicates."""
    return judge_quality(docs).where("kept").select(*COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the lowest id (nulls last).

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8. Texts
    without words never match and are kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of substrings of 100 bytes or more and recompute ``n_chars``.

    Characters split by a span boundary are also removed, and documents reduced to whitespace are
    dropped. Rows with no removed spans, including null texts, pass through unchanged. Duplicate
    rows have the same spans removed.
    """
    has_removed_spans = F.size("removed_spans") > 0
    kept_text = F.col("kept_text")
    updated_columns = {
        "text": F.when(has_removed_spans, kept_text).otherwise(F.col("text")),
        "n_chars": F.when(has_removed_spans, F.length(kept_text)).otherwise(
            F.col("n_chars")
        ),
    }
    deduplicated = remove_repeats(docs).where(
        ~has_removed_spans | kept_text.rlike(r"\S")
    )
    return deduplicated.withColumns(updated_columns).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        find_contamination(docs, benchmark).where("NOT contaminated").select(*COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed token ids, a token count and SHA-256 digests. Null text yields no tokens."""
    bpe_file = get_tokenizer_path(BPE_FILE)
    return decode_tokens(encode_texts(docs, bpe_file), bpe_file).select(
        *COLUMNS,
        "token_ids",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing Parquet between stages."""
    docs = read_texts(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with saved_steps(spark) as save:
        for _, stage in intermediate_stages:
            docs = save(stage(spark, docs, sf_dir))
        return save_result(final_stage(spark, docs, sf_dir))
