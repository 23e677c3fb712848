"""Small synthetic test corpora generated from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "É é 丘 😀\x00",
    "x" * 3000,
    "\n\nsame\n\nsame\n",
]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el in or ü é".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(words)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    records = [
        (doc_id, text, "en", "web", text and len(text) or None) for doc_id, text in rows
    ]
    return create_df(spark, records, DOCUMENT_SCHEMA).repartition(3)


def collect_in_id_order(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row)[1:] for row in sorted(df.select("doc_id", *columns).collect())]
