"""Test winnowing-based decontamination against a brute-force lookup of every window."""

import random

import pytest

from skyledger.llm.decontamination import find_contamination
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_text,
)
from tests.llm.plain import compute_contamination

RESULT_COLUMNS = ["n_words", "hit_spans", "n_hit", "item_ids", "contaminated"]


def assert_matches_reference(spark, texts: list, items: list, **options) -> list:
    benchmark_df = create_df(spark, items, "item_id long, text string")
    actual = collect_in_id_order(
        find_contamination(documents(spark, texts), benchmark_df, **options),
        *RESULT_COLUMNS,
    )
    assert actual == compute_contamination(texts, items)
    return actual


@pytest.mark.parametrize("max_broadcast_fingerprints", [0, 10_000])
def test_matches_items_of_varying_length_with_small_vocabulary(
    spark, many_tasks, max_broadcast_fingerprints
):
    rng = random.Random(1)

    def generate_words(count: int) -> str:
        return " ".join(rng.choices(["a", "a", "b", "C"], k=count))

    items = [
        (length, f"{generate_words(length - 1)} w{length % 3}")
        for length in range(1, 20)
    ]
    items += [(20, generate_words(40)), (21, "a " * 15)]
    texts = [
        f"{generate_words(n)} {rng.choice(items)[1][n % 3 :]}-{generate_words(n % 7)}"
        for n in range(90)
    ]
    options = {"max_broadcast_fingerprints": max_broadcast_fingerprints}
    assert_matches_reference(spark, [*texts, "a " * 500], items, **options)


def test_window_size_and_contamination_threshold_boundaries(spark):
    item_words = generate_text(1, 30).split()
    window = " ".join(item_words[5:18])
    texts = [
        " ".join(item_words[5:17]),
        f"{window} {generate_text(2, 247)}",
        f"{generate_text(2, 248)} {window}",
    ]
    actual = assert_matches_reference(spark, texts, [(1, " ".join(item_words))])
    assert [(row[2], row[4]) for row in actual] == [(0, False), (13, True), (13, False)]


def test_handles_edge_case_texts_and_benchmark_items(spark):
    passage = generate_text(3, 20)
    items = [
        (10, passage),
        (10, passage),
        (9, passage),
        (None, "É é"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "é é",
        "É, é",
        passage.upper(),
        f"{generate_text(4, 50_000)} {passage}",
    ]
    assert_matches_reference(spark, texts, items)


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_reference(spark, [generate_text(5, 40), None], [])
