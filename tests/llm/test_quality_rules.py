"""Test quality metrics against plain Python, sketches against NumPy, and per-source thresholds."""

import random

import numpy as np
import pytest

from skyledger.llm.quality_rules import (
    COUNT_COLUMNS,
    judge_quality,
    build_quality_sketches,
)
from skyledger.llm.queries import quality_verdicts, read_corpus_table
from skyledger.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_text,
)
from tests.llm.plain import compute_quality_metrics


def with_symbols(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", "* ")


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "\n", "#<", " \n", "é\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=count)) for count in range(150)]
    repeated_passage = " ".join(map(str, range(25)))
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 60_000),
        "go " * 30_000,
    ]
    texts += [
        f"{repeated_passage} {generate_text(3, n_words)} {repeated_passage}"
        for n_words in (49, 50)
    ]
    actual = collect_in_id_order(
        judge_quality(documents(spark, texts)), *COUNT_COLUMNS[:5], "base_failed"
    )
    assert actual == [compute_quality_metrics(text) for text in texts]


def test_merged_sketches_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(600))
    df = create_df(
        spark,
        [(1, i % 7, v) for i, v in enumerate(values)],
        "k int, part int, v double",
    )
    merged_df = merge_sketches(build_sketches(df, ["k", "part"], "v"), ["k"])
    assert row_multiset(merged_df) == row_multiset(build_sketches(df, ["k"], "v"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    _, count, *quantiles = estimate_quantiles(merged_df, ["k"], probabilities).first()
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert (count, quantiles) == (
        len(values),
        pytest.approx(exact_quantiles, rel=RELATIVE_ERROR),
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    rows = [(n, generate_text(n, 80), "en", "news", None) for n in range(300)]
    rows += [(n, with_symbols(n), "de", None, None) for n in range(300, 360)]
    lang_source_pairs = [("en", "news"), ("de", None), ("de", "tiny"), (None, "tiny")]
    rows += [
        (-1, with_symbols(0), lang, source, None) for lang, source in lang_source_pairs
    ]
    result_df = judge_quality(create_df(spark, rows, DOCUMENT_SCHEMA))
    rejected_df = result_df.where("NOT kept").selectExpr(
        "doc_id", "lang", "source", "broken_rules[0]"
    )
    assert set(row_multiset(rejected_df)) == {
        (-1, "en", "news", "symbols"),
        (-1, None, "tiny", "symbols"),
    }


def test_historical_sketches_reject_low_quality_batch(spark):
    low_quality_df = documents(spark, map(with_symbols, range(5)))
    earlier_sketches = build_quality_sketches(
        documents(spark, (generate_text(seed, 80) for seed in range(60)))
    )
    assert row_multiset(judge_quality(low_quality_df).select("kept")) == {(True,): 5}
    assert row_multiset(
        judge_quality(low_quality_df, earlier_sketches=earlier_sketches).select("kept")
    ) == {(False,): 5}


def test_results_match_labels_for_documents_passing_base_rules(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    result_df = (
        quality_verdicts(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert set(row_multiset(result_df.select("quality", "kept"))) == {
        (1, True),
        (0, False),
    }
