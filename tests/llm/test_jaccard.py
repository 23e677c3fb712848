"""Test the Jaccard similarity join against a brute-force, all-pairs shingle comparison."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm import jaccard, shingles
from skyledger.llm.components import find_component_roots
from skyledger.llm.frequencies import SLOT_BITS, CountExchange
from skyledger.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from skyledger.llm.queries import near_duplicate_groups, read_corpus_table
from skyledger.llm.steps import saved_steps
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_in_id_order,
    create_documents_df,
    generate_text,
)
from tests.llm.plain import jaccard_components, word_ngrams


def assert_matches_reference(spark, texts: list, size: int, min_percent: int) -> int:
    """Assert that the grouping matches the reference and return the number of components."""
    grouped_df = group_near_duplicates(documents(spark, texts), size, min_percent)
    expected = list(
        jaccard_components(dict(enumerate(texts)), size, min_percent).values()
    )
    assert collect_in_id_order(grouped_df, "n_shingles", "component_id") == expected
    return len({component for _, component in expected})


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_groups_mutated_copies_above_and_below_threshold(spark, size, percent):
    rng = random.Random(size)
    texts = [generate_text(seed, 30 + 40 * seed) for seed in range(5)]
    for seed in range(150):
        words = replace_random_words(
            rng.choice(texts), rng.randrange(4), seed % 40
        ).split(" ")
        texts.append(" ".join(words[rng.randrange(3) :]))
    rng.shuffle(texts)
    assert 5 <= assert_matches_reference(spark, texts, size, percent) < 120


def test_handles_exact_threshold_short_texts_casing_and_edge_cases(spark):
    def build_numbered_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    texts = [
        build_numbered_text("a", 20),
        build_numbered_text("a", 17),
        build_numbered_text("b", 100),
        build_numbered_text("b", 84),
    ]
    texts += [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É",
        "é",
        "y" * 70 + "1",
        "y" * 70 + "2",
    ]
    assert_matches_reference(spark, texts + EDGE_CASE_TEXTS * 2, 4, 85)


@pytest.fixture
def verified(monkeypatch) -> Counter:
    """Count how many times each candidate ID pair reaches the verification step."""
    pair_counts = Counter()
    original_verify = jaccard._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.update(row_multiset(pairs_df.select("a.id", "b.id")))
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    return pair_counts


def test_large_near_duplicate_group_verifies_few_pairs_once_each(spark, verified):
    texts = [
        replace_random_words(generate_text(0, 300), 2, seed) for seed in range(1000)
    ]
    grouped_df = group_near_duplicates(documents(spark, texts))
    assert row_multiset(grouped_df.select("component_id")) == {(0,): 1000}
    assert set(verified.values()) == {1}
    assert len(verified) < 5 * len(texts)


def test_group_just_below_threshold_avoids_all_pairs_verification(spark, verified):
    texts = [
        replace_random_words(generate_text(0, 900), 11, seed) for seed in range(300)
    ]
    grouped_df = group_near_duplicates(documents(spark, texts), 4, 85)
    assert len(row_multiset(grouped_df.select("component_id"))) > 100
    assert set(verified.values()) == {1}
    assert len(verified) < 10 * len(texts)


@pytest.mark.parametrize("fan_bits", [2, 3])
def test_multi_hop_count_exchange_produces_same_shingle_sets(
    spark, many_tasks, monkeypatch, fan_bits
):
    texts = [
        "",
        *(
            replace_random_words(generate_text(seed % 7, 60), 1 + seed % 4, seed)
            for seed in range(90)
        ),
    ]

    def collect_shingle_sets() -> list:
        with saved_steps(spark) as save:
            df = documents(spark, texts).select("doc_id", "text")
            return sorted(shingles.build_shingle_sets(df, 4, save).collect())

    expected = collect_shingle_sets()
    monkeypatch.setattr(
        shingles, "CountExchange", partial(CountExchange, fan_bits=fan_bits)
    )
    assert collect_shingle_sets() == expected
    assert all(0 < len(row.shared) < row.size for row in expected[1:])


def test_count_exchange_batches_messages_with_millions_of_shards():
    shard_bits, rng = 25, np.random.default_rng(0)
    codes = np.unique(rng.integers(2 ** (shard_bits + SLOT_BITS), size=500_000))
    messages = CountExchange(shard_bits).messages(0, codes, np.ones_like(codes))
    assert len(codes) / len(messages) > 50


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    actual = {
        row[0]: row[1:] for row in near_duplicate_groups(spark, sample_dir).collect()
    }
    assert actual == jaccard_components(texts, 4, 85)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = [
        replace_random_words(generate_text(seed % 3, 120), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    shingle_sets = [set(word_ngrams(text.split(), 5)) for text in texts]
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(x & y) >= 70 * len(x | y)
    ]
    duplicated_df = documents(spark, texts * 2)
    assert 100 < len(expected) < 500
    assert row_multiset(find_similar_pairs(duplicated_df, min_percent=70)) == Counter(
        expected
    )
    first_copy_ids = collect_in_id_order(
        group_near_duplicates(duplicated_df), "first_copy_id"
    )
    assert first_copy_ids == [(doc_id,) for doc_id in range(60)] * 2


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected_rows = [
        (3, text),
        (3, other_text),
        (None, generate_text(3, 9)),
        (8, None),
        (9, None),
    ]
    duplicate_rows = [
        (3, text),
        (None, text),
        (5, replace_random_words(text, 1, 0)),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, duplicate_rows + expected_rows)
    )
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        expected_rows
    )


def test_long_shuffled_chain_resolves_to_single_root(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges_df = create_df(
        spark,
        [*zip(nodes, nodes[1:]), (900, 901), (901, 900), (7, 7)],
        "a long, b long",
    )
    with saved_steps(spark) as save:
        roots = row_multiset(find_component_roots(edges_df, save))
    assert roots == Counter([*((node, 0) for node in range(1, 200)), (901, 900)])
