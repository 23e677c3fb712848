"""Test suffix sorting against Python's sort, and substring deduplication against brute force."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import repeats
from skyledger.llm.anchors import WINDOWS_PER_CHUNK, find_segments
from skyledger.llm.queries import read_corpus_table
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.suffix_sort import sort_suffixes
from tests.helpers import row_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_in_id_order,
    create_documents_df,
    generate_text,
)
from tests.llm.plain import get_text_outside_spans, remove_duplicate_spans

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 23, b"a long common prefix, "]),
    max_size=90,
).map(b"".join)


def collect_segments(texts: list[bytes], window: int, chunk_size: int) -> list[tuple]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    return [
        segment
        for batch in find_segments(data, offsets, window, chunk_size)
        for segment in zip(*batch)
    ]


@settings(deadline=None, database=None)
@given(
    REPETITIVE_BYTES, st.integers(1, 70), st.sampled_from([0, 8, 16]), st.integers(1, 3)
)
def test_sorts_suffixes_and_flags_ties(text, limit, shallow_depth, bucket_count):
    starts = np.arange(max(len(text) - limit + 1, 0))
    order, ties = sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        starts % bucket_count,
        limit,
        shallow_depth,
    )
    keys = [
        (start % bucket_count, text[start : start + limit]) for start in starts[order]
    ]
    assert sorted(order) == list(starts)
    assert keys == sorted(keys)
    assert list(ties) == [i > 0 and key == keys[i - 1] for i, key in enumerate(keys)]


@settings(deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES, max_size=4), st.integers(8, 100), st.integers(20, 3000)
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, window, chunk_size
):
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    covered_positions, anchors = [], {}
    for _, start, count, anchor_offset, anchor, _ in collect_segments(
        texts, window, chunk_size
    ):
        for position in range(start, start + count):
            covered_positions.append(position)
            window_anchor = (anchor, start + anchor_offset - position)
            assert (
                anchors.setdefault(data[position : position + window], window_anchor)
                == window_anchor
            )
    assert covered_positions == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - window + 1)
    ]


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, REPETITIVE_BYTES, st.integers(8, 100), st.integers(20, 3000))
def test_segments_are_independent_of_adjacent_texts(
    text, adjacent_text, window, chunk_size
):
    all_segments = collect_segments(
        [adjacent_text, text, adjacent_text], window, chunk_size
    )
    text_segments = [
        (0, start - len(adjacent_text), *rest)
        for text_index, start, *rest in all_segments
        if text_index == 1
    ]
    assert text_segments == collect_segments([text], window, chunk_size)
    assert [segment[-1] for segment in text_segments] == list(range(len(text_segments)))


def test_long_single_byte_run_uses_bounded_memory():
    data = np.zeros(8_000_000, np.uint8)
    tracemalloc.start()
    try:
        batches = find_segments(data, np.array([0, len(data)]), 100)
        assert sum(segments.windows.sum() for segments in batches) == len(data) - 99
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()


def assert_matches_reference(spark, texts: list, window: int = 100) -> None:
    deduplicated_df = remove_repeats(documents(spark, texts), window)
    actual = collect_in_id_order(
        deduplicated_df, "n_bytes", "removed_spans", "kept_bytes", "kept_text"
    )
    assert actual == [
        (
            len((text or "").encode()),
            spans,
            kept_bytes,
            get_text_outside_spans(text, spans),
        )
        for text, (spans, kept_bytes) in zip(
            texts, remove_duplicate_spans(texts, window)
        )
    ]


def test_handles_duplicates_shared_passages_runs_and_edge_cases(spark):
    base_text = generate_text(1, 400)
    passage = generate_text(2, 60).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        replace_random_words(base_text, 6, 3),
        f"1{passage[:99]}1",
        f"2{passage[:99]}2",
        f"3{passage[:100]}3",
        f"4{passage[:100]}4{passage[:100]}{passage[:100]}",
        base_text[:60],
        base_text[60:120],
        f"é{passage}é",
        f"ɩ{passage}è",
        "ab" * 40_000,
        generate_text(4, 30_000) * 2,
    ]
    assert_matches_reference(spark, texts)


def test_split_multibyte_characters_do_not_merge_in_output_text(spark):
    passage = generate_text(8, 40)
    # The characters before the passage share their last byte; those after it share their first.
    deduplicated_df = remove_repeats(
        documents(spark, [f"é{passage}é", f"(ɩ{passage}è)"])
    )
    assert collect_in_id_order(deduplicated_df, "kept_bytes", "kept_text")[1] == (
        "(ɨ)".encode(),
        "()",
    )


def test_removes_repeats_across_chunk_boundaries(spark):
    long_text = generate_text(7, 100_000)
    assert len(long_text) > WINDOWS_PER_CHUNK
    assert_matches_reference(
        spark, [long_text, f"shifted {replace_random_words(long_text, 300, 8)}"]
    )


def test_skewed_passage_is_distributed_and_sorted_in_multiple_passes(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(repeats, "_SUFFIXES_PER_SORT", 50)
    passage = generate_text(0, 20)
    assert_matches_reference(
        spark, [f"{n % 70} {passage} {n % 3} end" * 2 for n in range(200)]
    )


def test_handles_short_windows_with_small_alphabet(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aab", k=rng.randrange(300))) for _ in range(40)]
    assert_matches_reference(spark, texts, window=18)


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = collect_in_id_order(
        read_corpus_table(spark, sample_dir, "documents"), "text"
    )
    assert_matches_reference(spark, [text for (text,) in texts])


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(6, 50)
    rows = [(None, text), (7, text), (7, text), (9, text), (9, "another text")]
    deduplicated_df = remove_repeats(create_documents_df(spark, rows)).select(
        "doc_id", "kept_text"
    )
    assert row_multiset(deduplicated_df) == Counter(
        [(None, ""), (7, text), (7, text), (9, ""), (9, "another text")]
    )


def test_rejects_window_smaller_than_anchor(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeats(documents(spark, []), 7)
