"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A *window* is a prefix of a suffix, with the length of the shortest passage to remove. The suffix
array is partitioned by window anchor, so equal windows reach the same task. Suffixes are shuffled
as *segments*, in which overlapping windows with the same anchor share their bytes.

1. Count the anchors. A window whose anchor occurs once is unique and is kept.
2. Shuffle the other segments by anchor, deduplicating identical ones to their first occurrence.
3. Run a deep-shallow suffix sort in each task. Among suffixes with identical windows, keep the
   first occurrence.
4. Remove the bytes covered by all other windows.

Hashes are only used for partitioning. Windows are compared by their bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.anchors import Segments, find_segments
from skyledger.llm.arrays import (
    as_binary,
    lengths_to_bounds,
    flatten_to_bytes,
    split_by_size,
    concat_ranges,
    mark_run_starts,
)
from skyledger.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    text_of,
    limit_arrow_batch_size,
)
from skyledger.llm.steps import save_result, saved_steps
from skyledger.llm.suffix_sort import sort_suffixes
from skyledger.operators.joins import repartition_for_fanout
from skyledger.operators.skew import apply_by_group_size

WINDOW_BYTES = 100

_SUFFIXES_PER_SORT = 1 << 17
_BYTES_PER_BATCH = 1 << 20
_SEGMENT_SCHEMA = (
    "anchor long, lead long, bytes binary, id long, variant long, start long"
)
_REMOVAL_SCHEMA = "removed_spans array<struct<start: long, stop: long>>, kept_bytes binary, mended string"

Batches = Iterable[pa.RecordBatch]


def remove_repeats(documents: DataFrame, window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of ``window_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id`` or at a lower offset in the same one.
    Substrings may overlap, never span documents and are matched against the original input. Adds
    ``n_bytes``, ``removed_spans`` (maximal half-open ranges of UTF-8 bytes), ``kept_bytes``, and
    ``kept_text``, which also drops partially removed characters. Existing output columns are
    replaced and other columns are preserved.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with the same
    id and text count as one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last. Empty input returns an empty result.
    """
    if window_bytes < 8:
        raise ValueError("A window needs at least 8 bytes")
    limit_arrow_batch_size(documents.sparkSession)
    passthrough = with_document_key(
        documents, n_bytes=F.octet_length(text_of()).cast("long")
    )
    texts = passthrough.rows.select(*DOCUMENT_KEY, "text")

    with saved_steps(documents.sparkSession) as save:
        unique_bitmaps = save(_unique_segment_bitmaps(texts, window_bytes))
        shared_segments = texts.join(unique_bitmaps, DOCUMENT_KEY, "left").mapInArrow(
            partial(_extract_shared_segments, window=window_bytes), _SEGMENT_SCHEMA
        )
        first_occurrences = _find_first_occurrences(
            save(_deduplicate_segments(shared_segments)), window_bytes
        )
        retained_windows = save_result(
            unique_bitmaps.join(first_occurrences, DOCUMENT_KEY, "full")
        )

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(
        text: pa.Array, bitmaps: pa.Array, first_runs: pa.Array
    ) -> pa.Array:
        return _remove_duplicate_spans(text, bitmaps, first_runs, window_bytes)

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    remove_spans_udf = remove_spans.asNondeterministic()
    result = (
        passthrough.rows.join(retained_windows, DOCUMENT_KEY, "left")
        .withColumn(
            "cut",
            remove_spans_udf(text_of(passthrough.passed("text")), "lone", "firsts"),
        )
        .select("*", "cut.*")
        .withColumn(
            "kept_text", F.coalesce("mended", F.col("kept_bytes").cast("string"))
        )
    )
    return passthrough.restore(
        result, "n_bytes", "removed_spans", "kept_bytes", "kept_text"
    )


def _unique_segment_bitmaps(texts: DataFrame, window: int) -> DataFrame:
    """Build a bitmap per document of the segments whose anchor is unique in the corpus."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, window=window),
        "anchor long, id long, variant long, ordinal long",
    )
    return (
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            *(F.min(name).alias(name) for name in anchors.columns[1:]),
        )
        .where("uses = 1")
        .groupBy(*DOCUMENT_KEY, F.expr("ordinal div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(ordinal % 64)))").alias("bits"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("word", "bits")).alias("lone"))
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(F.struct(*DOCUMENT_KEY, "start")).alias("earliest")
    dedup_keys = ["anchor", "lead", "bytes"]
    return segments.groupBy(*dedup_keys).agg(earliest).select(*dedup_keys, "earliest.*")


def _find_first_occurrences(segments: DataFrame, window: int) -> DataFrame:
    """Use the suffix array to find each document's runs of first-occurrence windows."""
    balanced = apply_by_group_size(
        segments,
        ["anchor"],
        ordinary=lambda df: df,
        crowded=lambda df: _deduplicate_segments(_split_skewed_anchors(df, window)),
    )
    return (
        repartition_for_fanout(balanced, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_first_runs_in_batches, window=window),
            "id long, variant long, start long, stop long",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("start", "stop")).alias("firsts"))
    )


def _split_skewed_anchors(segments: DataFrame, window: int) -> DataFrame:
    """Spread skewed anchors across tasks by using each window's own hash as its anchor."""
    offsets = F.explode(F.sequence(F.lit(0), F.length("bytes") - window))
    content = F.substring("bytes", F.col("offset") + 1, window)
    return segments.withColumn("offset", offsets).select(
        F.xxhash64(content).alias("anchor"),
        F.lit(0).cast("long").alias("lead"),
        content.alias("bytes"),
        *DOCUMENT_KEY,
        (F.col("start") + F.col("offset")).alias("start"),
    )


def _extract_anchors(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segments in find_segments(*flatten_to_bytes(batch["text"]), window):
            keys = {name: batch[name].take(segments.text) for name in DOCUMENT_KEY}
            yield pa.record_batch(
                {"anchor": segments.anchor, **keys, "ordinal": segments.ordinal}
            )


def _find_shared_segments(
    data: np.ndarray, bounds: np.ndarray, unique_bitmaps: pa.Array, window: int
) -> Iterator[Segments]:
    """Yield the segments that are not flagged as unique in their document's bitmap."""
    word_offsets = lengths_to_bounds(np.diff(bounds) // 64 + 1)
    entries = pc.list_flatten(unique_bitmaps)
    text_idx = pc.list_parent_indices(unique_bitmaps).to_numpy()
    bitmap = np.zeros(word_offsets[-1], np.int64)
    bitmap[word_offsets[text_idx] + entries.field("word").to_numpy()] = entries.field(
        "bits"
    ).to_numpy()
    for segments in find_segments(data, bounds, window):
        words = bitmap[word_offsets[segments.text] + (segments.ordinal >> 6)]
        shared_idx = np.flatnonzero((words >> (segments.ordinal & 63)) & 1 == 0)
        yield Segments(*(field[shared_idx] for field in segments))


def _extract_shared_segments(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = flatten_to_bytes(batch["text"])
        for segments in _find_shared_segments(data, bounds, batch["lone"], window):
            lengths = segments.windows + window - 1
            for chunk in split_by_size(lengths, _BYTES_PER_BATCH):
                text_idx, start, _, lead, anchor, _ = (
                    field[chunk] for field in segments
                )
                content = as_binary(
                    data[concat_ranges(start, lengths[chunk])],
                    lengths_to_bounds(lengths[chunk]),
                )
                origin = {name: batch[name].take(text_idx) for name in DOCUMENT_KEY}
                origin["start"] = start - bounds[text_idx]
                yield pa.record_batch(
                    {"anchor": anchor, "lead": lead, "bytes": content, **origin}
                )


def _find_first_runs_in_batches(
    batches: Batches, window: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_anchor(batches):
        group_starts = np.flatnonzero(mark_run_starts(table["anchor"].to_numpy()))
        window_counts = pc.binary_length(table["bytes"]).to_numpy() - window + 1
        group_bounds = np.append(group_starts, len(table))
        for chunk in split_by_size(
            np.add.reduceat(window_counts, group_starts), _SUFFIXES_PER_SORT
        ):
            yield _find_first_runs(
                table[group_bounds[chunk.start] : group_bounds[chunk.stop]], window
            )


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch input sorted by anchor so that no anchor spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        if last_group_start := int(np.searchsorted(anchors, anchors[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _find_first_runs(segments: pa.Table, window: int) -> pa.RecordBatch:
    """Sort the segments' suffixes and return each window's first occurrence, merged into runs.

    Windows can only be equal at the same distance from their anchor. Including that distance in
    the bucket key lets a large anchor group be sorted in multiple passes with bounded memory.
    """
    sort_keys = [(name, "ascending") for name in ("anchor", *DOCUMENT_KEY, "start")]
    segments = segments.sort_by(sort_keys).combine_chunks().to_batches()[0]
    data, bounds = flatten_to_bytes(segments["bytes"])
    lead = segments["lead"].to_numpy()
    min_distance = lead - (np.diff(bounds) - window)
    first_bucket = np.cumsum(mark_run_starts(segments["anchor"].to_numpy())) * window

    is_first = np.zeros(len(data), bool)
    distances_per_pass = max(2 * _SUFFIXES_PER_SORT // len(segments), 1)
    for pass_start in range(0, window, distances_per_pass):
        low = np.maximum(min_distance, pass_start)
        counts = np.maximum(
            np.minimum(lead + 1, pass_start + distances_per_pass) - low, 0
        )
        distances = concat_ranges(low, counts)
        starts = np.repeat(bounds[:-1] + lead, counts) - distances
        buckets = np.repeat(first_bucket, counts) + distances
        order, ties = sort_suffixes(data, starts, buckets, window)
        is_first[np.minimum.reduceat(starts[order], np.flatnonzero(~ties))] = True

    edges = np.flatnonzero(np.diff(is_first, prepend=False, append=False))
    segment_idx = np.searchsorted(bounds, edges[::2], "right") - 1
    offset = segments["start"].to_numpy()[segment_idx] - bounds[segment_idx]
    keys = {name: segments[name].take(segment_idx) for name in DOCUMENT_KEY}
    return pa.record_batch(
        {**keys, "start": edges[::2] + offset, "stop": edges[1::2] + offset}
    )


def _remove_duplicate_spans(
    texts: pa.Array, unique_bitmaps: pa.Array, first_runs: pa.Array, window: int
) -> pa.Array:
    data, bounds = flatten_to_bytes(texts)
    runs = pc.list_flatten(first_runs)
    run_offsets = bounds[pc.list_parent_indices(first_runs).to_numpy()]
    # First-occurrence runs lie inside shared segments, so the duplicate flag toggles at the
    # boundaries of both.
    toggles = np.zeros(len(data), bool)
    for segments in _find_shared_segments(data, bounds, unique_bitmaps, window):
        toggles[segments.start] ^= True
        toggles[segments.start + segments.windows] ^= True
    for endpoint in ("start", "stop"):
        toggles[runs.field(endpoint).to_numpy() + run_offsets] ^= True
    is_duplicate = np.logical_xor.accumulate(toggles, out=toggles)

    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    start, stop = edges[::2], edges[1::2] + window - 1
    text_idx = np.searchsorted(bounds, start, "right") - 1
    is_new_span = mark_run_starts(text_idx)
    is_new_span[1:] |= start[1:] > stop[:-1]
    start = start[is_new_span]
    stop = stop[np.roll(is_new_span, -1)]
    text_idx = text_idx[is_new_span]

    removed_ranges = np.column_stack([start, stop])
    run_lengths = np.diff(removed_ranges.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
    kept_bytes = as_binary(
        data[keep_mask], bounds - lengths_to_bounds(stop - start)[span_bounds]
    )
    spans = pa.StructArray.from_arrays(
        [start - bounds[text_idx], stop - bounds[text_idx]], ["start", "stop"]
    )
    cleaned_texts = _drop_partial_characters(data, bounds, removed_ranges, span_bounds)
    fields = [pa.ListArray.from_arrays(span_bounds, spans), kept_bytes, cleaned_texts]
    return pa.StructArray.from_arrays(fields, ["removed_spans", "kept_bytes", "mended"])


def _drop_partial_characters(
    data: np.ndarray,
    bounds: np.ndarray,
    removed_ranges: np.ndarray,
    span_bounds: np.ndarray,
) -> pa.Array:
    """Return each remaining text without partial UTF-8 characters, or null if none were split.

    Retained slices are decoded separately so that fragments of two characters cannot combine into
    a new one.
    """
    mid_char_spans = np.flatnonzero(
        (np.append(data, np.uint8(0))[removed_ranges] >> 6 == 0b10).any(axis=1)
    )
    cleaned_texts = [None] * (len(bounds) - 1)
    for text_idx in np.unique(
        np.searchsorted(span_bounds, mid_char_spans, "right") - 1
    ):
        offsets = (
            removed_ranges[span_bounds[text_idx] : span_bounds[text_idx + 1]].ravel()
            - bounds[text_idx]
        )
        kept_chunks = np.split(data[bounds[text_idx] : bounds[text_idx + 1]], offsets)[
            ::2
        ]
        cleaned_texts[text_idx] = "".join(
            chunk.tobytes().decode(errors="ignore") for chunk in kept_chunks
        )
    return pa.array(cleaned_texts, pa.string())
