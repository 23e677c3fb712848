"""Content-defined anchors that co-locate equal byte strings without shuffling a row per byte."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import (
    sliding_uint64,
    mix64,
    split_by_size,
    concat_ranges,
    mark_run_starts,
)

WINDOWS_PER_CHUNK = 1 << 19

_CACHE_FRIENDLY_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, in text order and covering all windows."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    ordinal: np.ndarray


def find_segments(
    data: np.ndarray,
    bounds: np.ndarray,
    window: int,
    windows_per_chunk: int = WINDOWS_PER_CHUNK,
) -> Iterator[Segments]:
    """Group each text's sliding windows of ``window`` bytes into segments by anchor.

    A window's anchor is a substring of about a third of its length, starting at the position with
    the minimum hash (the minimizer). It depends only on the window's content, so equal windows have
    the same anchor at the same offset. ``start`` is the position in ``data`` of a segment's first
    window, ``lead`` is the offset from there to the anchor, ``anchor`` is the anchor's hash and
    ``ordinal`` is the segment's index within its text.

    A run of one repeated byte produces a segment per window. To bound memory use, long texts are
    split every ``windows_per_chunk`` windows from their own start, and about that many windows are
    processed at a time.
    """
    chunk_counts = np.maximum((np.diff(bounds) - window) // windows_per_chunk + 1, 0)
    chunk_text_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = bounds[chunk_text_ids] + windows_per_chunk * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    stops = np.minimum(
        starts + windows_per_chunk, bounds[chunk_text_ids + 1] - window + 1
    )
    next_ordinal = np.zeros_like(chunk_counts)
    for batch in split_by_size(stops - starts, windows_per_chunk):
        begin = starts[batch][0]
        end = stops[batch][-1] + window - 1
        start, *rest = _segments(
            data[begin:end], starts[batch] - begin, stops[batch] - begin, window
        )
        text_ids = np.searchsorted(bounds, begin + start, "right") - 1
        ordinal = (
            next_ordinal[text_ids]
            + np.arange(len(text_ids))
            - np.searchsorted(text_ids, text_ids)
        )
        next_ordinal[text_ids[-1]] = ordinal[-1] + 1
        yield Segments(text_ids, begin + start, *rest, ordinal)


def _segments(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start, windows, lead and anchor of segments covering the given window ranges."""
    anchor_bytes = max(window // 24, 1) * 8
    byte_ngrams = sliding_uint64(data)
    run_starts, minimizers = _find_minimizers(
        byte_ngrams, len(data) - window + 1, window - anchor_bytes + 1
    )

    split_points = np.sort(np.concatenate([run_starts, starts, stops]), kind="stable")
    start = split_points[:-1]
    window_counts = np.diff(split_points)
    in_range = (window_counts > 0) & (
        start < stops[np.searchsorted(starts, start, "right") - 1]
    )
    start = start[in_range]
    window_counts = window_counts[in_range]

    anchor_pos = minimizers[np.searchsorted(run_starts, start, "right") - 1]
    anchor = np.zeros(len(anchor_pos), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        anchor = mix64(anchor ^ byte_ngrams[anchor_pos + offset])
    return start, window_counts, anchor_pos - start, anchor.view(np.int64)


def _find_minimizers(
    byte_ngrams: np.ndarray, count: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimizer (the leftmost minimum hash) of each of ``count`` sliding spans.

    Return the indices of the spans where the minimizer changes, and its new positions.
    """
    run_starts = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.int64)]
    positions = np.arange(_CACHE_FRIENDLY_BYTES + span, dtype=np.uint64)
    for begin in range(0, count, _CACHE_FRIENDLY_BYTES):
        end = min(begin + _CACHE_FRIENDLY_BYTES, count)
        minima = byte_ngrams[begin : end + span - 1] * _HASH_MULTIPLIER
        minima &= ~_POSITION_MASK
        minima |= positions[: len(minima)]
        width = 1
        while width < span:
            step = min(width, span - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        changes = np.flatnonzero(mark_run_starts(minima))
        run_starts.append(begin + changes)
        minimizers.append(begin + (minima[changes] & _POSITION_MASK).view(np.int64))
    run_starts = np.concatenate(run_starts)
    minimizers = np.concatenate(minimizers)
    has_changed = mark_run_starts(minimizers)
    return run_starts[has_changed], minimizers[has_changed]
