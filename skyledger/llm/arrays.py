"""Vectorized NumPy helpers for processing bytes, words, n-grams and runs within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class HashedTexts(NamedTuple):
    """64-bit word or n-gram hashes of a batch of texts; ``bounds[i:i + 2]`` delimits text i."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must have no nulls."""
    binary = texts.cast(pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return an Arrow array with the raw bytes of each ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive slices with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all i."""
    bounds = lengths_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all keys are constant."""
    return np.append(np.flatnonzero(mark_run_starts(*keys)), len(keys[0]))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size exceeds ``limit`` by at most their last item."""
    bounds = find_run_bounds(lengths_to_bounds(sizes)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


def hash_words(data: np.ndarray, bounds: np.ndarray, table: bytes) -> HashedTexts:
    """Hash each text's words, defined as runs of bytes that ``table`` does not map to spaces."""
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts

    byte_ngrams = sliding_uint64(data)
    hashes = mix64(
        byte_ngrams[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            byte_ngrams[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(mix64(hashes[pending]) ^ block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return HashedTexts(hashes, np.searchsorted(starts, bounds))


def hash_ngrams(words: HashedTexts, size: int) -> HashedTexts:
    """Hash each n-gram of ``size`` words. Shorter texts yield one n-gram and empty texts none."""
    counts = np.diff(words.bounds)
    ngram_counts = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    hashes = words.hashes.copy()
    for offset in range(1, size):
        short_text_starts = words.bounds[:-1][(counts > 0) & (counts <= offset)]
        short_text_hashes = hashes[short_text_starts]
        hashes[:-offset] = mix64(hashes[:-offset]) + words.hashes[offset:]
        hashes[short_text_starts] = short_text_hashes
    return HashedTexts(
        hashes[concat_ranges(words.bounds[:-1], ngram_counts)],
        lengths_to_bounds(ngram_counts),
    )
