"""Build shingle sets ordered by ascending document frequency across the corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    HashedTexts,
    build_translation_table,
    flatten_to_bytes,
    hash_ngrams,
    hash_words,
    mix64,
    find_run_bounds,
    mark_run_starts,
)
from skyledger.llm.frequencies import MESSAGE_SCHEMA, SLOT_BITS, CountExchange
from skyledger.llm.steps import SaveFn
from skyledger.session import shuffle_partitions

PARITY_WORDS = 16

_BLOCK_BYTES = 4 << 20
_WORD_BYTES = build_translation_table(b" \t\n\v\f\r")
_EXACT_FREQUENCY_LIMIT = 128
_HASH_BITS = 55


def build_shingle_sets(texts: DataFrame, shingle_words: int, save: SaveFn) -> DataFrame:
    """Replace ``text`` with ``size`` (its distinct shingle count), ``shared`` and ``parity``.

    ``shared`` is a sorted array with one token per shingle that also occurs in other texts. Each
    token packs the document frequency (log-scaled above 128) in the high bits, followed by 55 hash
    bits. Shingles unique to the text would sort first, but are omitted because they cannot match.
    Each shared shingle also toggles one bit of ``parity``, so the Hamming distance between two
    bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(
        total_bytes // _BLOCK_BYTES + 1, shuffle_partitions(texts.sparkSession)
    )
    counter = _ShingleFrequencies(
        shingle_words, CountExchange(shard_bits=(num_blocks - 1).bit_length())
    )

    def group_by_block():
        return texts.withColumn(
            "block", F.pmod(F.xxhash64("text"), num_blocks)
        ).groupBy("block")

    counts = group_by_block().applyInArrow(
        lambda block: counter.count_block(block), MESSAGE_SCHEMA
    )
    totals = counter.exchange.replies(counts, save)
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, size long, shared array<long>, parity array<long>"
    cogrouped = group_by_block().cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, replies: counter.order_block(block, replies), schema
    )


@dataclass(frozen=True)
class _ShingleFrequencies:
    """Counts shingles by *code*: the shard bits and the next 32 bits of their hash.

    Code collisions only inflate frequencies, which affects the order but not which texts match.
    """

    shingle_words: int
    exchange: CountExchange

    def count_block(self, texts: pa.Table) -> pa.Table:
        codes = np.sort(self._codes(self._sets(texts).hashes))
        runs = find_run_bounds(codes)
        return self.exchange.messages(
            texts["block"][0].as_py(), codes[runs[:-1]], np.diff(runs)
        )

    def order_block(self, texts: pa.Table, replies: pa.Table) -> pa.Table:
        shingle_sets = self._sets(texts)
        shared_idx, frequency = self.exchange.look_up(
            self._codes(shingle_sets.hashes), replies
        )
        log_frequency = _EXACT_FREQUENCY_LIMIT + 4 * np.log2(
            np.ceil(frequency / _EXACT_FREQUENCY_LIMIT)
        )
        tokens = np.minimum(frequency, log_frequency).astype(np.int64) << _HASH_BITS
        tokens |= shingle_sets.hashes[shared_idx].view(np.int64) & (2**_HASH_BITS - 1)
        token_bounds = np.searchsorted(shared_idx, shingle_sets.bounds)
        _sort_slices_in_place(tokens, token_bounds)
        return (
            texts.drop_columns(["text", "block"])
            .append_column("size", pa.array(np.diff(shingle_sets.bounds)))
            .append_column("shared", pa.ListArray.from_arrays(token_bounds, tokens))
            .append_column(
                "parity", _compute_parity_bitmaps(HashedTexts(tokens, token_bounds))
            )
        )

    def _sets(self, texts: pa.Table) -> HashedTexts:
        words = hash_words(*flatten_to_bytes(texts["text"]), _WORD_BYTES)
        hashes, bounds = hash_ngrams(words, self.shingle_words)
        hashes = mix64(hashes)
        _sort_slices_in_place(hashes, bounds)
        is_first = np.append(mark_run_starts(hashes), False)
        is_first[bounds] = True
        distinct_idx = np.flatnonzero(is_first[:-1])
        return HashedTexts(hashes[distinct_idx], np.searchsorted(distinct_idx, bounds))

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - SLOT_BITS - self.exchange.shard_bits)).view(np.int64)


def _compute_parity_bitmaps(shingle_sets: HashedTexts) -> pa.Array:
    word, bit = np.divmod(shingle_sets.hashes % (64 * PARITY_WORDS), 64)
    bounds = PARITY_WORDS * np.arange(len(shingle_sets.bounds))
    words = np.zeros(bounds[-1], np.int64)
    np.bitwise_xor.at(words, bounds[shingle_sets.owners()] + word, 1 << bit)
    return pa.ListArray.from_arrays(bounds, words)


def _sort_slices_in_place(values: np.ndarray, bounds: np.ndarray) -> None:
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
