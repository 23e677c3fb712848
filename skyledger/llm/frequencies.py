"""Aggregate per-block counts of hash codes into corpus-wide totals.

One row per code would shuffle many times the size of the corpus. Instead, the codes are range
partitioned into shards. Each block sends each shard one message of packed arrays and receives
totals only for the codes that occur more than once.

With millions of blocks and shards, each message would again hold a single code, so a block's
fan-out is limited to ``2**FANOUT_BITS`` receivers. Beyond that, each relay merges the messages of
that many blocks and partitions them further. This keeps messages large and each task's input at
about the size of one block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    as_binary,
    lengths_to_bounds,
    flatten_to_bytes,
    find_run_bounds,
)
from skyledger.llm.steps import SaveFn

MESSAGE_SCHEMA = "block long, shard long, slots binary, counts binary"
SLOT_BITS = 32
FANOUT_BITS = 13

_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class CountExchange:
    """Exchange of code counts, with ``shard_bits`` bits above the slot still to be routed."""

    shard_bits: int
    fan_bits: int = FANOUT_BITS

    def messages(
        self, block_id: int, codes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack a block's distinct, ascending codes and their counts into one message per shard."""
        shard_bounds = find_run_bounds(codes >> self._packed_bits)
        slots = (codes & (2**self._packed_bits - 1)).astype(self._packed_type)
        return pa.table(
            {
                "block": np.full(len(shard_bounds) - 1, block_id),
                "shard": codes[shard_bounds[:-1]] >> self._packed_bits,
                "slots": as_binary(slots, shard_bounds),
                "counts": as_binary(
                    np.minimum(counts, _MAX_COUNT).astype(np.uint32), shard_bounds
                ),
            }
        )

    def replies(self, messages: DataFrame, save: SaveFn) -> DataFrame:
        """Replace the counts in all messages with global totals, dropping codes that occur once."""
        if not self._relayed_bits:
            return save(
                messages.groupBy("shard").applyInArrow(
                    lambda m: self._total(m), MESSAGE_SCHEMA
                )
            )
        next_exchange = CountExchange(self._relayed_bits, self.fan_bits)

        def merge_and_forward(received: pa.Table) -> pa.Table:
            codes, inverse_indices = np.unique(
                self._codes(received), return_inverse=True
            )
            counts = np.bincount(inverse_indices, self._unpack(received)[1])
            return next_exchange.messages(received["relay"][0].as_py(), codes, counts)

        def build_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
            return self._reply(
                received, *next_exchange.look_up(self._codes(received), replies)
            )

        relayed = save(messages).withColumn(
            "relay", F.shiftright("block", self.fan_bits)
        )
        messages_by_relay = relayed.groupBy("relay", "shard")
        totals = next_exchange.replies(
            messages_by_relay.applyInArrow(merge_and_forward, MESSAGE_SCHEMA), save
        )
        origin_shard = F.shiftright(
            "shard", self._packed_bits - next_exchange._packed_bits
        )
        totals_by_relay = totals.withColumn("origin", origin_shard).groupBy(
            "block", "origin"
        )
        return save(
            messages_by_relay.cogroup(totals_by_relay).applyInArrow(
                build_replies, MESSAGE_SCHEMA
            )
        )

    def look_up(
        self, codes: np.ndarray, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and totals of the codes found in one block's replies."""
        replies = replies.sort_by("shard")
        reply_codes = self._codes(replies)
        positions = np.searchsorted(reply_codes, codes)
        shared_indices = np.flatnonzero(np.append(reply_codes, -1)[positions] == codes)
        return shared_indices, self._unpack(replies)[1][positions[shared_indices]]

    @property
    def _relayed_bits(self) -> int:
        return max(self.shard_bits - self.fan_bits, 0)

    @property
    def _packed_bits(self) -> int:
        return SLOT_BITS + self._relayed_bits

    @property
    def _packed_type(self) -> type:
        return np.int64 if self._relayed_bits else np.uint32

    def _total(self, messages: pa.Table) -> pa.Table:
        slots, counts, _ = self._unpack(messages)
        indices = np.arange(len(slots), dtype=np.uint64)
        sorted_keys = np.sort((slots.astype(np.uint64) << SLOT_BITS) | indices)
        order = sorted_keys.astype(np.uint32)
        run_bounds = find_run_bounds(sorted_keys >> SLOT_BITS)
        totals = np.empty(len(slots), np.uint32)
        slot_sums = np.diff(lengths_to_bounds(counts[order])[run_bounds])
        totals[order] = np.repeat(
            np.minimum(slot_sums, _MAX_COUNT), np.diff(run_bounds)
        )
        shared_indices = np.flatnonzero(totals > 1)
        return self._reply(messages, shared_indices, totals[shared_indices])

    def _reply(
        self, messages: pa.Table, shared_indices: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        slots, _, bounds = self._unpack(messages)
        bounds = np.searchsorted(shared_indices, bounds)
        return (
            messages.select(["block", "shard"])
            .append_column("slots", as_binary(slots[shared_indices], bounds))
            .append_column("counts", as_binary(totals, bounds))
            .filter(np.diff(bounds) > 0)
        )

    def _codes(self, messages: pa.Table) -> np.ndarray:
        slots, _, bounds = self._unpack(messages)
        return (
            np.repeat(
                messages["shard"].to_numpy() << self._packed_bits, np.diff(bounds)
            )
            | slots
        )

    def _unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, bounds = flatten_to_bytes(messages["counts"])
        slots = flatten_to_bytes(messages["slots"])[0]
        return slots.view(self._packed_type), counts.view(np.uint32), bounds // 4
