"""Sparse vector similarity search using multi-probe random-hyperplane LSH (Charikar, 2002)."""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_salted
from skyledger.workspace import materialize

_SKETCH_WORDS = 8
_SKETCH_BITS = 64 * _SKETCH_WORDS
_SKETCH_MARGIN_SIGMAS = 4
_MIN_BAND_BITS = 8
_MULTIPROBE_BITS = 3
_SIMULATED_PAIRS = 100_000
_FALSE_POSITIVES_PER_BUCKET = 16
_CACHED_POSITIONS = 4096
_VECTORS_PER_PRODUCT = 512


def find_similar_pairs(
    vectors: DataFrame, threshold: float, miss_rate: float = 0.01
) -> DataFrame:
    """Find pairs ``a`` < ``b`` whose exact cosine ``similarity`` is at least ``threshold``.

    ``vectors`` has ``id``, distinct ``positions`` and their L2-normalized ``values``. Each vector
    is indexed in one bucket per band, and also probes the buckets obtained by flipping its least
    confident bits. Band width grows with the number of vectors to keep buckets small. A compact
    sketch filters out false positives before the full vectors are shuffled. A pair exactly at the
    threshold is missed with probability ``miss_rate``, and more similar pairs far less often.
    """
    vectors = materialize(vectors)
    mismatch_prob = math.acos(threshold) / math.pi
    band_bits = max(
        _MIN_BAND_BITS, (vectors.count() // _FALSE_POSITIVES_PER_BUCKET).bit_length()
    )
    num_bands = math.ceil(
        -math.log(miss_rate) / _collision_probability(threshold, band_bits)
    )

    hashed = vectors.withColumn("hashes", _lsh_signatures(num_bands, band_bits))
    key = F.xxhash64("hashes").alias("key")
    signatures = materialize(hashed.select(*vectors.columns, "hashes.*", key))
    candidates = materialize(_candidate_key_pairs(signatures, mismatch_prob))

    def select_side(side: str) -> DataFrame:
        return signatures.select(
            F.col("key").alias(f"key_{side}"),
            F.col("id").alias(side),
            F.struct("positions", "values").alias(f"vector_{side}"),
        )

    pairs = join_salted(
        candidates.join(select_side("a"), "key_a"),
        select_side("b"),
        ["key_b"],
        spread_by="a",
    )
    cosine_udf = F.arrow_udf(_cosine_similarities, "double").asNondeterministic()
    return (
        pairs.where("key_a != key_b OR a < b")
        .select(
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
            cosine_udf("vector_a", "vector_b").alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )


def _collision_probability(cosine: float, band_bits: int) -> float:
    """Estimate the probability that either vector of a pair probes the other's bucket in a band.

    The number of mismatched bits is binomial. The probability that they are all among the probed
    bits is estimated by Monte Carlo simulation of random projections.
    """
    cholesky_factor = [[1, cosine], [0, math.sqrt(1 - cosine**2)]]
    rng = np.random.default_rng(0)
    projections = rng.standard_normal((_SIMULATED_PAIRS, 2)) @ cholesky_factor
    is_mismatch = projections.prod(axis=1) < 0
    mismatch_prob = math.acos(cosine) / math.pi

    def estimate_hit_rate(count: int) -> float:
        strata = [
            (projections[is_mismatch], count),
            (projections[~is_mismatch], band_bits - count),
        ]
        band = np.hstack(
            [rng.choice(pool, (_SIMULATED_PAIRS // 10, n)) for pool, n in strata]
        )
        ranks = np.abs(band).argsort(axis=1).argsort(axis=1)
        return (ranks[:, :count] < _MULTIPROBE_BITS).all(axis=1).any(axis=1).mean()

    def binomial_pmf(count: int) -> float:
        rest_match_prob = (1 - mismatch_prob) ** (band_bits - count)
        return math.comb(band_bits, count) * mismatch_prob**count * rest_match_prob

    mismatch_counts = range(_MULTIPROBE_BITS + 1 if is_mismatch.any() else 1)
    return sum(
        binomial_pmf(count) * estimate_hit_rate(count) for count in mismatch_counts
    )


def _candidate_key_pairs(signatures: DataFrame, mismatch_prob: float) -> DataFrame:
    """Return candidate pairs of hash keys. Duplicate vectors share a key and are processed once."""
    deduplicated = signatures.groupBy("key", "sketch", "probes").count()
    probes = deduplicated.select(
        "key", "sketch", F.posexplode("probes").alias("probe", "bucket")
    )
    left = probes.drop("probe").toDF("key_a", "sketch_a", "bucket")
    base_buckets = probes.where(F.col("probe") % 2**_MULTIPROBE_BITS == 0)
    right = base_buckets.drop("probe").toDF("key_b", "sketch_b", "bucket")
    hamming_sql = " + ".join(
        f"bit_count(sketch_a[{word}] ^ sketch_b[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    stddev = math.sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
    max_hamming = _SKETCH_BITS * mismatch_prob + _SKETCH_MARGIN_SIGMAS * stddev
    collisions = join_salted(left, right, ["bucket"], spread_by="key_a")
    candidates = collisions.where(
        f"key_a != key_b AND {hamming_sql} <= {max_hamming}"
    ).select(
        F.least("key_a", "key_b").alias("key_a"),
        F.greatest("key_a", "key_b").alias("key_b"),
    )
    return candidates.union(
        deduplicated.where("count > 1").select("key", "key")
    ).distinct()


def _lsh_signatures(num_bands: int, band_bits: int) -> Column:
    """Pack the signs of each vector's random projections into a sketch and probe buckets."""
    num_planes = _SKETCH_BITS + num_bands * band_bits

    @F.pandas_udf("sketch array<long>, probes array<long>")
    def hash_vectors(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        @lru_cache(_CACHED_POSITIONS)
        def get_weights(position: int) -> np.ndarray:
            return np.random.default_rng(position % 2**32).standard_normal(
                num_planes, np.float32
            )

        for positions, values in batches:
            sketches, probes = [], []
            for start in range(0, len(positions), _VECTORS_PER_PRODUCT):
                chunk = slice(start, start + _VECTORS_PER_PRODUCT)
                used_positions, matrix = _to_dense(
                    positions.iloc[chunk], values.iloc[chunk]
                )
                projections = matrix @ np.stack(
                    [get_weights(pos) for pos in used_positions.tolist()]
                )
                sketches += list(
                    np.packbits(projections[:, :_SKETCH_BITS] > 0, axis=1).view(
                        np.int64
                    )
                )
                probes += list(
                    _probe_buckets(
                        projections[:, _SKETCH_BITS:].reshape(-1, num_bands, band_bits)
                    )
                )
            yield pd.DataFrame({"sketch": sketches, "probes": probes})

    return hash_vectors("positions", "values")


def _probe_buckets(projections: np.ndarray) -> np.ndarray:
    """Return the buckets to probe for each vector and band.

    The base bucket comes first, followed by every combination of its least confident bits flipped.
    """
    _, num_bands, bits = projections.shape
    base_buckets = (projections > 0) @ (1 << np.arange(bits)) + (
        np.arange(num_bands) << bits
    )
    flip_masks = 1 << np.abs(projections).argsort(axis=2)[:, :, :_MULTIPROBE_BITS]
    subsets = (
        np.arange(2**_MULTIPROBE_BITS) >> np.arange(_MULTIPROBE_BITS)[:, None]
    ) & 1
    return (base_buckets[:, :, None] ^ (flip_masks @ subsets)).reshape(
        len(projections), -1
    )


def _to_dense(positions: pd.Series, values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions and a dense matrix of the vectors with one column for each."""
    used_positions, col_indices = np.unique(
        np.concatenate(positions.tolist()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(positions)), positions.map(len))
    matrix = np.zeros((len(positions), len(used_positions)), np.float32)
    matrix[row_indices, col_indices] = np.concatenate(values.tolist())
    return used_positions, matrix


def _dot_products(left: pa.StructArray, right: pa.StructArray) -> pa.Array:
    """Compute a batch of sparse dot products with one sort-merge on (pair, position) keys."""

    def flatten_entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        positions = vectors.field("positions")
        values = vectors.field("values")
        pair_indices = pc.list_parent_indices(positions).to_numpy()
        keys = (pair_indices << 32) | positions.flatten().to_numpy().astype(np.uint32)
        return keys, values.flatten().to_numpy()

    keys, values = map(
        np.concatenate, zip(flatten_entries(left), flatten_entries(right))
    )
    order = np.argsort(keys, kind="stable")
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    left_idx = order[matches]
    right_idx = order[matches + 1]
    products = np.bincount(
        keys[left_idx] >> 32, values[left_idx] * values[right_idx], len(left)
    )
    return pa.array(products, pa.float64())


def _cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    offsets = range(0, len(left), _VECTORS_PER_PRODUCT)
    chunks = [slice(offset, offset + _VECTORS_PER_PRODUCT) for offset in offsets]
    return pa.concat_arrays(
        [_dot_products(left[chunk], right[chunk]) for chunk in chunks]
    )
