"""Near-duplicate detection using an exact Jaccard similarity join.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with shingles sorted by ascending frequency,
two similar sets must share one of their first few shingles. Candidate pairs come from a join on
these prefixes, pass the length, positional and suffix filters, and are each verified once.

A cluster of n near duplicates has O(n^2) edges, although n - 1 are enough to connect it, so the
join runs in two passes. The first pairs each text with the leader (the most representative text)
of each of its prefix shingles. The second handles all remaining pairs, except those that the first
pass already placed in the same connected component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import find_component_roots
from skyledger.llm.frames import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    bind,
    prepare_for_skew_join,
    with_document_key,
    text_of,
)
from skyledger.llm.shingles import PARITY_WORDS, build_shingle_sets
from skyledger.llm.steps import SaveFn, save_result, saved_steps
from skyledger.operators.joins import repartition_for_fanout

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80

_SUFFIX_PARTS = 4
_POSTINGS_PER_TILE_SIDE = 256


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Two documents are connected if the intersection of their shingle sets is at least
    ``min_percent`` of the union. Words are split on ASCII whitespace, and the case of A-Z is
    ignored. A text with too few words forms a single shingle. Shingles are compared by 55-bit
    hashes. ``first_copy_id``, the minimum id among exact duplicates, identifies the document in
    ``find_similar_pairs``.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows get the same
    result, and different texts with the same id are separate documents. A component whose ids are
    all null has a null id. Existing output columns are overwritten. Empty input produces an empty
    result.
    """
    passthrough = with_document_key(documents)
    roots_by_text = _find_roots_by_text(passthrough.rows, shingle_words, min_percent)
    id_columns = {
        "component_id": _doc_id(F.coalesce("root.id", "id")),
        "first_copy_id": _doc_id(F.col("doc.id")),
    }
    with_roots = passthrough.rows.select("*", _digest()).join(
        roots_by_text, "digest", "left"
    )
    return passthrough.restore(
        with_roots.withColumns(id_columns), "n_shingles", *id_columns
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep one row with the minimum id from each ``group_near_duplicates`` component."""
    passthrough = with_document_key(documents, is_blank=~text_of().rlike(r"\S"))
    roots_by_text = _find_roots_by_text(passthrough.rows, shingle_words, min_percent)
    roots = roots_by_text.where("doc = root").select("root", "doc.*")
    with_roots = passthrough.rows.dropDuplicates(DOCUMENT_KEY).join(
        roots, DOCUMENT_KEY, "left"
    )
    return passthrough.restore(with_roots.where("root IS NOT NULL OR is_blank"))


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return all similar pairs of distinct texts: first-copy ids ``a`` <= ``b``, and ``jaccard``.

    Uses the same matching rules as ``group_near_duplicates``, but the output grows quadratically
    with the number of distinct texts in a cluster.
    """
    with saved_steps(documents.sparkSession) as save:
        sets = _build_shingle_sets(
            with_document_key(documents).rows, shingle_words, save
        )
        joinable_sets = _filter_joinable_sets(sets, min_percent)
        postings = save(_build_prefix_postings(joinable_sets, min_percent))
        empty_roots = postings.select("doc", "doc").limit(0)
        pairs = _find_cross_component_pairs(
            postings, joinable_sets, empty_roots, min_percent, save
        )
        id_columns = {side: _doc_id(F.col(side)["id"]) for side in ("a", "b")}
        return save_result(
            _verify(pairs, joinable_sets, min_percent).withColumns(id_columns)
        )


def _doc_id(key_id: Column) -> Column:
    return F.nullif(key_id, F.lit(NULL_ID_SENTINEL))


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _build_shingle_sets(rows: DataFrame, shingle_words: int, save: SaveFn) -> DataFrame:
    """Build each distinct text's shingle set, with its ``digest`` and first-copy key, ``doc``."""
    first_copy = F.struct(*(F.min(name).alias(name) for name in DOCUMENT_KEY)).alias(
        "doc"
    )
    with saved_steps(rows.sparkSession) as save_temp:
        distinct_texts = save_temp(
            rows.groupBy("text").agg(first_copy).select("*", _digest())
        )
        return save(build_shingle_sets(distinct_texts, shingle_words, save_temp))


def _filter_joinable_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Keep the sets whose prefix contains a shingle shared with another set."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be from 1 to 100 percent")
    return sets.where(100 * F.size("shared").cast("long") >= percent * F.col("size"))


def _find_roots_by_text(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return ``digest``, ``n_shingles``, first-copy ``doc`` and ``root`` for each distinct text.

    ``root`` is null for blank texts.
    """
    with saved_steps(rows.sparkSession) as save:
        sets = _build_shingle_sets(rows, shingle_words, save)
        roots = _find_components(
            _filter_joinable_sets(sets, percent), percent, save
        ).toDF("doc", "root")
        root = F.when(F.col("n_shingles") > 0, F.coalesce("root", "doc")).alias("root")
        sizes = sets.select("doc", "digest", F.col("size").alias("n_shingles"))
        return save_result(
            sizes.join(roots, "doc", "left").select(*sizes.columns, root)
        )


def _find_components(joinable_sets: DataFrame, percent: int, save: SaveFn) -> DataFrame:
    postings = save(_build_prefix_postings(joinable_sets, percent))

    leader_pairs = save(_find_leader_pairs(postings, percent))
    roots = find_component_roots(
        save(_verify(leader_pairs, joinable_sets, percent)), save
    )

    candidates = _find_cross_component_pairs(
        postings, joinable_sets, roots, percent, save
    )
    edges = save(
        _verify(
            candidates.join(leader_pairs, ["a", "b"], "left_anti"),
            joinable_sets,
            percent,
        )
    )
    return (
        roots
        if edges.isEmpty()
        else find_component_roots(edges.select("a", "b").union(roots), save)
    )


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per shared ``token`` in each set's prefix.

    ``rest`` is the number of shingles remaining in the set, including that token.
    """
    min_overlap = F.expr(f"(size * {percent} + 99) div 100")
    prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
    return (
        sets.select(
            "doc", "size", F.size("shared").alias("n_shared"), prefix.alias("prefix")
        )
        .select(
            "doc", "size", "n_shared", F.posexplode("prefix").alias("place", "token")
        )
        .withColumn("rest", F.col("n_shared") - F.col("place"))
        .drop("place")
    )


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, percent: int
) -> Column:
    return (100 + percent) * overlap.cast("long") >= percent * (size_a + size_b)


def _filter_candidate_pairs(matches: DataFrame, percent: int) -> DataFrame:
    """Apply the length and positional filters to postings ``x`` and ``y``, and deduplicate pairs.

    At the first common token, the smaller ``rest`` bounds the overlap of two sets. Applying the
    same test at later tokens only drops duplicate occurrences of a pair.
    """
    x, y = F.col("x"), F.col("y")
    sizes = x["size"], y["size"]
    return (
        matches.where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        .where(_meets_jaccard_threshold(F.least(x["rest"], y["rest"]), *sizes, percent))
        .groupBy(
            F.least(x["doc"], y["doc"]).alias("a"),
            F.greatest(x["doc"], y["doc"]).alias("b"),
        )
        .agg(F.min("token").alias("token"))
    )


def _find_leader_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Find candidate pairs between each posting and its token's leader.

    The leader is the set with the smallest fraction of unshared shingles.
    """
    unshared_fraction = (1 - F.col("n_shared") / F.col("size")).alias("oddity")
    posting = F.struct(unshared_fraction, "doc", "size", "rest")
    leaders = postings.groupBy("token").agg(F.min(posting).alias("x"))
    matches = postings.select("token", posting.alias("y")).join(
        prepare_for_skew_join(leaders), "token"
    )
    return _filter_candidate_pairs(matches.where("x.doc != y.doc"), percent)


def _find_cross_component_pairs(
    postings: DataFrame, sets: DataFrame, roots: DataFrame, percent: int, save: SaveFn
) -> DataFrame:
    """Find all candidate pairs whose documents are in different components.

    Postings in a token's largest component are never joined with each other. The smaller set of a
    pair contributes only its shorter indexing prefix. Within the join, parity bitmaps prune most
    pairs from large groups whose pairwise similarities are all just below the threshold.
    """
    with_roots = postings.join(roots.toDF("doc", "root"), "doc", "left").withColumn(
        "root", F.coalesce("root", "doc")
    )
    largest_components = (
        with_roots.groupBy("token", "root")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.count("*").alias("roots"),
        )
        .where("roots > 1")
    )
    probes = save(
        with_roots.join(prepare_for_skew_join(largest_components), "token")
        .join(sets.select("doc", "parity"), "doc")
        .select(
            "token",
            (F.col("root") == F.col("largest")).alias("in_largest"),
            F.struct("size", "doc", "rest", "root", "n_shared", "parity").alias("y"),
        )
    )
    exclude_largest = F.array(F.lit(False))
    include_largest = F.array(F.lit(False), F.lit(True))
    probe_flags = F.explode(
        F.when(F.col("in_largest"), exclude_largest).otherwise(include_largest)
    )
    size = F.col("y.size")
    index_postings = probes.where(
        _meets_jaccard_threshold(F.col("y.rest"), size, size, percent)
    )
    index = index_postings.select(
        "token", F.col("y").alias("x"), probe_flags.alias("in_largest")
    )
    matches = _join_in_tiles(index, probes, ["token", "in_largest"])
    hamming_sql = " + ".join(
        f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(PARITY_WORDS)
    )
    max_overlap = F.expr(f"(x.n_shared + y.n_shared - ({hamming_sql})) div 2")
    is_candidate = _meets_jaccard_threshold(max_overlap, F.col("x.size"), size, percent)
    return _filter_candidate_pairs(
        matches.where(is_candidate & F.expr("x.root != y.root AND x < y")), percent
    )


def _join_in_tiles(index: DataFrame, probes: DataFrame, keys: list[str]) -> DataFrame:
    """Join postings ``x`` and ``y``, salting both sides to spread skewed keys across tasks."""
    sides = {"x": index, "y": probes}
    slice_counts = [
        F.ceil(F.count(s) / _POSTINGS_PER_TILE_SIDE).alias(f"{s}_slices") for s in sides
    ]
    all_postings = index.unionByName(probes, allowMissingColumns=True)
    tiles = (
        all_postings.groupBy(*keys)
        .agg(*slice_counts)
        .where("x_slices > 0 AND y_slices > 0")
    )
    salted_keys = [*keys, "x_slice", "y_slice"]

    def salt_postings(side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(side), F.col(f"{side}_slices")).alias(f"{side}_slice")
        other_salts = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1))
        columns = [*keys, side, salt, other_salts.alias(f"{other_side}_slice")]
        return repartition_for_fanout(
            sides[side].join(prepare_for_skew_join(tiles), keys).select(*columns),
            *salted_keys,
        )

    return salt_postings("x", "y").join(salt_postings("y", "x"), salted_keys)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Apply the suffix filter, then keep pairs whose exact similarity meets the threshold."""
    for side in ("b", "a"):
        side_sets = sets.select("doc", "size", "shared").toDF(
            side, f"size_{side}", f"shared_{side}"
        )
        pairs = pairs.join(side_sets, side)
    left, right = F.col("shared_a"), F.col("shared_b")
    sizes = F.col("size_a"), F.col("size_b")
    is_candidate = _meets_jaccard_threshold(
        _suffix_overlap_bound(left, right, F.col("token")), *sizes, percent
    )
    # Use a generator so the intersection is evaluated once for both the filter and the result.
    overlap_expr = F.explode(
        F.when(is_candidate, F.array(F.size(F.array_intersect(left, right))))
    )
    overlap = F.col("overlap")
    edges = pairs.withColumn("overlap", overlap_expr).where(
        _meets_jaccard_threshold(overlap, *sizes, percent)
    )
    return edges.select("a", "b", (overlap / (sum(sizes) - overlap)).alias("jaccard"))


def _suffix_overlap_bound(left: Column, right: Column, token: Column) -> Column:
    """Compute an upper bound on the overlap of two ascending arrays with a few binary searches.

    Both arrays are split at the join token and at pivots in the left suffix. The overlap of two
    corresponding segments is at most the length of the shorter one.
    """

    def find_split_points(start: Column) -> Column:
        segments = range(_SUFFIX_PARTS)
        pivots = [
            start + ((F.size(left) - start) * i / _SUFFIX_PARTS).cast("int")
            for i in segments
        ]
        inner_splits = [
            F.array(pivot, _count_below(right, left[pivot])) for pivot in pivots
        ]
        return F.array(
            F.array(F.lit(0), F.lit(0)),
            *inner_splits,
            F.array(F.size(left), F.size(right)),
        )

    def sum_min_lengths(splits: Column) -> Column:
        return sum(
            F.least(splits[i + 1][0] - splits[i][0], splits[i + 1][1] - splits[i][1])
            for i in range(_SUFFIX_PARTS + 1)
        )

    return bind(bind(_count_below(left, token), find_split_points), sum_min_lengths)


def _count_below(sorted_array: Column, value: Column) -> Column:
    def advance_search(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(bits, F.lit(0), advance_search)
