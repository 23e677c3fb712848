"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every ``span`` consecutive words, the k-gram with the minimum hash is selected as a fingerprint.
Two texts that share that many words therefore share a fingerprint, though only about a quarter of
the k-grams are selected. Fingerprint matches are extended to full windows and verified word by
word, so hash collisions do not affect the result. Everything runs in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    DOCUMENT_KEY,
    bind,
    index_range,
    with_document_key,
    text_of,
)
from skyledger.llm.steps import save_result, saved_steps

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
MAX_BROADCAST_FINGERPRINTS = 2_000_000

# Words are delimited by any non-alphanumeric ASCII character.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_POSITION_BITS = 27  # Enough to index the largest array of strings that Spark supports.
_POSITION_MASK = 2**_POSITION_BITS - 1
_SELECTIVE_WORDS = 4


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme that guarantees a match wherever two texts share ``span`` words."""

    span: int

    @property
    def gram_words(self) -> int:
        return min(self.span, max(_SELECTIVE_WORDS, (self.span + 1) // 2))

    def fingerprints(self, word_hashes: Column) -> Column:
        """Return each span's minimum k-gram hash, deduplicated; the low bits hold its position."""
        gram_hashes = F.transform(
            _reduce_sliding_windows(
                word_hashes, self.gram_words, lambda a, b: F.xxhash64(a, b)
            ),
            lambda gram_hash, position: gram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(
                position
            ),
        )
        grams_per_span = self.span - self.gram_words + 1
        return F.array_distinct(
            _reduce_sliding_windows(
                gram_hashes, grams_per_span, lambda a, b: F.least(a, b)
            )
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: float = CONTAMINATED_PERCENT,
    max_broadcast_fingerprints: int = MAX_BROADCAST_FINGERPRINTS,
) -> DataFrame:
    """Flag the document words that match a window of a benchmark item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. ASCII
    case and punctuation are ignored. Adds ``n_words``, ``hit_spans`` (half-open ranges of word
    indices), ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``, which is true when
    at least one word and at least ``contaminated_percent`` percent of the words match. Existing
    columns with these names are overwritten.

    Null text is treated as empty in both inputs. An item with a null id still matches but is not
    listed. Duplicate items count once, and duplicate documents each get the same result. An empty
    benchmark produces no matches, and empty ``documents`` produce an empty result.
    """
    passthrough = with_document_key(documents)
    texts = passthrough.rows.select(*DOCUMENT_KEY, "text")
    with saved_steps(documents.sparkSession) as save:
        windows = save(_build_item_windows(benchmark, window_words))
        schemes = _select_winnowing_schemes(windows, window_words)
        item_fingerprints = save(_fingerprint_windows(windows, schemes))
        if item_fingerprints.count() <= max_broadcast_fingerprints:
            item_fingerprints = F.broadcast(item_fingerprints)
        # Both grow with the corpus but compress so well that Spark would wrongly broadcast them.
        seeds = save(_find_seeds(texts, item_fingerprints, schemes)).hint(
            "shuffle_hash"
        )
        hits = save_result(_extend_seeds(texts, seeds, windows)).hint("shuffle_hash")

    def coalesce_to_empty(name: str) -> Column:
        return F.coalesce(name, F.array().cast(hits.schema[name].dataType))

    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    meets_threshold = 100 * F.col("n_hit") >= contaminated_percent * F.col("n_words")
    result = (
        passthrough.rows.withColumn(
            "n_words", F.regexp_count("text", F.lit(_WORD)).cast("long")
        )
        .join(hits, DOCUMENT_KEY, "left")
        .withColumns(
            {name: coalesce_to_empty(name) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
    )
    return passthrough.restore(
        result, "n_words", "hit_spans", "n_hit", "item_ids", "contaminated"
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(_WORD), 0
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _reduce_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values by combining its halves, which may overlap."""
    if width == 1:
        return values
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - shift, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count), F.slice(halves, shift + 1, count), combine
        )

    return bind(_reduce_sliding_windows(values, width - shift, combine), combine_halves)


def _unpack_fingerprint(packed: Column) -> tuple[Column, Column]:
    fingerprint = F.shiftright(packed, _POSITION_BITS).alias("fingerprint")
    return fingerprint, packed.bitwiseAND(_POSITION_MASK).cast("int")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        count = F.least(
            F.size(words), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            index_range(count), lambda start: F.slice(words, start + 1, window_words)
        )

    return benchmark.select(
        "item_id", F.explode(bind(_words(text_of()), build_windows)).alias("words")
    )


def _select_winnowing_schemes(windows: DataFrame, window_words: int) -> list[Winnowing]:
    """Select up to three schemes, sparsest first, because short items need denser fingerprints."""
    lengths = [row[0] for row in windows.select(F.size("words")).distinct().collect()]
    selective_lengths = [length for length in lengths if length >= _SELECTIVE_WORDS]
    spans = {
        window_words,
        min(selective_lengths, default=window_words),
        min(lengths, default=window_words),
    }
    return [Winnowing(span) for span in sorted(spans, reverse=True)]


def _fingerprint_windows(windows: DataFrame, schemes: list[Winnowing]) -> DataFrame:
    """Return each window's first-span fingerprint, its ``offset`` and the window's ``length``."""

    def get_first_fingerprint(hashes: Column) -> Column:
        return F.coalesce(
            *(F.get(scheme.fingerprints(hashes), 0) for scheme in schemes)
        )

    fingerprint, offset = _unpack_fingerprint(F.col("packed"))
    return (
        windows.withColumn(
            "packed", bind(_hash_words(F.col("words")), get_first_fingerprint)
        )
        .select(fingerprint, offset.alias("offset"), F.size("words").alias("length"))
        .distinct()
    )


def _find_seeds(
    texts: DataFrame, item_fingerprints: DataFrame, schemes: list[Winnowing]
) -> DataFrame:
    """Find each document's candidate windows (seeds) by joining on benchmark fingerprints."""
    packed = bind(
        _hash_words(_words(F.col("text"))),
        lambda hashes: F.concat(*(scheme.fingerprints(hashes) for scheme in schemes)),
    )
    fingerprint, position = _unpack_fingerprint(F.col("packed"))
    return (
        texts.select(*DOCUMENT_KEY, F.explode(packed).alias("packed"))
        .select(*DOCUMENT_KEY, fingerprint, position.alias("position"))
        .join(item_fingerprints, "fingerprint")
        .withColumn("start", F.col("position") - F.col("offset"))
        .where("start >= 0")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "length")).alias("seeds"))
    )


def _extend_seeds(texts: DataFrame, seeds: DataFrame, windows: DataFrame) -> DataFrame:
    """Verify seeds against benchmark windows and return each document's hit spans and item ids."""

    def add_seed_phrases(words: Column) -> Column:
        return F.transform(
            "seeds",
            lambda seed: seed.withField(
                "phrase",
                F.array_join(F.slice(words, seed["start"] + 1, seed["length"]), " "),
            ),
        )

    phrases = windows.select(
        F.array_join("words", " ").alias("phrase"),
        F.size("words").alias("length"),
        "item_id",
    )
    return (
        texts.join(seeds, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, F.inline(bind(_words(F.col("text")), add_seed_phrases)))
        .join(phrases.distinct(), ["phrase", "length"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            _merge_spans(F.collect_set(F.struct("start", "length"))).alias("hit_spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _merge_spans(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into half-open ranges of word indices."""

    def build_spans(positions: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                positions,
                lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step),
            )

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: F.struct(
                first.alias("start"), (last + 1).alias("stop")
            ),
        )

    ranges = F.transform(
        windows, lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)
    )
    return bind(F.sort_array(F.array_distinct(F.flatten(ranges))), build_spans)
