"""Quality rules with adaptive thresholds per language and source. Runs entirely in the JVM."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    DOCUMENT_KEY,
    bind,
    prepare_for_skew_join,
    index_range,
    with_document_key,
)
from skyledger.llm.sketches import build_sketches, merge_sketches, estimate_quantiles
from skyledger.llm.steps import save_result
from skyledger.operators.joins import broadcast_if_small, join_null_safe

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_DOCUMENTS = 50
IQR_MULTIPLIER = 3.0

GROUP = ["lang", "source"]
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]

_WORD = r"[^\x20\x09-\x0D]+"
_POSITION_MASK = 2**27 - 1  # Upper bound on the length of a string array in Spark.


@dataclass(frozen=True)
class QualityRule:
    """An interquartile range (IQR) outlier check on the ratio of two counts within a group.

    ``least_spread`` is a floor on the IQR. For example, in a group where almost no document has
    symbols, it stops a document with a single symbol from being flagged as an outlier.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    has_lower_limit: bool = False

    def value(self) -> Column:
        return F.try_divide(F.col(self.numerator), F.col(self.denominator))


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.75, has_lower_limit=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.04),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.08),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
    QualityRule("repeated_words", "n_repeat_words", "n_words", least_spread=0.12),
)


def judge_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    earlier_sketches: DataFrame | None = None,
    fence_spreads: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, ``broken_rules`` and the pass flag ``kept``.

    A document fails the base check if it has fewer than 50 words or more than half are in repeated
    trigrams. The rest feed quantile sketches per language and source, and must be within
    ``fence_spreads`` IQRs of their group's quartiles for every rule. No fixed fraction is rejected,
    so a clean source passes in full. ``earlier_sketches``, from ``build_quality_sketches``, are
    merged in.

    Null text is treated as empty and fails the base check. A null language or source forms its own
    group. Duplicate rows are each counted and get the same result. Limits are inclusive. Existing
    output columns are replaced. Empty input returns an empty result.
    """
    passthrough = with_document_key(documents, **_group_columns())
    metrics = save_result(_compute_text_metrics(passthrough.rows))
    sketches = _build_rule_sketches(metrics, rules)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    limits = compute_quality_limits(
        save_result(sketches), rules, fence_spreads, min_group_documents
    )

    def flag_violation(rule: QualityRule) -> Column:
        limit = F.try_element_at("limits", F.lit(rule.name))
        return F.when(
            ~rule.value().between(limit["lower"], limit["upper"]), F.lit(rule.name)
        )

    counts = prepare_for_skew_join(metrics.drop(*GROUP).distinct())
    with_counts = passthrough.rows.join(counts, DOCUMENT_KEY, "left")
    evaluated = (
        join_null_safe(
            with_counts, broadcast_if_small(save_result(limits)), GROUP, "left"
        )
        .withColumn(
            "broken_rules", F.array_compact(F.array(*map(flag_violation, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )
    return passthrough.restore(
        evaluated, *COUNT_COLUMNS, "base_failed", "broken_rules", "kept"
    )


def build_quality_sketches(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per language, source and rule, for reuse with later batches."""
    return _build_rule_sketches(
        _compute_text_metrics(with_document_key(documents, **_group_columns()).rows),
        rules,
    )


def compute_quality_limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence_spreads: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute ``limits``, a map of rule name to lower and upper limit, per language and source.

    Groups with too few documents fall back to the merged sketch of their language, then the corpus.
    """

    def estimate_quartiles(level: str, keys: Sequence[str]) -> DataFrame:
        estimates = estimate_quantiles(
            merge_sketches(sketches, keys), keys, {"low": 0.25, "high": 0.75}
        )
        return estimates.select(*keys, F.struct("count", "low", "high").alias(level))

    level_quartiles = estimate_quartiles("own", [*GROUP, "rule"])
    for level, keys in (("language", ["lang", "rule"]), ("corpus", ["rule"])):
        level_quartiles = join_null_safe(
            level_quartiles, estimate_quartiles(level, keys), keys
        )
    quartiles = (
        F.when(F.col("own.count") >= min_group_documents, F.col("own"))
        .when(F.col("language.count") >= min_group_documents, F.col("language"))
        .otherwise(F.col("corpus"))
    )

    def build_limits(rule: QualityRule) -> Column:
        margin = fence_spreads * F.greatest(
            quartiles["high"] - quartiles["low"], F.lit(rule.least_spread)
        )
        lower = quartiles["low"] - margin if rule.has_lower_limit else F.lit(0.0)
        limits = F.struct(
            lower.alias("lower"), (quartiles["high"] + margin).alias("upper")
        )
        return F.when(F.col("rule") == rule.name, limits)

    entry = F.struct("rule", F.coalesce(*map(build_limits, rules)))
    return level_quartiles.groupBy(*GROUP).agg(
        F.map_from_entries(F.collect_list(entry)).alias("limits")
    )


def _group_columns() -> dict[str, Column]:
    return {name: F.col(name).cast("string") for name in GROUP}


def _build_rule_sketches(metrics: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    by_rule = F.create_map(
        *(part for rule in rules for part in (F.lit(rule.name), rule.value()))
    )
    values = F.explode(F.when(~F.col("base_failed"), by_rule)).alias("rule", "value")
    return build_sketches(metrics.select(*GROUP, values), [*GROUP, "rule"], "value")


def _compute_text_metrics(documents: DataFrame) -> DataFrame:
    text = F.col("text")

    def count_matching_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def compute_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matching_chars(r"[#*$%&|<>]+"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
        }
        return F.struct(
            *(values[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return documents.select(
        *DOCUMENT_KEY,
        *GROUP,
        F.inline(F.zip_with(F.array(words), F.array(lines), compute_counts))
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting trigram hashes, with the position packed into the low bits, yields a small candidate
    set. Only candidates are sorted by their text, so the count is exact at near-linear cost.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return F.xxhash64(*get_trigram(start)).bitwiseAND(~_POSITION_MASK) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    hashes = F.transform(index_range(F.size(words) - 2), pack_trigram)
    candidates = _values_with_adjacent_match(
        hashes, lambda a, b: a.bitwiseXOR(b).bitwiseAND(~_POSITION_MASK) == 0
    )
    repeated = _values_with_adjacent_match(
        F.transform(candidates, unpack_trigram), lambda a, b: a["run"] == b["run"]
    )
    return bind(F.sort_array(repeated["start"]), count_covered_words)


def _values_with_adjacent_match(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the values and return those that match an adjacent element."""
    return bind(
        F.sort_array(values),
        lambda ordered: F.filter(
            ordered,
            lambda value, i: (
                is_match(value, F.get(ordered, i - 1))
                | is_match(value, F.get(ordered, i + 1))
            ),
        ),
    )
