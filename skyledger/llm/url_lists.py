"""Point-in-time matching of captures against URL blocklists and allowlists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import Passthrough, bind, prepare_for_skew_join, index_range
from skyledger.llm.steps import save_result
from skyledger.llm.urls import extract_host, extract_path_segments

_ENTRY_COLUMNS = ["pattern", "list_name", "allows"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a list changelog into entries with ``[valid_from, valid_to)`` validity intervals.

    ``changes`` has ``list_name``, ``pattern`` (a domain, optionally with a path), ``allows`` (true
    to allow, otherwise the entry blocks), ``action`` (``add`` or ``remove``) and ``changed_at``.
    An entry is valid from its addition until its next change, or indefinitely (null ``valid_to``).
    Removals take precedence at equal timestamps. Changes without a host, a timestamp or a known
    action are ignored. Changes are sorted within each day and days are sorted separately, so no
    task has to sort an entry's full history.
    """
    host = extract_host(F.col("pattern"))
    segments = extract_path_segments(F.col("pattern"))
    states = (
        changes.where(F.col("action").isin("add", "remove") & host.isNotNull())
        .where(F.col("changed_at").isNotNull())
        .groupBy(
            F.concat_ws("/", F.regexp_replace(host, r"^\*\.", ""), segments).alias(
                "pattern"
            ),
            "list_name",
            F.coalesce("allows", F.lit(False)).alias("allows"),
            F.col("changed_at").alias("valid_from"),
        )
        .agg(F.every(F.col("action") == "add").alias("is_listed"))
        .withColumn("day", F.to_date("valid_from"))
    )
    first_changes = states.groupBy(*_ENTRY_COLUMNS, "day").agg(
        F.min("valid_from").alias("first")
    )
    next_change = F.lead("first").over(
        Window.partitionBy(*_ENTRY_COLUMNS).orderBy("day")
    )
    day_boundaries = first_changes.select(
        *_ENTRY_COLUMNS, "day", next_change.alias("valid_from")
    )
    day_window = Window.partitionBy(*_ENTRY_COLUMNS, "day").orderBy(
        F.asc_nulls_last("valid_from")
    )
    return (
        states.unionByName(day_boundaries, allowMissingColumns=True)
        .withColumn("valid_to", F.lead("valid_from").over(day_window))
        .where("is_listed")
        .select(*_ENTRY_COLUMNS, "valid_from", "valid_to")
    )


def match_captures_to_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Join captures (``url``, ``fetched_at``) with the list entries active at fetch time.

    An entry matches its domain and all subdomains, with its path as a prefix of whole segments.
    Adds ``lists`` (sorted names of all matching lists), ``blocked`` and ``deciding_pattern`` (the
    match with the longest path, then the longest host). Allow entries win ties. Both timestamp
    columns must have the same type. See ``build_validity_intervals`` for the ``changes`` schema.

    A capture without a host or timestamp matches nothing and is not blocked. All rows are kept,
    including duplicates, and existing columns with the output names are overwritten. Either input
    may be empty.
    """
    intervals = save_result(build_validity_intervals(changes))
    pattern_parts = F.split("pattern", "/")
    path_depth = F.size(pattern_parts) - 1
    host_depth = F.size(F.split(pattern_parts[0], r"\."))
    max_depths = intervals.agg(F.max(path_depth), F.max(host_depth)).first()
    max_segments, max_labels = (depth or 0 for depth in max_depths)

    url = F.col("url")
    target = F.struct(
        extract_host(url).alias("host"),
        F.slice(extract_path_segments(url), 1, max_segments).alias("segments"),
        F.col("fetched_at").alias("time"),
    )
    passthrough = Passthrough(captures, target=target)
    candidates = passthrough.rows.select(
        "target",
        F.to_date("target.time").alias("day"),
        F.explode(_candidate_patterns(F.col("target"), max_labels)).alias("pattern"),
    )
    specificity = F.struct(path_depth, host_depth, "allows", "pattern")
    matches = (
        _join_active_entries(candidates, intervals)
        .groupBy("target")
        .agg(
            F.collect_set("list_name").alias("lists"),
            F.max(specificity).alias("deciding"),
        )
    )
    annotated = passthrough.rows.join(
        prepare_for_skew_join(matches), "target", "left"
    ).withColumns(
        {
            "lists": F.coalesce(F.sort_array("lists"), F.array()),
            "blocked": F.coalesce(~F.col("deciding.allows"), F.lit(False)),
            "deciding_pattern": F.col("deciding.pattern"),
        }
    )
    return passthrough.restore(annotated, "lists", "blocked", "deciding_pattern")


def _candidate_patterns(target: Column, max_labels: int) -> Column:
    """Combine every host suffix with every path prefix, up to the maximum list entry depth."""

    def build_patterns(labels: Column) -> Column:
        def build_domain_patterns(extra_labels: Column) -> Column:
            domain = F.array_join(
                F.slice(labels, -1 - extra_labels, extra_labels + 1), "."
            )
            return F.transform(
                index_range(F.size(target["segments"]) + 1),
                lambda depth: F.concat_ws(
                    "/", domain, F.slice(target["segments"], 1, depth)
                ),
            )

        return F.flatten(
            F.transform(
                index_range(F.least(F.size(labels), F.lit(max_labels))),
                build_domain_patterns,
            )
        )

    return F.when(
        target["host"].isNotNull(), bind(F.split(target["host"], r"\."), build_patterns)
    )


def _join_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Perform an as-of join of candidate patterns with their validity intervals.

    The join key includes the day, so rows of a hot host are compared only to that day's intervals.
    """
    day, time = F.col("day"), F.col("target.time")
    is_open = F.col("valid_to").isNull()
    daily_intervals = (
        candidates.select("pattern", "day")
        .distinct()
        .join(intervals, "pattern")
        .where(
            (F.to_date("valid_from") <= day)
            & (is_open | (day <= F.to_date("valid_to")))
        )
    )
    matches = candidates.join(daily_intervals, ["pattern", "day"])
    return matches.where(
        (F.col("valid_from") <= time) & (is_open | (time < F.col("valid_to")))
    )
