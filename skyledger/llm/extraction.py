"""Main-text extraction using per-host consensus on the DOM path of the content.

On a single page, a long comment thread can outscore a short article. Pages from one host share
templates, so each page votes for the path of its best container, and a second pass extracts text
from the consensus paths. Only the votes are shuffled, provided the consensus table is small enough
to broadcast.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    Passthrough,
    prepare_for_skew_join,
    text_of,
    limit_arrow_batch_size,
)
from skyledger.llm.markup import Page
from skyledger.llm.steps import save_result, saved_steps
from skyledger.llm.urls import extract_host
from skyledger.operators.joins import broadcast_if_small

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.2


def find_consensus_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return the ``host``, ``path`` and ``votes`` of paths that meet the per-host vote thresholds.

    Each page votes for an exact path and a generalised one (``is_general``), which can still reach
    consensus when ids and classes vary between pages. A host has at most ``1 / min_share`` paths of
    each kind. Pages without a host or text do not vote.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @F.arrow_udf("array<string>")
    def find_best_paths(htmls: pa.Array) -> pa.Array:
        containers = (Page(html).best() for html in htmls.to_pylist())
        return pa.array(
            (node and node.paths() for node in containers), pa.list_(pa.string())
        )

    page_paths = pages.select(
        extract_host(F.col("url")).alias("host"),
        find_best_paths(text_of("html")).alias("both"),
    )
    vote_counts = (
        page_paths.select("host", F.posexplode("both").alias("kind", "path"))
        .groupBy("host", (F.col("kind") == 1).alias("is_general"), "path")
        .agg(F.count("*").alias("votes"))
    )
    with saved_steps(pages.sparkSession) as save:
        saved_counts = save(vote_counts)
        group_keys = ["host", "is_general"]
        totals = prepare_for_skew_join(
            saved_counts.groupBy(*group_keys).agg(F.sum("votes").alias("turnout"))
        )
        candidates = saved_counts.where(F.col("votes") >= min_votes).join(
            totals, group_keys
        )
        consensus_paths = candidates.where(
            F.col("votes") >= min_share * F.col("turnout")
        )
        return save_result(consensus_paths.drop("turnout"))


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Add ``text``, ``content_path`` and ``by_consensus`` to pages (``url``, ``html``).

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms and
    comments. HTML entities are decoded, and whitespace and block boundaries collapse to single
    spaces. Exact consensus paths are tried before generalised ones, each by descending vote count.
    Ties are broken in reverse alphabetical order, which puts a path before its ancestors.

    A page with no host, or matching none of its host's paths, falls back to its own best container.
    Null or empty HTML produces empty text and a null path. Duplicate rows all vote and are all
    preserved. Existing columns with the output names are overwritten. Empty input produces an empty
    result.
    """
    sort_key = F.struct(~F.col("is_general"), "votes", "path")
    ranked_paths = F.sort_array(F.collect_list(sort_key), asc=False)["path"]
    consensus = (
        find_consensus_paths(pages, min_votes, min_share)
        .groupBy("host")
        .agg(
            F.transform(ranked_paths, lambda path: F.crc32(path.cast("binary"))).alias(
                "paths"
            )
        )
    )

    @F.arrow_udf("text string, content_path string, by_consensus boolean")
    def extract(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        fields = {
            "text": pa.string(),
            "content_path": pa.string(),
            "by_consensus": pa.bool_(),
        }
        return pa.array(
            map(_extract, htmls.to_pylist(), paths.to_pylist()), pa.struct(fields)
        )

    passthrough = Passthrough(
        pages, host=extract_host(F.col("url")), html=text_of("html")
    )
    with_paths = passthrough.rows.join(broadcast_if_small(consensus), "host", "left")
    extracted = with_paths.withColumn("found", extract("html", "paths")).select(
        "*", "found.*"
    )
    return passthrough.restore(extracted, "text", "content_path", "by_consensus")


def _extract(html: str, path_hashes: list[int] | None) -> tuple[str, str | None, bool]:
    page = Page(html)
    consensus_match = page.on_paths(path_hashes or ())
    if container := consensus_match or page.best():
        return (
            page.text_of(container),
            container.paths()[-1],
            consensus_match is not None,
        )
    return "", None, False
