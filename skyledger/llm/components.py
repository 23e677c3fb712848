"""Connected components by the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import prepare_for_skew_join
from skyledger.llm.steps import SaveFn


def find_component_roots(input_edges: DataFrame, save: SaveFn) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, its component's minimum node.

    Roots themselves are omitted. Only min aggregations and many-to-one joins are used, so no task
    holds a node's adjacency list, and long chains converge in a logarithmic number of iterations.
    """
    endpoints = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    edges = input_edges.where("a != b").select(*endpoints)
    while not _is_star_forest(edges):
        edges = save(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where("is_high = 1 AND n > 1").isEmpty()
