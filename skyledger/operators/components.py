"""Connected components for graphs with spatial or temporal locality."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import materialize

_MERGED_TILE_BITS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its connected component.

    ``edges`` has the columns ``a``, ``b`` and ``tile``. Each tile is labelled within one task.
    Nodes with different labels in different tiles define a much smaller boundary graph, which is
    solved recursively with 64 tiles merged into one. Recursion depth is logarithmic in the number
    of tiles and independent of path length. Any non-negative tile IDs give a correct result, but
    for good performance adjacent tiles need adjacent IDs and the caller must bound the number of
    edges per tile.
    """
    labels = materialize(
        edges.groupBy("tile")
        .applyInPandas(_label_tile_components, "node long, label long, tile long")
        .groupBy("node")
        .agg(
            F.min("label").alias("component"),
            F.collect_set("label").alias("labels"),
            F.min("tile").alias("tile"),
        )
    )
    boundary_edges = labels.select(
        F.col("component").alias("a"),
        F.explode("labels").alias("b"),
        F.shiftright("tile", _MERGED_TILE_BITS).alias("tile"),
    ).where("a != b")
    if boundary_edges.isEmpty():
        return labels.select("node", "component")
    merged_labels = connected_components(boundary_edges.distinct()).toDF(
        "component", "merged"
    )
    return labels.join(merged_labels, "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def _label_tile_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label one tile's components using vectorized union-find with path compression."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pd.DataFrame(
        {"node": nodes, "label": nodes[parent], "tile": edges["tile"].iloc[0]}
    )
