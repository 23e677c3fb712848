"""Geospatial neighbour search using grid joins instead of a cross join.

Places with identical coordinates are first grouped into one site, so they do not inflate the joins.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geometry import (
    AXES,
    arc_to_chord_km,
    chord_distance_km,
    to_grid_cube,
    get_neighbour_cubes,
    get_nearest_cubes,
    length,
    great_circle_distance_km,
    to_cartesian,
)
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_salted
from skyledger.workspace import materialize

_CUBE_DIAGONAL = math.sqrt(3) * (1 + 1e-9)
_MAX_RADIUS_HALVINGS = 24
_TIE_DECIMALS = 7
_AXIS_BITS = 21
_CUBES_PER_TILE_BITS = 5


def with_site(places: DataFrame) -> DataFrame:
    """Replace ``latitude`` and ``longitude`` with a ``site`` struct."""
    coordinate_cols = ("latitude", "longitude")
    return places.withColumn("site", F.struct(*coordinate_cols)).drop(*coordinate_cols)


def find_sites_within(sites: DataFrame, max_km: float) -> DataFrame:
    """Pair each of the distinct ``sites`` with every site within ``max_km``, including itself.

    The result has the columns ``site``, ``other`` and ``distance_km``.
    """
    cube_size = 2 * max_km
    probes = _with_point(sites).withColumn(
        "cube", F.explode(get_nearest_cubes(F.col("point"), cube_size))
    )
    indexed = _rename_as_other(_with_point(sites)).withColumn(
        "cube", to_grid_cube(F.col("other_point"), cube_size)
    )
    pairs = join_salted(probes, indexed, ["cube"], spread_by="site")
    return pairs.select("site", "other", _distance()).where(
        F.col("distance_km") <= max_km
    )


def find_nearest_places(
    places: DataFrame, id_col: str, count: int, max_km: float
) -> DataFrame:
    """Find each place's ``count`` nearest neighbours within ``max_km``, breaking ties by lowest ID.

    The search radius adapts per site: it is halved as long as a grid cube that fits within the
    radius still contains enough places. Dense areas therefore produce as few candidates per site
    as sparse ones, and the result is exact.
    """
    place_sites = with_site(places)
    id_rank = F.row_number().over(Window.partitionBy("site").orderBy(id_col))
    # Only a site's lowest IDs can be nearest neighbours. Keep one extra to allow for the self-match.
    eligible = _with_point(
        place_sites.withColumn("rank", id_rank).where(F.col("rank") <= count + 1)
    )
    eligible = materialize(eligible.drop("rank"))
    levels = eligible.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_RADIUS_HALVINGS)))
    )
    radius = max_km / F.pow(F.lit(2), "level")

    gridded = levels.withColumn(
        "cube", to_grid_cube(F.col("point"), radius / _CUBE_DIAGONAL)
    )
    usable_cubes = (
        gridded.groupBy("level", "cube").count().where(f"count > {count} OR level = 0")
    )
    probes = (
        gridded.join(usable_cubes, ["level", "cube"])
        .groupBy("site", "point")
        .agg(F.max("level").alias("level"))
        .withColumn("cube", F.explode(get_nearest_cubes(F.col("point"), 2 * radius)))
    )
    indexed = _rename_as_other(levels).withColumn(
        "cube", to_grid_cube(F.col("other_point"), 2 * radius)
    )

    distance_window = Window.partitionBy("site").orderBy(
        F.round("distance_km", _TIE_DECIMALS), id_col
    )
    candidate = F.struct("rank", F.col(id_col).alias("neighbour"), "distance_km")
    # The hint prevents a broadcast join: Spark's size estimate ignores the rows exploded per level.
    nearest_by_site = (
        probes.join(indexed.hint("merge"), ["level", "cube"])
        .select("site", id_col, _distance())
        .where(F.col("distance_km") <= max_km)
        .withColumn("rank", F.row_number().over(distance_window))
        .where(F.col("rank") <= count + 1)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list(candidate)).alias("closest"))
    )
    neighbours = F.slice(
        F.filter("closest", lambda c: c["neighbour"] != F.col(id_col)), 1, count
    )
    return (
        place_sites.join(nearest_by_site, "site")
        .select(id_col, F.posexplode(neighbours).alias("index", "other"))
        .select(
            id_col,
            F.expr("index + 1 AS position"),
            "other.neighbour",
            "other.distance_km",
        )
    )


def link_places(places: DataFrame, max_km: float) -> DataFrame:
    """Add ``links`` (neighbour count within ``max_km``) and ``component`` (connected component ID).

    The grid is fine enough that all places in a cube are linked, so components are computed over
    cubes, whose number is bounded regardless of input size. A site matches a whole neighbouring
    cube if the bounding box of that cube's sites is fully in range. Individual sites are compared
    only when the box is partially in range.
    """
    radius = arc_to_chord_km(max_km)
    place_sites = with_site(places)
    sites = _with_point(place_sites.groupBy("site").agg(F.count("*").alias("places")))
    sites = materialize(
        sites.withColumn("cube", to_grid_cube(F.col("point"), radius / _CUBE_DIAGONAL))
    )

    point = F.col("point")
    low = F.col("low")
    high = F.col("high")
    bounding_boxes = sites.groupBy(F.col("cube").alias("other_cube")).agg(
        F.sum("places").alias("reached"),
        F.struct(*[F.min(point[axis]).alias(axis) for axis in AXES]).alias("low"),
        F.struct(*[F.max(point[axis]).alias(axis) for axis in AXES]).alias("high"),
    )
    neighbour_cubes = get_neighbour_cubes(F.col("other_cube"), range(-2, 3))
    nearby_boxes = bounding_boxes.withColumn("cube", F.explode(neighbour_cubes)).hint(
        "merge"
    )
    min_dist = length(
        [F.greatest(low[a] - point[a], point[a] - high[a], F.lit(0)) for a in AXES]
    )
    max_dist = length([F.greatest(point[a] - low[a], high[a] - point[a]) for a in AXES])
    overlaps = sites.join(nearby_boxes, "cube").where(min_dist <= radius)

    edge_cols = ["site", "cube", "other_cube"]
    cube_sites = sites.select("cube", "point", "places").toDF(
        "other_cube", "other_point", "reached"
    )
    partial_overlaps = overlaps.where(max_dist > radius).select(*edge_cols, "point")
    site_matches = join_salted(
        partial_overlaps, cube_sites, ["other_cube"], spread_by="site"
    ).where(chord_distance_km(point, F.col("other_point")) <= radius)
    cube_matches = overlaps.where(max_dist <= radius)
    edges = materialize(
        cube_matches.select(*edge_cols, "reached")
        .union(site_matches.select(*edge_cols, "reached"))
        .groupBy(
            "site",
            _pack_cube_id("cube").alias("a"),
            _pack_cube_id("other_cube").alias("b"),
        )
        .agg(F.sum("reached").alias("reached"))
    )

    tile = F.shiftright("a", 2 * _AXIS_BITS + _CUBES_PER_TILE_BITS).alias("tile")
    components = connected_components(
        edges.where("a <= b").select("a", "b", tile).distinct()
    )
    link_counts = edges.groupBy("site", F.col("a").alias("node")).agg(
        (F.sum("reached") - 1).alias("links")
    )
    return place_sites.join(link_counts.join(components, "node"), "site").drop(
        "site", "node"
    )


def _with_point(sites: DataFrame) -> DataFrame:
    return sites.withColumn(
        "point", to_cartesian(F.col("site.latitude"), F.col("site.longitude"))
    )


def _rename_as_other(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed({"site": "other", "point": "other_point"})


def _distance() -> Column:
    return great_circle_distance_km(F.col("point"), F.col("other_point")).alias(
        "distance_km"
    )


def _pack_cube_id(cube_col: str) -> Column:
    """Pack a cube's three indexes into one non-negative integer, with x in the highest bits."""
    unsigned_indexes = [
        F.col(cube_col)[axis] + (1 << (_AXIS_BITS - 1)) for axis in reversed(AXES)
    ]
    return sum(
        F.shiftleft(index, i * _AXIS_BITS) for i, index in enumerate(unsigned_indexes)
    )
