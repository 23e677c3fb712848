"""Geospatial weather reports: map grids, nearest neighbours, coverage regions and rain systems."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.weather import (
    get_latest_city_positions,
    compute_hourly_temperatures,
    filter_geolocated_records,
)
from skyledger.functions.measures import KELVIN
from skyledger.functions.times import HOUR, to_slot_index, slot_start
from skyledger.operators.components import connected_components
from skyledger.operators.filters import all_not_null
from skyledger.operators.joins import join_salted
from skyledger.operators.latest import greatest_per_key
from skyledger.operators.proximity import (
    link_places,
    find_nearest_places,
    find_sites_within,
    with_site,
)
from skyledger.sources.datasets import read_table
from skyledger.workspace import materialize

# A rain cell id bit-packs (hour, latitude, longitude), preserving the tuple's sort order.
_DEGREE_BITS = 9
_HOURS_PER_TILE = 6
# Use only the 13 of a cell's 26 neighbours that sort after it, so each edge is generated once.
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def aggregate_by_grid_cell(
    history: DataFrame, cell_degrees: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate each city's latest weather record into square grid cells of each size."""
    records = filter_geolocated_records(history).where(
        all_not_null("city") & KELVIN.holds("temperature")
    )
    latest_records = greatest_per_key(
        records, ["city"], ["loaded_time", "temperature", "latitude", "longitude"]
    )
    cell_size = F.col("cell_degrees")

    def snap_to_grid(coordinate: str) -> Column:
        return (F.floor(F.col(coordinate) / cell_size) * cell_size).cast("int")

    return (
        latest_records.withColumn("cell_degrees", F.explode(F.lit(list(cell_degrees))))
        .groupBy(
            cell_size,
            snap_to_grid("latitude").alias("cell_south"),
            snap_to_grid("longitude").alias("cell_west"),
        )
        .agg(
            F.count("*").alias("cities"),
            F.avg("latitude").alias("lat"),
            F.avg("longitude").alias("lon"),
            F.avg("temperature").alias("mean_temperature"),
            F.min(F.struct(-F.col("temperature"), "city"))["city"].alias(
                "warmest_city"
            ),
        )
    )


def check_against_neighbours(
    history: DataFrame, max_km: float = 100, tolerance: float = 3.0001
) -> DataFrame:
    """Compare each city's hourly temperature with its neighbours' inverse-distance-weighted mean.

    Sums are aggregated per site and include the city's own value at weight 1, which is subtracted
    afterwards.
    """
    cities = materialize(with_site(get_latest_city_positions(history)))
    hourly_temps = materialize(
        compute_hourly_temperatures(history).join(cities, "city")
    )
    site_totals = hourly_temps.groupBy(F.col("site").alias("other"), "hour_start").agg(
        F.count("*").alias("cities"), F.sum("mean_temperature").alias("total")
    )
    weight = 1 / F.greatest("distance_km", F.lit(1.0))
    site_pairs = materialize(
        find_sites_within(cities.select("site").distinct(), max_km)
    )
    neighbour_totals = (
        expand_by_hour(site_pairs, site_totals)
        .groupBy("site", "hour_start")
        .agg(
            (F.sum("cities") - 1).alias("neighbours"),
            F.sum(weight * F.col("cities")).alias("weights"),
            F.sum(weight * F.col("total")).alias("weighted"),
        )
    )
    observed = F.col("mean_temperature")
    estimate = F.when(
        F.col("neighbours") > 0, (F.col("weighted") - observed) / (F.col("weights") - 1)
    )
    return hourly_temps.join(neighbour_totals, ["site", "hour_start"]).select(
        "city",
        "hour_start",
        observed,
        "neighbours",
        estimate.alias("estimate"),
        F.coalesce(F.abs(observed - estimate) > tolerance, F.lit(False)).alias(
            "suspect"
        ),
    )


def expand_by_hour(site_pairs: DataFrame, hourly_totals: DataFrame) -> DataFrame:
    """Join site pairs to hourly totals on ``other``, salting to reduce skew in dense areas."""
    return join_salted(site_pairs, hourly_totals, ["other"], spread_by="site")


def find_coverage_regions(history: DataFrame, max_km: float = 100) -> DataFrame:
    """Group nearby cities into connected components, each named after the city that sorts first."""
    cities = materialize(
        link_places(materialize(get_latest_city_positions(history)), max_km)
    )
    regions = cities.groupBy("component").agg(
        F.min("city").alias("region"), F.count("*").alias("region_cities")
    )
    return cities.join(regions, "component").select(
        "city", "region", "region_cities", "links"
    )


def track_rain_systems(history: DataFrame) -> DataFrame:
    """Find connected components of rain reports on a 1 hour x 1 degree x 1 degree grid.

    The grid bounds the number of edges per hour regardless of report volume, so the component
    search can safely be partitioned into tiles of a few hours.
    """
    rain_records = filter_geolocated_records(history).where(
        F.col("weather_description").rlike("(?i)rain")
    )
    cell_id = _encode_cell(
        to_slot_index(F.col("loaded_time"), HOUR),
        F.floor("latitude"),
        F.floor("longitude"),
    )
    report_counts = materialize(
        rain_records.groupBy(cell_id.alias("node"), "city").count()
    )

    cells = report_counts.select("node").distinct()
    hour, lat, lon = _decode_cell(F.col("node"))
    offset = F.col("step")
    offsets = F.expr(
        f"array({', '.join(f'array{delta}' for delta in _FORWARD_NEIGHBOUR_OFFSETS)})"
    )
    edges = (
        cells.withColumn("step", F.explode(offsets))
        .select(
            F.col("node").alias("a"),
            _encode_cell(hour + offset[0], lat + offset[1], lon + offset[2]).alias("b"),
            F.floor(hour / _HOURS_PER_TILE).alias("tile"),
        )
        .join(cells.toDF("b"), "b", "left_semi")
    )
    systems = (
        report_counts.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("origin"))
        .agg(
            slot_start(F.max(hour), HOUR).alias("last_hour"),
            F.count_distinct("node").alias("cells"),
            F.sum("count").alias("records"),
            F.count_distinct("city").alias("cities"),
        )
    )
    first_hour, origin_lat, origin_lon = _decode_cell(F.col("origin"))
    return systems.select(
        slot_start(first_hour, HOUR).alias("first_hour"),
        origin_lat.cast("int").alias("origin_lat"),
        origin_lon.cast("int").alias("origin_lon"),
        *systems.columns[1:],
    )


def weather_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current weather map at three zoom levels."""
    return aggregate_by_grid_cell(read_table(spark, data_dir, "weather_history"))


def city_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's three nearest neighbours within 300 km, as fallbacks if its feed fails."""
    cities = materialize(
        get_latest_city_positions(read_table(spark, data_dir, "weather_history"))
    )
    return find_nearest_places(cities, "city", count=3, max_km=300)


def weather_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly temperatures with those of nearby cities to detect faulty feeds."""
    return check_against_neighbours(read_table(spark, data_dir, "weather_history"))


def city_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the polled cities into contiguous coverage regions."""
    return find_coverage_regions(read_table(spark, data_dir, "weather_history"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the origin, time span and extent of each rain system."""
    return track_rain_systems(read_table(spark, data_dir, "weather_history"))


def _encode_cell(hour: Column, lat: Column, lon: Column) -> Column:
    hour_lat = F.shiftleft(hour, _DEGREE_BITS) + lat + 90
    return F.shiftleft(hour_lat, _DEGREE_BITS) + F.pmod(lon + 180, F.lit(360))


def _decode_cell(cell_id: Column) -> tuple[Column, Column, Column]:
    hour_lat = F.shiftright(cell_id, _DEGREE_BITS)
    modulus = 1 << _DEGREE_BITS
    return (
        F.shiftright(hour_lat, _DEGREE_BITS),
        hour_lat % modulus - 90,
        cell_id % modulus - 180,
    )
