"""Grid and distance jobs over rides inside the service area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.sql import register_geo_functions
from eventide.operators.regression import fit_lines
from eventide.operators.routes import route_cell_counts
from eventide.plans.rides import first_event_per_ride, ride_events

AREA_COLUMNS = ["ride_id", "taxi_id", "start_time", "end_time", "start_lon", "start_lat",
                "end_lon", "end_lat"]


def rides_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ride (first event) whose pickup and drop-off are both in the box."""
    rides = first_event_per_ride(ride_events(spark, data_dir))
    inside = (geo.in_area(F.col("start_lon"), F.col("start_lat"))
              & geo.in_area(F.col("end_lon"), F.col("end_lat")))
    return rides.filter(inside).select(*AREA_COLUMNS)


def _start_cell():
    return geo.cell_id(F.col("start_lon"), F.col("start_lat"))


def _end_cell():
    return geo.cell_id(F.col("end_lon"), F.col("end_lat"))


def _distance():
    return geo.planar_distance_km(F.col("start_lon"), F.col("start_lat"),
                                  F.col("end_lon"), F.col("end_lat"))


def _heading():
    return geo.heading_degrees(F.col("start_lon"), F.col("start_lat"),
                               F.col("end_lon"), F.col("end_lat"))


def pickup_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (rides_in_area(spark, data_dir).groupBy(_start_cell().alias("cell_id"))
            .agg(F.count(F.lit(1)).alias("rides")))


def dropoff_cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = (rides_in_area(spark, data_dir).groupBy(_end_cell().alias("cell_id"))
              .agg(F.count(F.lit(1)).alias("rides")))
    return counts.select("cell_id", "rides",
                         geo.cell_center_lon(F.col("cell_id")).alias("center_lon"),
                         geo.cell_center_lat(F.col("cell_id")).alias("center_lat"))


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_in_area(spark, data_dir).select("ride_id", _distance().alias("distance_km"))


def trip_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_in_area(spark, data_dir).select("ride_id", _heading().alias("heading"))


def cell_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix of rides and mean distance per (pickup, drop-off) cell."""
    return (rides_in_area(spark, data_dir)
            .groupBy(_start_cell().alias("from_cell"), _end_cell().alias("to_cell"))
            .agg(F.count(F.lit(1)).alias("rides"), F.avg(_distance()).alias("mean_distance_km")))


def geo_compat_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    args = (F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    return rides_in_area(spark, data_dir).select(
        "ride_id", geo.compat_distance_km(*args).alias("distance_km"),
        geo.compat_heading(*args).alias("heading"))


def route_cell_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_cell_counts(rides_in_area(spark, data_dir)).select(
        F.col("cell_id").cast("int"), F.col("trips").cast("bigint"))


def route_cells_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_cell_counts(rides_in_area(spark, data_dir), compat=True).select(
        F.col("cell_id").cast("int"), F.col("trips").cast("bigint"))


def sql_geo_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers ``in_area``, ``cell_id`` and ``cell_center`` and applies them in SQL to
    the pickup of every valid START event."""
    register_geo_functions(spark)
    starts = ride_events(spark, data_dir).filter("is_start").select("line_id", "start_lon", "start_lat")
    return starts.select(
        "line_id",
        F.expr("in_area(start_lon, start_lat)").alias("in_area"),
        F.expr("cell_id(start_lon, start_lat)").alias("cell_id"),
        F.expr("cell_center(cell_id(start_lon, start_lat))").alias("center"))


def approx_distinct_taxis_per_cell(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct taxis per pickup cell (sketches merge after
    the shuffle, so no taxi set is ever gathered)."""
    return (rides_in_area(spark, data_dir).groupBy(_start_cell().alias("cell_id"))
            .agg(F.greatest(F.approx_count_distinct("taxi_id", rsd), F.lit(1)).cast("bigint")
                 .alias("taxis")))


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of ride distance from a mergeable quantile
    sketch; the rank error is at most 1/accuracy of the row count."""
    qs = [0.5, 0.9, 0.99]
    dist = trip_distances(spark, data_dir)
    return (dist.agg(F.percentile_approx("distance_km", qs, accuracy).alias("v"))
            .select(F.posexplode("v").alias("i", "distance_km"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    "distance_km"))


def travel_time_features(rides: DataFrame, keep: tuple[str, ...] = ("ride_id",)) -> DataFrame:
    """Duration, distance, drop-off cell and 45-degree direction sector of each ride."""
    return rides.select(
        *keep,
        (F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double").alias("_us"),
        _distance().alias("distance_km"), _end_cell().alias("to_cell"),
        F.floor(_heading() / 45).cast("int").alias("sector")
    ).withColumn("duration_s", F.col("_us") / 1e6).drop("_us")


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of duration on distance per (drop-off cell, sector)."""
    feats = travel_time_features(rides_in_area(spark, data_dir))
    return fit_lines(feats, ["to_cell", "sector"], "distance_km", "duration_s").select(
        "to_cell", "sector", "rides", "intercept", "slope")
