"""Jobs that bring rides and fares together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import session_starts
from eventide.plans.fares import FARE_PARSE_SQL, fare_rows, one_fare_per_ride
from eventide.plans.rides import RIDE_PARSE_SQL, ride_dedupe

RIDE_ONLY = ["end_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"]
FARE_ONLY = ["payment_type", "tip", "tolls", "total_fare"]
SHARED = ["taxi_id", "driver_id", "start_time"]


def ride_fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ride id found in either feed, with what both say about it.

    ``status`` is ``matched``, ``no_fare`` or ``no_ride``. Taxi, driver and start time come from
    the ride where there is one. Both sides are reduced to one row per ride before the join, so it
    can't multiply rows.
    """
    rides = ride_dedupe(spark, data_dir).select("ride_id", *SHARED, *RIDE_ONLY, F.lit(True).alias("_ride"))
    fares = one_fare_per_ride(fare_rows(spark, data_dir)).select(
        "ride_id", *[F.col(c).alias("_fare_" + c) for c in SHARED], *FARE_ONLY, F.lit(True).alias("_fare"))
    has_ride, has_fare = F.col("_ride").isNotNull(), F.col("_fare").isNotNull()
    status = F.when(has_ride & has_fare, "matched").when(has_ride, "no_fare").otherwise("no_ride")
    return rides.join(fares, "ride_id", "full").select(
        "ride_id", status.alias("status"),
        *[F.when(has_ride, F.col(c)).otherwise(F.col("_fare_" + c)).alias(c) for c in SHARED],
        *RIDE_ONLY, *FARE_ONLY)


def driver_shifts(spark: SparkSession, data_dir: str, max_break: str = "4 hours") -> DataFrame:
    """Work shifts of every driver, with their rides and revenue.

    A shift ends when the driver has been without a ride for more than ``max_break``.
    """
    rides = (ride_fare_reconciliation(spark, data_dir).filter("status != 'no_ride'")
             .select("driver_id", "ride_id", "start_time", F.greatest("start_time", "end_time").alias("_busy_until"),
                     "end_time", F.col("total_fare").cast("double").alias("fare"), (F.col("status") == "matched").alias("_paid")))
    shifts = session_starts(rides, "driver_id", ["start_time", "ride_id"], "_busy_until", max_break, "shift_start")
    return shifts.groupBy("driver_id", "shift_start").agg(
        F.max("end_time").alias("shift_end"), F.count(F.lit(1)).alias("rides"), F.count_if("_paid").alias("fares"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("revenue"))


# Reference SQL (DuckDB dialect) stating what the jobs return.
_TRIPS_SQL = f"""
WITH rides AS ({RIDE_PARSE_SQL} SELECT * FROM dedupe),
paid AS ({FARE_PARSE_SQL} SELECT * FROM once),
trips AS (SELECT coalesce(r.ride_id, f.ride_id) AS ride_id,
                 CASE WHEN f.ride_id IS NULL THEN 'no_fare' WHEN r.ride_id IS NULL THEN 'no_ride' ELSE 'matched' END AS status,
                 coalesce(r.taxi_id, f.taxi_id) AS taxi_id, coalesce(r.driver_id, f.driver_id) AS driver_id,
                 coalesce(r.start_time, f.start_time) AS start_time, end_time, start_lon, start_lat, end_lon, end_lat,
                 passenger_cnt, payment_type, tip, tolls, total_fare
          FROM rides r FULL JOIN paid f ON r.ride_id = f.ride_id)
"""
RIDE_FARE_RECONCILIATION_SQL = _TRIPS_SQL + "SELECT * FROM trips"
DRIVER_SHIFTS_SQL = _TRIPS_SQL + """,
before AS (SELECT *, max(greatest(start_time, end_time)) OVER (PARTITION BY driver_id ORDER BY start_time, ride_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM trips WHERE status <> 'no_ride'),
opened AS (SELECT *, max(CASE WHEN busy_until IS NULL OR start_time > busy_until + INTERVAL 4 HOUR THEN start_time END)
                  OVER (PARTITION BY driver_id ORDER BY start_time, ride_id ROWS UNBOUNDED PRECEDING) AS shift_start FROM before)
SELECT driver_id, shift_start, max(end_time) AS shift_end, count(*) AS rides, count(*) FILTER (status = 'matched') AS fares,
       coalesce(sum(total_fare::DOUBLE), 0) AS revenue
FROM opened GROUP BY driver_id, shift_start"""
