"""Alerts for rides that should have ended, as a restartable stream that follows arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import exclusive_prefix_max
from eventide.operators.windows import arrival_watermarks
from eventide.plans.rides import RIDE_PARSE_SQL, WATERMARK_DELAY_S
from eventide.session import run_dir
from eventide.streaming.late import follow_arrivals
from eventide.streaming.snapshots import Snapshots, latest_batch

RIDE_STATE = ("ride_id bigint, start struct<arrival_ts:timestamp, line_id:bigint, taxi_id:bigint, driver_id:bigint, "
              "start_time:timestamp>, ended timestamp")
ALERT_SCHEMA = "ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, alert_ts timestamp"


def first_arrival_past(deadlines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For each distinct ``deadline``, the first ``arrival_ts`` whose ``watermark`` is at or after it; null if none is.

    Deadlines and watermarks are put in one order, latest first, so that each deadline looks back on the
    watermarks that pass it.
    """
    passed = (arrivals.filter("watermark IS NOT NULL").groupBy("watermark").agg(F.min("arrival_ts").alias("arrival_ts"))
              .select((-2 * F.unix_micros("watermark")).alias("_order"), (-F.unix_micros("arrival_ts")).alias("_value"),
                      F.lit(None).cast("timestamp").alias("deadline")))
    asked = deadlines.select("deadline").distinct().select(
        (1 - 2 * F.unix_micros("deadline")).alias("_order"), F.lit(None).cast("bigint").alias("_value"), "deadline")
    found = exclusive_prefix_max(passed.unionByName(asked), "_order", "_value", "_latest")
    return found.filter("deadline IS NOT NULL").select("deadline", F.timestamp_micros(-F.col("_latest")).alias("passed_ts"))


def long_ride_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None, max_duration_s: int = 7200) -> DataFrame:
    """One alert for each ride that has no END line ``max_duration_s`` after its start.

    The alert is raised when the first line arrives at which the watermark, 100 s behind the latest event, has passed the
    ride's deadline. An END that arrives later withdraws nothing.

    Between batches the job keeps the rides that are still open. Of settled rides it keeps only the ids, so that
    repeated lines don't open them again.
    """
    out_dir = out_dir or run_dir(spark, "long_ride_alerts")
    open_rides = Snapshots(f"{out_dir}/open", RIDE_STATE)

    def write(events: DataFrame, batch_id: int, watermark: int | None) -> None:
        session = events.sparkSession
        marked = arrival_watermarks(events, "arrival_ts", "event_time", WATERMARK_DELAY_S).checkpoint()
        start = F.struct("arrival_ts", "line_id", "taxi_id", "driver_id", "start_time")
        seen = marked.filter("ride_id IS NOT NULL").select(
            "ride_id", F.when(F.col("is_start"), start).alias("start"), F.when(~F.col("is_start"), F.col("arrival_ts")).alias("ended"))
        rides = (seen.unionByName(open_rides.read(session, batch_id)).groupBy("ride_id")
                 .agg(F.min("start").alias("start"), F.min("ended").alias("ended")))
        if latest_batch(session, f"{out_dir}/settled", batch_id) is not None:
            settled = session.read.schema("ride_id bigint, batch bigint").parquet(f"{out_dir}/settled").filter(F.col("batch") < batch_id)
            rides = rides.join(settled, "ride_id", "left_anti")
        rides = rides.withColumn("deadline", F.col("start.start_time") + F.expr(f"INTERVAL {max_duration_s} SECONDS")).checkpoint()
        passed = first_arrival_past(rides.filter("deadline IS NOT NULL"), marked)
        last = marked.agg(F.max("arrival_ts").alias("_last"))
        # A ride is settled once its deadline has passed or its end is known. Lines of the last arrival second may still come.
        judged = (rides.join(passed, "deadline", "left").join(F.broadcast(last), how="cross")
                  .withColumn("alert_ts", F.when(F.col("passed_ts").isNotNull(), F.greatest("start.arrival_ts", "passed_ts")))
                  .withColumn("_settled", F.col("alert_ts").isNotNull() | F.coalesce(F.col("ended") < F.col("_last"), F.lit(False)))
                  .checkpoint())
        (judged.filter("alert_ts IS NOT NULL AND (ended IS NULL OR ended >= alert_ts)")
         .select("ride_id", "start.taxi_id", "start.driver_id", "start.start_time", "alert_ts")
         .write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}"))
        judged.filter("_settled").select("ride_id").write.mode("overwrite").parquet(f"{out_dir}/settled/batch={batch_id}")
        open_rides.write(judged.filter("NOT _settled").select("ride_id", "start", "ended"), batch_id)

    follow_arrivals(spark, data_dir, out_dir, ["line_id", "ride_id", "is_start", "start_time", "taxi_id", "driver_id"], write,
                    max_files_per_trigger)
    return spark.read.schema(ALERT_SCHEMA + ", batch bigint").parquet(f"{out_dir}/alerts").drop("batch")


# Reference SQL (DuckDB dialect) stating which alerts are raised.
LONG_RIDE_ALERTS_SQL = RIDE_PARSE_SQL + """,
marks AS (SELECT arrival_ts, max(max(event_time)) OVER (ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 100 SECOND AS watermark FROM events GROUP BY arrival_ts),
starts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrival_ts, line_id) AS rn
                          FROM events WHERE is_start) WHERE rn = 1),
ends AS (SELECT ride_id, min(arrival_ts) AS ended FROM events WHERE NOT is_start GROUP BY ride_id),
alerts AS (SELECT s.ride_id, s.taxi_id, s.driver_id, s.start_time, min(m.arrival_ts) AS alert_ts
           FROM starts s JOIN marks m ON m.arrival_ts >= s.arrival_ts AND m.watermark >= s.start_time + INTERVAL 2 HOUR GROUP BY ALL)
SELECT a.* FROM alerts a LEFT JOIN ends e USING (ride_id) WHERE e.ended IS NULL OR e.ended >= a.alert_ts"""
