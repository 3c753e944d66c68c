"""Windowed ride counts as restartable streams that follow arrival order.

Spark's own watermark moves once per micro-batch and drops late rows silently. Here a row's
watermark is the largest event time of all rows that arrived before it, minus 100 s, wherever the
micro-batches are cut. For that, each batch leaves two rows behind: the latest event time
at its last arrival time, and the latest one before. The next batch starts from them, even
if it continues the same second.

They also tell the least watermark that any later row can have. Windows that end by then are closed: they are written
once and never read by a later batch. Only the counts of open windows are handed on.

The jobs read all available input and then return each window once, with its final count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.rides import (COUNT_WINDOW_S, HOTSPOT_SLIDE_S, HOTSPOT_WINDOW_S, WATERMARK_DELAY_S, pickup_buckets,
                                  top_pickup_cells, with_lateness)
from eventide.session import run_dir
from eventide.sources import feeds
from eventide.sources.tables import stream_table
from eventide.streaming.runner import run_available
from eventide.streaming.snapshots import Snapshots, latest_batch

SEEN_SCHEMA = "arrival_ts timestamp, event_time timestamp"


def latest_seen(events: DataFrame) -> DataFrame:
    """The latest event time at the last arrival time, and the latest one before it."""
    per_arrival = events.groupBy("arrival_ts").agg(F.max("event_time").alias("event_time"))
    last = per_arrival.agg(F.max("arrival_ts").alias("_last"))
    return (per_arrival.join(F.broadcast(last), how="cross").groupBy(F.col("arrival_ts") == F.col("_last"))
            .agg(F.max("arrival_ts").alias("arrival_ts"), F.max("event_time").alias("event_time"))
            .select("arrival_ts", "event_time"))


def follow_arrivals(spark: SparkSession, data_dir: str, out_dir: str, columns: list[str],
                    write: Callable[[DataFrame, int, int | None], None], max_files_per_trigger: int | None) -> None:
    """Call ``write(events, batch_id, watermark)`` for each micro-batch of the ride feed.

    ``events`` has ``columns``, ``arrival_ts``, ``event_time`` and two more rows with what was seen
    before; these have null in all other columns. No event of a later batch has an earlier watermark than
    ``watermark``, in seconds since 1970; it is None as long as a later event may have none.
    """
    lines = stream_table(spark, data_dir, "ride_lines", feeds.FEED_LINE_SCHEMA, max_files_per_trigger)
    seen = Snapshots(f"{out_dir}/seen", SEEN_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        events = batch.unionByName(seen.read(batch.sparkSession, batch_id), allowMissingColumns=True).checkpoint()
        last = seen.write(latest_seen(events), batch_id).orderBy("arrival_ts").select(F.unix_seconds("event_time")).collect()
        write(events, batch_id, last[0][0] - WATERMARK_DELAY_S if len(last) == 2 else None)  # two rows at most

    events = feeds.ride_events(lines).select("arrival_ts", "event_time", *columns)
    run_available(events.writeStream.foreachBatch(step), f"{out_dir}/checkpoint")


def ride_windows_with_late_events(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Events per 10 s window, and the late events that count in none."""
    out_dir = out_dir or run_dir(spark, "ride_windows")
    open_windows = Snapshots(f"{out_dir}/open", "window_start timestamp, events bigint")
    length = F.expr(f"INTERVAL {COUNT_WINDOW_S} SECONDS")

    def write(events: DataFrame, batch_id: int, watermark: int | None) -> None:
        marked = with_lateness(events).filter(F.col("line_id").isNotNull()).checkpoint()
        (marked.filter("late").select("line_id", "event_time", "window_start", "watermark")
         .write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}"))
        added = marked.filter(~F.col("late")).groupBy("window_start").agg(F.count(F.lit(1)).alias("events"))
        counts = (open_windows.read(events.sparkSession, batch_id).unionByName(added)
                  .groupBy("window_start").agg(F.sum("events").alias("events")).checkpoint())
        closed = F.lit(False) if watermark is None else F.col("window_start") + length <= F.timestamp_seconds(F.lit(watermark))
        counts.filter(closed).write.mode("overwrite").parquet(f"{out_dir}/closed/batch={batch_id}")
        open_windows.write(counts.filter(~closed), batch_id)

    follow_arrivals(spark, data_dir, out_dir, ["line_id"], write, max_files_per_trigger)
    closed = spark.read.schema(open_windows.schema + ", batch bigint").parquet(f"{out_dir}/closed").drop("batch")
    counts = closed.unionByName(open_windows.read(spark)).select("window_start", (F.col("window_start") + length).alias("window_end"), "events")
    late_rows = spark.read.schema(
        "line_id bigint, event_time timestamp, window_start timestamp, watermark timestamp, batch bigint"
    ).parquet(f"{out_dir}/late").drop("batch")
    return counts, late_rows


def ride_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Events per 10 s window, late events left out."""
    return ride_windows_with_late_events(spark, data_dir, out_dir, max_files_per_trigger)[0]


def pickup_cell_top_n_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None, n: int = 3) -> DataFrame:
    """Top pickup cells per 300 s window sliding by 5 s.

    Batches hand on counts per 5 s bucket, each with the first window that it still counts in. A bucket is dropped
    when its last window closes.
    """
    out_dir = out_dir or run_dir(spark, "pickup_cell_top_n")
    open_buckets = Snapshots(f"{out_dir}/buckets", "_bucket bigint, _lowest bigint, cell_id int, _n bigint")

    def write(events: DataFrame, batch_id: int, watermark: int | None) -> None:
        buckets = open_buckets.read(events.sparkSession, batch_id).unionByName(pickup_buckets(events))
        if watermark is not None:
            first_open = F.lit((watermark - HOTSPOT_WINDOW_S) // HOTSPOT_SLIDE_S * HOTSPOT_SLIDE_S + HOTSPOT_SLIDE_S)
            buckets = buckets.checkpoint()
            (top_pickup_cells(buckets.filter(F.col("_lowest") < first_open), n, F.timestamp_seconds(first_open))
             .write.mode("overwrite").parquet(f"{out_dir}/ranks/batch={batch_id}"))
            buckets = buckets.withColumn("_lowest", F.greatest("_lowest", first_open)).filter("_lowest <= _bucket")
        open_buckets.write(buckets.groupBy("_bucket", "_lowest", "cell_id").agg(F.sum("_n").alias("_n")), batch_id)

    follow_arrivals(spark, data_dir, out_dir, ["is_start", "start_lon", "start_lat"], write, max_files_per_trigger)
    last = top_pickup_cells(open_buckets.read(spark), n)
    if latest_batch(spark, f"{out_dir}/ranks", 1 << 62) is None:
        return last
    return last.unionByName(spark.read.schema("window_start timestamp, rank int, cell_id int, pickups bigint, batch bigint")
                            .parquet(f"{out_dir}/ranks").drop("batch"))
