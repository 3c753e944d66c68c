"""Streaming jobs over the feeds.

Each job follows a folder of feed files as a stream (``data_dir`` holding
``<table>*.parquet`` files; new files are picked up by later micro-batches),
keeps its checkpoint and output under ``out_dir``, and returns the output table
as it stands once all available input has been processed. Running a job again
with the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.text import long_enough, space_tokens
from eventide.operators.windows import bucket_counts, top_n_per_group, windows_of_buckets
from eventide.plans.titles import SLIDE_S, WINDOW_S, leaderboard_reports
from eventide.session import run_dir
from eventide.sources import feeds
from eventide.sources.tables import stream_table
from eventide.sources.topics import read_topic
from eventide.streaming.ingest import ingest_stream, read_stream_output
from eventide.streaming.runner import run_available
from eventide.streaming.state import first_arrivals, running_counts_by_batch

TITLE_MESSAGE_SCHEMA = "msg_partition int, msg_offset bigint, msg_ts timestamp, value string"
TEXT_LINE_SCHEMA = "line_id bigint, doc_name string, line_no int, text string"


def _feed(spark: SparkSession, data_dir: str, table: str, max_files: int) -> DataFrame:
    return stream_table(spark, data_dir, table, feeds.FEED_LINE_SCHEMA, max_files)


def ride_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed ride events appended per micro-batch; rejects go to the quarantine side."""
    out_dir = out_dir or run_dir(spark, "ride_stream_ingest")
    ingest_stream(_feed(spark, data_dir, "ride_lines", max_files_per_trigger), feeds.parse_ride_lines,
                  feeds.RIDE_COLUMNS, f"{out_dir}/table", f"{out_dir}/checkpoint")
    return read_stream_output(spark, f"{out_dir}/table", feeds.parse_ride_lines, feeds.RIDE_COLUMNS, "valid")


def fare_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "fare_stream_ingest")
    ingest_stream(_feed(spark, data_dir, "fare_lines", max_files_per_trigger), feeds.parse_fare_lines,
                  feeds.FARE_COLUMNS, f"{out_dir}/table", f"{out_dir}/checkpoint")
    return read_stream_output(spark, f"{out_dir}/table", feeds.parse_fare_lines, feeds.FARE_COLUMNS, "valid")


def _to_parquet(stream: DataFrame, out_dir: str) -> None:
    """Append to a Parquet folder through the file sink, whose commit log makes each
    micro-batch land exactly once."""
    run_available(stream.writeStream.format("parquet").option("path", f"{out_dir}/table")
                  .outputMode("append"), f"{out_dir}/checkpoint")


def title_topic_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy every message with a title into a table, as published and exactly once."""
    out_dir = out_dir or run_dir(spark, "title_topic_ingest")
    messages = stream_table(spark, data_dir, "title_messages", TITLE_MESSAGE_SCHEMA, max_files_per_trigger)
    titles = messages.filter(F.col("value").isNotNull()).select(
        "msg_partition", "msg_offset", "msg_ts", F.col("value").alias("title"))
    _to_parquet(titles, out_dir)
    return spark.read.schema(titles.schema).parquet(f"{out_dir}/table")


def ride_stream_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each ride once, at the first valid line of it to arrive (arrival time, line id)."""
    out_dir = out_dir or run_dir(spark, "ride_stream_dedupe")
    cols = ["ride_id", "line_id", "is_start", "event_time", "arrival_ts", "taxi_id", "driver_id"]
    events = feeds.ride_events(_feed(spark, data_dir, "ride_lines", max_files_per_trigger))
    first_arrivals(events, "ride_id", ["arrival_ts", "line_id"], cols, f"{out_dir}/table",
                   f"{out_dir}/checkpoint")
    schema = ("ride_id bigint, line_id bigint, is_start boolean, event_time timestamp, "
              "arrival_ts timestamp, taxi_id bigint, driver_id bigint, batch bigint")
    return spark.read.schema(schema).parquet(f"{out_dir}/table").select(*cols)


def taxi_running_ride_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of started rides per taxi, one output per valid START line."""
    out_dir = out_dir or run_dir(spark, "taxi_running_ride_counts")
    starts = feeds.ride_events(_feed(spark, data_dir, "ride_lines", max_files_per_trigger)).filter("is_start")
    running_counts_by_batch(starts, "taxi_id", out_dir, f"{out_dir}/checkpoint", out="rides")
    return spark.read.schema("taxi_id bigint, rides bigint, batch bigint").parquet(
        f"{out_dir}/table").select("taxi_id", "rides")


def _text_stream(spark: SparkSession, data_dir: str, max_files: int) -> DataFrame:
    return stream_table(spark, data_dir, "text_lines", TEXT_LINE_SCHEMA, max_files)


def running_word_counts_over_five(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None, threshold: int = 5) -> DataFrame:
    """Streaming running count per word of three or more code points; each running
    count above ``threshold`` is emitted once."""
    out_dir = out_dir or run_dir(spark, "running_word_counts")
    words = (_text_stream(spark, data_dir, max_files_per_trigger)
             .select(F.explode(space_tokens(F.col("text"))).alias("word"))
             .filter(long_enough(F.col("word"))))
    running_counts_by_batch(words, "word", out_dir, f"{out_dir}/checkpoint", out="count", threshold=threshold)
    return spark.read.schema("word string, count bigint, batch bigint").parquet(
        f"{out_dir}/table").select("word", "count")


def word_frequency_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Word frequencies kept in the state store; each micro-batch writes the words it
    changed, into a folder named by its batch id. The current table is the latest
    written count per word."""
    out_dir = out_dir or run_dir(spark, "word_frequency_stream")
    counts = (_text_stream(spark, data_dir, max_files_per_trigger)
              .select(F.explode(space_tokens(F.col("text"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("frequency")))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    run_available(counts.writeStream.outputMode("update").foreachBatch(write_updates),
                  f"{out_dir}/checkpoint")
    updates = spark.read.schema("word string, frequency bigint, batch bigint").parquet(f"{out_dir}/updates")
    return (updates.groupBy("word").agg(F.max_by("frequency", "batch").alias("frequency"))
            .select("word", "frequency"))


def ride_event_counts_stream(events: DataFrame, delay: str = "100 seconds",
                             window: str = "10 seconds") -> DataFrame:
    """Events per tumbling event-time window with a watermark; in append mode a
    window is emitted once the watermark passes its end, and rows arriving for a
    closed window are dropped."""
    return (events.withWatermark("event_time", delay)
            .groupBy(F.window("event_time", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"))


def sliding_top_n_stream(stream: DataFrame, time_col: str, key: str, out_dir: str, checkpoint: str,
                         n: int = 3, delay: str = "100 seconds", size: str = "300 seconds",
                         slide: str = "5 seconds", count_col: str = "count", report=None) -> None:
    """Top ``n`` keys per sliding event-time window, written per micro-batch.

    Counts are kept per (window, key) in the state store; a window is final once the
    watermark passes its end, and all its keys are emitted in the same micro-batch,
    so each batch ranks whole windows (ties by key). ``report``, if given, turns the
    ranked rows of a batch into the rows to write. Output folders are named by batch
    id, so a retried batch rewrites the same rows.
    """
    counts = (stream.withWatermark(time_col, delay)
              .groupBy(F.window(time_col, size, slide).alias("w"), key)
              .agg(F.count(F.lit(1)).alias(count_col)))

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            key, count_col)
        ranked = top_n_per_group(flat, ["window_start"], [F.col(count_col).desc(), F.col(key).asc()], n)
        rows = report(ranked) if report else ranked.drop("window_end")
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    run_available(counts.writeStream.outputMode("append").foreachBatch(rank_batch), checkpoint)


def pickup_hotspots_stream(events: DataFrame, out_dir: str, checkpoint: str, n: int = 3,
                           delay: str = "100 seconds", size: str = "300 seconds",
                           slide: str = "5 seconds") -> None:
    """Top ``n`` pickup cells per sliding window over a stream of ride events."""
    pickups = (events.filter(F.col("is_start") & geo.in_area(F.col("start_lon"), F.col("start_lat")))
               .withColumn("cell_id", geo.cell_id(F.col("start_lon"), F.col("start_lat"))))
    sliding_top_n_stream(pickups, "event_time", "cell_id", out_dir, checkpoint, n, delay, size, slide,
                         count_col="pickups")


def title_leaderboard_stream(messages: DataFrame, out_dir: str, checkpoint: str, n: int = 3,
                             delay: str = "10 minutes", size: str = "300 seconds",
                             slide: str = "5 seconds") -> None:
    """Every slide, a text leaderboard of the ``n`` most frequent titles of the last
    window, from a topic stream of ``(msg_ts, value)``. Late messages within
    ``delay`` still count."""
    titles = messages.filter(F.col("value").isNotNull()).select("msg_ts", F.col("value").alias("title"))
    sliding_top_n_stream(titles, "msg_ts", "title", out_dir, checkpoint, n, delay, size, slide,
                         count_col="messages", report=leaderboard_reports)


def with_arrival_time(stream: DataFrame, name: str = "arrival_ts") -> DataFrame:
    """Stamp a stream's rows with the time at which their micro-batch began.

    Spark notes that time in the checkpoint before it runs the batch, and a repeated batch takes it from there. So a row
    keeps the arrival time of its first reading.
    """
    return stream.withColumn(name, F.current_timestamp())


def title_top3_by_arrival(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None, servers: str | None = None, topic: str = "titles",
                          n: int = 3) -> DataFrame:
    """The leaderboard of titles per 300 s window sliding by 5 s, by when messages arrive and not by their own time.

    Follows the Kafka ``topic`` at ``servers``, or the files of ``title_messages`` if there are none. Each micro-batch
    keeps one count per title; a run with the same ``out_dir`` goes on where the last one stopped.
    """
    out_dir = out_dir or run_dir(spark, "title_top3_by_arrival")
    messages = (read_topic(spark, servers, topic) if servers else
                stream_table(spark, data_dir, "title_messages", TITLE_MESSAGE_SCHEMA, max_files_per_trigger))

    def count(batch: DataFrame, batch_id: int) -> None:
        (bucket_counts(batch, "arrival_ts", ["title"], WINDOW_S, SLIDE_S)
         .write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}"))

    arrived = with_arrival_time(messages.filter(F.col("value").isNotNull()).select(F.col("value").alias("title")))
    run_available(arrived.writeStream.foreachBatch(count), f"{out_dir}/checkpoint")
    buckets = spark.read.schema("_bucket bigint, _lowest bigint, title string, _n bigint, batch bigint").parquet(f"{out_dir}/counts")
    counts = windows_of_buckets(buckets.drop("batch"), ["title"], WINDOW_S, SLIDE_S, "messages")
    return leaderboard_reports(top_n_per_group(counts, ["window_start"], [F.col("messages").desc(), F.col("title").asc()], n))


def pickup_cell_hotspots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = 1, n: int = 3) -> DataFrame:
    """Follow the ride feed and rank pickup cells per 300 s window sliding by 5 s,
    with a 100 s watermark; returns the ranked rows of the windows closed so far."""
    out_dir = out_dir or run_dir(spark, "pickup_cell_hotspots")
    events = feeds.ride_events(_feed(spark, data_dir, "ride_lines", max_files_per_trigger)).select(
        "event_time", "is_start", "start_lon", "start_lat")
    pickup_hotspots_stream(events, f"{out_dir}/table", f"{out_dir}/checkpoint", n)
    schema = "window_start timestamp, cell_id int, pickups bigint, rank int, batch bigint"
    return spark.read.schema(schema).parquet(f"{out_dir}/table").select("window_start", "rank", "cell_id", "pickups")
