"""Jobs over the book-title topic (``title_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import sliding_counts, top_n_per_group
from eventide.session import run_dir
from eventide.sources.tables import read_table
from eventide.sources.topics import messages_to_publish, publish

WINDOW_S = 300
SLIDE_S = 5
# The report's banner lines and the heading "best-selling books:" as the report prints them.
REPORT_HEAD = "=======Start==========\n热销图书列表:\n"
REPORT_TAIL = "}\n========End=======\n"


def title_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_messages",
                      ["msg_partition", "msg_offset", "msg_ts", "value"])


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return (title_messages(spark, data_dir).filter(F.col("value").isNotNull())
            .select(F.col("msg_ts"), F.col("value").alias("title")))


def title_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles(spark, data_dir).groupBy("title").agg(F.count(F.lit(1)).alias("messages"))


def title_sliding_counts(spark: SparkSession, data_dir: str, size_s: int = WINDOW_S,
                         slide_s: int = SLIDE_S) -> DataFrame:
    return sliding_counts(titles(spark, data_dir), "msg_ts", ["title"], size_s, slide_s,
                          out="messages").select("window_start", "window_end", "title", "messages")


def title_window_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    counts = title_sliding_counts(spark, data_dir)
    ranked = top_n_per_group(counts, ["window_start"],
                             [F.col("messages").desc(), F.col("title").asc()], n)
    return ranked.select("window_start", F.col("rank").cast("int"), "title", "messages")


def title_top3_sliding_report(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """One text leaderboard per window: ``COUNT=(TITLE,COUNT)`` entries in rank order."""
    counts = title_sliding_counts(spark, data_dir)
    ranked = top_n_per_group(counts, ["window_start"],
                             [F.col("messages").desc(), F.col("title").asc()], n)
    return leaderboard_reports(ranked)


def leaderboard_reports(ranked: DataFrame) -> DataFrame:
    """One report per window from ranked ``(window_start, window_end, rank, title,
    messages)`` rows; a window holds at most N rows, so its list is bounded."""
    entries = (ranked.groupBy("window_start", "window_end")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "title", "messages"))).alias("e")))
    body = F.array_join(F.transform(F.col("e"), lambda x: F.format_string(
        "%d=(%s,%d)", x["messages"], x["title"], x["messages"])), ", ")
    report = F.concat(F.lit(REPORT_HEAD), F.date_format("window_end", "yyyy-MM-dd HH:mm:ss.S"),
                      F.lit("\n{"), body, F.lit(REPORT_TAIL))
    return entries.select("window_start", "window_end", report.alias("report"))


def title_topic_publish(spark: SparkSession, data_dir: str, servers: str | None = None,
                        topic: str = "titles", out_dir: str | None = None) -> DataFrame:
    """Publish every non-null title as a keyless message, text unchanged.

    With ``servers`` the messages go to the Kafka topic; without, they are written in
    Kafka's row layout to a Parquet folder (``out_dir`` or a fresh run folder), which
    is read back and returned.
    """
    messages = messages_to_publish(title_messages(spark, data_dir), "value")
    if servers:
        publish(messages, servers, topic)
        return messages
    out_dir = out_dir or run_dir(spark, "title_topic")
    publish(messages, servers or "", topic, fmt="parquet", path=out_dir)
    return spark.read.schema("key binary, value string").parquet(out_dir)


# Reference SQL (DuckDB dialect) stating what the title jobs return.
TITLE_TOTALS_SQL = """SELECT value AS title, count(*) AS messages FROM title_messages
WHERE value IS NOT NULL GROUP BY value"""
TITLE_SLIDING_COUNTS_SQL = """
WITH m AS (SELECT value AS title, CAST(floor(epoch_us(msg_ts) / 5000000) AS BIGINT) * 5 AS b
           FROM title_messages WHERE value IS NOT NULL),
w AS (SELECT b - 5 * k AS s, title FROM m, range(60) r(k))
SELECT to_timestamp(s)::TIMESTAMP AS window_start, to_timestamp(s + 300)::TIMESTAMP AS window_end, title,
       count(*) AS messages FROM w GROUP BY ALL"""
TITLE_WINDOW_TOP_N_SQL = """
WITH m AS (SELECT value AS title, CAST(floor(epoch_us(msg_ts) / 5000000) AS BIGINT) * 5 AS b
           FROM title_messages WHERE value IS NOT NULL),
c AS (SELECT b - 5 * k AS s, title, count(*) AS messages FROM m, range(60) r(k) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY messages DESC, title) AS rank FROM c)
SELECT to_timestamp(s)::TIMESTAMP AS window_start, CAST(rank AS INTEGER) AS rank, title, messages
FROM r WHERE rank <= 3"""
TITLE_TOP3_SLIDING_REPORT_SQL = TITLE_WINDOW_TOP_N_SQL.replace(
    "SELECT to_timestamp(s)::TIMESTAMP AS window_start, CAST(rank AS INTEGER) AS rank, title, messages\nFROM r WHERE rank <= 3",
    """SELECT to_timestamp(s)::TIMESTAMP AS window_start, to_timestamp(s + 300)::TIMESTAMP AS window_end,
  '=======Start==========' || chr(10) || '热销图书列表:' || chr(10) || strftime(to_timestamp(s + 300)::TIMESTAMP, '%Y-%m-%d %H:%M:%S') || '.0'
  || chr(10) || '{' || string_agg(messages || '=(' || title || ',' || messages || ')', ', ' ORDER BY rank) || '}' || chr(10)
  || '========End=======' || chr(10) AS report
FROM r WHERE rank <= 3 GROUP BY s""")
TITLE_TOPIC_PUBLISH_SQL = """SELECT CAST(NULL AS BLOB) AS key, value FROM title_messages WHERE value IS NOT NULL"""
TITLE_TOPIC_INGEST_SQL = "SELECT msg_partition, msg_offset, msg_ts, value AS title FROM title_messages WHERE value IS NOT NULL"
