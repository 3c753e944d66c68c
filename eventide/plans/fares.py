"""Jobs over the fare feed (``fare_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import global_position
from eventide.plans.rides import _sql_float, _sql_int, _sql_time
from eventide.session import run_dir
from eventide.sources import feeds
from eventide.sources.tables import read_table


def fare_lines(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """The feed's lines, from the table or from CSV ``files``."""
    if files:
        return feeds.read_feed_text(spark, files)
    return read_table(spark, data_dir, "fare_lines", ["line_id", "arrival_ts", "source", "line"])


def fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.fares(fare_lines(spark, data_dir))


def fare_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                strict: bool = False, files: str | None = None) -> DataFrame:
    """Parse and validate fares; typed rows and quarantined lines written in one pass.

    ``files`` names a folder or pattern of CSV files, gzip or plain, to read in place of the table ``fare_lines``.
    """
    out_dir = out_dir or run_dir(spark, "fare_ingest")
    parsed = feeds.parse_fare_lines(fare_lines(spark, data_dir, files))
    if strict:
        parsed = feeds.strict(parsed)
    feeds.write_ingest(parsed, out_dir, feeds.FARE_COLUMNS)
    return feeds.read_ingested(spark, out_dir, parsed, "valid", feeds.FARE_COLUMNS)


def fare_ingest_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        files: str | None = None) -> DataFrame:
    """The quarantine of :func:`fare_ingest`: every invalid line with its reason."""
    out_dir = out_dir or run_dir(spark, "fare_ingest")
    parsed = feeds.parse_fare_lines(fare_lines(spark, data_dir, files))
    feeds.write_ingest(parsed, out_dir, feeds.FARE_COLUMNS)
    return feeds.read_ingested(spark, out_dir, parsed, "rejected", feeds.REJECT_COLUMNS)


def render_fare_line(fares: DataFrame) -> DataFrame:
    line = F.concat_ws(",", *[F.col(c).cast("string") for c in ("ride_id", "taxi_id", "driver_id")],
                       F.date_format("start_time", "yyyy-MM-dd HH:mm:ss"), F.col("payment_type"),
                       *[F.col(c).cast("string") for c in ("tip", "tolls", "total_fare")])
    return fares.select("line_id", line.alias("line"))


def fare_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid fares back out as gzip CSV text, one line per fare."""
    out_dir = out_dir or run_dir(spark, "fare_csv_export")
    rendered = render_fare_line(fare_rows(spark, data_dir))
    rendered.select("line").write.mode("overwrite").option("compression", "gzip").text(out_dir)
    return rendered


def one_fare_per_ride(fares: DataFrame) -> DataFrame:
    """Each ride's first fare by arrival time, then line id (partial ``min_by``)."""
    cols = [c for c in feeds.FARE_COLUMNS if c != "ride_id"]
    return (fares.groupBy("ride_id")
            .agg(F.min_by(F.struct(*cols), F.struct("arrival_ts", "line_id")).alias("f"))
            .select("ride_id", *[F.col("f." + c).alias(c) for c in cols]))


def fare_revenue_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    fares = one_fare_per_ride(fare_rows(spark, data_dir))
    return (fares.groupBy(F.date_trunc("hour", "start_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("fares"),
                 F.sum(F.col("tip").cast("double")).alias("tips"),
                 F.sum(F.col("total_fare").cast("double")).alias("revenue")))


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    fares = one_fare_per_ride(fare_rows(spark, data_dir))
    return (fares.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("fares"),
                 F.sum(F.col("tip").cast("double")).alias("tip_total"),
                 F.sum(F.col("total_fare").cast("double")).alias("fare_total")))


def top_drivers_by_fare(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` drivers with the highest revenue; Spark keeps a per-partition top-n
    before merging, so only ``n`` rows per partition reach the final sort."""
    fares = one_fare_per_ride(fare_rows(spark, data_dir))
    per_driver = (fares.groupBy("driver_id")
                  .agg(F.sum(F.col("total_fare").cast("double")).alias("revenue"),
                       F.count(F.lit(1)).alias("fares")))
    top = per_driver.orderBy(F.col("revenue").desc(), F.col("driver_id").asc()).limit(n)
    return global_position(top, [F.col("revenue").desc(), F.col("driver_id").asc()],
                           name="rank", partitions=1).select(
        "driver_id", "revenue", "fares", F.col("rank").cast("int"))


# Reference SQL (DuckDB dialect) stating what the fare jobs return.

FARE_PARSE_SQL = f"""
WITH s AS (SELECT line_id, arrival_ts, source, line, string_split(rtrim(line, ','), ',') AS f
           FROM fare_lines),
parsed AS (SELECT line_id, arrival_ts, source, line, len(f) AS n,
                  {_sql_int('f[1]', 'BIGINT')} AS ride_id, {_sql_int('f[2]', 'BIGINT')} AS taxi_id,
                  {_sql_int('f[3]', 'BIGINT')} AS driver_id, {_sql_time('f[4]')} AS start_time,
                  f[5] AS payment_type, {_sql_float('f[6]')} AS tip, {_sql_float('f[7]')} AS tolls,
                  {_sql_float('f[8]')} AS total_fare
           FROM s),
checked AS (SELECT *, CASE WHEN n <> 8 THEN 'field_count'
                  WHEN ride_id IS NULL OR taxi_id IS NULL OR driver_id IS NULL THEN 'number'
                  WHEN start_time IS NULL THEN 'time'
                  WHEN tip IS NULL OR tolls IS NULL OR total_fare IS NULL THEN 'number' END AS reason
            FROM parsed),
fares AS (SELECT line_id, arrival_ts, ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls,
                 total_fare FROM checked WHERE reason IS NULL),
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrival_ts, line_id) AS rn
                        FROM fares) WHERE rn = 1)
"""
FARE_INGEST_SQL = FARE_PARSE_SQL + "SELECT * FROM fares"
FARE_INGEST_REJECTS_SQL = FARE_PARSE_SQL + "SELECT line_id, source, line, reason FROM checked WHERE reason IS NOT NULL"
FARE_REVENUE_PER_HOUR_SQL = FARE_PARSE_SQL + """SELECT date_trunc('hour', start_time) AS hour_start,
  count(*) AS fares, sum(tip::DOUBLE) AS tips, sum(total_fare::DOUBLE) AS revenue FROM once GROUP BY ALL"""
TIPS_BY_PAYMENT_TYPE_SQL = FARE_PARSE_SQL + """SELECT payment_type, count(*) AS fares,
  sum(tip::DOUBLE) AS tip_total, sum(total_fare::DOUBLE) AS fare_total FROM once GROUP BY ALL"""
TOP_DRIVERS_BY_FARE_SQL = FARE_PARSE_SQL + """SELECT driver_id, revenue, fares, CAST(rank AS INTEGER) AS rank FROM (
  SELECT driver_id, sum(total_fare::DOUBLE) AS revenue, count(*) AS fares,
         row_number() OVER (ORDER BY sum(total_fare::DOUBLE) DESC, driver_id) AS rank
  FROM once GROUP BY driver_id) WHERE rank <= 10"""
