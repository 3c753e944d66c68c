"""Taxi ride and fare feeds: CSV text lines parsed into typed, validated rows.

A feed line is split on commas with trailing empty fields dropped. Every line
yields exactly one row: either typed values with a null ``reason``, or a
``reason`` saying which check failed first. Valid rows and rejects therefore
always add up to the input, and one scan serves both outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.parsing import (finite, first_failure, parse_float_field, parse_integer,
                                        parse_time, split_once)

RIDE_FIELDS = 11
FARE_FIELDS = 8

RIDE_COLUMNS = ["line_id", "arrival_ts", "ride_id", "is_start", "start_time", "end_time",
                "event_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt",
                "taxi_id", "driver_id"]
FARE_COLUMNS = ["line_id", "arrival_ts", "ride_id", "taxi_id", "driver_id", "start_time",
                "payment_type", "tip", "tolls", "total_fare"]
REJECT_COLUMNS = ["line_id", "source", "line", "reason"]

FEED_LINE_SCHEMA = "line_id bigint, arrival_ts timestamp, source string, line string"

_INT = r"[+-]?[0-9]+"
_NUM = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
# Whole-line shapes of well-formed lines (trailing commas allowed). A line of this
# shape needs only the range checks of the casts; other lines are checked field by field.
RIDE_LINE_SHAPE = "^" + ",".join([_INT, "(START|END)", _TIME, _TIME, _NUM, _NUM, _NUM, _NUM, _INT, _INT, _INT]) + r",*\z"
FARE_LINE_SHAPE = "^" + ",".join([_INT, _INT, _INT, _TIME, "[^,]*", _NUM, _NUM, _NUM]) + r",*\z"


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(line_id, arrival_ts, source, line)`` rows into ride events plus ``reason``.

    Fields: ride_id, ``START``/``END``, the event's own time, the other time, four
    coordinates (empty means 0.0), passenger count (16-bit), taxi_id, driver_id.
    For ``END`` lines the third field is the end time.

    The split, the typed fields and the reason are computed in successive
    projections, so each is evaluated once per line. Lines matching
    ``RIDE_LINE_SHAPE`` are only cast; the others go through the per-field checks.
    """
    split = lines.select("line_id", "arrival_ts", "source", "line",
                         split_once(F.col("line"), ",").alias("_f"),
                         F.col("line").rlike(RIDE_LINE_SHAPE).alias("_shaped"))
    g = [F.get(F.col("_f"), i) for i in range(RIDE_FIELDS)]
    shaped = F.col("_shaped")

    def integer(f, t):
        return F.when(shaped, f.try_cast(t)).otherwise(parse_integer(f, t))

    def number(f):
        return F.when(shaped, F.when(f == "", F.lit(0.0).cast("float")).otherwise(finite(f.try_cast("float")))) \
            .otherwise(parse_float_field(f))

    def time(f):
        return F.when(shaped, f.try_cast("timestamp")).otherwise(parse_time(f))

    typed = split.select(
        "line_id", "arrival_ts", "source", "line", F.size("_f").alias("_n"),
        integer(g[0], "bigint").alias("ride_id"), g[1].alias("_tag"),
        time(g[2]).alias("_own"), time(g[3]).alias("_other"),
        *[number(g[i]).alias(name) for i, name in
          zip(range(4, 8), ("start_lon", "start_lat", "end_lon", "end_lat"))],
        integer(g[8], "smallint").alias("passenger_cnt"),
        integer(g[9], "bigint").alias("taxi_id"),
        integer(g[10], "bigint").alias("driver_id"))
    c = F.col
    reason = first_failure([
        (c("_n") == RIDE_FIELDS, "field_count"),
        (c("ride_id").isNotNull(), "number"),
        (c("_tag").isin("START", "END"), "tag"),
        (c("_own").isNotNull() & c("_other").isNotNull(), "time"),
        (c("start_lon").isNotNull(), "number"), (c("start_lat").isNotNull(), "number"),
        (c("end_lon").isNotNull(), "number"), (c("end_lat").isNotNull(), "number"),
        (c("passenger_cnt").isNotNull(), "number"),
        (c("taxi_id").isNotNull(), "number"),
        (c("driver_id").isNotNull(), "number"),
    ])
    is_start = c("_tag") == "START"
    return typed.select(
        "line_id", "arrival_ts", "source", "line", "ride_id", is_start.alias("is_start"),
        F.when(is_start, c("_own")).otherwise(c("_other")).alias("start_time"),
        F.when(is_start, c("_other")).otherwise(c("_own")).alias("end_time"),
        c("_own").alias("event_time"),
        "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id",
        reason.alias("reason"))


def parse_fare_lines(lines: DataFrame) -> DataFrame:
    """Parse fare lines: ride_id, taxi_id, driver_id, start time, payment type (kept
    as written), tip, tolls and total fare (empty means 0.0). A line whose empty total
    was dropped as a trailing field has 7 fields and is rejected."""
    split = lines.select("line_id", "arrival_ts", "source", "line",
                         split_once(F.col("line"), ",").alias("_f"),
                         F.col("line").rlike(FARE_LINE_SHAPE).alias("_shaped"))
    g = [F.get(F.col("_f"), i) for i in range(FARE_FIELDS)]
    shaped = F.col("_shaped")

    def integer(f):
        return F.when(shaped, f.try_cast("bigint")).otherwise(parse_integer(f, "bigint"))

    def number(f):
        return F.when(shaped, F.when(f == "", F.lit(0.0).cast("float")).otherwise(finite(f.try_cast("float")))) \
            .otherwise(parse_float_field(f))

    typed = split.select(
        "line_id", "arrival_ts", "source", "line", F.size("_f").alias("_n"),
        *[integer(g[i]).alias(name) for i, name in enumerate(("ride_id", "taxi_id", "driver_id"))],
        F.when(shaped, g[3].try_cast("timestamp")).otherwise(parse_time(g[3])).alias("start_time"),
        g[4].alias("payment_type"),
        *[number(g[i]).alias(name) for i, name in zip(range(5, 8), ("tip", "tolls", "total_fare"))])
    c = F.col
    reason = first_failure(
        [(c("_n") == FARE_FIELDS, "field_count")]
        + [(c(n).isNotNull(), "number") for n in ("ride_id", "taxi_id", "driver_id")]
        + [(c("start_time").isNotNull(), "time")]
        + [(c(n).isNotNull(), "number") for n in ("tip", "tolls", "total_fare")])
    return typed.select(*[x for x in typed.columns if x != "_n"], reason.alias("reason"))


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def strict(parsed: DataFrame) -> DataFrame:
    """Fail the job on the first invalid line instead of quarantining it."""
    return parsed.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(),
               F.raise_error(F.concat(F.lit("Invalid record ("), F.col("reason"),
                                      F.lit("): "), F.col("line"))).cast("string")))


def ride_events(lines: DataFrame) -> DataFrame:
    """Valid ride events of a feed, typed."""
    return valid_rows(parse_ride_lines(lines), RIDE_COLUMNS)


def fares(lines: DataFrame) -> DataFrame:
    """Valid fares of a feed, typed."""
    return valid_rows(parse_fare_lines(lines), FARE_COLUMNS)


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw feed files as feed lines; gzip files are decompressed. ``path`` is a file, a folder or a pattern.

    ``line_id`` numbers the lines of all files from 1, files by modification time and path. It depends neither on
    how Spark splits the files nor on its settings, and stays when newer files are added. ``source`` is the
    file's name and ``arrival_ts`` the time at which the file was completed.

    Every split of a file is counted first, so the files are read twice. A gzip file is one split.
    """
    split = ["_modified", "_path", "_start"]
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("source"),
        F.col("_metadata.file_modification_time").alias("_modified"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_at"))
    sizes = lines.groupBy(*split).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*split, (F.coalesce(before, F.lit(0)) + 1 - F.col("_first")).alias("_shift"))  # a row per split
    return (lines.join(F.broadcast(starts), split)
            .select((F.col("_at") + F.col("_shift")).alias("line_id"), F.col("_modified").alias("arrival_ts"), "source", "line"))


def write_ingest(parsed: DataFrame, out_dir: str, columns: list[str]) -> tuple[str, str]:
    """Write valid rows and rejects in one pass over the input.

    The rows are split by a ``status`` partition column, so the feed is scanned and
    parsed once. Returns the folders of the typed table and of the quarantine.
    Overwriting makes a retried run leave the same result.
    """
    keep = list(dict.fromkeys(columns + REJECT_COLUMNS))
    valid = F.col("reason").isNull()
    # Each side keeps only its own columns; the others are written as nulls.
    side = [F.col(c) if (c in columns and c in REJECT_COLUMNS) else
            F.when(valid if c in columns else ~valid, F.col(c)).alias(c) for c in keep]
    (parsed
     .select(*side, F.when(valid, "valid").otherwise("rejected").alias("status"))
     .write.mode("overwrite").partitionBy("status").parquet(out_dir))
    return f"{out_dir}/status=valid", f"{out_dir}/status=rejected"


def read_ingested(spark: SparkSession, out_dir: str, parsed: DataFrame, status: str,
                  columns: list[str]) -> DataFrame:
    """Read one side (``valid`` or ``rejected``) of :func:`write_ingest`.

    The schema is given, so a side with no rows reads as an empty DataFrame, and the
    ``status`` filter prunes the other side's folder from the scan.
    """
    keep = list(dict.fromkeys(columns + REJECT_COLUMNS))
    fields = [parsed.schema[c] for c in keep]
    schema = ", ".join(f"`{fl.name}` {fl.dataType.simpleString()}" for fl in fields)
    return (spark.read.schema(schema + ", status string").parquet(out_dir)
            .filter(F.col("status") == status).select(*columns))


def event_point(df: DataFrame) -> tuple[Column, Column]:
    """An event's own location: the pickup for START, the drop-off for END."""
    lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    return lon, lat
