"""Jobs over the taxi ride-event feed (``ride_lines``)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.operators.lookup import nearest_point
from eventide.operators.ordering import global_position
from eventide.operators.windows import arrival_watermarks, bucket_counts, top_n_per_group, windows_of_buckets
from eventide.session import run_dir
from eventide.sources import feeds
from eventide.sources.tables import read_table

WATERMARK_DELAY_S = 100
COUNT_WINDOW_S = 10
HOTSPOT_WINDOW_S = 300
HOTSPOT_SLIDE_S = 5


def ride_lines(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """The feed's lines, from the table or from CSV ``files``."""
    if files:
        return feeds.read_feed_text(spark, files)
    return read_table(spark, data_dir, "ride_lines", ["line_id", "arrival_ts", "source", "line"])


def ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, typed ride events."""
    return feeds.ride_events(ride_lines(spark, data_dir))


def ride_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                strict: bool = False, files: str | None = None) -> DataFrame:
    """Parse and validate the feed; write typed rides and quarantined lines in one pass.

    ``strict`` fails the job on the first invalid line instead. ``files`` names a folder or pattern of CSV files,
    gzip or plain, to read in place of the table ``ride_lines``. Returns the typed table.
    """
    out_dir = out_dir or run_dir(spark, "ride_ingest")
    parsed = feeds.parse_ride_lines(ride_lines(spark, data_dir, files))
    if strict:
        parsed = feeds.strict(parsed)
    feeds.write_ingest(parsed, out_dir, feeds.RIDE_COLUMNS)
    return feeds.read_ingested(spark, out_dir, parsed, "valid", feeds.RIDE_COLUMNS)


def ride_ingest_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        files: str | None = None) -> DataFrame:
    """The quarantine of :func:`ride_ingest`: every invalid line with its reason."""
    out_dir = out_dir or run_dir(spark, "ride_ingest")
    parsed = feeds.parse_ride_lines(ride_lines(spark, data_dir, files))
    feeds.write_ingest(parsed, out_dir, feeds.RIDE_COLUMNS)
    return feeds.read_ingested(spark, out_dir, parsed, "rejected", feeds.REJECT_COLUMNS)


def first_event_per_ride(events: DataFrame) -> DataFrame:
    """One event per ride id: the first by event time, START before END, then line id.

    These three are packed into one number of fixed width. So is every other value, and Spark aggregates them by hash,
    without a sort, both before and after the shuffle. Event times are whole seconds.
    """
    moment = F.unix_seconds("event_time") * 2 + F.when(F.col("is_start"), 0).otherwise(1)
    order = moment.cast("decimal(15,0)") * F.lit(Decimal(1 << 64)) + F.col("line_id")
    return (events.withColumn("_order", order).groupBy("ride_id")
            .agg(*[F.min_by(c, "_order").alias(c) for c in feeds.RIDE_COLUMNS if c != "ride_id"]))


def ride_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_event_per_ride(ride_events(spark, data_dir)).select(
        "ride_id", "line_id", "is_start", "start_time", "end_time", "event_time", "start_lon",
        "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id")


def ride_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid events numbered by event time, START before END, ride id, line id."""
    events = ride_events(spark, data_dir).select("line_id", "ride_id", "is_start", "event_time")
    order = [F.col("event_time"), ~F.col("is_start"), F.col("ride_id"), F.col("line_id")]
    return global_position(events, order).select(
        "line_id", "ride_id", "is_start", "event_time", "position")


def render_ride_line(events: DataFrame) -> DataFrame:
    """(line_id, line): the event as the 11-field CSV line the parser reads back."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    own = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    other = F.when(F.col("is_start"), F.col("end_time")).otherwise(F.col("start_time"))
    line = F.concat_ws(",",
                       F.col("ride_id").cast("string"),
                       F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")),
                       F.date_format(own, fmt), F.date_format(other, fmt),
                       *[F.col(c).cast("string") for c in ("start_lon", "start_lat", "end_lon", "end_lat")],
                       F.col("passenger_cnt").cast("string"), F.col("taxi_id").cast("string"),
                       F.col("driver_id").cast("string"))
    return events.select("line_id", line.alias("line"))


def ride_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid events back out as gzip CSV text, one line per event."""
    out_dir = out_dir or run_dir(spark, "ride_csv_export")
    rendered = render_ride_line(ride_events(spark, data_dir))
    rendered.select("line").write.mode("overwrite").option("compression", "gzip").text(out_dir)
    return rendered


def with_lateness(events: DataFrame) -> DataFrame:
    """Add each event's 10 s window, the watermark when it arrived, and whether that had closed the window."""
    start = F.timestamp_seconds(
        F.floor(F.unix_micros("event_time") / F.lit(COUNT_WINDOW_S * 1_000_000)) * COUNT_WINDOW_S)
    marked = arrival_watermarks(events, "arrival_ts", "event_time", WATERMARK_DELAY_S)
    late = F.coalesce(start + F.expr(f"INTERVAL {COUNT_WINDOW_S} SECONDS") <= F.col("watermark"),
                      F.lit(False))
    return marked.withColumn("window_start", start).withColumn("late", late)


def late_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events that arrived after the 100 s watermark closed their 10 s window."""
    events = ride_events(spark, data_dir).select("line_id", "arrival_ts", "event_time")
    return (with_lateness(events).filter("late")
            .select("line_id", "event_time", "window_start", "watermark"))


def ride_event_counts_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 10 s event-time window, late events dropped as the stream would."""
    events = ride_events(spark, data_dir).select("line_id", "arrival_ts", "event_time")
    return (with_lateness(events).filter(~F.col("late"))
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("events"))
            .select("window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {COUNT_WINDOW_S} SECONDS")).alias("window_end"),
                    "events"))


def pickup_buckets(events: DataFrame) -> DataFrame:
    """Pickups per 5 s bucket and cell. A START event counts only in those of its windows that
    were still open (end after the watermark) when it arrived."""
    marked = arrival_watermarks(events, "arrival_ts", "event_time", WATERMARK_DELAY_S)
    pickups = marked.filter(F.col("is_start") & geo.in_area(F.col("start_lon"), F.col("start_lat")))
    wm_s = F.floor(F.unix_micros("watermark") / F.lit(1_000_000))
    first_open = (F.floor((wm_s - HOTSPOT_WINDOW_S) / F.lit(HOTSPOT_SLIDE_S)) + 1) * HOTSPOT_SLIDE_S
    counted = pickups.select("event_time",
                             geo.cell_id(F.col("start_lon"), F.col("start_lat")).alias("cell_id"),
                             first_open.cast("bigint").alias("first_open"))
    return bucket_counts(counted, "event_time", ["cell_id"], HOTSPOT_WINDOW_S, HOTSPOT_SLIDE_S, F.col("first_open"))


def top_pickup_cells(buckets: DataFrame, n: int, before: Column | None = None) -> DataFrame:
    """The ``n`` cells with the most pickups in every 300 s window sliding by 5 s, or in those that start ``before``."""
    counts = windows_of_buckets(buckets, ["cell_id"], HOTSPOT_WINDOW_S, HOTSPOT_SLIDE_S, "pickups")
    if before is not None:
        counts = counts.filter(F.col("window_start") < before)
    ranked = top_n_per_group(counts, ["window_start"],
                             [F.col("pickups").desc(), F.col("cell_id").asc()], n)
    return ranked.select("window_start", F.col("rank").cast("int"), "cell_id", "pickups")


def pickup_cell_sliding_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top pickup cells per sliding window, late events dropped as the stream would."""
    events = ride_events(spark, data_dir).select("arrival_ts", "event_time", "is_start", "start_lon", "start_lat")
    return top_pickup_cells(pickup_buckets(events), n)


def _own_point_in_area(events: DataFrame) -> DataFrame:
    lon, lat = feeds.event_point(events)
    return (events.withColumn("_lon", lon).withColumn("_lat", lat)
            .filter(geo.in_area(F.col("_lon"), F.col("_lat"))))


def busy_cells_per_hour(spark: SparkSession, data_dir: str, min_events: int = 5) -> DataFrame:
    """Departures (START) or arrivals (END) per hour and cell, at or above ``min_events``."""
    events = _own_point_in_area(ride_events(spark, data_dir))
    return (events.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"),
                           geo.cell_id(F.col("_lon"), F.col("_lat")).alias("cell_id"),
                           "is_start")
            .agg(F.count(F.lit(1)).alias("events"))
            .filter(F.col("events") >= min_events))


def distance_to_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event inside the area, the nearest landmark and its distance."""
    events = _own_point_in_area(ride_events(spark, data_dir))
    landmarks = read_table(spark, data_dir, "landmarks", ["landmark_id", "lon", "lat"])
    near = nearest_point(events.select("line_id", "_lon", "_lat"), F.col("_lon"), F.col("_lat"),
                         landmarks, key="line_id")
    return near.select("line_id", F.col("nearest_id").alias("landmark_id"),
                       F.col("nearest_km").alias("distance_km"))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the ride jobs return; tests compare the jobs with it.
INT_RE = "[+-]?[0-9]+"
DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _sql_int(f: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '{INT_RE}') THEN TRY_CAST({f} AS {t}) END"


def _sql_float(f: str) -> str:
    return (f"CASE WHEN {f} = '' THEN CAST(0 AS FLOAT) WHEN regexp_full_match({f}, '{DEC_RE}') "
            f"OR {f} = 'NaN' THEN TRY_CAST({f} AS FLOAT) END")


def _sql_time(f: str) -> str:
    return (f"CASE WHEN regexp_full_match({f}, '{TIME_RE}') "
            f"THEN try_strptime({f}, '%Y-%m-%d %H:%M:%S') END")


RIDE_PARSE_SQL = f"""
WITH s AS (SELECT line_id, arrival_ts, source, line, string_split(rtrim(line, ','), ',') AS f
           FROM ride_lines),
t AS (SELECT line_id, arrival_ts, source, line, len(f) AS n, {_sql_int('f[1]', 'BIGINT')} AS ride_id,
             f[2] AS tag, {_sql_time('f[3]')} AS t3, {_sql_time('f[4]')} AS t4,
             {_sql_float('f[5]')} AS c5, {_sql_float('f[6]')} AS c6, {_sql_float('f[7]')} AS c7,
             {_sql_float('f[8]')} AS c8, {_sql_int('f[9]', 'SMALLINT')} AS pc,
             {_sql_int('f[10]', 'BIGINT')} AS taxi, {_sql_int('f[11]', 'BIGINT')} AS driver
      FROM s),
parsed AS (SELECT *, CASE WHEN n <> 11 THEN 'field_count' WHEN ride_id IS NULL THEN 'number'
                   WHEN tag IS NULL OR tag NOT IN ('START', 'END') THEN 'tag'
                   WHEN t3 IS NULL OR t4 IS NULL THEN 'time'
                   WHEN c5 IS NULL OR c6 IS NULL OR c7 IS NULL OR c8 IS NULL OR pc IS NULL
                        OR taxi IS NULL OR driver IS NULL THEN 'number' END AS reason
           FROM t),
events AS (SELECT line_id, arrival_ts, ride_id, tag = 'START' AS is_start,
                  CASE WHEN tag = 'START' THEN t3 ELSE t4 END AS start_time,
                  CASE WHEN tag = 'START' THEN t4 ELSE t3 END AS end_time, t3 AS event_time,
                  c5 AS start_lon, c6 AS start_lat, c7 AS end_lon, c8 AS end_lat,
                  pc AS passenger_cnt, taxi AS taxi_id, driver AS driver_id
           FROM parsed WHERE reason IS NULL),
dedupe AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id
                          ORDER BY event_time, NOT is_start, line_id) AS rn FROM events) WHERE rn = 1),
area AS (SELECT * FROM dedupe
         WHERE NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat)
           AND CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
           AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
           AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
           AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0)
"""

RIDE_INGEST_SQL = RIDE_PARSE_SQL + "SELECT * FROM events"
RIDE_INGEST_REJECTS_SQL = RIDE_PARSE_SQL + "SELECT line_id, source, line, reason FROM parsed WHERE reason IS NOT NULL"
RIDE_DEDUPE_SQL = RIDE_PARSE_SQL + """SELECT ride_id, line_id, is_start, start_time, end_time, event_time,
  start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id FROM dedupe"""
RIDES_IN_AREA_SQL = RIDE_PARSE_SQL + """SELECT ride_id, taxi_id, start_time, end_time, start_lon, start_lat,
  end_lon, end_lat FROM area"""
PICKUP_CELL_COUNTS_SQL = RIDE_PARSE_SQL + """SELECT CAST(floor((74.05::DOUBLE - abs(start_lon::DOUBLE)) / 0.0014::DOUBLE)
    + 250 * floor((41.0::DOUBLE - start_lat::DOUBLE) / 0.00125::DOUBLE) AS INTEGER) AS cell_id,
  count(*) AS rides FROM area GROUP BY ALL"""
TRIP_DISTANCES_SQL = RIDE_PARSE_SQL + """SELECT ride_id, 110.25 * sqrt(pow(CAST(end_lat - start_lat AS DOUBLE), 2)
  + pow(CAST(end_lon - start_lon AS DOUBLE) * cos(radians(end_lat::DOUBLE)), 2)) AS distance_km FROM area"""
RIDE_EVENT_ORDER_SQL = RIDE_PARSE_SQL + """SELECT line_id, ride_id, is_start, event_time,
  row_number() OVER (ORDER BY event_time, NOT is_start, ride_id, line_id) AS position FROM events"""
_WATERMARKED = """, marks AS (SELECT arrival_ts, max(max(event_time)) OVER (ORDER BY arrival_ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 100 SECOND AS watermark
    FROM events GROUP BY arrival_ts),
w AS (SELECT e.*, m.watermark, to_timestamp(floor(epoch(e.event_time) / 10) * 10)::TIMESTAMP AS window_start
      FROM events e JOIN marks m USING (arrival_ts))
"""
LATE_RIDE_EVENTS_SQL = RIDE_PARSE_SQL + _WATERMARKED + """SELECT line_id, event_time, window_start, watermark
  FROM w WHERE window_start + INTERVAL 10 SECOND <= watermark"""
RIDE_EVENT_COUNTS_10S_SQL = RIDE_PARSE_SQL + _WATERMARKED + """SELECT window_start,
  window_start + INTERVAL 10 SECOND AS window_end, count(*) AS events FROM w
  WHERE watermark IS NULL OR window_start + INTERVAL 10 SECOND > watermark GROUP BY ALL"""
_CELL = ("CAST(floor((74.05::DOUBLE - abs({lon}::DOUBLE)) / 0.0014::DOUBLE) "
         "+ 250 * floor((41.0::DOUBLE - {lat}::DOUBLE) / 0.00125::DOUBLE) AS INTEGER)")
_INSIDE = ("(NOT isnan({lon}) AND NOT isnan({lat}) AND {lon}::DOUBLE BETWEEN -74.05 AND -73.7 "
           "AND {lat}::DOUBLE BETWEEN 40.5 AND 41.0)")
PICKUP_CELL_SLIDING_TOP_N_SQL = RIDE_PARSE_SQL + _WATERMARKED + f""",
p AS (SELECT event_time, watermark, {_CELL.format(lon='start_lon', lat='start_lat')} AS cell_id,
             CAST(floor(epoch(event_time) / 5) AS BIGINT) * 5 AS b FROM w
      WHERE is_start AND {_INSIDE.format(lon='start_lon', lat='start_lat')}),
c AS (SELECT b - 5 * k AS s, cell_id, count(*) AS pickups FROM p, range(60) r(k)
      WHERE watermark IS NULL OR to_timestamp(b - 5 * k + 300)::TIMESTAMP > watermark GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY pickups DESC, cell_id) AS rank FROM c)
SELECT to_timestamp(s)::TIMESTAMP AS window_start, CAST(rank AS INTEGER) AS rank, cell_id, pickups
FROM r WHERE rank <= 3"""
BUSY_CELLS_PER_HOUR_SQL = RIDE_PARSE_SQL + f""",
o AS (SELECT event_time, is_start, CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
             CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat FROM events)
SELECT date_trunc('hour', event_time) AS hour_start, {_CELL.format(lon='lon', lat='lat')} AS cell_id, is_start,
       count(*) AS events
FROM o WHERE {_INSIDE.format(lon='lon', lat='lat')} GROUP BY ALL HAVING count(*) >= 5"""
DROPOFF_CELL_CENTERS_SQL = RIDE_PARSE_SQL + f""",
d AS (SELECT {_CELL.format(lon='end_lon', lat='end_lat')} AS cell_id, count(*) AS rides FROM area GROUP BY ALL)
SELECT cell_id, rides, CAST(-(74.05::DOUBLE - 0.0014::DOUBLE * (cell_id % 250) - 0.0007::DOUBLE) AS FLOAT) AS center_lon,
       CAST(41.0::DOUBLE - 0.00125::DOUBLE * (cell_id // 250) - 0.000625::DOUBLE AS FLOAT) AS center_lat FROM d"""
CELL_FLOW_COUNTS_SQL = RIDE_PARSE_SQL + f"""SELECT {_CELL.format(lon='start_lon', lat='start_lat')} AS from_cell,
  {_CELL.format(lon='end_lon', lat='end_lat')} AS to_cell, count(*) AS rides,
  avg(110.25 * sqrt(pow(CAST(end_lat - start_lat AS DOUBLE), 2)
      + pow(CAST(end_lon - start_lon AS DOUBLE) * cos(radians(end_lat::DOUBLE)), 2))) AS mean_distance_km
FROM area GROUP BY ALL"""
TRIP_HEADINGS_SQL = RIDE_PARSE_SQL + """SELECT ride_id, CAST(floor(
  (degrees(atan2(-CAST(end_lat - start_lat AS DOUBLE) + 0.0,
                 CAST(end_lon - start_lon AS DOUBLE) * cos(radians(start_lat::DOUBLE)) + 0.0)) + 360) % 360) AS INTEGER)
  AS heading FROM area"""
TAXI_RUNNING_RIDE_COUNTS_SQL = RIDE_PARSE_SQL + """SELECT taxi_id, CAST(k AS BIGINT) AS rides FROM (
  SELECT taxi_id, count(*) AS n FROM events WHERE is_start GROUP BY taxi_id) c, range(1, n + 1) r(k)"""
RIDE_STREAM_DEDUPE_SQL = RIDE_PARSE_SQL + """SELECT ride_id, line_id, is_start, event_time, arrival_ts, taxi_id,
  driver_id FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrival_ts, line_id) AS rn
                  FROM events) WHERE rn = 1"""
GEO_COMPAT_METRICS_SQL = RIDE_PARSE_SQL + """SELECT ride_id,
  110.25 * sqrt(pow(CAST(end_lat - start_lat AS DOUBLE), 2)
                + pow(CAST(end_lon - start_lon AS DOUBLE) * cos(end_lat::DOUBLE), 2)) AS distance_km,
  CAST(trunc(degrees(atan2(CAST(end_lat - start_lat AS DOUBLE),
                           CAST(end_lon - start_lon AS DOUBLE) * cos(start_lat::DOUBLE)))) AS INTEGER) + 179 AS heading
FROM area"""
DISTANCE_TO_LANDMARKS_SQL = RIDE_PARSE_SQL + f""",
o AS (SELECT line_id, CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
             CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat FROM events),
d AS (SELECT o.line_id, l.landmark_id, 110.25 * sqrt(pow(CAST(o.lat - l.lat AS DOUBLE), 2)
        + pow(CAST(o.lon - l.lon AS DOUBLE) * cos(radians(o.lat::DOUBLE)), 2)) AS km
      FROM o, landmarks l WHERE {_INSIDE.format(lon='o.lon', lat='o.lat')})
SELECT line_id, arg_min(landmark_id, (km, landmark_id)) AS landmark_id, min(km) AS distance_km
FROM d GROUP BY line_id"""
TRAVEL_TIME_MODEL_SQL = RIDE_PARSE_SQL + f""",
f AS (SELECT epoch(end_time) - epoch(start_time) AS y,
             110.25 * sqrt(pow(CAST(end_lat - start_lat AS DOUBLE), 2)
                 + pow(CAST(end_lon - start_lon AS DOUBLE) * cos(radians(end_lat::DOUBLE)), 2)) AS x,
             {_CELL.format(lon='end_lon', lat='end_lat')} AS to_cell,
             CAST(floor(floor((degrees(atan2(-CAST(end_lat - start_lat AS DOUBLE) + 0.0,
                 CAST(end_lon - start_lon AS DOUBLE) * cos(radians(start_lat::DOUBLE)) + 0.0)) + 360) % 360) / 45)
                 AS INTEGER) AS sector
      FROM area)
SELECT to_cell, sector, count(*) AS rides, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
FROM f GROUP BY to_cell, sector HAVING min(x) < max(x)"""
