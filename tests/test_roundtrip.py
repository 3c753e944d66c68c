"""Export then ingest is the identity, for random rows with extreme values (made up)."""

import datetime as dt
import math
import random
import struct

from pyspark.sql import functions as F

from eventide.plans.fares import render_fare_line
from eventide.plans.rides import render_ride_line
from eventide.sources import feeds


def _float32(rnd):
    pick = rnd.random()
    if pick < 0.05:
        return float("nan")
    if pick < 0.1:
        return -0.0
    if pick < 0.3:
        return struct.unpack("f", struct.pack("f", rnd.uniform(-74.1, -73.6)))[0]
    bits = rnd.getrandbits(32)
    value = struct.unpack("f", struct.pack("I", bits))[0]
    return 0.0 if math.isinf(value) or math.isnan(value) else value


def _time(rnd):
    return dt.datetime(2000, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 60 * 365 * 86400))


def test_random_rides_and_fares_round_trip(spark):
    rnd = random.Random(11)
    rides = [(i, dt.datetime(2025, 1, 1), rnd.randrange(-2**63, 2**63), rnd.random() < 0.5, _time(rnd), _time(rnd),
              None, _float32(rnd), _float32(rnd), _float32(rnd), _float32(rnd), rnd.randrange(-32768, 32768),
              rnd.randrange(-2**63, 2**63), rnd.randrange(0, 10**12)) for i in range(400)]
    schema = ("line_id bigint, arrival_ts timestamp, ride_id bigint, is_start boolean, start_time timestamp, "
              "end_time timestamp, event_time timestamp, start_lon float, start_lat float, end_lon float, "
              "end_lat float, passenger_cnt smallint, taxi_id bigint, driver_id bigint")
    df = spark.createDataFrame(rides, schema).withColumn(
        "event_time", F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")))
    lines = render_ride_line(df).select("line_id", F.lit(None).cast("timestamp").alias("arrival_ts"),
                                        F.lit("x").alias("source"), "line")
    parsed = feeds.parse_ride_lines(lines)
    assert parsed.filter(F.col("reason").isNotNull()).count() == 0
    cols = [c for c in feeds.RIDE_COLUMNS if c != "arrival_ts"]
    # Compare float bits so that NaN and -0.0 count as the values they are.
    def bits(frame):
        return frame.select(*[F.col(c).cast("string") if c.endswith(("_lon", "_lat")) else F.col(c) for c in cols])
    assert bits(parsed.select(*cols)).exceptAll(bits(df.select(*cols))).count() == 0

    fares = [(i, dt.datetime(2025, 1, 1), rnd.randrange(-2**63, 2**63), rnd.randrange(0, 10**9),
              rnd.randrange(0, 10**9), _time(rnd), rnd.choice(["CRD", "CSH", "", "crd", "NOC"]),
              _float32(rnd), _float32(rnd), _float32(rnd)) for i in range(400)]
    fschema = ("line_id bigint, arrival_ts timestamp, ride_id bigint, taxi_id bigint, driver_id bigint, "
               "start_time timestamp, payment_type string, tip float, tolls float, total_fare float")
    fdf = spark.createDataFrame(fares, fschema)
    flines = render_fare_line(fdf).select("line_id", F.lit(None).cast("timestamp").alias("arrival_ts"),
                                          F.lit("x").alias("source"), "line")
    fparsed = feeds.parse_fare_lines(flines)
    assert fparsed.filter(F.col("reason").isNotNull()).count() == 0
    fcols = [c for c in feeds.FARE_COLUMNS if c != "arrival_ts"]

    def fbits(frame):
        return frame.select(*[F.col(c).cast("string") if c in ("tip", "tolls", "total_fare") else F.col(c)
                              for c in fcols])

    assert fbits(fparsed.select(*fcols)).exceptAll(fbits(fdf.select(*fcols))).count() == 0
