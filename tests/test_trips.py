"""Trips and driver shifts on hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators.ordering import session_starts


def test_sessions_of_a_key_that_spans_chunks(spark):
    # Made-up rides, 50 minutes apart with a longer break every 40 rides. The first one lasts three days.
    base, rows = dt.datetime(2025, 3, 3), []
    time = base
    for i in range(400):
        time += dt.timedelta(hours=5) if i % 40 == 0 else dt.timedelta(minutes=50)
        rows.append((1, i, time, max(time + dt.timedelta(minutes=20), base + dt.timedelta(days=3))))
    rows.append((2, 0, base, base))
    df = spark.createDataFrame(rows, "driver long, ride long, time timestamp, until timestamp")
    got = session_starts(df, "driver", ["time", "ride"], "until", "4 hours", "shift", partitions=7)

    want, start, busy = {(2, 0): base}, None, None
    for driver, ride, time, until in rows[:-1]:
        start = time if busy is None or time > busy + dt.timedelta(hours=4) else start
        busy = until if busy is None else max(busy, until)
        want[driver, ride] = start
    assert {(r.driver, r.ride): r["shift"] for r in got.collect()} == want
    assert len(set(want.values())) > 5
    assert got.filter(F.col("shift").isNull()).count() == 0


def test_dedupe_keeps_the_first_event_without_sorting(spark):
    """Made-up events: an earlier END, a START and an END at one time, and lines repeated exactly."""
    import datetime as dt

    from eventide.plans.rides import first_event_per_ride
    from eventide.sources import feeds
    noon = dt.datetime(2025, 3, 3, 12)
    rows = [(line, noon, ride, start, noon, noon, noon + dt.timedelta(seconds=at), float("nan"), 1.0, 2.0, 3.0, 1, line, 7)
            for line, ride, start, at in ((9, 1, True, 5), (8, 1, False, 4), (7, 2, False, 0), (6, 2, True, 0), (5, 3, True, -9),
                                          (4, 3, True, -9), (1 << 62, 4, True, 1), (-3, 4, True, 1))]
    schema = ("line_id long, arrival_ts timestamp, ride_id long, is_start boolean, start_time timestamp, end_time timestamp, "
              "event_time timestamp, start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long")
    first = first_event_per_ride(spark.createDataFrame(rows, schema).select(*feeds.RIDE_COLUMNS))
    assert {r.ride_id: (r.line_id, r.is_start, r.taxi_id) for r in first.collect()} == {
        1: (8, False, 8), 2: (6, True, 6), 3: (4, True, 4), 4: (-3, True, -3)}
    assert "Sort" not in first._jdf.queryExecution().executedPlan().toString()
