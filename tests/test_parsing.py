"""Feed and order-line validation on hand-written lines (all lines are made up)."""

import datetime as dt

from eventide.sources import feeds
from eventide.sources.orders import parse_order_lines

T0, T1 = "2013-01-01 00:00:00", "2013-01-01 00:10:00"


def _lines(spark, lines):
    rows = [(i, dt.datetime(2025, 1, 1), "f.csv.gz", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, feeds.FEED_LINE_SCHEMA)


def _by_id(df):
    return {r["line_id"]: r for r in df.collect()}


def test_ride_lines(spark):
    lines = [
        f"1,START,{T0},{T1},-73.99,40.75,-73.98,40.76,2,10,20",
        f"1,END,{T1},{T0},-73.99,40.75,-73.98,40.76,2,10,20",
        f"2,START,{T0},{T1},,,,,1,10,20",
        f"3,start,{T0},{T1},,,,,1,10,20",
        f"4,START,{T0},{T1},,,,,40000,10,20",
        f"5,START,{T0},{T1},,,,,1,10,20,,",
        f" 6,START,{T0},{T1},,,,,1,10,20",
        f"7,START,2013-01-01T00:00:00Z,{T1},,,,,1,10,20",
        f"8,START,{T0},{T1},NaN,1,2,3,2.0,10,20",
        f"9,START,{T0},{T1},NaN,1,2,3,2,10",
        "",
        f"10,END,{T1},2013-02-30 00:00:00,1,2,3,4,1,10,20",
        f"11,START,{T0},{T1},1e-3,+2,-.5,4.,-3,+10,-20",
    ]
    got = _by_id(feeds.parse_ride_lines(_lines(spark, lines)))
    assert got[0]["reason"] is None and got[0]["start_time"] == dt.datetime(2013, 1, 1)
    assert got[0]["event_time"] == dt.datetime(2013, 1, 1)
    assert got[1]["reason"] is None and got[1]["start_time"] == dt.datetime(2013, 1, 1)
    assert got[1]["end_time"] == dt.datetime(2013, 1, 1, 0, 10)
    assert got[1]["event_time"] == dt.datetime(2013, 1, 1, 0, 10)
    assert got[2]["reason"] is None and got[2]["start_lon"] == 0.0 and got[2]["end_lat"] == 0.0
    assert got[3]["reason"] == "tag"
    assert got[4]["reason"] == "number"
    assert got[5]["reason"] is None
    assert got[6]["reason"] == "number"
    assert got[7]["reason"] == "time"
    assert got[8]["reason"] == "number"
    assert got[9]["reason"] == "field_count"
    assert got[10]["reason"] == "field_count"
    assert got[11]["reason"] == "time"
    assert got[12]["reason"] is None and got[12]["passenger_cnt"] == -3 and got[12]["driver_id"] == -20


def test_fare_lines(spark):
    lines = [f"1,10,20,{T0},CSH,,,12.5", f"1,10,20,{T0},CRD,1.0,0.0,", f"1,10,20,{T0},crd,1,x,2",
             f"1,10,20,{T0},,NaN,0,2,,"]
    got = _by_id(feeds.parse_fare_lines(_lines(spark, lines)))
    assert got[0]["reason"] is None and got[0]["tip"] == 0.0 and got[0]["total_fare"] == 12.5
    assert got[1]["reason"] == "field_count"
    assert got[2]["reason"] == "number"
    assert got[3]["reason"] is None and got[3]["payment_type"] == ""


def test_ride_export_reads_back(spark):
    from eventide.plans.rides import render_ride_line
    lines = [f"1,END,{T1},{T0},-73.983796,40.754967,-73.98,NaN,2,10,20",
             f"2,START,{T0},{T1},,,-74.000001,40.5,6,5000007,80000001"]
    events = feeds.ride_events(_lines(spark, lines))
    rendered = render_ride_line(events)
    again = feeds.ride_events(rendered.selectExpr("line_id", "timestamp'2025-01-01' AS arrival_ts",
                                                  "'x' AS source", "line"))
    cols = [c for c in feeds.RIDE_COLUMNS if c != "arrival_ts"]
    a = sorted(map(str, events.select(*cols).collect()))
    b = sorted(map(str, again.select(*cols).collect()))
    assert a == b


def test_order_lines(spark):
    rows = [(1, "1 Ada book 20.0"), (2, "2 Bram book 21.2 extra tokens"), (3, "3  Cleo book 23.2"),
            (4, "#4 Ann book 1"), (5, ""), (6, "6 Bo book"), (7, "7 Bo book N/A"), (8, "8 Bo book 12,50"),
            (9, "9 Zoë b 1e2  "), (10, "99999999999 a b 1")]
    got = _by_id(parse_order_lines(spark.createDataFrame(rows, "line_id bigint, line string")))
    assert got[1]["reason"] is None and got[1]["price"] == 20.0
    assert got[2]["reason"] is None and got[2]["price"] == 21.2
    assert got[3]["reason"] == "price" and got[3]["name"] == ""
    assert got[4]["reason"] == "id"
    assert got[5]["reason"] == "id"
    assert got[6]["reason"] == "token_count"
    assert got[7]["reason"] == "price"
    assert got[8]["reason"] == "price"
    assert got[9]["reason"] is None and got[9]["name"] == "Zoë" and got[9]["price"] == 100.0
    assert got[10]["reason"] == "id"
