"""Feeds read from files and topics. All lines and messages are made up for the tests."""

import datetime as dt
import gzip
import os
import re
import tempfile

import pytest

from eventide.plans import fares as fare_jobs
from eventide.plans import orders as order_jobs
from eventide.plans import rides as ride_jobs
from eventide.sources.feeds import read_feed_text
from eventide.sources.topics import topic_messages
from eventide.streaming import jobs as streams

RIDE = "{},START,2025-03-03 00:00:00,2025-03-03 00:10:00,-73.9,40.7,-73.9,40.8,1,5,6"
FARE = "{},5,6,2025-03-03 00:00:00,CSH,0,0,3.5"


def write_files(folder, files):
    """Write name -> lines, as gzip where the name says so; later names are newer."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(files.items()):
        with (gzip.open if name.endswith(".gz") else open)(f"{folder}/{name}", "wt", encoding="utf-8") as file:
            file.write("".join(line + "\n" for line in lines))
        os.utime(f"{folder}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def small_splits(spark):
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_ids_do_not_depend_on_splits(spark, scratch, small_splits):
    files = {"trips-2.csv.gz": [f"a{i}" for i in range(50)], "trips-1.csv": [f"b{i}" * 9 for i in range(3000)],
             "empty.csv": [], "trips-3.csv.gz": ["", "c1", "c1"]}
    write_files(f"{scratch}/feed", files)
    expected = [(i + 1, name, line) for i, (name, line) in enumerate((n, x) for n, lines in files.items() for x in lines)]
    for size in ("128m", "1000b", "7777b"):
        small_splits(size)
        lines = read_feed_text(spark, f"{scratch}/feed")
        assert sorted((r.line_id, r.source, r.line) for r in lines.collect()) == expected
    assert {r.arrival_ts for r in lines.filter("source = 'trips-2.csv.gz'").collect()} == {
        dt.datetime.fromtimestamp(1_700_000_000, dt.timezone.utc).replace(tzinfo=None)}
    with gzip.open(f"{scratch}/feed/a-newer-file.csv.gz", "wt") as file:
        file.write("new\n")
    assert sorted((r.line_id, r.source, r.line) for r in read_feed_text(spark, f"{scratch}/feed").collect()) == [
        *expected, (len(expected) + 1, "a-newer-file.csv.gz", "new")]


def test_ingest_from_gzip_files(spark, scratch):
    write_files(f"{scratch}/rides", {"r1.csv.gz": ["ride_id,tag", RIDE.format(1)], "r2.csv.gz": [RIDE.format(2), "", RIDE.format(2)]})
    write_files(f"{scratch}/fares", {"f1.csv.gz": [FARE.format(7), "x"]})
    rides = ride_jobs.ride_ingest(spark, "", f"{scratch}/out", files=f"{scratch}/rides").collect()
    assert sorted((r.line_id, r.ride_id) for r in rides) == [(2, 1), (3, 2), (5, 2)]
    rejects = ride_jobs.ride_ingest_rejects(spark, "", f"{scratch}/no", files=f"{scratch}/rides/*.gz").collect()
    assert sorted((r.line_id, r.source, r.reason) for r in rejects) == [(1, "r1.csv.gz", "field_count"), (4, "r2.csv.gz", "field_count")]
    assert [(r.line_id, r.ride_id, r.total_fare) for r in fare_jobs.fare_ingest(spark, "", f"{scratch}/f", files=f"{scratch}/fares").collect()] == [(1, 7, 3.5)]


def test_topic_messages_have_text_values(spark):
    moment = dt.datetime(2025, 3, 3)
    records = spark.createDataFrame([(None, bytearray("Zoë".encode()), "titles", 1, 5, moment, 0), (None, None, "titles", 0, 0, moment, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert [tuple(r) for r in topic_messages(records).collect()] == [(1, 5, moment, "Zoë"), (0, 0, moment, None)]


def test_titles_keep_their_arrival_time_over_a_restart(spark, scratch):
    feed = tempfile.mkdtemp(dir=scratch)
    seen = []
    for i, titles in enumerate((["A", "A", "B"], ["B", "C", None])):
        (spark.createDataFrame([(0, 10 * i + k, dt.datetime(2020, 1, 1), t) for k, t in enumerate(titles)], streams.TITLE_MESSAGE_SCHEMA)
         .toPandas().to_parquet(f"{feed}/title_messages-{i}.parquet", coerce_timestamps="us"))
        reports = streams.title_top3_by_arrival(spark, feed, f"{scratch}/out").orderBy("window_start").collect()
        seen.append([(r.window_start, re.findall(r"\d+=\(.*?\)", r.report)) for r in reports])
    assert len(seen[0]) == 60 and all(found == ["2=(A,2)", "1=(B,1)"] for _, found in seen[0])
    # The first window holds only what had arrived by then; windows that hold both batches count both.
    assert seen[1][0] == seen[0][0] and seen[1][-1][1] == ["1=(B,1)", "1=(C,1)"]
    assert ["2=(A,2)", "2=(B,2)", "1=(C,1)"] in [found for _, found in seen[1]]


def test_spend_names_are_exported_untrimmed(spark, scratch):
    lines = [(1, "1 \tann x 1.5"), (2, "2 e\rf y 2.5"), (3, "3 ann y 1.0")]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{scratch}/in/order_lines.parquet")
    found = order_jobs.customer_spend_export(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [tuple(r) for r in found] == [("e\rf", 2.5), ("\tann", 1.5), ("ann", 1.0)]
    assert sorted(map(tuple, spark.table("customer_spend").collect())) == sorted(map(tuple, found))
