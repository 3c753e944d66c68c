"""Distributed ordering, running totals, sliding windows and lookups against
brute-force answers on small made-up inputs."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.lookup import attach_sorted_list, contained_probes, nearest_point
from eventide.operators.ordering import (expand_running_counts, global_position, running_sum)
from eventide.operators.search import Points, Substrings
from eventide.operators.windows import arrival_watermarks, sliding_counts, top_n_per_group


def test_global_position_matches_row_number(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.randint(0, 20), rnd.choice([True, False])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, t int, s boolean")
    order = [F.col("t"), ~F.col("s"), F.col("id")]
    got = {r["id"]: r["position"] for r in global_position(df, order, partitions=7).collect()}
    want = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_running_sum_with_a_hot_key(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", i // 2, float(i % 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "line long, k string, o int, v double")
    got = {r["line"]: r["run"] for r in running_sum(df, "k", ["o", "line"], "v", "run", partitions=6).collect()}
    w = Window.partitionBy("k").orderBy("o", "line").rowsBetween(Window.unboundedPreceding, 0)
    want = {r["line"]: r["run"] for r in df.withColumn("run", F.sum("v").over(w)).collect()}
    assert got == want


def test_expand_running_counts_in_chunks(spark):
    counts = spark.createDataFrame([("a", 12), ("b", 5), ("c", 6)], "w string, n long")
    got = sorted((r["w"], r["c"]) for r in expand_running_counts(counts, ["w"], "n", "c", first=6, chunk=4).collect())
    assert got == [("a", k) for k in range(6, 13)] + [("c", 6)]


def test_sliding_counts_fan_out(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 0, 0, 7), "x")], "ts timestamp, k string")
    got = sliding_counts(df, "ts", ["k"], 300, 5).collect()
    assert len(got) == 60 and all(r["count"] == 1 for r in got)
    assert min(r["window_start"] for r in got) == dt.datetime(2025, 3, 2, 23, 55, 10)


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("w", "a", 5), ("w", "b", 3), ("w", "c", 3), ("w", "d", 3)], "g string, k string, n int")
    got = top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("k")], 3).orderBy("rank").collect()
    assert [r["k"] for r in got] == ["a", "b", "c"]


def test_arrival_watermarks(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(1, 0, 1), (2, 0, 2), (3, 5, 200), (4, 7, 50), (5, 7, 300)]
    df = spark.createDataFrame([(i, base + dt.timedelta(seconds=a), base + dt.timedelta(seconds=e))
                                for i, a, e in rows], "id long, arrival timestamp, et timestamp")
    got = {r["id"]: r["watermark"] for r in arrival_watermarks(df, "arrival", "et", 100, ).collect()}
    assert got[1] is None and got[2] is None
    assert got[3] == base + dt.timedelta(seconds=-98)
    assert got[4] == got[5] == base + dt.timedelta(seconds=100)


def test_substring_lookup_both_ways(spark):
    # Made-up probes and side-file lines.
    lines = spark.createDataFrame([("a.b.key=value",), ("# comment",), ("",), ("naïve=1",)], "line string")
    probes = ["key", "KEY", "", " ", "=", "naïve", "naıve", "comment", "zz", "a", "e=v", "ï"]
    df = spark.createDataFrame([(p,) for p in probes], "probe string")
    want = sorted(p for p in set(probes) if any(p in l for l in ["a.b.key=value", "# comment", "", "naïve=1"]))
    fast = sorted(r["probe"] for r in contained_probes(df, lines).collect())
    grams = sorted(r["probe"] for r in contained_probes(df, lines, limit_bytes=0).collect())
    assert fast == want and grams == want


def test_attach_list_and_nearest(spark):
    side = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    rows = spark.createDataFrame([("a",), ("b",)], "p string")
    got = sorted(r["p"] + ": " + r["l"] for r in attach_sorted_list(rows, side, "v", "l").collect())
    assert got == ["a: [1, 2, 3]", "b: [1, 2, 3]"]
    pts = spark.createDataFrame([(2, -74.0, 40.7), (1, -73.9, 40.8), (3, -74.0, 40.7)], "landmark_id int, lon float, lat float")
    ev = spark.createDataFrame([(-74.0, 40.71), (-73.91, 40.8)], "x float, y float")
    got = nearest_point(ev, F.col("x"), F.col("y"), pts).orderBy("x").collect()
    assert [r["nearest_id"] for r in got] == [2, 1]


def test_nearest_point_tile_search_equals_broadcast(spark, data_root):
    from eventide.plans import rides
    folder = f"{data_root}/sf0.01"
    events = rides.ride_events(spark, folder).select("line_id", "start_lon", "start_lat").filter(
        "start_lon BETWEEN -74.05 AND -73.7 AND start_lat BETWEEN 40.5 AND 41.0")
    marks = spark.read.parquet(f"{folder}/landmarks.parquet")
    fast = nearest_point(events, F.col("start_lon"), F.col("start_lat"), marks, key="line_id")
    tiles = nearest_point(events, F.col("start_lon"), F.col("start_lat"), marks, key="line_id", limit_bytes=0)
    a = {r["line_id"]: (r["nearest_id"], r["nearest_km"]) for r in fast.collect()}
    b = {r["line_id"]: (r["nearest_id"], r["nearest_km"]) for r in tiles.collect()}
    assert a == b and len(a) > 0


def test_suffix_array_finds_every_substring():
    pick = random.Random(5)
    for _ in range(60):
        lines = ["".join(pick.choice("abé") for _ in range(pick.choice([0, 1, 7, 40]))).encode() for _ in range(pick.randint(0, 6))]
        index = Substrings(lines)
        probes = ["".join(pick.choice("abé") for _ in range(pick.randint(0, 6))).encode() for _ in range(50)] + lines
        assert [p in index for p in probes] == [any(p in line for line in lines) for p in probes]


def test_suffix_array_lookups_stay_few():
    class Counted(bytes):
        compared = 0

        def __getitem__(self, part):
            Counted.compared += 1
            return super().__getitem__(part)

    index = Substrings([f"setting.{i}=value {i * 7919}".encode() for i in range(20_000)])
    index.text = Counted(index.text)
    assert b"value 79190" in index and b"value x" not in index
    assert Counted.compared <= 2 * (math.log2(len(index.text)) + 3)


def test_point_tree_equals_brute_force():
    pick = np.random.default_rng(3)
    for count in (1, 16, 17, 700):
        # Coordinates on a coarse grid give many ties and repeated points.
        lon, lat = (np.round(pick.uniform(-1, 1, count), 1).astype(np.float32) for _ in range(2))
        ids = pick.permutation(count)
        x, y = (np.round(pick.uniform(-1.5, 1.5, 400), 1).astype(np.float32) for _ in range(2))
        narrowing = np.cos(np.radians(y.astype(np.float64)))
        up = (y[:, None] - lat).astype(np.float64)
        across = (x[:, None] - lon).astype(np.float64) * narrowing[:, None]
        km = 110.25 * np.sqrt(up * up + across * across)
        want = [min(zip(row.tolist(), ids.tolist(), strict=True)) for row in km]
        who, best = Points(ids, lon, lat).nearest(x, y, narrowing)
        assert list(zip(best.tolist(), who.tolist(), strict=True)) == want


def test_nearest_point_of_odd_rows(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 0.0), (None, 5.0, 5.0)], "landmark_id int, lon float, lat float")
    rows = spark.createDataFrame([("a", 5.0, 5.0), ("b", None, 1.0), ("b", None, 1.0)], "nearest string, x float, y float")
    got = nearest_point(rows, F.col("x"), F.col("y"), points).collect()
    assert sorted((r["nearest"], r["nearest_id"], r["nearest_km"] is None) for r in got) == [("a", 1, False), ("b", None, True), ("b", None, True)]
    assert {r["nearest_id"] for r in nearest_point(rows, F.col("x"), F.col("y"), points.limit(0)).collect()} == {None}
