"""Grid geometry: hand-derived cases, the route walk, and the centre round trip."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.sql import register_geo_functions
from eventide.operators.routes import walk_cells


def _one(spark, exprs, row, schema):
    return spark.createDataFrame([row], schema).select(*exprs).first()


def test_area_and_cells(spark):
    df = spark.createDataFrame([(-73.9857, 40.7484), (-73.7, 40.75), (0.0, 0.0), (float("nan"), 40.7),
                                (-74.05, 40.5)], "lon float, lat float")
    got = df.select(geo.in_area(F.col("lon"), F.col("lat")).alias("a"),
                    geo.cell_id(F.col("lon"), F.col("lat")).alias("c")).collect()
    assert [r["a"] for r in got] == [True, False, False, False, False]
    assert got[0]["c"] == 50295


def test_cell_centres_round_trip(spark):
    df = spark.range(0, 100000, 997).select(F.col("id").cast("int").alias("cell"))
    df = df.union(spark.createDataFrame([(0,), (99999,)], "cell int"))
    got = df.select("cell", geo.cell_center_lon(F.col("cell")).alias("lon"),
                    geo.cell_center_lat(F.col("cell")).alias("lat")).select(
        "cell", "lon", "lat", geo.cell_id(F.col("lon"), F.col("lat")).alias("back")).collect()
    for r in got:
        assert r["back"] == r["cell"]
    by = {r["cell"]: r for r in got}
    assert (by[0]["lon"], by[0]["lat"]) == (np.float32(-74.0493), np.float32(40.999375))
    assert (by[99999]["lon"], by[99999]["lat"]) == (np.float32(-73.7007), np.float32(40.500625))


def test_distance_and_heading(spark):
    rows = [(-74.0, 40.5, -74.0, 41.0), (-74.0, 40.75, -73.75, 40.75), (-74.0, 40.75, -74.1, 40.75),
            (-74.0, 40.75, -74.0, 40.7), (-74.0, 40.75, -74.0, 40.8), (-74.0, 40.75, -74.0, 40.75)]
    df = spark.createDataFrame(rows, "a float, b float, c float, d float")
    args = [F.col(c) for c in "abcd"]
    got = df.select(geo.planar_distance_km(*args).alias("d"), geo.heading_degrees(*args).alias("h"),
                    geo.compat_distance_km(*args).alias("cd"), geo.compat_heading(*args).alias("ch")).collect()
    assert got[0]["d"] == pytest.approx(55.125)
    assert got[1]["d"] == pytest.approx(20.880, abs=1e-3)
    assert got[1]["cd"] == pytest.approx(27.449, abs=1e-3)
    assert [r["h"] for r in got[1:]] == [0, 180, 90, 270, 0]
    assert [r["ch"] for r in got[1:]] == [359, 179, 89, 269, 359]


def test_sql_functions(spark):
    register_geo_functions(spark)
    r = spark.sql("SELECT in_area(CAST(-73.9857 AS FLOAT), CAST(40.7484 AS FLOAT)) a, "
                  "cell_id(CAST(-73.9857 AS FLOAT), CAST(40.7484 AS FLOAT)) c, "
                  "cell_id(CAST(0 AS FLOAT), CAST(0 AS FLOAT)) o, cell_center(0) z, cell_center(NULL) n").first()
    assert r["a"] is True and r["c"] == 50295 and r["o"] is None and r["n"] is None
    assert (r["z"]["lon"], r["z"]["lat"]) == (np.float32(-74.0493), np.float32(40.999375))


@pytest.mark.parametrize("start,end,default,compat", [
    ((0, 0), (3, 1), [0, 1, 252, 253], [0, 1, 252, 253]),
    ((0, 0), (2, 2), [0, 251, 502], [0, 251, 502]),
    ((0, 2), (2, 0), [500, 251, 2], [500, 252, 2]),
    ((0, 1), (1, 0), [250, 1], [250, 2]),
])
def test_route_walk(start, end, default, compat):
    for flag, want in ((False, default), (True, compat)):
        trip, cells = walk_cells([start[0]], [start[1]], [end[0]], [end[1]], compat=flag)
        assert list(cells) == want


def test_default_routes_are_connected():
    rng = np.random.default_rng(7)
    x0, y0 = rng.integers(0, 250, 300), rng.integers(0, 400, 300)
    x1 = np.minimum(x0 + rng.integers(0, 40, 300), 249)
    y1 = np.clip(y0 + rng.integers(-40, 40, 300), 0, 399)
    trip, cells = walk_cells(x0, y0, x1, y1)
    for i in range(300):
        path = cells[trip == i]
        xs, ys = path % 250, path // 250
        assert (xs[0], ys[0]) == (x0[i], y0[i])
        assert (xs[-1], ys[-1]) == (x1[i], y1[i])
        steps = np.abs(np.diff(xs)) + np.abs(np.diff(ys))
        assert steps.size == 0 or (steps.max() <= 2 and np.abs(np.diff(xs)).max(initial=0) <= 1)
