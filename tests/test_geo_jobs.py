"""Grid jobs against brute-force versions computed row by row in Python."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventide.plans import geo, rides


def _cell_xy(lon, lat):
    return (math.floor((74.05 - abs(float(lon))) / 0.0014), math.floor((41.0 - float(lat)) / 0.00125))


def _walk(a, b, compat):
    (x0, y0), (x1, y1) = (a, b) if a[0] <= b[0] else (b, a)
    dy = y1 - y0
    slope = dy / ((x1 - x0) + 1e-8)
    x, y, cells = x0, y0, [x0 + 250 * y0]
    for _ in range((x1 - x0) + abs(dy)):
        if not (x < x1 or y != y1):
            break
        t = (x - x0 + 0.5) * slope + y0 - y
        t = t - 0.5 if slope > 0 else t + 0.5
        if abs(t) < 0.05:
            if compat and slope <= 0:
                x, y = x + 2, y - 1
            else:
                x, y = x + 1, y + (1 if slope > 0 else -1 if slope < 0 else 0)
        elif slope > 0:
            x, y = (x + 1, y) if t < 0 else (x, y + 1)
        else:
            x, y = (x + 1, y) if t > 0 else (x, y - 1)
        cells.append(x + 250 * y)
    return cells


def test_route_counts_match_scalar_walk(spark, data_root):
    folder = f"{data_root}/sf0.01"
    trips = geo.rides_in_area(spark, folder).toPandas()
    for compat, job in ((False, geo.route_cell_trip_counts), (True, geo.route_cells_compat)):
        want = Counter()
        for r in trips.itertuples():
            want.update(set(_walk(_cell_xy(r.start_lon, r.start_lat), _cell_xy(r.end_lon, r.end_lat), compat)))
        got = {r["cell_id"]: r["trips"] for r in job(spark, folder).collect()}
        assert got == dict(want)


def test_nearest_landmark_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r["line_id"]: (r["landmark_id"], r["distance_km"])
           for r in rides.distance_to_landmarks(spark, folder).collect()}
    events = rides.ride_events(spark, folder).toPandas()
    marks = spark.read.parquet(f"{folder}/landmarks.parquet").toPandas()
    expected = {}
    for e in events.itertuples():
        lon = np.float32(e.start_lon if e.is_start else e.end_lon)
        lat = np.float32(e.start_lat if e.is_start else e.end_lat)
        if not (-74.05 <= lon <= -73.7 and 40.5 <= lat <= 41.0):
            continue
        best = None
        for m in marks.itertuples():
            dlat, dlon = float(np.float32(lat - np.float32(m.lat))), float(np.float32(lon - np.float32(m.lon)))
            d = 110.25 * math.sqrt(dlat ** 2 + (dlon * math.cos(math.radians(float(lat)))) ** 2)
            if best is None or d < best[1] or (d == best[1] and m.landmark_id < best[0]):
                best = (m.landmark_id, d)
        expected[e.line_id] = best
    assert set(got) == set(expected)
    for k, (lid, d) in expected.items():
        assert got[k][0] == lid and math.isclose(got[k][1], d, rel_tol=1e-9)


def test_compat_metrics_and_sql_functions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    area = geo.rides_in_area(spark, folder).toPandas().set_index("ride_id")
    for r in geo.geo_compat_metrics(spark, folder).collect():
        a = area.loc[r["ride_id"]]
        dlat = float(np.float32(a.end_lat - a.start_lat))
        dlon = float(np.float32(a.end_lon - a.start_lon))
        dist = 110.25 * math.sqrt(dlat ** 2 + (dlon * math.cos(float(a.end_lat))) ** 2)
        x = dlon * math.cos(float(a.start_lat))
        heading = int(math.degrees(math.atan2(dlat, x))) + 179
        assert math.isclose(r["distance_km"], dist, rel_tol=1e-12) and r["heading"] == heading
    sql = geo.sql_geo_functions(spark, folder)
    starts = rides.ride_events(spark, folder).filter("is_start")
    assert sql.count() == starts.count()
    inside = sql.filter("in_area")
    assert inside.filter(F.col("cell_id").isNull() | F.col("center").isNull()).count() == 0
    assert sql.filter(~F.col("in_area")).filter(F.col("cell_id").isNotNull()).count() == 0
