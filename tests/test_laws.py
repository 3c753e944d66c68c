"""Properties of jobs whose output is not pinned down row by row: export round
trips, the error bounds of the estimators, and the cell load."""

import math

import numpy as np
from pyspark.sql import functions as F

from eventide.plans import fares, geo, orders, rides, text
from eventide.sources import feeds


def test_ride_and_fare_exports_read_back(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    exported = rides.ride_csv_export(spark, folder, f"{scratch}/rides")
    back = feeds.ride_events(exported.select("line_id", F.lit(None).cast("timestamp").alias("arrival_ts"),
                                             F.lit("x").alias("source"), "line"))
    cols = [c for c in feeds.RIDE_COLUMNS if c != "arrival_ts"]
    original = rides.ride_events(spark, folder).select(*cols)
    assert back.count() == original.count()
    assert back.select(*cols).exceptAll(original).count() == 0
    assert spark.read.text(f"{scratch}/rides").count() == original.count()
    exported = fares.fare_csv_export(spark, folder, f"{scratch}/fares")
    back = feeds.fares(exported.select("line_id", F.lit(None).cast("timestamp").alias("arrival_ts"),
                                       F.lit("x").alias("source"), "line"))
    cols = [c for c in feeds.FARE_COLUMNS if c != "arrival_ts"]
    original = fares.fare_rows(spark, folder).select(*cols)
    assert back.select(*cols).exceptAll(original).count() == 0 and back.count() == original.count()


def test_estimators_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact_words = text.words(spark, folder).distinct().count()
    est = text.approx_distinct_words(spark, folder).first()["distinct_words"]
    assert abs(est - exact_words) <= 0.05 * exact_words

    area = geo.rides_in_area(spark, folder)
    cell = F.expr("CAST(floor((74.05D - abs(CAST(start_lon AS DOUBLE))) / 0.0014D) "
                  "+ 250 * floor((41.0D - CAST(start_lat AS DOUBLE)) / 0.00125D) AS INT)")
    exact = area.groupBy(cell.alias("cell_id")).agg(F.countDistinct("taxi_id").alias("exact"))
    both = exact.join(geo.approx_distinct_taxis_per_cell(spark, folder), "cell_id", "full").toPandas()
    assert both["exact"].notna().all() and both["taxis"].notna().all()
    ok = (both["taxis"] - both["exact"]).abs() <= 0.1 * both["exact"] + 1
    assert ok.mean() >= 0.99 and (both["taxis"] >= 1).all()

    dist = np.sort(geo.trip_distances(spark, folder).toPandas()["distance_km"].to_numpy())
    n = len(dist)
    for r in geo.approx_trip_distance_quantiles(spark, folder).collect():
        lo = np.searchsorted(dist, r["distance_km"], "left")
        hi = np.searchsorted(dist, r["distance_km"], "right")
        assert lo <= r["q"] * n + 0.01 * n and hi >= r["q"] * n - 0.01 * n

    counts = text.word_counts(text.long_words(spark, folder)).toPandas()
    total = counts["frequency"].sum()
    heavy = {r["word"]: r["frequency"] for r in text.approx_word_heavy_hitters(spark, folder).collect()}
    must = set(counts[counts["frequency"] >= 0.01 * total]["word"])
    never = set(counts[counts["frequency"] < 0.009 * total]["word"])
    assert must <= set(heavy) and not (set(heavy) & never)


def test_travel_time_model_matches_numpy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    feats = geo.travel_time_features(geo.rides_in_area(spark, folder)).toPandas()
    model = geo.travel_time_model(spark, folder).toPandas().set_index(["to_cell", "sector"])
    checked = 0
    for key, grp in feats.groupby(["to_cell", "sector"]):
        if grp["distance_km"].nunique() < 2:
            assert key not in model.index
            continue
        slope, intercept = np.polyfit(grp["distance_km"], grp["duration_s"], 1)
        row = model.loc[key]
        assert math.isclose(row["slope"], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(row["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-4)
        checked += 1
    assert checked == len(model)


def test_orders_to_cells_keeps_latest_line_per_id(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    cells = orders.orders_to_cells(spark, folder, f"{scratch}/cells").toPandas()
    typed = orders.orders(orders.order_lines(spark, folder)).toPandas()
    latest = typed.sort_values("line_id").groupby("id").tail(1).set_index("id")
    assert len(cells) == 3 * len(latest)
    for _, c in cells.iterrows():
        row = latest.loc[int(c["row_key"])]
        if c["qualifier"] == "price":
            assert float(c["value"]) == row["price"]
        else:
            assert c["value"] == row[c["qualifier"]]
    again = orders.orders_to_cells(spark, folder, f"{scratch}/cells").toPandas()
    assert len(again) == len(cells)


def test_strict_ingest_fails_on_a_bad_line(spark, data_root, scratch):
    import pytest
    with pytest.raises(Exception) as err:
        rides.ride_ingest(spark, f"{data_root}/sf0.001", f"{scratch}/strict", strict=True).count()
    assert "Invalid record" in str(err.value)


def test_gzip_feed_text_reads_back(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    rides.ride_csv_export(spark, folder, f"{scratch}/export")
    lines = feeds.read_feed_text(spark, f"{scratch}/export/*.gz")
    assert lines.filter(F.col("source").endswith(".gz")).count() == lines.count()
    back = feeds.ride_events(lines)
    cols = [c for c in feeds.RIDE_COLUMNS if c not in ("arrival_ts", "line_id")]
    assert back.select(*cols).exceptAll(rides.ride_events(spark, folder).select(*cols)).count() == 0
    assert back.count() == rides.ride_events(spark, folder).count()


def test_topic_messages_keep_values(spark, data_root, scratch):
    from eventide.plans import titles
    from eventide.sources.topics import publish
    folder = f"{data_root}/sf0.001"
    msgs = titles.title_topic_publish(spark, folder)
    publish(msgs, servers="", topic="titles", fmt="parquet", path=f"{scratch}/topic")
    written = spark.read.parquet(f"{scratch}/topic")
    source = spark.read.parquet(f"{folder}/title_messages.parquet").filter(F.col("value").isNotNull())
    assert written.count() == source.count()
    assert written.filter(F.col("key").isNotNull()).count() == 0
    assert written.select("value").exceptAll(source.select("value")).count() == 0
