"""Each job against its reference SQL run by DuckDB over the same Parquet tables.

The reference SQL lives next to each job as a module constant (DuckDB dialect).
"""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from eventide.plans import cells, fares, geo, lookup, orders, rides, text, titles, trips
from eventide.streaming import jobs as streams
from eventide.streaming.alerts import LONG_RIDE_ALERTS_SQL, long_ride_alerts
from eventide.streaming.cells import CELL_CHANGE_FEED_SQL, cell_change_feed, cell_group_totals, cell_slices
from eventide.streaming.late import pickup_cell_top_n_stream, ride_window_counts

CASES = {
    "long_ride_alerts": (long_ride_alerts, LONG_RIDE_ALERTS_SQL),
    "ride_fare_reconciliation": (trips.ride_fare_reconciliation, trips.RIDE_FARE_RECONCILIATION_SQL),
    "driver_shifts": (trips.driver_shifts, trips.DRIVER_SHIFTS_SQL),
    "ride_window_counts": (ride_window_counts, rides.RIDE_EVENT_COUNTS_10S_SQL),
    "pickup_cell_top_n_stream": (pickup_cell_top_n_stream, rides.PICKUP_CELL_SLIDING_TOP_N_SQL),
    "title_topic_ingest": (streams.title_topic_ingest, titles.TITLE_TOPIC_INGEST_SQL),
    "cell_slices": (cell_slices, cells.CELL_CHANGE_FEED_SLICES_SQL),
    "cell_group_totals": (cell_group_totals, cells.CELL_GROUP_RUNNING_TOTALS_SQL),
    "cell_change_feed": (cell_change_feed, CELL_CHANGE_FEED_SQL),
    "ride_ingest": (rides.ride_ingest, rides.RIDE_INGEST_SQL),
    "ride_ingest_rejects": (rides.ride_ingest_rejects, rides.RIDE_INGEST_REJECTS_SQL),
    "ride_dedupe": (rides.ride_dedupe, rides.RIDE_DEDUPE_SQL),
    "ride_event_order": (rides.ride_event_order, rides.RIDE_EVENT_ORDER_SQL),
    "late_ride_events": (rides.late_ride_events, rides.LATE_RIDE_EVENTS_SQL),
    "ride_event_counts_10s": (rides.ride_event_counts_10s, rides.RIDE_EVENT_COUNTS_10S_SQL),
    "rides_in_area": (geo.rides_in_area, rides.RIDES_IN_AREA_SQL),
    "pickup_cell_counts": (geo.pickup_cell_counts,
                           rides.PICKUP_CELL_COUNTS_SQL),
    "trip_distances": (geo.trip_distances, rides.TRIP_DISTANCES_SQL),
    "fare_ingest": (fares.fare_ingest, fares.FARE_INGEST_SQL),
    "fare_ingest_rejects": (fares.fare_ingest_rejects, fares.FARE_INGEST_REJECTS_SQL),
    "fare_revenue_per_hour": (fares.fare_revenue_per_hour, fares.FARE_REVENUE_PER_HOUR_SQL),
    "tips_by_payment_type": (fares.tips_by_payment_type, fares.TIPS_BY_PAYMENT_TYPE_SQL),
    "top_drivers_by_fare": (fares.top_drivers_by_fare, fares.TOP_DRIVERS_BY_FARE_SQL),
    "order_line_ingest": (orders.order_line_ingest, orders.ORDER_LINE_INGEST_SQL),
    "order_line_rejects": (orders.order_line_rejects, orders.ORDER_LINE_REJECTS_SQL),
    "customer_spend_export": (orders.customer_spend_export, orders.CUSTOMER_SPEND_REFERENCE_SQL),
    "customer_running_spend": (orders.customer_running_spend, orders.CUSTOMER_RUNNING_SPEND_SQL),
    "book_revenue_ranking": (orders.book_revenue_ranking, orders.BOOK_REVENUE_RANKING_SQL),
    "title_totals": (titles.title_totals, titles.TITLE_TOTALS_SQL),
    "title_sliding_counts": (titles.title_sliding_counts, titles.TITLE_SLIDING_COUNTS_SQL),
    "title_window_top_n": (titles.title_window_top_n, titles.TITLE_WINDOW_TOP_N_SQL),
    "word_frequency_space": (text.word_frequency_space, text.WORD_FREQUENCY_SPACE_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "running_word_counts_over_five": (text.running_word_counts_over_five, text.RUNNING_WORD_COUNTS_SQL),
    "cell_current_values": (cells.cell_current_values, cells.CELL_CURRENT_VALUES_SQL),
    "cell_range_scan": (cells.cell_range_scan, cells.CELL_RANGE_SCAN_SQL),
    "cell_value_decode": (cells.cell_value_decode, cells.CELL_VALUE_DECODE_SQL),
    "cell_value_decode_rejects": (cells.cell_value_decode_rejects, cells.CELL_VALUE_DECODE_REJECTS_SQL),
    "cache_file_lookup": (lookup.cache_file_lookup, lookup.CACHE_FILE_LOOKUP_SQL),
    "cache_file_misses": (lookup.cache_file_misses, lookup.CACHE_FILE_MISSES_SQL),
    "broadcast_list_attach": (lookup.broadcast_list_attach, lookup.BROADCAST_LIST_ATTACH_SQL),
    "pickup_cell_sliding_top_n": (rides.pickup_cell_sliding_top_n, rides.PICKUP_CELL_SLIDING_TOP_N_SQL),
    "busy_cells_per_hour": (rides.busy_cells_per_hour, rides.BUSY_CELLS_PER_HOUR_SQL),
    "dropoff_cell_centers": (geo.dropoff_cell_centers, rides.DROPOFF_CELL_CENTERS_SQL),
    "cell_flow_counts": (geo.cell_flow_counts, rides.CELL_FLOW_COUNTS_SQL),
    "trip_headings": (geo.trip_headings, rides.TRIP_HEADINGS_SQL),
    "cell_change_feed_slices": (cells.cell_change_feed_slices, cells.CELL_CHANGE_FEED_SLICES_SQL),
    "cell_group_running_totals": (cells.cell_group_running_totals, cells.CELL_GROUP_RUNNING_TOTALS_SQL),
    "cell_decoded_group_totals": (cells.cell_decoded_group_totals, cells.CELL_DECODED_GROUP_TOTALS_SQL),
    "text_tokens": (text.text_tokens, text.TEXT_TOKENS_SQL),
    "word_frequency_nonword": (text.word_frequency_nonword, text.WORD_FREQUENCY_NONWORD_SQL),
    "title_top3_sliding_report": (titles.title_top3_sliding_report, titles.TITLE_TOP3_SLIDING_REPORT_SQL),
    "ride_stream_ingest": (streams.ride_stream_ingest, rides.RIDE_INGEST_SQL),
    "fare_stream_ingest": (streams.fare_stream_ingest, fares.FARE_INGEST_SQL),
    "ride_stream_dedupe": (streams.ride_stream_dedupe, rides.RIDE_STREAM_DEDUPE_SQL),
    "taxi_running_ride_counts": (streams.taxi_running_ride_counts, rides.TAXI_RUNNING_RIDE_COUNTS_SQL),
    "word_frequency_stream": (streams.word_frequency_stream, text.WORD_FREQUENCY_SPACE_SQL),
    "running_word_counts_stream": (streams.running_word_counts_over_five, text.RUNNING_WORD_COUNTS_SQL),
    "geo_compat_metrics": (geo.geo_compat_metrics, rides.GEO_COMPAT_METRICS_SQL),
    "distance_to_landmarks": (rides.distance_to_landmarks, rides.DISTANCE_TO_LANDMARKS_SQL),
    "travel_time_model": (geo.travel_time_model, rides.TRAVEL_TIME_MODEL_SQL),
    "title_topic_publish": (titles.title_topic_publish, titles.TITLE_TOPIC_PUBLISH_SQL),
}


def _normalise(df):
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: bytes(v).decode() if isinstance(v, (bytes, bytearray, memoryview)) else v)
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(df[c]).dt.tz_localize(None).astype("datetime64[us]")
    return df


def assert_same_rows(got, want):
    got, want = _normalise(got), _normalise(want)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    keys = [c for c in got.columns if got[c].dtype.kind != "f"]
    keys += [c for c in got.columns if c not in keys]
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert ((a == b) | (a.isna() & b.isna())).all(), c


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).toPandas(), con.execute(sql).df())
