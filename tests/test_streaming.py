"""Streaming jobs over several feed files, with a restart between runs: the final
tables must equal the batch answers, with no row lost or written twice."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from eventide.plans import rides as ride_jobs
from eventide.plans import text as text_jobs
from eventide.streaming import jobs as streams
from eventide.streaming.runner import run_available


def _split_feed(spark, src_dir, table, dest, parts, order_col):
    """Write a table as ``parts`` files ordered by ``order_col`` (oldest file first)."""
    import pyarrow.parquet as pq
    data = pq.read_table(f"{src_dir}/{table}.parquet").sort_by(order_col)
    n = data.num_rows
    for i in range(parts):
        path = f"{dest}/{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _feed_with_first_files(src, dest, table, count):
    files = sorted(f for f in os.listdir(src) if f.startswith(table))
    os.makedirs(dest, exist_ok=True)
    for f in files[:count]:
        os.link(f"{src}/{f}", f"{dest}/{f}")


def test_ride_ingest_stream_with_restart(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    parts = f"{scratch}/parts"
    os.makedirs(parts)
    _split_feed(spark, src, "ride_lines", parts, 4, "arrival_ts")
    feed = f"{scratch}/feed"
    out = f"{scratch}/out"
    _feed_with_first_files(parts, feed, "ride_lines", 2)
    streams.ride_stream_ingest(spark, feed, out)
    for f in sorted(os.listdir(parts))[2:]:
        os.link(f"{parts}/{f}", f"{feed}/{f}")
    got = streams.ride_stream_ingest(spark, feed, out)
    want = ride_jobs.ride_events(spark, src)
    assert got.count() == want.count() == got.select("line_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_counts_and_word_frequency_stream(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    parts = f"{scratch}/parts"
    os.makedirs(parts)
    _split_feed(spark, src, "text_lines", parts, 3, "line_id")
    run = streams.running_word_counts_over_five(spark, parts, f"{scratch}/run")
    batch = text_jobs.running_word_counts_over_five(spark, src)
    assert run.count() == batch.count() and run.exceptAll(batch).count() == 0
    freq = streams.word_frequency_stream(spark, parts, f"{scratch}/freq")
    want = text_jobs.word_frequency_space(spark, src)
    assert freq.exceptAll(want).count() == 0 and want.exceptAll(freq).count() == 0


def test_stream_dedupe_and_taxi_counts(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    parts = f"{scratch}/parts"
    os.makedirs(parts)
    _split_feed(spark, src, "ride_lines", parts, 3, "arrival_ts")
    first = streams.ride_stream_dedupe(spark, parts, f"{scratch}/dedupe")
    events = ride_jobs.ride_events(spark, src)
    want = (events.groupBy("ride_id")
            .agg(F.min_by(F.struct("line_id", "is_start", "event_time", "arrival_ts", "taxi_id", "driver_id"),
                          F.struct("arrival_ts", "line_id")).alias("e")).select("ride_id", "e.*"))
    assert first.count() == want.count()
    assert first.exceptAll(want.select(*first.columns)).count() == 0
    counts = streams.taxi_running_ride_counts(spark, parts, f"{scratch}/taxi")
    starts = events.filter("is_start").groupBy("taxi_id").count()
    assert counts.count() == events.filter("is_start").count()
    top = counts.groupBy("taxi_id").agg(F.max("rides").alias("n"), F.count("*").alias("rows"))
    assert top.join(starts, "taxi_id").filter((F.col("n") != F.col("count")) | (F.col("rows") != F.col("count"))).count() == 0


def test_watermark_drops_rows_for_closed_windows(spark, scratch):
    # Five micro-batches of event seconds with no disorder allowed.
    batches = [[1, 2, 3, 12], [105], [106], [4, 101], [500]]
    base = dt.datetime(2025, 1, 1)
    for i, secs in enumerate(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        times = pa.array([base.replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s) for s in secs],
                         pa.timestamp("us", tz="UTC"))
        os.makedirs(f"{scratch}/in", exist_ok=True)
        path = f"{scratch}/in/part-{i}.parquet"
        pq.write_table(pa.table({"event_time": times}), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = spark.readStream.schema("event_time timestamp").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    counts = streams.ride_event_counts_stream(stream, delay="0 seconds")
    run_available(counts.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/cp")
    got = sorted((int((r["window_start"] - base).total_seconds()), r["events"])
                 for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(0, 3), (10, 1), (100, 3)]


def test_batch_watermark_matches_per_arrival_rule(spark, data_root):
    late = ride_jobs.late_ride_events(spark, f"{data_root}/sf0.001")
    counts = ride_jobs.ride_event_counts_10s(spark, f"{data_root}/sf0.001")
    total = ride_jobs.ride_events(spark, f"{data_root}/sf0.001").count()
    assert counts.agg(F.sum("events")).first()[0] + late.count() == total


def test_cell_feed_stream_matches_batch_totals(spark, data_root, scratch):
    from eventide.plans import cells as cell_jobs
    from eventide.sources import cells as store
    from eventide.streaming.cells import cell_group_totals_stream
    import pyarrow as pa
    import pyarrow.parquet as pq
    src = f"{data_root}/sf0.001"
    parts = f"{scratch}/parts"
    os.makedirs(parts)
    _split_feed(spark, src, "order_cells", parts, 3, "version_ms")
    # A made-up far-future cell, so that every real slice closes before the input ends.
    closing = pa.table({"row_key": ["zz"], "family": ["cf1"], "qualifier": ["name"],
                        "version_ms": pa.array([4_000_000_000_000], pa.int64()),
                        "value": pa.array([None], pa.binary())})
    pq.write_table(closing, f"{parts}/order_cells-999.parquet")
    os.utime(f"{parts}/order_cells-999.parquet", (1_800_000_000, 1_800_000_000))
    out = f"{scratch}/out"
    got = cell_group_totals_stream(spark, parts, out)
    want = cell_jobs.cell_group_running_totals(spark, src)
    g = {r["group_id"]: (r["name"], round(r["total"], 6), r["cells"]) for r in got.collect()}
    w = {r["group_id"]: (r["name"], round(r["total"], 6), r["cells"]) for r in want.collect()}
    assert g == w
    current = store.current_cells(store.read_cell_table(spark, f"{out}/result_cells"))
    assert current.filter("qualifier = 'total'").count() == len(w)


def test_streaming_hotspots_rank_closed_windows_like_batch(spark, scratch):
    from eventide.streaming.jobs import pickup_hotspots_stream
    import pyarrow as pa
    import pyarrow.parquet as pq
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    # Made-up pickups in three cells over ten minutes, in two files; no event is late.
    pts = {0: (-74.0493, 40.999375), 1: (-74.0479, 40.999375), 2: (-74.0465, 40.999375)}
    rows = [(base + dt.timedelta(seconds=7 * i), pts[(i * i) % 3]) for i in range(90)]
    os.makedirs(f"{scratch}/in")
    for k, chunk in enumerate((rows[:45], rows[45:])):
        table = pa.table({
            "event_time": pa.array([t for t, _ in chunk], pa.timestamp("us", tz="UTC")),
            "is_start": [True] * len(chunk),
            "start_lon": pa.array([p[0] for _, p in chunk], pa.float32()),
            "start_lat": pa.array([p[1] for _, p in chunk], pa.float32())})
        pq.write_table(table, f"{scratch}/in/part-{k}.parquet")
        os.utime(f"{scratch}/in/part-{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    stream = (spark.readStream.schema("event_time timestamp, is_start boolean, start_lon float, start_lat float")
              .option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in"))
    pickup_hotspots_stream(stream, f"{scratch}/out", f"{scratch}/cp")
    got = spark.read.parquet(f"{scratch}/out")
    from eventide.functions import geo
    from eventide.operators.windows import sliding_counts, top_n_per_group
    batch = spark.read.parquet(f"{scratch}/in").select(
        "event_time", geo.cell_id(F.col("start_lon"), F.col("start_lat")).alias("cell_id"))
    counts = sliding_counts(batch, "event_time", ["cell_id"], 300, 5, out="pickups")
    want = top_n_per_group(counts, ["window_start"], [F.col("pickups").desc(), F.col("cell_id")], 3)
    closed = got.agg(F.max("window_start")).first()[0]
    want = want.filter(F.col("window_start") <= closed).select("window_start", "cell_id", "pickups", "rank")
    got = got.select("window_start", "cell_id", "pickups", "rank")
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_travel_time_model_learns_across_batches(spark, data_root, scratch):
    from eventide.streaming.predictions import travel_time_predictions
    src = f"{data_root}/sf0.01"
    parts = f"{scratch}/parts"
    os.makedirs(parts)
    _split_feed(spark, src, "ride_lines", parts, 3, "arrival_ts")
    preds = travel_time_predictions(spark, parts, f"{scratch}/out", max_files_per_trigger=1)
    events = ride_jobs.ride_events(spark, src)
    from eventide.functions import geo
    starts = events.filter(F.col("is_start") & geo.in_area(F.col("start_lon"), F.col("start_lat"))
                           & geo.in_area(F.col("end_lon"), F.col("end_lat")))
    assert preds.count() == starts.count()
    made = preds.filter(F.col("predicted_duration_s").isNotNull())
    assert made.count() > 0
    assert made.filter(F.col("model_rides") < 2).count() == 0


def test_title_leaderboard_stream_matches_batch_reports(spark, data_root, scratch):
    from eventide.plans import titles
    from eventide.streaming.jobs import title_leaderboard_stream
    src = f"{data_root}/sf0.001"
    parts = f"{scratch}/parts"
    os.makedirs(parts)
    _split_feed(spark, src, "title_messages", parts, 2, "msg_ts")
    stream = (spark.readStream.schema("msg_partition int, msg_offset bigint, msg_ts timestamp, value string")
              .option("maxFilesPerTrigger", 1).parquet(parts))
    # The files follow message time, so with no allowed delay nothing is late, and the
    # windows closed by the first file's watermark are emitted in the second batch.
    title_leaderboard_stream(stream, f"{scratch}/out", f"{scratch}/cp", delay="0 seconds")
    got = spark.read.parquet(f"{scratch}/out")
    want = titles.title_top3_sliding_report(spark, src)
    assert got.count() > 0
    emitted = got.select("window_start", "report")
    assert emitted.exceptAll(want.select("window_start", "report")).count() == 0


def test_state_store_running_counts_and_table_folders(spark, data_root, scratch):
    from eventide.functions.text import long_enough, space_tokens
    from eventide.sources.tables import stream_table
    from eventide.streaming.state import running_counts
    src = f"{data_root}/sf0.001"
    spark.read.parquet(f"{src}/text_lines.parquet").repartition(3).write.parquet(f"{scratch}/in/text_lines.parquet")
    lines = stream_table(spark, f"{scratch}/in", "text_lines", streams.TEXT_LINE_SCHEMA)
    words = (lines.select(F.explode(space_tokens(F.col("text"))).alias("word"))
             .filter(long_enough(F.col("word"))))
    run_available(running_counts(words, "word", threshold=5).writeStream.format("parquet")
                  .option("path", f"{scratch}/out"), f"{scratch}/cp")
    got = spark.read.parquet(f"{scratch}/out").select("word", "count")
    want = text_jobs.running_word_counts_over_five(spark, src)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_late_side_output_matches_batch_rule(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from eventide.streaming.late import ride_windows_with_late_events
    # Made-up ride lines; each file is one arrival second, so each micro-batch is one arrival.
    base = dt.datetime(2025, 3, 3, 12, 0, 0)

    def line(ride, secs):
        t = (base + dt.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S")
        end = (base + dt.timedelta(seconds=secs + 600)).strftime("%Y-%m-%d %H:%M:%S")
        return f"{ride},START,{t},{end},-73.98,40.75,-73.97,40.76,1,7,8"

    arrivals = [[(1, 0), (2, 3)], [(3, 250)], [(4, 5), (5, 145)], [(6, 120), (7, 600)], [(8, 495)]]
    rows = []
    for a, group in enumerate(arrivals):
        for ride, secs in group:
            rows.append((len(rows) + 1, base + dt.timedelta(seconds=1000 + a), "f.csv.gz", line(ride, secs)))
    whole = f"{scratch}/whole"
    feed = f"{scratch}/feed"
    os.makedirs(whole)
    os.makedirs(feed)
    cols = list(zip(*rows))
    schema = pa.schema([("line_id", pa.int64()), ("arrival_ts", pa.timestamp("us", tz="UTC")),
                        ("source", pa.string()), ("line", pa.string())])

    def table(part):
        c = list(zip(*part))
        return pa.table([pa.array(c[0], pa.int64()),
                         pa.array([t.replace(tzinfo=dt.timezone.utc) for t in c[1]], pa.timestamp("us", tz="UTC")),
                         pa.array(c[2]), pa.array(c[3])], schema=schema)

    pq.write_table(table(rows), f"{whole}/ride_lines.parquet")
    i = 0
    for a, group in enumerate(arrivals):
        part = rows[i:i + len(group)]
        i += len(group)
        path = f"{feed}/ride_lines-{a:03d}.parquet"
        pq.write_table(table(part), path)
        os.utime(path, (1_700_000_000 + a, 1_700_000_000 + a))
    counts, late = ride_windows_with_late_events(spark, feed, f"{scratch}/out", max_files_per_trigger=1)
    want_late = ride_jobs.late_ride_events(spark, whole)
    want_counts = ride_jobs.ride_event_counts_10s(spark, whole)
    assert late.count() == want_late.count() > 0
    assert late.exceptAll(want_late).count() == 0
    assert counts.exceptAll(want_counts).count() == 0 and want_counts.exceptAll(counts).count() == 0


def test_hotspot_job_restart_matches_single_run(spark, data_root, scratch):
    from eventide.streaming.jobs import pickup_cell_hotspots
    src = f"{data_root}/sf0.001"
    parts = f"{scratch}/parts"
    os.makedirs(parts)
    _split_feed(spark, src, "ride_lines", parts, 2, "arrival_ts")
    once = pickup_cell_hotspots(spark, parts, f"{scratch}/once")
    feed = f"{scratch}/feed"
    _feed_with_first_files(parts, feed, "ride_lines", 1)
    pickup_cell_hotspots(spark, feed, f"{scratch}/twice")
    os.link(f"{parts}/ride_lines-001.parquet", f"{feed}/ride_lines-001.parquet")
    twice = pickup_cell_hotspots(spark, feed, f"{scratch}/twice")
    assert once.count() > 0
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_windowed_streams_match_batch_wherever_batches_are_cut(spark, data_root, scratch):
    from eventide.streaming.late import pickup_cell_top_n_stream, ride_window_counts
    src = f"{data_root}/sf0.001"
    parts, feed = f"{scratch}/parts", f"{scratch}/feed"
    os.makedirs(parts)
    _split_feed(spark, src, "ride_lines", parts, 3, "arrival_ts")
    _feed_with_first_files(parts, feed, "ride_lines", 2)
    jobs = [(ride_window_counts, ride_jobs.ride_event_counts_10s),
            (pickup_cell_top_n_stream, ride_jobs.pickup_cell_sliding_top_n)]
    for stream, _ in jobs:
        stream(spark, feed, f"{scratch}/{stream.__name__}", max_files_per_trigger=1)
    os.link(f"{parts}/ride_lines-002.parquet", f"{feed}/ride_lines-002.parquet")
    for stream, batch in jobs:
        got, want = stream(spark, feed, f"{scratch}/{stream.__name__}"), batch(spark, src)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0


def test_watermark_survives_a_cut_inside_an_arrival_second(spark, scratch):
    from eventide.streaming.late import ride_windows_with_late_events
    # Made-up rides: the second and third line arrive in one second but in different files.
    feed = tempfile.mkdtemp(dir=scratch)
    lines = [("10:00:00", "10:00:00"), ("10:00:05", "10:30:00"), ("10:00:05", "10:00:01"), ("10:00:06", "10:00:02")]
    for i, (arrival, event) in enumerate(lines):
        (spark.createDataFrame([(i, f"2025-03-03 {arrival}", "f", f"{i},START,2025-03-03 {event},2025-03-03 11:00:00,-73.9,40.7,-73.9,40.7,1,1,1")],
                               "line_id long, arrival_ts string, source string, line string")
         .withColumn("arrival_ts", F.to_timestamp("arrival_ts")).toPandas()
         .to_parquet(f"{feed}/ride_lines-{i}.parquet", coerce_timestamps="us"))
        os.utime(f"{feed}/ride_lines-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    counts, late = ride_windows_with_late_events(spark, feed, f"{scratch}/out", max_files_per_trigger=1)
    assert [r.line_id for r in late.collect()] == [3]
    assert sorted(r.events for r in counts.collect()) == [1, 2]


def test_running_counts_continue_over_merged_runs(spark, scratch, monkeypatch):
    from eventide.streaming import state
    feed = tempfile.mkdtemp(dir=scratch)
    monkeypatch.setattr(state, "MERGED_RUNS", 2)
    batches = ["a b", "a", "b c", "a", "c a", "d", "a d", "b", "a"]
    for i, words in enumerate(batches):
        spark.createDataFrame([(w,) for w in words.split()], "word string").toPandas().to_parquet(f"{feed}/w-{i}.parquet")
        os.utime(f"{feed}/w-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        if i in (2, 8):
            stream = (spark.readStream.schema("word string").option("maxFilesPerTrigger", 1)
                      .parquet(feed))
            state.running_counts_by_batch(stream, "word", f"{scratch}/out", f"{scratch}/cp")
    got = spark.read.parquet(f"{scratch}/out/table").select("word", "count").collect()
    words = " ".join(batches).split()
    assert sorted(map(tuple, got)) == [(w, n + 1) for w in sorted(set(words)) for n in range(words.count(w))]
    # After nine batches all totals stand in the runs of batches 0 to 7 and 8. Merged runs are gone, apart from those
    # that an earlier call left and those that a retry of the last batch may read.
    assert state.live_runs(8) == [(8, 8), (0, 7)]
    assert {int(f[6:]) for f in os.listdir(f"{scratch}/out/totals") if f.startswith("batch=")} == {1, 2, 7, 8}


def test_live_runs_cover_all_batches_and_stay_few():
    from eventide.streaming.state import live_runs
    for last in range(2000):
        runs = live_runs(last)
        assert [b for first, end in reversed(runs) for b in (first, end + 1)][::2] == [0, *[end + 1 for _, end in reversed(runs)]][:-1]
        assert runs[0][1] == last and len(runs) <= 3 * 6


def test_closed_windows_leave_the_state(spark, data_root, scratch):
    from eventide.streaming.late import pickup_cell_top_n_stream, ride_window_counts
    src, parts = f"{data_root}/sf0.001", f"{scratch}/parts"
    os.makedirs(parts)
    _split_feed(spark, src, "ride_lines", parts, 4, "arrival_ts")
    total = ride_window_counts(spark, parts, f"{scratch}/counts", max_files_per_trigger=1).count()
    # Each later batch is handed the windows of the last 100 s before it, out of hundreds.
    assert spark.read.parquet(f"{scratch}/counts/open/batch=3").count() < 40 < total
    assert sorted(f for f in os.listdir(f"{scratch}/counts/open") if f.startswith("batch=")) == ["batch=2", "batch=3"]
    closed = spark.read.parquet(f"{scratch}/counts/closed")
    assert closed.select("batch").distinct().count() == 4 and closed.count() == closed.select("window_start").distinct().count()
    windows = pickup_cell_top_n_stream(spark, parts, f"{scratch}/cells", max_files_per_trigger=1)
    assert windows.count() == windows.select("window_start", "rank").distinct().count()


def test_late_start_learns_only_from_rides_that_ended_before_it(spark, scratch):
    from eventide.streaming.predictions import travel_time_predictions
    # Made-up rides: three end after 05:00, one of them twice, before a START of 00:05 and one of 06:00 arrive.
    feed = tempfile.mkdtemp(dir=scratch)

    def write(i, rides):
        rows = [(10 * i + k, dt.datetime(2025, 3, 3, 7, i), "f", f"{ride},{tag},2025-03-03 {own},2025-03-03 {other},-73.98,40.75,{lon},40.75,1,1,1")
                for k, (ride, tag, own, other, lon) in enumerate(rides)]
        (spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, source string, line string").toPandas()
         .to_parquet(f"{feed}/ride_lines-{i}.parquet", coerce_timestamps="us"))
        os.utime(f"{feed}/ride_lines-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    ends = [(k, "END", "05:10:00", "05:00:00", lon) for k, lon in enumerate(("-73.97", "-73.96", "-73.95"))]
    write(0, ends)
    write(1, [ends[0], (8, "START", "00:05:00", "05:10:00", "-73.96"), (9, "START", "06:00:00", "06:10:00", "-73.96")])
    got = travel_time_predictions(spark, feed, f"{scratch}/out", max_files_per_trigger=1)
    assert {r.ride_id: r.model_rides for r in got.collect()} == {8: None, 9: 3}


def test_topic_and_cell_log_streams_with_a_restart(spark, data_root, scratch):
    from eventide.streaming.cells import cell_change_feed, cell_group_totals, cell_slices
    src = f"{data_root}/sf0.001"
    for table, order, job in (("title_messages", "msg_ts", streams.title_topic_ingest), ("cell_log", "appended_ms", cell_change_feed),
                              ("order_cells", "version_ms", cell_slices), ("order_cells", "version_ms", cell_group_totals)):
        folder = f"{scratch}/{job.__name__}"
        parts, feed = f"{folder}/parts", f"{folder}/feed"
        os.makedirs(parts)
        _split_feed(spark, src, table, parts, 2, order)
        _feed_with_first_files(parts, feed, table, 1)
        job(spark, feed, f"{folder}/out")
        os.link(f"{parts}/{table}-001.parquet", f"{feed}/{table}-001.parquet")
        got, want = job(spark, feed, f"{folder}/out"), job(spark, src)
        assert got.count() == want.count() > 0
        got, want = (df.withColumn("total", F.round("total", 4)) if "total" in df.columns else df for df in (got, want))
        assert got.exceptAll(want).count() == 0


def test_group_totals_subtract_replaced_cells(spark, scratch):
    """All cells are made up. In the second file a cell's newer version replaces its group's first delivery, one moves
    to another group and one can't be decoded."""
    from eventide.plans import cells as cell_jobs
    from eventide.sources import cells as store
    from eventide.streaming.cells import cell_group_totals
    files = [
        [("o1", 1000, "ann,x,10.5,1"), ("o2", 1100, "bob,x,2.0,1"), ("o3", 1200, "cid,x,3.0,2"), ("o4", 1300, "dan,x,4.0,3")],
        [("o1", 1500, "amy,x,20.0,1"), ("o3", 1600, "cid,x,3.0,1"), ("o4", 1700, "broken"), ("o2", 1100, "bob,x,2.0,1"), ("o2", 900, "old,x,9.0,1")],
        [("o5", 5000, "eve,x,1.0,2"), ("o1", 5100, "amy,x,1.0,1")]]
    feed = tempfile.mkdtemp(dir=scratch)
    for i, rows in enumerate(files):
        (spark.createDataFrame([(key, "cf1", "name", version, bytearray(value.encode())) for key, version, value in rows], store.CELL_SCHEMA)
         .toPandas().to_parquet(f"{feed}/order_cells-{i}.parquet"))
        os.utime(f"{feed}/order_cells-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        found = cell_group_totals(spark, feed, f"{scratch}/out")
        whole = spark.read.parquet(feed)
        want = cell_jobs.group_totals_from_feed(store.slice_feed(whole, store.ORDER_CELL_COLUMNS))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.select(*found.columns).collect()))
    assert sorted(map(tuple, found.collect())) == [(1, "bob", 26.0, 4), (2, "eve", 1.0, 1)]
    current = store.current_cells(store.read_cell_table(spark, f"{scratch}/out/result_cells")).filter("qualifier = 'total'")
    assert {r.row_key: float(r.value) for r in current.collect()} == {"1": 26.0, "2": 1.0, "3": 0.0}


def test_long_ride_alerts_over_restarts(spark, scratch):
    """Made-up rides, one arrival time a file. The watermark passes 12:00 with the lines of 14:05."""
    from eventide.streaming.alerts import long_ride_alerts
    feed = tempfile.mkdtemp(dir=scratch)
    arrivals = [
        ("10:00:00", [(1, "START", "10:00:00"), (2, "START", "10:00:00"), (3, "START", "10:00:00")]),
        ("10:30:00", [(2, "END", "10:30:00"), (4, "END", "10:20:00")]),
        ("12:05:00", [(5, "START", "12:05:00")]),
        # The first line at which the watermark is past 12:00; ride 3 ends at that very moment.
        ("12:06:00", [(3, "END", "12:06:00"), (1, "START", "10:00:00")]),
        ("12:07:00", [(1, "END", "12:06:30"), (6, "START", "09:00:00"), (4, "START", "09:00:00")]),
        ("12:08:00", [(1, "START", "10:00:00"), (2, "START", "10:00:00")])]
    for i, (arrival, lines) in enumerate(arrivals):
        rows = [(10 * i + k, dt.datetime.fromisoformat(f"2025-03-03T{arrival}"), "f",
                 f"{ride},{tag},2025-03-03 {own},2025-03-03 {'10:00:00' if tag == 'END' else '13:00:00'},-73.9,40.7,-73.9,40.7,1,{ride},{ride}")
                for k, (ride, tag, own) in enumerate(lines)]
        (spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, source string, line string").toPandas()
         .to_parquet(f"{feed}/ride_lines-{i}.parquet", coerce_timestamps="us"))
        os.utime(f"{feed}/ride_lines-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        if i in (1, 3, 5):
            found = long_ride_alerts(spark, feed, f"{scratch}/out", max_files_per_trigger=1)
    expected = [(1, "12:06:00"), (3, "12:06:00"), (6, "12:07:00")]
    assert sorted((r.ride_id, f"{r.alert_ts:%H:%M:%S}") for r in found.collect()) == expected
    assert sorted((r.ride_id, f"{r.alert_ts:%H:%M:%S}") for r in long_ride_alerts(spark, feed).collect()) == expected
