"""Lines with stray terminators, oversized numbers and broken bytes. All lines are made up for the tests."""

from pyspark.sql import functions as F

from eventide.functions.text import space_tokens
from eventide.plans import orders as order_jobs
from eventide.sources import cells, feeds
from eventide.sources.orders import parse_order_lines
from eventide.streaming.state import running_counts_by_batch

RIDE = "1,START,2025-03-03 00:00:00,2025-03-03 00:10:00,{},40.7,-73.9,40.8,1,5,6"
FARE = "1,5,6,2025-03-03 00:00:00,CSH,0,0,{}"


def reasons(spark, parse, lines):
    rows = [(i, None, "f", line) for i, line in enumerate(lines)]
    return [r.reason for r in parse(spark.createDataFrame(rows, feeds.FEED_LINE_SCHEMA)).orderBy("line_id").collect()]


def test_feed_lines_with_line_breaks_or_huge_numbers_are_rejected(spark):
    good = RIDE.format("-73.9")
    found = reasons(spark, feeds.parse_ride_lines, [good, good + "\r", good + "\n", RIDE.format("1e60"), RIDE.format("NaN")])
    assert found == [None, "number", "number", "number", None]
    assert reasons(spark, feeds.parse_fare_lines, [FARE.format("3.5"), FARE.format("3.5\r"), FARE.format("-1e60")]) == [
        None, "number", "number"]


def test_order_price_with_a_line_break_is_rejected(spark):
    lines = spark.createDataFrame([(1, "1 mara b 3.5"), (2, "1 mara b 3.5\r"), (3, "1 mara b 1e999")], "line_id long, line string")
    assert [r.reason for r in parse_order_lines(lines).orderBy("line_id").collect()] == [None, "price", "price"]


def test_inner_empty_tokens_before_a_line_break_stay(spark):
    row = spark.createDataFrame([("b  \r",), ("b  ",)], "t string").select(space_tokens(F.col("t")).alias("w")).collect()
    assert [r.w for r in row] == [["b", "", "\r"], ["b"]]


def test_cell_with_invalid_bytes_does_not_fail_the_job(spark):
    rows = [("a", "cf1", "name", 1, bytearray(b"x,y,2.5,7")), ("b", "cf1", "name", 1, bytearray(b"\xff\xfe"))]
    found = cells.decode_order_cells(spark.createDataFrame(rows, cells.CELL_SCHEMA)).orderBy("row_key").collect()
    assert [(r.amount, r.reason) for r in found] == [(2.5, None), (None, "field_count")]


def orders_table(spark, folder, lines):
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.mode("overwrite").parquet(f"{folder}/order_lines.parquet")
    return folder


def test_second_load_keeps_the_first_and_a_retry_changes_nothing(spark, scratch):
    table = f"{scratch}/cells"
    first = orders_table(spark, f"{scratch}/a", ["1 ann x 1.5"])
    second = orders_table(spark, f"{scratch}/b", ["2 bob y 2.5"])
    order_jobs.orders_to_cells(spark, first, table, load_version_ms=10).collect()
    for _ in range(2):
        found = order_jobs.orders_to_cells(spark, second, table, load_version_ms=20).collect()
        assert sorted((r.row_key, r.qualifier, r.value) for r in found) == [
            ("1", "book", "x"), ("1", "name", "ann"), ("1", "price", "1.5"),
            ("2", "book", "y"), ("2", "name", "bob"), ("2", "price", "2.5")]


def test_spend_keeps_an_empty_name_and_writes_plain_text(spark, scratch):
    folder = orders_table(spark, f"{scratch}/a", ["1 ann x 1.5", "2  mara 4.5", "3 ann y 1"])
    found = order_jobs.customer_spend_export(spark, folder, f"{scratch}/out").collect()
    assert [(r.name, r.total) for r in found] == [("", 4.5), ("ann", 2.5)]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out/tsv").collect()) == ["\t4.5", "ann\t2.5"]


def test_running_counts_continue_without_success_markers(spark, scratch):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for marked in ("true", "false"):
        hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", marked)
        try:
            for day in range(3):
                spark.createDataFrame([("t",)] * 2, "k string").coalesce(1).write.mode("append").parquet(f"{scratch}/in{marked}")
                stream = spark.readStream.schema("k string").parquet(f"{scratch}/in{marked}")
                running_counts_by_batch(stream, "k", f"{scratch}/out{marked}", f"{scratch}/check{marked}")
        finally:
            hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        rows = spark.read.parquet(f"{scratch}/out{marked}/table").collect()
        assert sorted(r["count"] for r in rows) == [1, 2, 3, 4, 5, 6]
