"""The cell store: version resolution, decoding, writes and column specs."""

import pytest
from pyspark.sql import functions as F

from eventide.sources import cells as store

SCHEMA = store.CELL_SCHEMA


def _cells(spark, rows):
    return spark.createDataFrame([(k, f, q, v, None if b is None else bytearray(b.encode()))
                                  for k, f, q, v, b in rows], SCHEMA)


def test_range_scan_picks_newest_in_range(spark):
    df = _cells(spark, [("r", "cf1", "name", 1000, "a"), ("r", "cf1", "name", 1500, "b"),
                        ("r", "cf1", "name", 2000, "c"), ("r", "x", "y", 1500, "z")])
    got = store.range_scan(df, ["cf1:name"], 1000, 1000).collect()
    assert [(r["version_ms"], bytes(r["value"])) for r in got] == [(1500, b"b")]


def test_ties_take_greatest_value_and_null_is_smallest(spark):
    df = _cells(spark, [("r", "f", "q", 5, None), ("r", "f", "q", 5, "a"), ("r", "f", "q", 5, "b"),
                        ("s", "f", "q", 7, None), ("s", "f", "q", 6, "x")])
    got = {r["row_key"]: r for r in store.current_cells(df).collect()}
    assert bytes(got["r"]["value"]) == b"b"
    assert got["s"]["version_ms"] == 7 and got["s"]["value"] is None


def test_specs_are_validated_before_reading():
    with pytest.raises(ValueError):
        store.parse_column_specs(["cf1name"])
    with pytest.raises(ValueError):
        store.parse_column_specs(["a:b:c"])


def test_decode_reasons(spark):
    df = _cells(spark, [("r", "cf1", "name", 1, "ann,x,10.5,1"), ("r", "cf1", "name", 2, None),
                        ("r", "cf1", "name", 3, "ann,x"), ("r", "cf1", "name", 4, "ann,x,n/a,1"),
                        ("r", "cf1", "name", 5, "ann,x,1.5"), ("r", "cf1", "name", 6, "ann,x,1.5,7.0"),
                        ("r", "cf1", "name", 7, "ann,x,1.5,3,,")])
    got = {r["version_ms"]: r for r in store.decode_order_cells(df).collect()}
    assert (got[1]["name"], got[1]["amount"], got[1]["group_id"], got[1]["reason"]) == ("ann", 10.5, 1, None)
    assert [got[v]["reason"] for v in range(2, 8)] == ["null", "field_count", "amount", "field_count",
                                                       "group", None]


def test_slices_deliver_rewritten_cells_again(spark):
    df = _cells(spark, [("r", "cf1", "name", 100, "a"), ("r", "cf1", "name", 1900, "b"),
                        ("r", "cf1", "name", 2100, "c")])
    got = sorted((r["slice_start_ms"], r["version_ms"]) for r in store.slice_feed(df, ["cf1:name"]).collect())
    assert got == [(0, 1900), (2000, 2100)]


def test_rows_to_cells_and_idempotent_upsert(spark, scratch):
    rows = spark.createDataFrame([("ann", 15.0, 1), ("bob", None, 2)], "name string, total double, g int")
    cells = store.rows_to_cells(rows, F.col("g"), {"cf2:result": F.col("name"), "cf2:total": F.col("total")},
                                F.lit(10))
    assert sorted((r["row_key"], r["qualifier"], bytes(r["value"])) for r in cells.collect()) == [
        ("1", "result", b"ann"), ("1", "total", b"15.0"), ("2", "result", b"bob")]
    table = f"{scratch}/cells"
    store.upsert_cells(spark, cells, table, "load-1")
    store.upsert_cells(spark, cells, table, "load-1")
    assert store.read_cell_table(spark, table).count() == 3


def test_upserts_keep_other_loads_and_latest_version_wins(spark, scratch):
    table = f"{scratch}/cells"
    first = _cells(spark, [("r", "cf1", "name", 1, "old"), ("s", "cf2", "amount", 1, "5")])
    second = _cells(spark, [("r", "cf1", "name", 2, "new")])
    store.upsert_cells(spark, first, table, "1")
    store.upsert_cells(spark, second, table, "2")
    store.upsert_cells(spark, second, table, "2")
    current = {(r["row_key"], r["family"]): bytes(r["value"]) for r in
               store.current_cells(store.read_cell_table(spark, table)).collect()}
    assert current == {("r", "cf1"): b"new", ("s", "cf2"): b"5"}
