"""Jobs over the versioned order cell store (``order_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir
from eventide.sources import cells as store
from eventide.sources.tables import read_table

DECODED_COLUMNS = ["row_key", "family", "qualifier", "version_ms", "name", "amount", "group_id"]
DECODE_REJECT_COLUMNS = ["row_key", "family", "qualifier", "version_ms", "value", "reason"]
FEED_INTERVAL_MS = 2000


def order_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_cells", store.CELL_COLUMNS)


def cell_range_scan(spark: SparkSession, data_dir: str, columns=store.ORDER_CELL_COLUMNS,
                    start_ms: int = store.DEFAULT_SCAN_START_MS,
                    interval_ms: int = store.DEFAULT_SCAN_INTERVAL_MS) -> DataFrame:
    store.parse_column_specs(columns)
    return store.range_scan(order_cells(spark, data_dir), columns, start_ms, interval_ms)


def cell_change_feed_slices(spark: SparkSession, data_dir: str, columns=store.ORDER_CELL_COLUMNS,
                            start_ms: int = 0, interval_ms: int = FEED_INTERVAL_MS) -> DataFrame:
    store.parse_column_specs(columns)
    return store.slice_feed(order_cells(spark, data_dir), columns, start_ms, interval_ms).select(
        "slice_start_ms", *store.CELL_COLUMNS)


def cell_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.current_cells(order_cells(spark, data_dir))


def _selected(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    specs = store.parse_column_specs(columns)
    return order_cells(spark, data_dir).filter(store.column_filter(specs))


def cell_value_decode(spark: SparkSession, data_dir: str, columns=store.ORDER_CELL_COLUMNS) -> DataFrame:
    decoded = store.decode_order_cells(_selected(spark, data_dir, columns))
    return decoded.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def cell_value_decode_rejects(spark: SparkSession, data_dir: str, columns=store.ORDER_CELL_COLUMNS,
                              quarantine_dir: str | None = None) -> DataFrame:
    """Selected cells that do not decode, with the reason, written to a quarantine."""
    quarantine_dir = quarantine_dir or run_dir(spark, "cell_decode_rejects")
    decoded = store.decode_order_cells(_selected(spark, data_dir, columns))
    rejects = decoded.filter(F.col("reason").isNotNull()).select(
        "row_key", "family", "qualifier", "version_ms", F.col("text").alias("value"), "reason")
    rejects.write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir).select(*DECODE_REJECT_COLUMNS)


def cell_decoded_group_totals(spark: SparkSession, data_dir: str,
                              columns=store.ORDER_CELL_COLUMNS) -> DataFrame:
    """Current amount per group from the latest value of each selected cell."""
    current = store.current_cells(_selected(spark, data_dir, columns))
    decoded = store.decode_order_cells(current).filter(F.col("reason").isNull())
    return (decoded.groupBy("group_id")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("cells")))


def group_totals_from_feed(deliveries: DataFrame) -> DataFrame:
    """Sum decoded feed deliveries per group; the name is that of the group's first
    decoded delivery by (version, row key, family, qualifier)."""
    decoded = store.decode_order_cells(deliveries).filter(F.col("reason").isNull())
    first = F.struct("version_ms", "row_key", "family", "qualifier")
    return (decoded.groupBy("group_id")
            .agg(F.min_by("name", first).alias("name"), F.sum("amount").alias("total"),
                 F.count(F.lit(1)).alias("cells")))


def cell_group_running_totals(spark: SparkSession, data_dir: str, columns=store.ORDER_CELL_COLUMNS,
                              interval_ms: int = FEED_INTERVAL_MS, out_dir: str | None = None) -> DataFrame:
    """Follow the store as a change feed of 2 s slices, quarantine undecodable cells,
    sum amounts per group and upsert each group's total as a cell keyed by group id.

    Returns the group totals. The result cell table and the quarantine are written
    under ``out_dir``.
    """
    store.parse_column_specs(columns)
    out_dir = out_dir or run_dir(spark, "cell_group_running_totals")
    return write_group_totals(spark, store.slice_feed(order_cells(spark, data_dir), columns, 0, interval_ms), out_dir)


def write_group_totals(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine the feed's undecodable cells, upsert the group totals of the others and return them."""
    decoded = store.decode_order_cells(feed)
    (decoded.filter(F.col("reason").isNotNull())
     .select("slice_start_ms", *store.CELL_KEY, "version_ms", F.col("text").alias("value"), "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    totals = group_totals_from_feed(feed)
    cells = store.rows_to_cells(totals, F.col("group_id"),
                                {"cf1:name": F.col("name"), "cf2:total": F.col("total"),
                                 "cf2:cells": F.col("cells")},
                                F.lit(0))
    store.upsert_cells(spark, cells, f"{out_dir}/result_cells", load_id="0")
    return totals.select("group_id", "name", "total", "cells")


# Reference SQL (DuckDB dialect) stating what the cell jobs return.
CELL_CURRENT_VALUES_SQL = """SELECT row_key, family, qualifier, version_ms, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version_ms DESC, value DESC NULLS LAST) AS rn
  FROM order_cells) WHERE rn = 1"""
CELL_RANGE_SCAN_SQL = """SELECT row_key, family, qualifier, version_ms, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version_ms DESC, value DESC NULLS LAST) AS rn
  FROM order_cells
  WHERE family || ':' || qualifier IN ('cf1:name', 'cf2:amount', 'cf3:groupId')
    AND version_ms >= 1741132800000 AND version_ms < 1741132800000 + 86400000) WHERE rn = 1"""
_DECODE_SQL = r"""
WITH c AS (SELECT row_key, family, qualifier, version_ms, decode(value) AS v,
                  string_split(rtrim(decode(value), ','), ',') AS f
           FROM order_cells WHERE family || ':' || qualifier IN ('cf1:name', 'cf2:amount', 'cf3:groupId')),
d AS (SELECT *, CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(f[3] AS DOUBLE) END AS amount,
                CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS group_id
      FROM c),
r AS (SELECT *, CASE WHEN v IS NULL THEN 'null' WHEN len(f) < 3 THEN 'field_count'
                     WHEN amount IS NULL THEN 'amount' WHEN len(f) < 4 THEN 'field_count'
                     WHEN group_id IS NULL THEN 'group' END AS reason FROM d)
"""
CELL_VALUE_DECODE_SQL = _DECODE_SQL + """SELECT row_key, family, qualifier, version_ms, f[1] AS name, amount,
  group_id FROM r WHERE reason IS NULL"""
CELL_VALUE_DECODE_REJECTS_SQL = _DECODE_SQL + """SELECT row_key, family, qualifier, version_ms, v AS value,
  reason FROM r WHERE reason IS NOT NULL"""
_FEED_SQL = r"""
WITH sel AS (SELECT *, (version_ms // 2000) * 2000 AS slice_start_ms FROM order_cells
             WHERE family || ':' || qualifier IN ('cf1:name', 'cf2:amount', 'cf3:groupId')),
feed AS (SELECT slice_start_ms, row_key, family, qualifier, version_ms, value FROM (
           SELECT *, row_number() OVER (PARTITION BY slice_start_ms, row_key, family, qualifier
                                        ORDER BY version_ms DESC, value DESC NULLS LAST) AS rn FROM sel)
         WHERE rn = 1),
f AS (SELECT *, string_split(rtrim(decode(value), ','), ',') AS t FROM feed),
d AS (SELECT *, t[1] AS name,
             CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(t[3] AS DOUBLE) END AS amount,
             CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+') THEN TRY_CAST(t[4] AS INTEGER) END AS group_id
      FROM f WHERE value IS NOT NULL)
"""
CELL_CHANGE_FEED_SLICES_SQL = _FEED_SQL + "SELECT * EXCLUDE (t, name, amount, group_id) FROM d UNION ALL " \
    "SELECT slice_start_ms, row_key, family, qualifier, version_ms, value FROM feed WHERE value IS NULL"
CELL_GROUP_RUNNING_TOTALS_SQL = _FEED_SQL + """SELECT group_id,
  arg_min(name, (version_ms, row_key, family, qualifier)) AS name, sum(amount) AS total, count(*) AS cells
FROM d WHERE amount IS NOT NULL AND group_id IS NOT NULL AND len(t) >= 4 GROUP BY group_id"""
CELL_DECODED_GROUP_TOTALS_SQL = r"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                      ORDER BY version_ms DESC, value DESC NULLS LAST) AS rn
                            FROM order_cells WHERE family || ':' || qualifier IN ('cf1:name', 'cf2:amount', 'cf3:groupId'))
             WHERE rn = 1 AND value IS NOT NULL),
f AS (SELECT string_split(rtrim(decode(value), ','), ',') AS t FROM cur),
d AS (SELECT CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(t[3] AS DOUBLE) END AS amount,
             CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+') THEN TRY_CAST(t[4] AS INTEGER) END AS group_id,
             len(t) AS n FROM f)
SELECT group_id, sum(amount) AS total, count(*) AS cells FROM d
WHERE amount IS NOT NULL AND group_id IS NOT NULL AND n >= 4 GROUP BY group_id"""
