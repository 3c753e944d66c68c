"""Jobs over book orders written as text lines (``order_lines``)."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import global_position, running_sum
from eventide.session import run_dir
from eventide.sources import cells as cellstore
from eventide.sources.sinks import register_delimited_sink, write_delimited
from eventide.sources.orders import ORDER_COLUMNS, ORDERS_VIEW, order_rejects, orders
from eventide.sources.tables import read_table

# Spend per customer name, largest first.
CUSTOMER_SPEND_SQL = f"""
SELECT name, SUM(price) AS total
FROM {ORDERS_VIEW}
GROUP BY name
ORDER BY total DESC, name ASC
"""
SPEND_SINK_TABLE = "customer_spend"


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines", ["line_id", "line"])


def register_orders(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Parse order lines, quarantine the rejects and register the typed orders as the
    SQL view ``orders_typed``."""
    lines = order_lines(spark, data_dir)
    if quarantine_dir:
        order_rejects(lines).write.mode("overwrite").parquet(quarantine_dir)
    typed = orders(lines)
    typed.createOrReplaceTempView(ORDERS_VIEW)
    return spark.table(ORDERS_VIEW)


def order_line_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    quarantine_dir = quarantine_dir or run_dir(spark, "order_rejects")
    return register_orders(spark, data_dir, quarantine_dir).select(*ORDER_COLUMNS)


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_rejects(order_lines(spark, data_dir))


def customer_spend_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spend per customer name by SQL over the typed orders, written as headerless
    ``name<TAB>total`` text (overwriting) and inserted into the registered sink
    table ``customer_spend`` (name string, total double), stored as tab-delimited text.
    Returns the totals, largest first. They are computed once, for all outputs."""
    out_dir = out_dir or run_dir(spark, "customer_spend_export")
    register_orders(spark, data_dir, f"{out_dir}/rejects")
    totals = spark.sql(CUSTOMER_SPEND_SQL).checkpoint()
    write_delimited(totals, f"{out_dir}/tsv", "\t", "\n")
    register_delimited_sink(spark, SPEND_SINK_TABLE, totals.schema, f"{out_dir}/sink", "\t")
    totals.write.insertInto(SPEND_SINK_TABLE, overwrite=True)
    return totals


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend per name in (id, line_id) order, one row per order."""
    typed = orders(order_lines(spark, data_dir)).select("line_id", "id", "name", "price")
    return running_sum(typed, "name", ["id", "line_id"], "price", "running_total").select(
        "line_id", "name", "running_total")


def book_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    per_book = (orders(order_lines(spark, data_dir)).groupBy("book")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue")))
    ranked = global_position(per_book, [F.col("revenue").desc(), F.col("book").asc()], name="rank")
    return ranked.select("book", "orders", "revenue", F.col("rank").cast("int"))


def orders_to_cells(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                    load_version_ms: int | None = None) -> DataFrame:
    """Load typed orders into a cell table: row key = id, cells ``cf1:name``,
    ``cf1:book`` and ``cf2:price``, one version per load. Among rows with the same id
    the larger line id wins. Returns the table's current cells as text.

    ``load_version_ms`` names the load and is its cells' version: by default the current
    time. Pass the same value to repeat a load; other loads stay."""
    load_version_ms = load_version_ms or time.time_ns() // 1_000_000
    table_dir = table_dir or run_dir(spark, "order_cells")
    typed = orders(order_lines(spark, data_dir))
    latest = (typed.groupBy("id").agg(F.max_by(F.struct("name", "book", "price"), "line_id").alias("o"))
              .select("id", "o.*"))
    cells = cellstore.rows_to_cells(
        latest, F.col("id"),
        {"cf1:name": F.col("name"), "cf1:book": F.col("book"), "cf2:price": F.col("price")},
        F.lit(load_version_ms))
    cellstore.upsert_cells(spark, cells, table_dir, load_id=str(load_version_ms))
    current = cellstore.current_cells(cellstore.read_cell_table(spark, table_dir))
    return current.select("row_key", "family", "qualifier", F.decode("value", "UTF-8").alias("value"))


# Reference SQL (DuckDB dialect) stating what the order jobs return.
ORDER_PARSE_SQL = r"""
WITH s AS (SELECT line_id, line, string_split(rtrim(line, ' '), ' ') AS t FROM order_lines),
p AS (SELECT line_id, line, len(t) AS n,
             CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS id,
             t[2] AS name, t[3] AS book,
             CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(t[4] AS DOUBLE) END AS price
      FROM s),
c AS (SELECT *, CASE WHEN id IS NULL THEN 'id' WHEN n < 4 THEN 'token_count'
                     WHEN price IS NULL THEN 'price' END AS reason FROM p),
o AS (SELECT line_id, id, name, book, price FROM c WHERE reason IS NULL)
"""
ORDER_LINE_INGEST_SQL = ORDER_PARSE_SQL + "SELECT * FROM o"
ORDER_LINE_REJECTS_SQL = ORDER_PARSE_SQL + "SELECT line_id, line, reason FROM c WHERE reason IS NOT NULL"
CUSTOMER_SPEND_REFERENCE_SQL = ORDER_PARSE_SQL + "SELECT name, sum(price) AS total FROM o GROUP BY name"
CUSTOMER_RUNNING_SPEND_SQL = ORDER_PARSE_SQL + """SELECT line_id, name, sum(price) OVER (PARTITION BY name
  ORDER BY id, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total FROM o"""
BOOK_REVENUE_RANKING_SQL = ORDER_PARSE_SQL + """SELECT book, count(*) AS orders, sum(price) AS revenue,
  CAST(row_number() OVER (ORDER BY sum(price) DESC, book) AS INTEGER) AS rank FROM o GROUP BY book"""
