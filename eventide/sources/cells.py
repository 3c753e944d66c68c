"""A versioned wide-column cell store kept as a long table.

One row per cell version: ``(row_key, family, qualifier, version_ms, value)`` with a
binary value. Columns are addressed as ``family:qualifier``. The newest version of
a cell wins; equal versions with different values resolve to the greatest value in
byte order, with null as the smallest. That rule is a ``max`` over the struct
``(version_ms, value)``, which Spark aggregates partially before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import first_failure, parse_decimal, parse_integer, split_once

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["version_ms", "value"]
CELL_SCHEMA = "row_key string, family string, qualifier string, version_ms bigint, value binary"

# The order columns of the store and the default scan window (one day from 2025-03-05 UTC).
ORDER_CELL_COLUMNS = ("cf1:name", "cf2:amount", "cf3:groupId")
DEFAULT_SCAN_START_MS = 1741132800000
DEFAULT_SCAN_INTERVAL_MS = 86400000


def parse_column_specs(specs) -> list[tuple[str, str]]:
    """Validate ``family:qualifier`` specs before any data is read."""
    out = []
    for spec in specs:
        if not isinstance(spec, str) or spec.count(":") != 1:
            raise ValueError(f"column spec {spec!r} must have the form family:qualifier")
        family, qualifier = spec.split(":")
        out.append((family, qualifier))
    if not out:
        raise ValueError("at least one column spec is needed")
    return out


def column_filter(columns: list[tuple[str, str]]) -> Column:
    """Predicate selecting the given columns; the ``isin`` parts push into the scan."""
    pairs = reduce(lambda a, b: a | b,
                   [(F.col("family") == f) & (F.col("qualifier") == q) for f, q in columns])
    return (F.col("family").isin(sorted({f for f, _ in columns}))
            & F.col("qualifier").isin(sorted({q for _, q in columns})) & pairs)


def newest_per_cell(cells: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per cell (and ``extra_keys``): its newest version and value."""
    keys = (extra_keys or []) + CELL_KEY
    return (cells.groupBy(*keys)
            .agg(F.max(F.struct("version_ms", "value")).alias("v"))
            .select(*keys, "v.version_ms", "v.value"))


def range_scan(cells: DataFrame, columns, start_ms: int, interval_ms: int) -> DataFrame:
    """Newest version of each chosen cell among versions in ``[start, start+interval)``.

    Column specs are validated before the scan is declared; the column and version
    predicates reach the Parquet reader as pushed filters.
    """
    specs = parse_column_specs(columns)
    selected = cells.filter(column_filter(specs)
                            & (F.col("version_ms") >= F.lit(start_ms))
                            & (F.col("version_ms") < F.lit(start_ms + interval_ms)))
    return newest_per_cell(selected.select(*CELL_COLUMNS))


def slice_feed(cells: DataFrame, columns, start_ms: int = 0, interval_ms: int = 2000) -> DataFrame:
    """Change feed in fixed version-time slices: within slice k, covering
    ``[start + k*interval, start + (k+1)*interval)``, each chosen cell with a version
    there is delivered once at its newest version. A cell rewritten in a later slice
    is delivered again."""
    selected = cells.filter(column_filter(parse_column_specs(columns)))
    return newest_per_cell(with_slice(selected, start_ms, interval_ms), ["slice_start_ms"])


def with_slice(cells: DataFrame, start_ms: int, interval_ms: int) -> DataFrame:
    """Add the start of the version-time slice that each cell version from ``start_ms`` on lies in."""
    if interval_ms <= 0:
        raise ValueError("interval_ms must be positive")
    since = F.col("version_ms") - F.lit(start_ms)
    return (cells.filter(F.col("version_ms") >= F.lit(start_ms))
            .withColumn("slice_start_ms", F.col("version_ms") - F.pmod(since, F.lit(interval_ms))))


def decode_order_cells(cells: DataFrame) -> DataFrame:
    """Decode order records held as ``name,channel,amount,group_id`` text.

    Adds ``name``, ``amount``, ``group_id``, the decoded text ``text`` and ``reason``
    (null when the cell decodes). Bytes that aren't UTF-8 become U+FFFD. Checks in order: null value, fewer than 3 fields,
    field 3 not a number, fewer than 4 fields, field 4 not a 32-bit integer.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    split = cells.select("*", text.alias("text"), split_once(text, ",").alias("_f"))
    f = F.col("_f")
    typed = split.select("*", F.size(f).alias("_n"), F.get(f, 0).alias("name"),
                         parse_decimal(F.get(f, 2), "double").alias("amount"),
                         parse_integer(F.get(f, 3), "int").alias("group_id"))
    reason = first_failure([
        (F.col("value").isNotNull(), "null"),
        (F.col("_n") >= 3, "field_count"),
        (F.col("amount").isNotNull(), "amount"),
        (F.col("_n") >= 4, "field_count"),
        (F.col("group_id").isNotNull(), "group"),
    ])
    return typed.select(*[c for c in typed.columns if c not in ("_f", "_n")], reason.alias("reason"))


def rows_to_cells(rows: DataFrame, row_key: Column, mapping: dict[str, Column],
                  version_ms: Column) -> DataFrame:
    """Turn each row into string cells: ``mapping`` maps ``family:qualifier`` to the
    column written there. Null fields write no cell."""
    specs = parse_column_specs(list(mapping))
    cells = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                 col.cast("string").alias("text"))
        for (fam, qual), col in zip(specs, mapping.values())])
    return (rows.select(row_key.cast("string").alias("row_key"), version_ms.cast("bigint").alias("version_ms"),
                        F.inline(cells))
            .filter(F.col("text").isNotNull())
            .select("row_key", "family", "qualifier", "version_ms",
                    F.encode(F.col("text"), "UTF-8").alias("value")))


def upsert_cells(spark: SparkSession, cells: DataFrame, table_dir: str, load_id: str) -> None:
    """Write one load of cells into the cell table at ``table_dir``.

    The table is a Parquet folder, created by the first load, partitioned by
    ``family`` (a family comes into being with its first cell) and by ``load``. A
    load overwrites only its own partitions (dynamic partition overwrite, set on
    this write only), so a retried load changes nothing and other loads stay.
    Readers take the newest version per cell across loads (:func:`current_cells`).
    """
    (cells.withColumn("load", F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("family", "load").parquet(table_dir))


def read_cell_table(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = CELL_SCHEMA + ", load string"
    return spark.read.schema(schema).parquet(table_dir).select(*CELL_COLUMNS)


def current_cells(cells: DataFrame) -> DataFrame:
    """The current value of every cell: latest version wins."""
    return newest_per_cell(cells.select(*CELL_COLUMNS))
