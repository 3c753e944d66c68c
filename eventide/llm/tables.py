"""Reading, storing and describing the tables that the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir
from eventide.sources.tables import table_path
from eventide.workers import ship_by_value

ship_by_value(__name__)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: later steps all see the same rows, and a lost executor
    costs no recomputation of what stands before.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of each row's own, written once so that all later steps see the same, and that column's name.

    The name is one that ``docs`` doesn't have.
    """
    taken, key = {c.lower() for c in docs.columns}, "_row_key"
    while key in taken:
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


def id_bucket(column: str | Column, buckets: int) -> Column:
    """``crc32`` of the value written as text, modulo ``buckets``; null stays null."""
    return F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string")) % buckets


def lower_ascii(column: str | Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table_of(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    """An Arrow batch with ``schema`` from lists or numpy arrays."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def slices(batch: pa.RecordBatch, text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of ``text``, one row at least.

    It bounds the arrays that are built beside the texts.
    """
    start = size = 0
    lengths = pa.compute.binary_length(batch.column(text)).fill_null(0).to_pylist()
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)
