"""Contiguous shards of near-equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import stored, table


def balanced_shards(df: DataFrame, size: Column, order: list[Column], shards: int,
                    keep: list[str | Column] | None = None) -> DataFrame:
    """Deal rows to ``shards`` contiguous runs of ``order`` that hold near-equal sizes.

    The rows are range-partitioned by ``order``. Each partition's total, summed over
    the partitions before it, tells where the partition starts; a running sum inside
    the partition tells where each row starts. A row goes to the shard whose share of
    the total size its middle falls in, so a shard differs from its target by no more
    than one row at either end. Only one row per partition is ever gathered.

    ``order`` should be a total order; rows that tie in it may swap between runs.
    A null size counts as 0, and if all sizes are 0 every row goes to shard 0.
    Returns ``keep`` (default: all columns of ``df``) with ``size``, ``shard`` (from 0)
    and ``slot``, the row's place in its shard, gapless from 0. Columns of ``keep`` with
    one of these names are replaced.
    """
    kept = df.columns if keep is None else keep
    rows = (df.select(F.struct(*[c for c in kept]).alias("_row"),
                      F.coalesce(size.cast("long"), F.lit(0)).alias("_size"),
                      F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]).alias("_order"))
            .repartitionByRange("_order").withColumn("_part", F.spark_partition_id()))
    rows = stored(rows, "shards")

    totals = rows.groupBy("_part").agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    starts = totals.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_start"),
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"),
                           F.sum("_bytes").over(whole).alias("_total"))
    inside = Window.partitionBy("_part").orderBy("_order")
    placed = (rows
              .withColumn("_end", F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_number", F.row_number().over(inside))
              .join(F.broadcast(starts), "_part"))
    middle = F.col("_start") + F.col("_end") - F.col("_size") / 2
    shard = F.when(F.col("_total") > 0, F.floor(middle * shards / F.col("_total"))).otherwise(0)
    placed = placed.select("_row", "_size", F.least(shard, F.lit(shards - 1)).cast("int").alias("_shard"),
                           (F.col("_first") + F.col("_number") - 1).alias("_place"))
    placed = stored(placed, "shards")
    firsts = placed.groupBy("_shard").agg(F.min("_place").alias("_from"))  # a row per shard
    own = [f.name for f in placed.schema["_row"].dataType.fields if f.name not in ("size", "shard", "slot")]
    return (placed.join(F.broadcast(firsts), "_shard")
            .select(*[F.col("_row").getField(c).alias(c) for c in own], F.col("_size").alias("size"),
                    F.col("_shard").alias("shard"), (F.col("_place") - F.col("_from")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in ``shards`` files of near-equal byte size.

    A document's size is its text's UTF-8 bytes plus 16. Documents are ordered by a hash
    of their text, then by id, so copies of one text lie side by side and usually share a
    shard. ``text_crc32`` lets a writer verify the text that it stores; null texts count
    as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.octet_length(text).alias("_bytes"), F.xxhash64(text).alias("_hash"))
    placed = balanced_shards(docs, F.col("_bytes") + 16, [F.col("_hash"), F.col("doc_id")], shards,
                             keep=["doc_id", "text_crc32", "law"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
