"""Global ordering and prefix scans that never funnel all rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. These operators instead range-partition the data, so each partition
holds one contiguous piece of the total order, work within the pieces in parallel,
and combine the pieces through a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in ``order``, which must be a total order.

    Rows are range-partitioned and sorted within each partition, so
    ``monotonically_increasing_id`` encodes (partition, index). A table of partition
    sizes (one row per partition, a bounded broadcast) turns that into positions.
    The tagged rows are checkpointed to the shared checkpoint folder, so sizes and
    ids come from the same materialised data even if a stage is recomputed after
    an executor is lost.
    """
    n = _partitions(df, partitions)
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .checkpoint())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
            .drop("_mid", "_part", "_offset"))


def exclusive_prefix_max(df: DataFrame, order_col: str, value_col: str, out: str,
                         partitions: int | None = None) -> DataFrame:
    """For each row, the max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique (aggregate first). Null when no row precedes.
    The chunk-tagged rows are checkpointed, so the chunk maxima and the scans
    inside chunks see the same chunks.
    """
    n = _partitions(df, partitions)
    ranged = (df.repartitionByRange(n, order_col).withColumn("_chunk", F.spark_partition_id())
              .checkpoint())
    chunk_max = ranged.groupBy("_chunk").agg(F.max(value_col).alias("_cmax"))
    before = chunk_max.select(
        "_chunk",
        F.max("_cmax").over(Window.orderBy("_chunk")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    inside = F.max(value_col).over(Window.partitionBy("_chunk").orderBy(order_col)
                                   .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("_inside", inside)
            .join(F.broadcast(before), "_chunk")
            .withColumn(out, F.greatest("_before", "_inside"))
            .drop("_chunk", "_inside", "_before"))


def running_sum(df: DataFrame, key: str, order: list[str], value: str, out: str,
                partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order`` (a total order within a key).

    A hot key is not handled by one task: rows are range-partitioned on
    ``(key, order)``, so a large key spans several chunks. Each chunk computes local
    running sums; the sums of earlier chunks of the same key come from a small
    table with one row per (key, chunk). The chunk-tagged rows are checkpointed,
    so both sides agree on the chunks.
    """
    n = _partitions(df, partitions)
    ranged = (df.repartitionByRange(n, key, *order)
              .withColumn("_chunk", F.spark_partition_id())
              .checkpoint())
    chunk_sums = ranged.groupBy(key, "_chunk").agg(F.sum(value).alias("_csum"))
    offsets = chunk_sums.select(
        key, "_chunk",
        F.coalesce(F.sum("_csum").over(Window.partitionBy(key).orderBy("_chunk")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0.0)).alias("_offset"))
    local = F.sum(value).over(Window.partitionBy(key, "_chunk").orderBy(*order)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.withColumn("_local", local)
            .join(offsets, [key, "_chunk"])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_chunk", "_local", "_offset"))


def session_starts(df: DataFrame, key: str, order: list[str], busy_until: str, gap: str, out: str,
                   partitions: int | None = None) -> DataFrame:
    """Add the start of the session that each row belongs to.

    Rows of a ``key`` are taken in ``order``, a total order whose first column is their time. A row opens a
    session if that time lies more than ``gap`` after the latest ``busy_until`` of all earlier rows.

    As in :func:`running_sum`, a hot key spans several chunks. The latest values of earlier chunks come from a
    table with one row per (key, chunk).
    """
    n = _partitions(df, partitions)
    chunked = df.repartitionByRange(n, key, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint()
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)

    def from_earlier_chunks(rows: DataFrame, column: str) -> DataFrame:
        latest = rows.groupBy(key, "_chunk").agg(F.max(column).alias("_latest"))
        return rows.join(latest.select(key, "_chunk", F.max("_latest").over(earlier).alias("_carried")), [key, "_chunk"])

    before = F.greatest("_carried", F.max(busy_until).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)))
    time = F.col(order[0])
    opened = (from_earlier_chunks(chunked, busy_until).withColumn("_before", before)
              .withColumn("_opens", F.when(F.col("_before").isNull() | (time > F.col("_before") + F.expr(f"INTERVAL {gap}")), time))
              .drop("_carried", "_before").checkpoint())
    start = F.greatest("_carried", F.max("_opens").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    return from_earlier_chunks(opened, "_opens").withColumn(out, start).drop("_chunk", "_opens", "_carried")


def expand_ranges(ranges: DataFrame, keys: list[str], lo: str, hi: str, out: str,
                  chunk: int = 1 << 16) -> DataFrame:
    """One row per integer ``lo..hi`` of each input row (none when ``lo > hi``).

    Ranges are cut into chunks of at most ``chunk`` values and the chunks are
    spread over tasks before they are expanded, so a range of billions of values
    never builds one huge array in one task.
    """
    pieces = (ranges.filter(F.col(hi) >= F.col(lo))
              .select(*keys, F.col(lo).cast("bigint").alias("_lo"), F.col(hi).cast("bigint").alias("_hi"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"),
                                           F.floor((F.col(hi) - F.col(lo)) / chunk).cast("bigint")))
                      .alias("_c"))
              .repartition(_partitions(ranges, None)))
    start = F.col("_lo") + F.col("_c") * chunk
    end = F.least(F.col("_hi"), start + (chunk - 1))
    return pieces.select(*keys, F.explode(F.sequence(start, end)).alias(out))


def expand_running_counts(counts: DataFrame, keys: list[str], total: str, out: str,
                          first: int = 1, chunk: int = 1 << 16) -> DataFrame:
    """For each key seen ``total`` times, one row per running count ``first..total``."""
    return expand_ranges(counts.withColumn("_first", F.lit(first).cast("bigint")), keys, "_first", total,
                         out, chunk)
