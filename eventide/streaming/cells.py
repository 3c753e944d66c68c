"""The cell store followed as a change feed, and running group totals over it.

The feed is a watermarked event-time aggregation over the cell log: version time
is cut into fixed slices, and within a slice each chosen cell is delivered once
at its newest version when the watermark passes the slice's end. The slice
position lives in the query checkpoint, so a restart neither skips nor repeats
slices.

Group totals are kept in a snapshot table written per micro-batch; each batch
adds its decoded deliveries, writes the new totals as cells keyed by group id
(version = batch id, so the latest wins) and quarantines undecodable cells.
A retried batch rewrites its own folders with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.cells import DECODE_REJECT_COLUMNS
from eventide.session import run_dir
from eventide.sources import cells as store
from eventide.sources.tables import stream_table
from eventide.streaming.runner import run_available
from eventide.streaming.snapshots import Snapshots, latest_batch

TOTALS_SCHEMA = ("group_id int, name string, first struct<version_ms:bigint, row_key:string, family:string, "
                 "qualifier:string>, total double, cells bigint, batch bigint")


DELIVERY_SCHEMA = f"slice_start_ms bigint, {store.CELL_SCHEMA}"
GROUP_SCHEMA = ("group_id int, name string, first struct<version_ms:bigint, row_key:string, family:string, qualifier:string>, "
                "total double, cells bigint")
_DAY_MS = 86_400_000


def cell_feed_stream(cells: DataFrame, columns, interval_ms: int = 2000, start_ms: int = 0,
                     delay_ms: int = 0) -> DataFrame:
    """Slices ``[start + k*interval, start + (k+1)*interval)`` of version time, one
    delivery per (slice, cell) at its newest version. ``delay_ms`` is how far out of
    order cell versions may arrive."""
    specs = store.parse_column_specs(columns)
    offset = start_ms % interval_ms
    chosen = (cells.filter(store.column_filter(specs) & (F.col("version_ms") >= start_ms))
              .withColumn("version_ts", F.timestamp_millis("version_ms")))
    return (chosen.withWatermark("version_ts", f"{delay_ms} milliseconds")
            .groupBy(F.window("version_ts", f"{interval_ms} milliseconds",
                              startTime=f"{offset} milliseconds").alias("slice"), *store.CELL_KEY)
            .agg(F.max(F.struct("version_ms", "value")).alias("v"))
            .select(F.unix_millis(F.col("slice.start")).alias("slice_start_ms"), *store.CELL_KEY,
                    F.col("v.version_ms").alias("version_ms"), F.col("v.value").alias("value")))


def _batch_totals(deliveries: DataFrame) -> DataFrame:
    decoded = store.decode_order_cells(deliveries).filter(F.col("reason").isNull())
    first = F.struct("version_ms", "row_key", "family", "qualifier")
    return (decoded.groupBy("group_id")
            .agg(F.min_by("name", first).alias("name"), F.min(first).alias("first"),
                 F.sum("amount").alias("total"), F.count(F.lit(1)).alias("cells")))


def cell_group_totals_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             columns=store.ORDER_CELL_COLUMNS, interval_ms: int = 2000,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow ``order_cells*.parquet`` files in ``data_dir`` as a change feed and keep
    per-group totals. Returns the totals after all closed slices so far."""
    store.parse_column_specs(columns)
    out_dir = out_dir or run_dir(spark, "cell_group_totals_stream")
    totals_dir = f"{out_dir}/totals"
    cells = stream_table(spark, data_dir, "order_cells", store.CELL_SCHEMA, max_files_per_trigger)
    feed = cell_feed_stream(cells, columns, interval_ms)

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        decoded = store.decode_order_cells(batch)
        (decoded.filter(F.col("reason").isNotNull())
         .select("row_key", "family", "qualifier", "version_ms", F.col("text").alias("value"), "reason")
         .select(*DECODE_REJECT_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}"))
        last = latest_batch(session, totals_dir, batch_id)
        snapshot_schema = TOTALS_SCHEMA.replace(", batch bigint", "")
        prior = (session.read.schema(snapshot_schema).parquet(f"{totals_dir}/batch={last}") if last is not None
                 else session.createDataFrame([], snapshot_schema))
        merged = (prior.unionByName(_batch_totals(batch))
                  .groupBy("group_id")
                  .agg(F.min_by("name", "first").alias("name"), F.min("first").alias("first"),
                       F.sum("total").alias("total"), F.sum("cells").alias("cells")))
        merged.write.mode("overwrite").parquet(f"{totals_dir}/batch={batch_id}")
        result = session.read.parquet(f"{totals_dir}/batch={batch_id}")
        store.upsert_cells(session, store.rows_to_cells(
            result, F.col("group_id"),
            {"cf1:name": F.col("name"), "cf2:total": F.col("total"), "cf2:cells": F.col("cells")},
            F.lit(batch_id)), f"{out_dir}/result_cells", load_id=str(batch_id))

    run_available(feed.writeStream.outputMode("append").foreachBatch(step), f"{out_dir}/checkpoint")
    last = latest_batch(spark, totals_dir, 1 << 62)
    snapshot_schema = TOTALS_SCHEMA.replace(", batch bigint", "")
    if last is None:
        return spark.createDataFrame([], snapshot_schema).select("group_id", "name", "total", "cells")
    return spark.read.schema(snapshot_schema).parquet(f"{totals_dir}/batch={last}").select(
        "group_id", "name", "total", "cells")


def cell_change_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     columns=store.ORDER_CELL_COLUMNS, start_ms: int = 0, interval_ms: int = 2000,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the cell store's append log and deliver every slice of version time whole.

    A slice closes when the log's time reaches its end. Entries appended later are late: they go to
    ``out_dir/late`` and into no slice. Each micro-batch writes the slices that closed, once, and hands on the newest
    versions of the open ones only. Those still open when the input ends are returned too. The log's files must follow
    its time; where they are cut doesn't matter.
    """
    specs = store.parse_column_specs(columns)
    out_dir = out_dir or run_dir(spark, "cell_change_feed")
    log = stream_table(spark, data_dir, "cell_log", "appended_ms bigint, " + store.CELL_SCHEMA, max_files_per_trigger)
    end = F.col("slice_start_ms") + interval_ms
    open_slices = Snapshots(f"{out_dir}/open", DELIVERY_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        late = F.col("appended_ms") >= end
        batch.filter(late).write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        held = open_slices.read(batch.sparkSession, batch_id)
        newest = store.newest_per_cell(held.unionByName(batch.filter(~late).select(*held.columns)), ["slice_start_ms"]).checkpoint()
        log_time = batch.agg(F.max("appended_ms")).first()[0]
        closed = F.lit(False) if log_time is None else end <= log_time
        newest.filter(closed).write.mode("overwrite").parquet(f"{out_dir}/closed/batch={batch_id}")
        open_slices.write(newest.filter(~closed), batch_id)

    entries = store.with_slice(log.filter(store.column_filter(specs)), start_ms, interval_ms)
    run_available(entries.writeStream.foreachBatch(step), f"{out_dir}/checkpoint")
    return (spark.read.schema(DELIVERY_SCHEMA + ", batch bigint").parquet(f"{out_dir}/closed").drop("batch")
            .unionByName(open_slices.read(spark)))


def cell_slices(spark: SparkSession, data_dir: str, out_dir: str | None = None, columns=store.ORDER_CELL_COLUMNS,
                start_ms: int = 0, interval_ms: int = 2000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the cell store's own files and deliver its changes by slice of version time.

    A run with the same ``out_dir`` reads only files that came since.
    """
    specs = store.parse_column_specs(columns)
    out_dir = out_dir or run_dir(spark, "cell_slices")
    cells = stream_table(spark, data_dir, "order_cells", store.CELL_SCHEMA, max_files_per_trigger)
    entries = store.with_slice(cells.filter(store.column_filter(specs)), start_ms, interval_ms)

    def step(batch: DataFrame, batch_id: int) -> None:
        store.newest_per_cell(batch, ["slice_start_ms"]).write.mode("overwrite").parquet(f"{out_dir}/slices/batch={batch_id}")

    run_available(entries.writeStream.foreachBatch(step), f"{out_dir}/checkpoint")
    slices = spark.read.schema(DELIVERY_SCHEMA + ", batch bigint").parquet(f"{out_dir}/slices")
    return store.newest_per_cell(slices, ["slice_start_ms"])


def deliver_changes(session: SparkSession, newest: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Store a batch's ``newest`` versions by slice and cell where they replace what earlier batches delivered.

    Returns these rows with ``sign`` 1, and those that they replace with -1. Deliveries are stored by day, and only the
    days that the batch touches are read.
    """
    key = ["slice_start_ms", *store.CELL_KEY]
    newest = newest.withColumn("day", F.floor(F.col("slice_start_ms") / _DAY_MS)).checkpoint()
    if latest_batch(session, folder, batch_id) is None:
        earlier = session.createDataFrame([], DELIVERY_SCHEMA)
    else:
        days = [row.day for row in newest.select("day").distinct().collect()]
        earlier = (session.read.schema(DELIVERY_SCHEMA + ", batch bigint, day bigint").parquet(folder)
                   .filter((F.col("batch") < batch_id) & F.col("day").isin(days)))
    version = F.struct("version_ms", "value")
    replaced = store.newest_per_cell(earlier, ["slice_start_ms"]).select(*key, version.alias("_old"))
    changed = (newest.join(replaced, key, "left").filter(F.col("_old").isNull() | (version > F.col("_old"))).checkpoint())
    changed.drop("_old").write.mode("overwrite").partitionBy("day").parquet(f"{folder}/batch={batch_id}")
    columns = ["slice_start_ms", *store.CELL_COLUMNS]
    old = changed.filter(F.col("_old").isNotNull()).select(*key, "_old.version_ms", "_old.value")
    return (changed.select(*columns, F.lit(1).alias("sign"))
            .unionByName(old.select(*columns, F.lit(-1).alias("sign"))))


def cell_group_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None, columns=store.ORDER_CELL_COLUMNS,
                      interval_ms: int = 2000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Amounts per group over all changes that :func:`cell_slices` delivers, upserted as cells keyed by group id.

    Totals are kept by difference. A batch adds the cells that are new to their slices and subtracts those that they
    replace, so a run with the same ``out_dir`` reads only new cells, the days that they lie in, and the table of totals.
    A group's name is that of its first delivered cell; only if that one is replaced are a group's deliveries read again.
    """
    specs = store.parse_column_specs(columns)
    out_dir = out_dir or run_dir(spark, "cell_group_totals")
    cells = stream_table(spark, data_dir, "order_cells", store.CELL_SCHEMA, max_files_per_trigger)
    entries = store.with_slice(cells.filter(store.column_filter(specs)), 0, interval_ms)
    totals = Snapshots(f"{out_dir}/totals", GROUP_SCHEMA)
    first = F.struct("version_ms", "row_key", "family", "qualifier")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changes = store.decode_order_cells(deliver_changes(
            session, store.newest_per_cell(batch, ["slice_start_ms"]), f"{out_dir}/deliveries", batch_id)).checkpoint()
        (changes.filter("sign = 1 AND reason IS NOT NULL")
         .select("slice_start_ms", *store.CELL_KEY, "version_ms", F.col("text").alias("value"), "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}"))
        added, removed = F.when(F.col("sign") == 1, first), F.when(F.col("sign") == -1, first)
        difference = (changes.filter("reason IS NULL").groupBy("group_id")
                      .agg(F.min_by("name", added).alias("_name"), F.min(added).alias("_first"), F.collect_set(removed).alias("_removed"),
                           F.sum(F.col("sign") * F.col("amount")).alias("_total"), F.sum("sign").alias("_cells")))
        later = F.col("first").isNull() | (F.col("_first") < F.col("first"))
        merged = (totals.read(session, batch_id).join(difference, "group_id", "full")
                  .select("group_id", F.when(later, F.col("_name")).otherwise(F.col("name")).alias("name"),
                          F.when(later, F.col("_first")).otherwise(F.col("first")).alias("first"),
                          (F.coalesce("total", F.lit(0.0)) + F.coalesce("_total", F.lit(0.0))).alias("total"),
                          (F.coalesce("cells", F.lit(0)) + F.coalesce("_cells", F.lit(0))).alias("cells"),
                          F.array_contains("_removed", F.col("first")).alias("_lost"), F.col("_cells").isNotNull().alias("_changed"))
                  .checkpoint())
        lost = merged.filter("_lost").select("group_id")
        if not lost.isEmpty():
            delivered = session.read.schema(DELIVERY_SCHEMA + ", batch bigint, day bigint").parquet(f"{out_dir}/deliveries")
            current = store.decode_order_cells(store.newest_per_cell(delivered.filter(F.col("batch") <= batch_id), ["slice_start_ms"]))
            named = (current.filter("reason IS NULL").join(lost, "group_id", "left_semi").groupBy("group_id")
                     .agg(F.min_by("name", first).alias("_name"), F.min(first).alias("_first")))
            merged = (merged.join(named, "group_id", "left")
                      .withColumn("name", F.when(F.col("_lost"), F.col("_name")).otherwise(F.col("name")))
                      .withColumn("first", F.when(F.col("_lost"), F.col("_first")).otherwise(F.col("first"))))
        totals.write(merged.select("group_id", "name", "first", "total", "cells"), batch_id)
        store.upsert_cells(session, store.rows_to_cells(
            merged.filter("_changed"), F.col("group_id"),
            {"cf1:name": F.col("name"), "cf2:total": F.col("total"), "cf2:cells": F.col("cells")},
            F.lit(batch_id)), f"{out_dir}/result_cells", load_id=str(batch_id))

    run_available(entries.writeStream.foreachBatch(step), f"{out_dir}/checkpoint")
    return totals.read(spark).filter("cells > 0").select("group_id", "name", "total", "cells")


# Reference SQL (DuckDB dialect) stating what the change feed delivers.
CELL_CHANGE_FEED_SQL = """SELECT slice_start_ms, row_key, family, qualifier, version_ms, value FROM (
  SELECT *, row_number() OVER (PARTITION BY slice_start_ms, row_key, family, qualifier
                               ORDER BY version_ms DESC, value DESC NULLS LAST) AS rn
  FROM (SELECT *, (version_ms // 2000) * 2000 AS slice_start_ms FROM cell_log
        WHERE family || ':' || qualifier IN ('cf1:name', 'cf2:amount', 'cf3:groupId') AND version_ms >= 0)
  WHERE appended_ms < slice_start_ms + 2000) WHERE rn = 1"""
