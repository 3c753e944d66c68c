"""Per-key state across micro-batches and restarts.

* :func:`running_counts_by_batch` - running counts per key, counted per batch on the
  map side and added to the totals of earlier batches (JVM only; hot keys are
  cheap).
* :func:`first_arrivals` - each key once, at its first row, kept in Spark's state
  store by a streaming aggregation (JVM only).
* :func:`running_counts` - running counts kept in the state store through
  ``applyInPandasWithState``: rows arrive grouped by key in Arrow batches and only a
  count is stored per key. Suits many small keys; all rows of a key meet in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.operators.ordering import expand_ranges
from eventide.streaming.runner import run_available
from eventide.streaming.snapshots import delete_batch
from eventide.workers import ship_by_value

ship_by_value(__name__)

CHUNK_ROWS = 1 << 16
#: Runs of totals that are merged into one of the next level.
MERGED_RUNS = 4


def _running_count_fn(key_name: str, out: str, threshold: int):
    def step(key, batches, state):
        before = state.get[0] if state.exists else 0
        seen = 0
        for pdf in batches:
            seen += len(pdf)
        total = before + seen
        state.update((total,))
        first = max(before + 1, threshold + 1)
        for lo in range(first, total + 1, CHUNK_ROWS):
            hi = min(total, lo + CHUNK_ROWS - 1)
            counts = np.arange(lo, hi + 1, dtype=np.int64)
            yield pd.DataFrame({key_name: [key[0]] * len(counts), out: counts})
    return step


def running_counts(stream: DataFrame, key: str, out: str = "count", threshold: int = 0) -> DataFrame:
    """Emit ``(key, n)`` for each occurrence whose running count ``n`` exceeds ``threshold``.

    A key seen ``n`` times in total yields exactly ``threshold+1 .. n`` over the
    life of the query, whatever the micro-batch boundaries. Only the key column is
    sent to Python, and the output is produced in bounded chunks. The state lives in
    Spark's state store, which suits many keys of modest size at low latency; all
    rows of one key meet in one task, so for heavily skewed keys use
    :func:`running_counts_by_batch`.
    """
    key_type = stream.schema[key].dataType.simpleString()
    return (stream.select(key).groupBy(key).applyInPandasWithState(
        _running_count_fn(key, out, threshold), f"{key} {key_type}, {out} long", "total long",
        "append", GroupStateTimeout.NoTimeout))


def first_arrivals(stream: DataFrame, key: str, order: list[str], columns: list[str],
                   out_dir: str, checkpoint: str) -> None:
    """Write each key once: its first row by ``order`` (the first micro-batch holding the
    key decides), into ``out_dir/batch=<id>``.

    A streaming aggregation keeps, per key in the state store, the first row by
    ``order`` (``min_by``) and the first and last micro-batch time at which the key
    was seen (``current_timestamp()`` is one value per micro-batch and is replayed on
    retry). In update mode a batch receives only the keys it touched; a key is new
    exactly when its first and last batch times are equal, and only those rows are
    written. Everything stays in the JVM.
    """
    payload = [c for c in columns if c != key]
    firsts = (stream.select(*columns, F.current_timestamp().alias("_batch_time")).groupBy(key)
              .agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_row"),
                   F.min("_batch_time").alias("_first_seen"), F.max("_batch_time").alias("_last_seen")))

    def write_new(batch: DataFrame, batch_id: int) -> None:
        (batch.filter(F.col("_first_seen") == F.col("_last_seen"))
         .select(key, *[F.col("_row." + c).alias(c) for c in payload])
         .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}"))

    run_available(firsts.writeStream.outputMode("update").foreachBatch(write_new), checkpoint)


def live_runs(batch_id: int) -> list[tuple[int, int]]:
    """The runs of totals that hold all keys after ``batch_id``: (first batch, last batch) of each, newest first.

    Every batch ends a run. It merges the runs before it whenever there are ``MERGED_RUNS`` of one level, as digits carry
    over in counting. So there are few runs at any time, and a key's total is written again only once for each level.
    """
    runs, last = [], batch_id
    while last >= 0:
        span = 1
        while (last + 1) % (span * MERGED_RUNS) == 0:
            span *= MERGED_RUNS
        runs.append((last - span + 1, last))
        last -= span
    return runs


def running_counts_by_batch(stream: DataFrame, key: str, out_dir: str, checkpoint: str,
                            out: str = "count", threshold: int = 0) -> None:
    """Emit ``(key, n)`` for each occurrence whose running count ``n`` exceeds
    ``threshold``, without Python and without sending a hot key's rows to one task.

    Each micro-batch counts its rows per key (a partial aggregate, so a key holding
    a third of the batch shrinks to one row per partition), looks up what these keys had
    before, and emits each key's new range of running counts in bounded chunks.

    Totals are kept in runs of batches (:func:`live_runs`). Storage grows with the keys and hardly with the batches: runs
    that were merged are deleted, if this call wrote them, once no retry can need them. Totals and output are
    written per batch id, so a retried batch rewrites the same rows.
    """
    key_type = stream.schema[key].dataType.simpleString()
    state_dir, rows_dir = f"{out_dir}/totals", f"{out_dir}/table"
    schema = f"{key} {key_type}, total bigint, added bigint"
    written: set[int] = set()

    def totals(session: SparkSession, runs: list[tuple[int, int]]) -> DataFrame:
        paths = [f"{state_dir}/batch={last}" for _, last in runs]
        rows = session.read.schema(schema).parquet(*paths) if paths else session.createDataFrame([], schema)
        return rows.groupBy(key).agg(F.max("total").alias("total"))

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        first = live_runs(batch_id)[0][0]
        before = live_runs(batch_id - 1)
        older, merged = [run for run in before if run[1] < first], [run for run in before if run[1] >= first]
        # Each key's increment stands next to its new total, so the emitted ranges are
        # read back from there instead of recomputing the join.
        added = F.coalesce("_n", F.lit(0))
        rows = counts.join(totals(session, merged), key, "full").withColumnRenamed("total", "_recent")
        if older:
            rows = rows.join(totals(session, older), key, "left").withColumn("_recent", F.coalesce("_recent", "total")).drop("total")
        (rows.select(key, (F.coalesce("_recent", F.lit(0)) + added).alias("total"), added.alias("added"))
         .write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}"))
        changed = session.read.schema(schema).parquet(f"{state_dir}/batch={batch_id}").filter("added > 0")
        ranges = changed.select(
            key, F.greatest(F.col("total") - F.col("added") + 1, F.lit(threshold + 1)).alias("_lo"),
            F.col("total").alias("_hi"))
        expand_ranges(ranges, [key], "_lo", "_hi", out).write.mode("overwrite").parquet(
            f"{rows_dir}/batch={batch_id}")
        # A retry of this batch reads the runs before it; older ones that are merged by now are done with.
        for old in written - {last for _, last in before}:
            delete_batch(session, state_dir, old)
            written.remove(old)
        written.add(batch_id)

    run_available(stream.select(key).writeStream.foreachBatch(step), checkpoint)
