"""Continuous ingest of a CSV feed into a typed table and a quarantine.

Each micro-batch is parsed once and written, valid rows and rejects together,
into a folder named by its batch id. A batch that is retried after a failure
overwrites its own folder with the same rows, so the table never loses or
duplicates a line; the source's read position is kept in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources import feeds
from eventide.streaming.runner import run_available


def ingest_stream(lines: DataFrame, parse: Callable[[DataFrame], DataFrame], columns: list[str],
                  out_dir: str, checkpoint: str) -> None:
    """Run the ingest of streaming feed ``lines`` until the available input is done."""
    keep = list(dict.fromkeys(columns + feeds.REJECT_COLUMNS))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch)
        (parsed.withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("rejected"))
         .select(*keep, "status")
         .write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/batch={batch_id}"))

    run_available(lines.writeStream.foreachBatch(write_batch), checkpoint)


def read_stream_output(spark: SparkSession, out_dir: str, parse: Callable[[DataFrame], DataFrame],
                       columns: list[str], status: str) -> DataFrame:
    """Read one side of the ingested table across all batches."""
    template = parse(spark.createDataFrame([], feeds.FEED_LINE_SCHEMA))
    keep = list(dict.fromkeys(columns + feeds.REJECT_COLUMNS))
    schema = ", ".join(f"`{c}` {template.schema[c].dataType.simpleString()}" for c in keep)
    return (spark.read.schema(schema + ", batch bigint, status string").parquet(out_dir)
            .filter(F.col("status") == status).select(*columns))
