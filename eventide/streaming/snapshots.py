"""State that ``foreachBatch`` jobs keep between micro-batches, as Parquet folders named by batch id.

Micro-batch ``n`` reads what the latest earlier batch left and writes its own folder, overwriting on retry, so a
restarted query goes on from exactly the state of its last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def latest_batch(spark: SparkSession, root: str, before: int) -> int | None:
    """The largest batch id below ``before`` with a snapshot under ``root``.

    A batch starts only when all earlier ones are complete, so each snapshot below
    ``before`` is whole. Lists the folder through the Hadoop file system (no data is read).
    """
    fs, path = _file_system(spark, root)
    if not fs.exists(path):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    found = [int(name[len("batch="):]) for name in names if name.startswith("batch=")]
    return max((n for n in found if n < before), default=None)


def delete_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Delete a batch's folder. Callers name only batches that they wrote themselves."""
    fs, path = _file_system(spark, f"{root}/batch={batch_id}")
    fs.delete(path, True)


class Snapshots:
    """A table of which only the version of the latest batch counts."""

    def __init__(self, root: str, schema: str) -> None:
        self.root, self.schema = root, schema
        self._written: list[int] = []

    def read(self, spark: SparkSession, before: int = 1 << 62) -> DataFrame:
        """The version that the latest batch before ``before`` left; empty if there is none."""
        last = latest_batch(spark, self.root, before)
        if last is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/batch={last}")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write and return this batch's version.

        Versions before that of the last batch are no longer needed. Those that this run wrote are deleted.
        """
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        for old in [n for n in self._written if n < batch_id - 1]:
            delete_batch(spark, self.root, old)
            self._written.remove(old)
        if batch_id not in self._written:
            self._written.append(batch_id)
        return spark.read.schema(self.schema).parquet(f"{self.root}/batch={batch_id}")
