"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Turn TIMESTAMP_NTZ columns (wall-clock UTC) into session timestamps.

    Event-time watermarks and ``window`` need ``TimestampType``.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None, spread: bool = True) -> DataFrame:
    """Read one table; ``columns`` prunes the Parquet scan to what the job needs.

    A scan splits by file and row group. When a small table yields fewer splits than
    the cluster has cores, ``spread`` deals its rows round-robin over that many
    partitions so that the per-row work (parsing, geometry) uses every core. Large
    tables already have more splits than cores and are read as they are.
    """
    ensure_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return as_utc_timestamps(df)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: str | T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a table's files as a stream, oldest file first.

    If ``<data_dir>/<name>.parquet`` is a folder, its files are followed; otherwise
    the files ``<name>*.parquet`` directly in ``data_dir`` are (one file per feed
    drop). ``max_files_per_trigger`` bounds a micro-batch; by default one takes all waiting
    files. New files are picked up by later micro-batches, and the file source
    records which files it has read in the query checkpoint.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = table_path(data_dir, name)
    if _is_folder(spark, folder):
        df = reader.parquet(folder)
    else:
        df = reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)
    return as_utc_timestamps(df)
