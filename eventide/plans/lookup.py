"""Side-input jobs: probes against the landmark list and the settings side file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lookup import attach_sorted_list, contained_probes
from eventide.sources.tables import read_table

# Text after the quoted probe when no side-file line contains it (two spaces first).
MISS_SUFFIX = "  not in cache file"


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probes", ["probe_id", "probe"])


def cache_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cache_lines", ["line"])


def broadcast_list_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every probe with the whole sorted list of landmark ids."""
    landmarks = read_table(spark, data_dir, "landmarks", ["landmark_id"])
    labelled = attach_sorted_list(probes(spark, data_dir), landmarks, "landmark_id", "_list")
    return labelled.select("probe_id", F.concat(F.col("probe"), F.lit(": "), F.col("_list")).alias("text"))


def cache_file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe, or a miss message when no side-file line contains it."""
    p = probes(spark, data_dir)
    hits = contained_probes(p, cache_lines(spark, data_dir)).withColumn("_hit", F.lit(True))
    return (p.join(hits, "probe", "left")
            .select("probe_id",
                    F.when(F.col("_hit"), F.col("probe"))
                    .otherwise(F.concat(F.lit('"'), F.col("probe"), F.lit('"' + MISS_SUFFIX)))
                    .alias("result")))


def cache_file_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    p = probes(spark, data_dir)
    hits = contained_probes(p, cache_lines(spark, data_dir))
    return p.join(hits, "probe", "left_anti").select("probe_id", "probe")


# Reference SQL (DuckDB dialect) stating what the lookup jobs return.
CACHE_FILE_LOOKUP_SQL = """SELECT probe_id, CASE WHEN EXISTS (SELECT 1 FROM cache_lines c
    WHERE contains(c.line, p.probe)) THEN probe ELSE '"' || probe || '"  not in cache file' END AS result
FROM probes p"""
CACHE_FILE_MISSES_SQL = """SELECT probe_id, probe FROM probes p
WHERE NOT EXISTS (SELECT 1 FROM cache_lines c WHERE contains(c.line, p.probe))"""
BROADCAST_LIST_ATTACH_SQL = """SELECT probe_id, probe || ': [' || (SELECT string_agg(CAST(landmark_id AS VARCHAR),
  ', ' ORDER BY landmark_id) FROM landmarks) || ']' AS text FROM probes"""
