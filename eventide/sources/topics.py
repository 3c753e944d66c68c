"""Topics of string messages, read and written through Spark's Kafka connector.

The connector jar is not bundled; on a cluster add ``spark-sql-kafka`` to the
session. The transport is a parameter so the same jobs run against any source or
sink with Kafka's row layout (``key`` and ``value`` binary, ``partition``,
``offset``, ``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_messages(records: DataFrame) -> DataFrame:
    """Kafka's records as ``(msg_partition, msg_offset, msg_ts, value)``, with the value as text."""
    return records.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                          F.col("timestamp").alias("msg_ts"), F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Messages of ``topic`` from the earliest offset on."""
    reader = spark.readStream if streaming else spark.read
    return topic_messages(reader.format("kafka").option("kafka.bootstrap.servers", servers)
                          .option("subscribe", topic).option("startingOffsets", "earliest").load())


def messages_to_publish(df: DataFrame, value: str) -> DataFrame:
    """Keyless messages carrying ``value`` unchanged; null values are not sent."""
    return df.filter(F.col(value).isNotNull()).select(
        F.lit(None).cast("binary").alias("key"), F.col(value).cast("string").alias("value"))


def publish(messages: DataFrame, servers: str, topic: str, fmt: str = "kafka",
            path: str | None = None) -> None:
    """Write messages to a topic (batch). ``fmt``/``path`` select another sink with the
    same row layout, such as a Parquet folder, which is replaced by each publish."""
    if fmt == "kafka":
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        messages.write.mode("overwrite").format(fmt).save(path)
