"""Kafka topics as message streams, in the layout the ETL reads.

These need Spark's Kafka connector on the classpath (the
``spark-sql-kafka-0-10`` package); nothing else in the library does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest", **options) -> DataFrame:
    """Consume a topic from the earliest offset, values only, as
    ``msg_offset, topic_partition, broker_ts, value``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("broker_ts"), F.col("value").cast("string").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, value_col: str = "message") -> None:
    """Write one record per row, value only and no key (at least once)."""
    (df.select(F.col(value_col).cast("string").alias("value"))
       .write.format("kafka")
       .option("kafka.bootstrap.servers", servers)
       .option("topic", topic)
       .save())
