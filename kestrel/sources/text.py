"""Line-oriented text logs, in batch or as a stream, and the console sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line (column ``value``) of the text files at ``path``;
    as a stream, files are taken oldest first."""
    if not streaming:
        return spark.read.text(path)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def to_console(df: DataFrame, truncate: bool = False, checkpoint: str | None = None,
               output_mode: str = "append") -> StreamingQuery:
    """Print a stream's rows as they are produced."""
    writer = (df.writeStream.format("console").outputMode(output_mode)
              .option("truncate", truncate))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
