"""The measurement ETL as a restartable stream.

Each micro-batch reloads the area lookup, keeping the last usable load when
a reload is empty or fails, then flattens and enriches the batch's messages
exactly as the batch job does and writes element messages and rejects.  The
batch output goes to ``<output>/batch=<id>``, overwritten if the batch is
replayed after a failure, so a restart from the checkpoint neither loses nor
repeats rows; with topics as output each message arrives at least once.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.etl import OUTPUT_COLUMNS, flatten_enrich, usable_snapshots
from kestrel.session import delete_folder, fresh_path, path_exists, use_utc
from kestrel.sources.kafka import read_topic, write_topic
from kestrel.sources.tables import SCHEMAS, read_table, stream_table

log = logging.getLogger(__name__)


class LastGoodLookup:
    """The area lookup, reloaded on demand.

    A reload that fails or holds no usable country keeps the previous lookup.
    The one in use is stored in ``folder``, so that a stream started again with
    the same folder still has it.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[], DataFrame], folder: str | None = None):
        self.spark, self.loader = spark, loader
        self.folder = folder or fresh_path(spark, "area-lookup")
        self.current: str | None = None

    def _stored(self) -> str | None:
        """The newest lookup that an earlier run left in the folder."""
        if not path_exists(self.spark, self.folder):
            return None
        newest = self.spark.read.parquet(self.folder).agg(F.max("load")).first()[0]
        return f"{self.folder}/load={newest}"

    def refresh(self) -> DataFrame:
        previous = self.current
        try:
            fresh = usable_snapshots(self.loader())
            if not fresh.isEmpty():
                path = f"{self.folder}/load={time.time_ns()}"
                fresh.write.parquet(path)
                self.current = path
                if previous:
                    delete_folder(self.spark, previous)
        except Exception:
            self.current = self.current or self._stored()
            if self.current is None:
                raise
            log.warning("The area lookup could not be loaded; the previous one stays in use", exc_info=True)
        self.current = self.current or self._stored()
        if self.current is None:
            return self.spark.createDataFrame([], SCHEMAS["area_snapshots"])
        return self.spark.read.schema(SCHEMAS["area_snapshots"]).parquet(self.current)


def parquet_batches(output: str):
    """Sink writing each micro-batch's routed rows to its own folder."""
    def write(routed: DataFrame, batch_id: int) -> None:
        routed.write.mode("overwrite").partitionBy("route").parquet(f"{output}/batch={batch_id}")
    return write


def separate_outputs(elements: Callable[[DataFrame], None], rejects: Callable[[DataFrame], None]):
    """Sink handing element messages and rejected ones to a writer each, from one pass."""
    def write(routed: DataFrame, batch_id: int) -> None:
        routed.persist()
        elements(routed.where(F.col("route") == "element"))
        rejects(routed.where(F.col("route") == "reject"))
        routed.unpersist()
    return write


def start_etl_stream(spark: SparkSession, messages: DataFrame, lookup: LastGoodLookup,
                     checkpoint: str, sink, trigger: dict | None = None):
    """Start the ETL over a message stream; ``sink(routed, batch_id)`` writes
    each batch's element messages and rejects."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sink(flatten_enrich(batch, lookup.refresh()), batch_id)

    return (messages.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"}))
            .start())


def start_topic_etl(spark: SparkSession, servers: str, source: str, target: str, reject_topic: str,
                    lookup: LastGoodLookup, checkpoint: str, trigger: dict | None = None):
    """The ETL from topic to topic: one message per element to ``target``, and
    messages that do not read, as they came, to ``reject_topic``."""
    sink = separate_outputs(lambda rows: write_topic(rows, servers, target),
                            lambda rows: write_topic(rows, servers, reject_topic, "value"))
    return start_etl_stream(spark, read_topic(spark, servers, source), lookup, checkpoint, sink, trigger)


def etl_flatten_enrich_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                              output: str | None = None,
                              trigger: dict | None = None) -> DataFrame:
    """Replay the message table as a topic through the streaming ETL, from the
    earliest offset, and return the element messages written; none for an empty table."""
    use_utc(spark)
    base = fresh_path(spark, "etl_stream") if not (checkpoint and output) else None
    checkpoint = checkpoint or f"{base}/checkpoint"
    output = output or f"{base}/output"
    messages = stream_table(spark, tables_dir, "measurement_messages")
    lookup = LastGoodLookup(spark, lambda: read_table(spark, tables_dir, "area_snapshots"),
                            checkpoint.rstrip("/") + "-lookup")
    query = start_etl_stream(spark, messages, lookup, checkpoint, parquet_batches(output),
                             trigger or {"availableNow": True})
    query.awaitTermination()
    schema = flatten_enrich(read_table(spark, tables_dir, "measurement_messages"), lookup.refresh()).schema
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema).select(*OUTPUT_COLUMNS)
    return (spark.read.schema(schema).parquet(output).where(F.col("route") == "element")
                 .select(*OUTPUT_COLUMNS))
