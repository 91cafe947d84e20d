"""Spark's own state for streams: how it is kept and how to read it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# State lives in RocksDB on the executors' disks; each micro-batch adds only its
# changes to the checkpoint.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

PACK = 50_000                   # rows in an element of packed state

LATEST = 9_000_000_000_000_000  # about the last millisecond that Spark's calendar has


def event_time(ts: str) -> Column:
    """Whole seconds as the time that a watermark follows, a second as a millisecond.

    The watermark counts in milliseconds, so it is exact, and times far beyond
    Spark's calendar still have their place; the very last ones share the latest.
    """
    return F.timestamp_millis(F.greatest(F.least(F.col(ts), F.lit(LATEST)), F.lit(-LATEST)))


def start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``process`` until the query is stopped, or
    with the trigger ``availableNow`` until its present input is used up.

    Started again with the same ``checkpoint`` it goes on where it was.

    Every micro-batch opens all parts of the state, each with a Python worker, so
    there are no more of them than tasks that can run at once.
    """
    spark = stream.sparkSession
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        return (stream.writeStream.outputMode("append").foreachBatch(process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def packed(rows: pa.Table) -> list[tuple[bytes]]:
    """``rows`` as elements of a list state ``rows binary``.

    State goes to and from Python element by element, which takes far longer for
    single rows than for many rows in one.
    """
    elements = []
    for batch in rows.combine_chunks().to_batches(max_chunksize=PACK):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as out:
            out.write_batch(batch)
        elements.append((sink.getvalue().to_pybytes(),))
    return elements


def unpacked(elements: Iterable[tuple[bytes]], schema: pa.Schema) -> pa.Table:
    """The rows of :func:`packed` elements."""
    return pa.concat_tables([schema.empty_table(), *(pa.ipc.open_stream(rows).read_all() for (rows,) in elements)])


def read_packed(spark: SparkSession, checkpoint: str, name: str, schema: str) -> DataFrame:
    """The rows that the list state ``name`` keeps :func:`packed` after the last micro-batch."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch["rows"]:
                yield from pa.ipc.open_stream(rows.as_py())

    kept = spark.read.format("statestore").option("stateVarName", name).load(checkpoint)
    return kept.select("list_element.rows").mapInArrow(unpack, schema)
