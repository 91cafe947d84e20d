"""Streaming plans fed in several micro-batches, restarted from their
checkpoint, and checked against the batch jobs."""

import os
from collections import Counter

import pyarrow.parquet as pq
from kestrel.plans import monitoring as batch


def same(a, b, cols):
    return sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


def deliver(spark, ranking, inbox, rows, schema):
    """Add a file with ``rows`` while the stream is stopped, then let it go on."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
    ranking.start(spark.readStream.schema(schema).parquet(inbox), {"availableNow": True}).awaitTermination()


def in_parts(spark, tmp, make, table, order_col, parts):
    """Send ``table`` in ``parts`` deliveries, each to a stream object that ``make(folder)``
    makes anew, as after a restart.  Returns the last one."""
    rows = table.orderBy(order_col).collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        stream = make(os.path.join(tmp, "state"))
        deliver(spark, stream, os.path.join(tmp, "inbox"), rows[i * size:(i + 1) * size], table.schema)
    return stream


ORDER_COLUMNS = ["create_seq", "order_id", "create_time", "outcome", "pay_seq", "deadline"]


def test_last_good_lookup_outlives_a_restart(spark, tmp_path):
    from kestrel.sources.tables import SCHEMAS
    from kestrel.streaming.etl import LastGoodLookup

    empty = spark.createDataFrame([], SCHEMAS["area_snapshots"])
    good = spark.sql("SELECT 1L AS snapshot_id, timestamp'2025-03-03' AS loaded_at, 'north' AS area, 'NO,SE' AS countries")
    folder = str(tmp_path / "lookup")

    def broken():
        raise OSError("the lookup source does not answer")

    assert LastGoodLookup(spark, lambda: empty, folder).refresh().count() == 0
    first = LastGoodLookup(spark, lambda: good, folder)
    first.refresh()
    assert first.refresh().collect() == good.collect()
    for loader in (lambda: empty, broken):
        assert LastGoodLookup(spark, loader, folder).refresh().collect() == good.collect()
