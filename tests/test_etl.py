"""Flatten-and-enrich ETL on small messages built here (made-up measurement
messages and area lookups)."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from kestrel.streaming.etl import LastGoodLookup

T0 = datetime(2025, 3, 3, 2, 0, tzinfo=timezone.utc)


def snapshots(spark, rows):
    return spark.createDataFrame(
        [(sid, T0 + timedelta(seconds=at), area, countries) for sid, at, area, countries in rows],
        "snapshot_id long, loaded_at timestamp, area string, countries string")


LOOKUP = [
    (1, 0, "AREA_B", "US,CA"), (1, 0, "AREA_A", "US, MX,"), (1, 0, "AREA_C", ""),
    (1, 0, "AREA_B", "US,CA"),
    (2, 100, "AREA_X", "CA"),
]


def messages(spark, rows):
    return spark.createDataFrame(
        [(off, T0 + timedelta(seconds=at), value) for off, at, value in rows],
        "msg_offset long, broker_ts timestamp, value string").withColumn(
        "topic_partition", F.lit(0))


def env(dt, cc, data):
    doc = {"countryCode": cc, "data": data}
    if dt is not None:
        doc["dt"] = dt
    return json.dumps(doc)


MESSAGES = [
    (1, 10, env("2025-03-03 02:00:10", "US", [{"type": "s1", "score": 0.5, "level": "A"},
                                             {"type": "s2", "score": None, "level": "B"}])),
    (2, 10, env("2025-03-03 02:00:10", "ZZ", [{"type": "s3", "score": 1, "level": "C"}])),
    (3, 10, env("2025-03-03 02:00:10", "US", [])),
    (4, 10, env("2025-03-03 02:00:10", "US",
                [{"type": "s4", "meta": {"w": [1, 2], "ok": True}, "dt": "old"}])),
    (5, -10, env("2025-03-03 01:59:50", "US", [{"type": "s5"}])),
    (6, 150, env(None, "CA", [{"type": "s6"}])),
    (7, 10, '{"dt": "2025-03-03 02:00:10", "data": [{"type": '),
    (8, 10, '{"dt": "x"}'),
    (9, 10, '{"data": null}'),
    (10, 10, '{"data": [1, {"type": "s7"}]}'),
    (11, 10, "[1, 2]"),
    (12, 10, env("2025-03-03 02:00:10", " MX", [{"type": "s8"}])),
]


def test_last_good_lookup_survives_empty_and_failed_reloads(spark):
    loads = [snapshots(spark, LOOKUP), snapshots(spark, [(3, 200, "AREA_C", "")])]

    def loader():
        if loads:
            return loads.pop(0)
        raise OSError("lookup store unavailable (simulated)")

    lookup = LastGoodLookup(spark, loader)
    first = sorted(r.snapshot_id for r in lookup.refresh().collect())
    assert sorted(r.snapshot_id for r in lookup.refresh().collect()) == first
    assert sorted(r.snapshot_id for r in lookup.refresh().collect()) == first


def test_empty_topic_gives_no_elements(spark, sf0001, tmp_path):
    from kestrel.sources.tables import read_table
    from kestrel.streaming.etl import etl_flatten_enrich_stream

    for name in ("measurement_messages", "area_snapshots"):
        table = read_table(spark, sf0001, name)
        (table.limit(0) if name == "measurement_messages" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert etl_flatten_enrich_stream(spark, str(tmp_path)).count() == 0
