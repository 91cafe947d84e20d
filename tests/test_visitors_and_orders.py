"""Visits, guessed logins, raw lines and the order table on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from kestrel.functions import parsing
from kestrel.operators.history import frequent_keys
from kestrel.plans import order_table, raw_logs, visitors


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_frequent_keys_are_those_with_a_large_part_of_the_rows(spark):
    df = spark.range(1000).selectExpr("CASE WHEN id < 300 THEN 'a' WHEN id < 600 THEN NULL ELSE string(id) END AS key")
    assert frequent_keys(df, "key", 10, 100) == ["a"]
    assert frequent_keys(df, "key") == frequent_keys(df.limit(0), "key") == []


@pytest.mark.parametrize("busy", [[], ["u"]])
def test_a_visit_goes_on_across_blocks_and_ends_at_the_pause(spark, monkeypatch, busy):
    monkeypatch.setattr(visitors, "frequent_keys", lambda *_: busy)
    lines = spark.createDataFrame(
        [("u", 1, 21_000, "/a"), ("u", 2, 22_000, "/b"), ("u", 3, 22_000, "/a"), ("u", 4, 23_800, "/c"),
         ("", 5, 50, "/x"), (None, 6, None, None)], "user_id string, line_no long, event_time long, url string")
    assert rows(visitors.visits(lines)) == [
        ("", 1, 50, 50, 1, 1, "/x", "/x"), ("u", 1, 21_000, 22_000, 3, 2, "/a", "/a"),
        ("u", 2, 23_800, 23_800, 1, 1, "/c", "/c")]


def test_lines_move_once_to_find_visits(spark):
    lines = spark.createDataFrame([("u", 1, 5, "/a")], "user_id string, line_no long, event_time long, url string")
    assert exchanges(visitors.visits(lines)) == 1


@pytest.mark.parametrize("busy", [[], ["u"]])
def test_only_failures_since_the_last_success_make_a_burst(spark, monkeypatch, busy):
    monkeypatch.setattr(visitors, "frequent_keys", lambda *_: busy)
    # Made-up logins: failures 1 and 2 are close, in two different hours; 4 and 6 are close
    # in time, but the success 5 lies between them; 8 and 9 are exactly two seconds apart.
    logins = spark.createDataFrame(
        [(1, 3599, True), (2, 3600, True), (3, 9000, False), (4, 9100, True), (5, 9100, False),
         (6, 9101, True), (7, 9200, False), (8, 9300, True), (9, 9302, True), (10, 9400, False)],
        "seq long, event_time long, failed boolean").select(
        "*", F.lit("u").alias("username"), F.lit("10.0.0.1").alias("ip"),
        F.when(F.col("failed"), "FAILED").alias("login_attempt"))
    assert rows(visitors.successes_after_bursts(logins)) == [(3, "u", 9000, "10.0.0.1", 2, 3599, 5400)]


def test_logins_move_once_to_find_bursts(spark):
    # Made-up logins; the one without a username takes the longer way, in blocks of time.
    logins = spark.createDataFrame(
        [(i, name, i, "10.0.0.1", i < 3, "FAILED" if i < 3 else None) for name in ("u", None) for i in (1, 2, 3)],
        "seq long, username string, event_time long, ip string, failed boolean, login_attempt string")
    found = visitors.successes_after_bursts(logins)
    assert rows(found) == [(3, "u", 3, "10.0.0.1", 2, 1, 1), (3, None, 3, "10.0.0.1", 2, 1, 1)]
    assert exchanges(visitors.ends_of_bursts(logins, "2 seconds", None)) == 1


def test_order_table_does_not_depend_on_batches(spark, tmp_path):
    orders = spark.createDataFrame(
        [(1, "07", "1", 100, 5.0), (2, "07", "2", 160, None), (3, "07", "4", 150, 6.0), (4, "8", "2", 10, 1.0),
         (5, "8", "9", 20, 2.0)], "seq long, order_id string, status string, event_time long, price double")
    want = [("07", "2", 100, 160, None, 150, None, 6.0), ("8", "2", None, 10, None, None, None, 1.0)]
    stored = None
    for i, batch in enumerate(("seq > 2", "seq < 3", "seq > 2")):
        path = str(tmp_path / f"orders-{i}")
        table = order_table.update_order_table(orders.where(batch), path, stored)
        stored = path
    assert rows(order_table.current_orders(table)) == want


def test_raw_lines_become_typed_tables_and_a_quarantine(spark, tmp_path):
    lines = [("behavior", "1,000077,3,pv,1741000000,more"), ("behavior", "1,2,,pv,1741000000"),
             ("login", "10.0.0.1,u,/login,2025-03-03 00:00:01"), ("login", "10.0.0.1,u,/login,2025-02-30 00:00:01,"),
             ("order", "9,1,2025-03-03 00:00:01,12"), ("order", "9,1,2025-03-03 00:00:01,12."), ("other", "1,2,3,4,5"),
             ("order", "")]
    raw = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "line_no long, log string, line string")
    path = str(tmp_path / "logs")
    written = raw_logs.write_log_tables(raw, path)
    assert rows(written.where("kind = 'unusable'").select("line_no", "log", "line")) == [
        (i, *lines[i]) for i in (1, 3, 5, 6, 7)]
    assert rows(raw_logs.log_table(spark, path, "behavior")) == [(0, 1741000000, 1, 77, 3, "pv")]
    assert rows(raw_logs.log_table(spark, path, "login")) == [(2, 1740960001, "10.0.0.1", "u", "/login", None)]
    assert rows(raw_logs.log_table(spark, path, "order")) == [(4, 1740960001, "9", "1", 12.0)]


def test_reasons_of_unreadable_times(spark):
    times = [None, "", " ", "2025-03-03", "2025-03-03T00:00:00", "2025-03-03 00:00:00\n", "0000-01-01 00:00:00",
             "2025-02-30 00:00:00", "2025-03-03 24:00:00", "2025-03-03 00:00:60", "2025-03-03 00:00:00"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, time string").select(
        "i", parsing.time_fault(F.col("time")))
    assert [reason for _, reason in sorted(map(tuple, found.collect()))] == (
        ["no_time"] * 2 + ["bad_format"] * 4 + ["no_such_time"] * 4 + [None])
