"""Extreme and malformed values, with expected results written by hand."""

import datetime

import pytest
from pyspark.sql import functions as F
from kestrel.functions import parsing
from kestrel.functions.parsing import strict_int
from kestrel.operators.windows import sliding_counts
from kestrel.plans import exams, monitoring
from kestrel.sources.tables import SCHEMAS


def test_window_ends_are_exact_for_long_times(spark):
    rows = spark.createDataFrame([("a", 999_999_999_999_999_999), ("b", 12)], "url string, ts long")
    got = sliding_counts(rows, "url", "ts", "5 seconds", "5 seconds", "n").collect()
    assert sorted(map(tuple, got)) == [(15, "b", 1), (10**18, "a", 1)]


def test_rankings_print_any_window_end(spark):
    ranked = spark.createDataFrame([(1741003200, 1, 7, 3), (17_409_600_000_300, 1, 8, 2)],
                                   "window_end long, rank long, item_id long, view_count long")
    got = {r.window_end: r.report for r in monitoring.format_ranking(ranked).collect()}
    assert got[1741003200] == "2025-03-03 12:00:00.0\nNo.1: itemId=7,viewCount=3\n"
    periods, rest = divmod(17_409_600_000_300, 146_097 * 86_400)
    same = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=rest)
    assert got[17_409_600_000_300].startswith(f"{same.year + 400 * periods}-{same:%m-%d %H:%M:%S}.0\n")


@pytest.mark.parametrize("value,text", [
    (1.2345678901234566e-7, "0.00000012345678901234566"), (1e-20, "0." + "0" * 19 + "1"),
    (1e22, "1" + "0" * 22 + ".0"), (295.0, "295.0"), (42.5, "42.5"), (12_000_000.0, "12000000.0"),
    (123_456_789.25, "123456789.25"), (-1.5e-5, "-0.000015"), (None, "null")])
def test_prices_print_the_shortest_decimal(spark, value, text):
    row = spark.createDataFrame([(value,)], "price double").select(monitoring.format_double(F.col("price")))
    assert row.first()[0] == text


def test_integers_end_with_a_digit(spark):
    rows = spark.createDataFrame([(" 85",), ("85\n",), ("-7",), ("1.0",)], "t string")
    assert [r[0] for r in rows.select(strict_int(F.col("t"))).collect()] == [85, None, -7, None]


def test_roster_sees_new_files(spark, tmp_path):
    def add(name, mode):
        row = ("12", name, "20", "男", "math", "70")
        spark.createDataFrame([row], SCHEMAS["exam_sheet"]).write.mode(mode).parquet(
            str(tmp_path / "exam_sheet.parquet"))

    add("甲", "overwrite")
    assert exams.exam_roster(spark, str(tmp_path)).count() == 1
    add("乙", "append")
    assert exams.exam_roster(spark, str(tmp_path)).count() == 2


def test_time_texts_come_back_as_they_were(spark):
    texts = ["0001-01-01 00:00:00", "1500-02-28 23:59:59", "1582-10-10 12:00:00", "1969-12-31 23:59:59",
             "2025-03-30 02:30:00", "9999-12-31 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    again = df.select(parsing.time_text(parsing.epoch_seconds(F.col("t")))).collect()
    assert [r[0] for r in again] == texts
