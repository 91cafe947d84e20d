"""Jobs over small made-up tables, with the rows they must return worked out by hand."""

import pytest

from kestrel.plans import enrollment, exams, monitoring, visitors
from kestrel.sources.tables import SCHEMAS

DAY = 1_740_960_000         # midnight of 2025-03-03
TABLES = {
    "behavior_events": [
        (1, 10, 5, "pv", DAY), (1, 10, 5, "pv", DAY), (1, 15, 6, "pv", DAY + 10), (2, 11, 5, "pv", DAY + 3599),
        (1, 14, 6, "pv", DAY + 3599), (2, 12, 6, "pv", DAY + 3600), (2, 13, None, "pv", DAY + 3600),
        (3, 12, 6, "buy", DAY + 3601), (3, 12, 6, " pv", DAY + 3601), (1, 10, 5, "fav", DAY + 2 * 86_400)],
    "access_lines": [
        (1, "10.0.0.1,007,1741000000,GET,/a,more"), (2, "a,b,c,d,e"), (3, "a,b,12,GET,"), (4, " ip,,5, POST, /b "),
        (5, "")],
    "login_events": [
        (1, "10.0.0.1", "u", "/login", "2025-03-03 00:00:01", "FAILED"),
        (2, "10.0.0.2", "u", "/login", "2025-03-03 00:00:02", "FAILED"),
        (3, "10.0.0.2", "v", "/login", "2025-03-03 00:00:02", "FAILED"),
        (4, "10.0.0.2", "u", "/login", "2025-03-03 00:00:04", "FAILED")],
    "order_events": [
        (1, "7", "1", "2025-03-03 00:00:00", 295.0), (2, "8", "1", "2025-03-03 00:10:00", None),
        (3, "9", "1", "2025-03-03 00:20:00", 1.5), (4, "9", "2", "2025-03-03 00:20:30", 1.5)],
    "exam_sheet": [
        ("1", "a", "18", "m", "math", "50"), ("1", "a", " 18", "m", "math", "50"), ("1", "b", "x", "f", "math", "100"),
        ("2", "a", "18", "m", "art", "缺考"), ("2", "c", "19", "m", "math", "9")],
    "score": [
        ("s1", "c1", 50), ("s1", "c1", 50), ("s1", "c1", 60), ("s2", "c1", 60), ("s3", "c1", None), ("s4", "c1", 40),
        (None, "c1", 99), ("s1", "c9", 5)],
    "course": [("c1", "Art", "t1")], "student": [], "teacher": [],
}

NOTICE = ("orderId={0} will be cancelled because it did not receive payment within 15 mins: "
          "OrderData(orderId={0}, status=1, orderCreateTime=2025-03-03 {1}, price={2})")
ALERT = """Send alert to username=u because detected 2 login fails within 2 seconds:
First record: UserLoginData(ip=10.0.0.1, username=u, operateUrl=/login, time=2025-03-03 00:00:01, loginAttempt=FAILED)
Second record: UserLoginData(ip=10.0.0.2, username=u, operateUrl=/login, time=2025-03-03 00:00:02, loginAttempt=FAILED)"""

EXPECTED = {
    monitoring.hot_items_hourly: [
        (DAY + 3600, 1, 10, 2), (DAY + 3600, 2, 11, 1), (DAY + 3600, 3, 14, 1), (DAY + 7200, 1, 12, 1),
        (DAY + 7200, 2, 13, 1)],
    monitoring.behavior_dedup: TABLES["behavior_events"][1:],
    monitoring.category_conversion: [
        (5, DAY, 3, 0, 0, 0, 0.0), (5, DAY + 2 * 86_400, 0, 0, 1, 0, None), (6, DAY, 3, 0, 0, 1, 1 / 3)],
    visitors.visitor_retention: [(DAY, DAY, 3, 1.0), (DAY, DAY + 2 * 86_400, 1, 1 / 3)],
    monitoring.parse_access_log: [(1, "10.0.0.1", "007", 1741000000, "GET", "/a"), (4, " ip", "", 5, " POST", " /b ")],
    monitoring.alert_report: [(1, 2, ALERT)],
    monitoring.timeout_report: [
        (1, NOTICE.format(7, "00:00:00", "295.0")), (2, NOTICE.format(8, "00:10:00", "null"))],
    monitoring.order_payment_rate: [(DAY, 3, 1, 30.0, 30, 1 / 3)],
    exams.average_by_subject: [("math", 52.25), ("art", None)],
    exams.average_by_student: [("a", 50.0), ("b", 100.0), ("c", 9.0)],
    exams.average_by_class: [("1", 200 / 3), ("2", 9.0)],
    exams.count_by_gender: [("m", 3), ("f", 1)],
    exams.count_by_class: [("1", 2), ("2", 2)],
    enrollment.transcript: [
        ("s1", "c1", "Art", 2, 60, 1), ("s2", "c1", "Art", 1, 60, 1), ("s3", "c1", "Art", 1, None, None),
        ("s4", "c1", "Art", 1, 40, 3), ("s1", "c9", None, 1, 5, 1)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(spark, tables, job):
    assert sorted(map(tuple, job(spark, tables).collect()), key=str) == sorted(EXPECTED[job], key=str)


def test_categories_of_sliding_hours(spark, tables):
    found = {}
    for end, rank, category, views in monitoring.hot_categories(spark, tables).collect():
        found.setdefault(end, {})[rank] = (category, views)
    assert sorted(found) == list(range(DAY + 300, DAY + 7201, 300))
    assert found[DAY + 300] == {1: (5, 2), 2: (6, 1)}
    assert found[DAY + 3600] == {1: (5, 3), 2: (6, 2)}
    assert found[DAY + 3900] == {1: (6, 2), 2: (5, 1)}
    assert found[DAY + 7200] == {1: (6, 1)}
