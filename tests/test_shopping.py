"""Shop, exam and course jobs on small made-up rows with results worked out by hand."""

import random
from datetime import date

import numpy as np
import pytest

from kestrel.plans import course_means, exams, order_table, shopping, visitors

EVENTS = "user_id long, item_id long, category_id long, behavior string, ts long"


def events(spark, rows):
    return spark.createDataFrame([(user, item, 1, kind, ts) for user, item, kind, ts in rows], EVENTS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_carts_end_with_a_purchase_at_or_after_the_last_one(spark):
    log = events(spark, [
        (1, 1, "cart", 10), (1, 1, "buy", 5), (1, 2, "cart", 10), (1, 2, "buy", 10), (1, 3, "cart", 10),
        (1, 3, "buy", 12), (1, 3, "cart", 15), (1, 3, "cart", 15), (2, 2, "buy", 99), (2, 3, "Cart", 1)])
    assert rows(shopping.left_in_carts(log)) == [(1, 1, 10), (1, 3, 15)]


@pytest.mark.parametrize("block_items", [1000, 2])
def test_items_viewed_together_whatever_the_blocks(spark, block_items):
    views = {1: [1, 2, 3, 4, 5, 6, 7], 2: [1, 2], 3: [2, 3], 4: [9]}
    log = events(spark, [(u, i, "pv", 1) for u, items in views.items() for i in items] * 2 + [(2, 3, "buy", 1)])
    found = rows(visitors.viewed_together(log, 2, block_items))
    assert found == sorted([(1, 1, 2, 2), (1, 2, 3, 1), (2, 1, 1, 2), (2, 2, 3, 2), (3, 1, 2, 2), (3, 2, 1, 1)]
                           + [(i, rank, rank, 1) for i in (4, 5, 6, 7) for rank in (1, 2)], key=str)


def test_pairs_of_items_move_as_lists_of_their_viewers(spark):
    rng = random.Random(8)
    views = [(rng.randrange(40), int(rng.paretovariate(0.6)) % 30, "pv") for _ in range(500)]
    log = spark.createDataFrame(views, "user_id long, item_id long, behavior string")
    whole = rows(visitors.viewed_together(log, 5))
    assert len(whole) > 50 and whole == rows(visitors.viewed_together(log, 5, 4, popular=10))
    steps = visitors.viewed_together(log, 5)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item_id" in steps and "REPARTITION_BY_NUM" in steps


def test_lists_are_dealt_out_before_they_are_copied_for_each_item(spark):
    log = events(spark, [(user, item, "pv", 1) for user in (1, 2, None) for item in (1, 2)])
    found = visitors.viewed_together(log)
    assert rows(found) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    steps = found._jdf.queryExecution().sparkPlan().toString()
    copied = steps[steps.index("Generate explode(items"):]
    assert "hashpartitioning(user_id" in copied[:copied.index("FileScan")]


def test_candidates_are_counted_where_all_of_a_user_meets(spark):
    log = events(spark, [(1, 1, "pv", 1), (1, 2, "pv", 1), (1, 4, "cart", 1), (2, 1, "buy", 1)])
    partners = spark.createDataFrame([(1, 3, 5), (2, 3, 6), (2, 4, 9), (1, 5, 1)],
                                     "item_id long, other_item_id long, shared_users long")
    found = shopping.suggestions(log, partners)
    assert rows(found) == [(1, 1, 3, 2, 11), (1, 2, 5, 1, 1)]
    steps = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in steps and "REPARTITION_BY_NUM" in steps and "LeftAnti" not in steps


def test_suggestions_leave_out_what_a_user_knows(spark):
    log = events(spark, [(1, 1, "pv", 1), (1, 2, "pv", 1), (1, 2, "pv", 2), (1, 5, "fav", 1), (2, 3, "buy", 1)])
    partners = spark.createDataFrame(
        [(1, 1, 3, 9), (1, 2, 4, 2), (2, 1, 4, 2), (2, 2, 5, 8), (2, 3, 1, 7), (2, 4, 6, 9)],
        "item_id long, rank long, other_item_id long, shared_users long")
    assert rows(shopping.suggestions(log, partners, 2)) == [(1, 1, 4, 2, 4), (1, 2, 3, 1, 9)]


def test_forecast_learns_from_earlier_days_alone(spark):
    day = (date(2025, 3, 9) - date(1970, 1, 1)).days
    # Item 1 swings between 2 and 4 views, item 2 is new, item 3 was last seen long ago.
    log = [(1, 1, "pv", (day - d) * 86_400 + i) for d in range(1, 9) for i in range(2 + 2 * (d % 2))]
    log += [(1, 2, "pv", day * 86_400 - 1), (1, 3, "pv", 5), (1, 4, "buy", day * 86_400 - 1)]
    found = rows(shopping.forecast_views(events(spark, log), date(2025, 3, 9)))
    assert [(item, at) for item, at, _ in found] == [(i, day * 86_400) for i in (1, 2, 3)]
    assert 2.5 < found[0][2] < 3.5 and 0 < found[1][2] <= 1 and found[2][2] == 0
    later = log + [(1, 1, "pv", day * 86_400)] * 50 + [(1, 8, "pv", 10**13)]
    assert rows(shopping.forecast_views(events(spark, later), date(2025, 3, 9))) == found
    assert rows(shopping.forecast_views(events(spark, []), date(2025, 3, 9))) == []


def test_forecast_is_closer_than_the_day_before(spark, sf001):
    start = 1_741_478_400
    expected = {item: views for item, _, views in shopping.view_forecast(spark, sf001).collect()}
    views = spark.read.parquet(f"{sf001}/behavior_events.parquet").where("behavior = 'pv'")
    real, before = ({r[0]: r[1] for r in views.where(f"ts >= {t} AND ts < {t} + 86400").groupBy("item_id").count()
                     .collect()} for t in (start, start - 86_400))
    error = sum(abs(v - real.get(item, 0)) for item, v in expected.items())
    assert error < 0.85 * sum(abs(before.get(item, 0) - real.get(item, 0)) for item in expected)


def test_active_users_come_out_the_same_from_repeated_batches(spark, tmp_path):
    hour, far = 3600, 10**13 - 10**13 % 3600
    log = events(spark, [(u, 1, "pv", hour * h) for h, users in {0: (1, 2), 1: (2, 3), 24: (4,), 168: (1, 5)}.items()
                         for u in users] + [(9, 1, "x", far + 5), (2, 1, "x", -1)])
    want = sorted([(-hour, 1, 1, 1), (0, 2, 2, 2), (hour, 2, 3, 3), (24 * hour, 1, 3, 4), (168 * hour, 2, 2, 5),
                   (far, 1, 1, 1)], key=str)
    stored = None
    for i, batch in enumerate(("ts >= 3600", "ts < 86400", "ts > 0")):
        path = str(tmp_path / f"hours-{i}")
        hours = shopping.update_hourly_users(log.where(batch), path, stored)
        stored = path
    assert rows(shopping.users_up_to(hours)) == want


def test_moves_and_exits_of_pages(spark):
    lines = spark.createDataFrame(
        [("u", 1, 21_000, "/a"), ("u", 2, 22_000, "/b"), ("u", 3, 22_000, "/b"), ("u", 4, 23_800, "/a"),
         ("", 5, 50, "/a")], "user_id string, line_no long, event_time long, url string")
    assert rows(visitors.moves_between_pages(lines)) == [
        ("/a", "/b", 1, 1 / 3), ("/a", None, 2, 2 / 3), ("/b", "/b", 1, 0.5), ("/b", None, 1, 0.5)]


def test_sales_count_refunds_on_the_later_day(spark):
    day = 86_400
    orders = spark.createDataFrame(
        [("a", 5, 6, day, 10.0), ("b", 5, None, 7, 20.0), ("c", None, 2 * day, 9, None), ("d", 7, day, None, 2.5)],
        "order_id string, created_at long, paid_at long, cancelled_at long, price double")
    assert rows(order_table.daily_sales(orders)) == [
        (0, 3, 1, 10.0, 0, 0.0), (2 * day, 0, 1, 0.0, 1, 0.0), (day, 0, 1, 2.5, 1, 10.0)]


def test_places_are_shared_and_then_skipped(spark):
    sheet = spark.createDataFrame(
        [("1", "a", 18, "m", "math", 50), ("1", "a", 18, "m", "math", 60), ("1", "a", 18, "m", "art", 30),
         ("1", "b", None, "m", "math", 90), ("1", "b", None, "m", "art", None), ("1", "c", 18, "f", "art", 80),
         ("2", "a", 18, "m", "math", 99), ("2", "d", 18, "f", "math", None)],
        "class_id string, name string, age int, gender string, subject string, score int")
    assert rows(exams.places(sheet)) == sorted([
        ("1", "a", 18, "m", 2, 90, 1, 2), ("1", "b", None, "m", 1, 90, 1, 2), ("1", "c", 18, "f", 1, 80, 3, 4),
        ("2", "a", 18, "m", 1, 99, 1, 1), ("2", "d", 18, "f", 0, None, None, None)], key=str)


def test_course_means_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(3)
    marks = {(f"s{s}", f"c{c}", int(rng.integers(30, 80)) + 5 * c) for s, c in rng.integers(0, [40, 6], (150, 2)).tolist()}
    marks |= {("s1", "c1", 50), ("s1", "c1", 51), ("lone", "rare", 3)}
    table = spark.createDataFrame([*marks, *list(marks)[:9], (None, "c1", 9), ("s1", "c9", None)],
                                  "s_id string, c_id string, s_score int")
    found = {r.c_id: r for r in course_means.course_means(table).collect()}

    students, courses = sorted({m[0] for m in marks}), sorted({m[1] for m in marks})
    y = np.array([float(m[2]) for m in marks])
    one_hot = np.array([[*(m[0] == s for s in students), *(m[1] == c for c in courses)] for m in marks], float)
    solved = np.linalg.solve(one_hot.T @ one_hot + np.eye(one_hot.shape[1]), one_hot.T @ (y - y.mean()))
    assert set(found) == set(courses)
    for course, offset in zip(courses, solved[len(students):]):
        scores = [m[2] for m in marks if m[1] == course]
        assert found[course].score_count == len(scores)
        assert found[course].mean_score == pytest.approx(np.mean(scores))
        assert found[course].fair_mean == pytest.approx(y.mean() + offset, rel=1e-5)


def test_course_means_of_no_scores(spark):
    assert rows(course_means.course_means(spark.createDataFrame([], "s_id string, c_id string, s_score int"))) == []
