"""Enrollment and exam questions on small tables built here, with edge cases:
retakes, null ids, students without scores, text-typed numbers."""

import pytest
from pyspark.sql import functions as F

from kestrel.functions.parsing import strict_int
from kestrel.plans import enrollment as E
from kestrel.plans import exams as X

ZHANG, LI, WANG = "张三", "李四", "王五"
SCORES = {  # student -> {course: score}
    "01": {"01": 90, "02": 70},
    "02": {"01": 50, "02": 70},
    "03": {"01": 40, "02": 40, "03": 100},
    "04": {"01": 55},
    "05": {"03": 80},
    "06": {"02": 30, "03": 20},
    "07": {},
}


def tables(spark, extra_scores=()):
    student = spark.createDataFrame(
        [(s, f"name{s}", "2000-01-01", "女") for s in SCORES],
        "s_id string, s_name string, s_birth string, s_sex string")
    teacher = spark.createDataFrame([("01", ZHANG), ("02", LI), ("03", WANG)],
                                    "t_id string, t_name string")
    course = spark.createDataFrame([("01", "c1", "02"), ("02", "c2", "01"), ("03", "c3", "03")],
                                   "c_id string, c_name string, t_id string")
    rows = [(s, c, v) for s, cs in SCORES.items() for c, v in cs.items()] + list(extra_scores)
    score = spark.createDataFrame(rows, "s_id string, c_id string, s_score int")
    return E.Enrollment(student, course, teacher, score)


def ids(df):
    return sorted(r.s_id for r in df.collect())


def test_two_course_comparisons(spark):
    t = tables(spark)
    assert ids(E.compare_two_courses(t, "01", "02", True)) == ["01"]
    assert ids(E.compare_two_courses(t, "01", "02", False)) == ["02"]


def test_means_split_students(spark):
    t = tables(spark)
    assert ids(E.mean_at_least(t, 60)) == ["01", "02", "03", "05"]
    below = {r.s_id: r.avg_score for r in E.mean_below(t, 60).collect()}
    assert sorted(below) == ["04", "06", "07"] and below["07"] is None


def test_totals_include_students_without_scores(spark):
    rows = {r.s_id: (r.course_count, r.total_score) for r in E.totals(tables(spark)).collect()}
    assert len(rows) == 7 and rows["07"] == (0, None) and rows["03"] == (3, 180)


def test_teacher_questions(spark):
    t = tables(spark)
    assert E.count_teachers_with_prefix(t, "李").collect()[0].teacher_count == 1
    assert ids(E.taught(t, ZHANG)) == ["01", "02", "03", "06"]
    assert ids(E.not_taught(t, ZHANG)) == ["04", "05", "07"]
    assert sorted(r.s_id for r in E.names_not_taught(t, ZHANG).collect()) == ["04", "05", "07"]


def test_not_in_with_a_null_id_is_empty(spark):
    t = tables(spark, extra_scores=[(None, "02", 60)])
    assert E.not_taught(t, ZHANG).count() == 0


def test_set_questions(spark):
    t = tables(spark)
    assert ids(E.took_every(t, ("01", "02"))) == ["01", "02", "03"]
    assert ids(E.took_one_not_other(t, "01", "02")) == ["04"]
    assert ids(E.missing_some(t)) == ["01", "02", "04", "05", "06", "07"]
    assert ids(E.sharing_course(t, "01")) == ["02", "03", "04", "06"]
    assert ids(E.same_course_set(t, "01")) == ["02"]
    assert ids(E.same_course_set(t, "07")) == []


def test_retake_does_not_fake_a_second_course(spark):
    t = tables(spark, extra_scores=[("04", "01", 65)])
    assert ids(E.took_every(t, ("01", "02"))) == ["01", "02", "03"]


def test_repeat_failures_mean_over_all_scores(spark):
    got = {r.s_id: r.avg_score for r in E.repeated_failures(tables(spark), 60, 2).collect()}
    assert got == {"03": 60.0, "06": 25.0}


def test_course_signature_sorted(spark):
    got = {r.s_id: r.courses for r in E.course_sets(tables(spark)).collect()}
    assert got["03"] == "01,02,03" and "07" not in got


EXAM = [  # class, name, age, gender, chinese, math
    ("12", "Ann", "19", "F", "100", "80"),
    ("12", "Bea", "20", "F", "90", "70"),
    ("12", "Cy", "21", "M", "9", "60"),
    ("13", "Dee", "18", "F", "80", "95"),
]


def exam_sheet(spark):
    rows = [(c, n, a, g, subj, s) for c, n, a, g, ch, ma in EXAM
            for subj, s in (("chinese", ch), ("math", ma))]
    return X.type_sheet(spark.createDataFrame(
        rows, "class_id string, name string, age string, gender string, subject string, "
              "score string"))


def test_scores_compare_as_numbers(spark):
    typed = exam_sheet(spark)
    assert X.extreme(typed, F.max, "max_score", subject="chinese").collect()[0].max_score == 100
    assert X.extreme(typed, F.min, "min_score", class_id="12",
                     subject="chinese").collect()[0].min_score == 9


def test_class_gender_means_and_totals(spark):
    typed = exam_sheet(spark)
    row = [r for r in X.mean_and_total_by_class_gender(typed).collect()
           if r.class_id == "12" and r.gender == "F"][0]
    assert row.average_score == 85.0 and row.average_total == 170.0
    assert X.totals_above(typed, "12", "F", 150).collect()[0]["count"] == 2
    names = sorted(r.name for r in X.strong_rows_with_name_totals(typed, 150, "math", 70,
                                                                  19).collect())
    assert names == ["Ann", "Bea"]


def test_age_bands_and_roster(spark):
    bands = {r.age_group: r["count"] for r in X.people_by_age(X.roster(exam_sheet(spark)),
                                                              20).collect()}
    assert bands == {"age < 20": 2, "age = 20": 1, "age > 20": 1}


@pytest.mark.parametrize("text,value", [
    (" 85", 85), ("100.0", None), ("NaN", None), ("缺考", None), ("", None), (None, None),
    ("-5", -5), ("99999999999", None), ("1 2", None)])
def test_strict_integers(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strict_int(F.col("t")).alias("v")).collect()[0].v == value
