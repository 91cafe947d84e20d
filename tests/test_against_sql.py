"""Every job against the DuckDB statement that states its result, over the
sf0.01 tables (streams over sf0.001)."""

import os

import pytest

from kestrel.plans import enrollment, exams

JSON_COLUMNS = ("message", "envelope")


def _json_cols(df):
    return [c for c in df.columns if c in JSON_COLUMNS]


def test_not_taught_by_is_empty_when_a_score_id_is_null(spark, sf001):
    # Course 117 has score rows with a null s_id, so NOT IN yields nothing.
    assert enrollment.not_taught_by(spark, sf001, name="李丽").count() == 0
    assert enrollment.names_not_taught_by(spark, sf001, name="李丽").count() == 0


def test_script_jobs_answer_every_question(spark, sf0001, capsys):
    def answer(steps, question):
        path = next(r.path for r in steps if r.question == question)
        return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)

    steps = enrollment.enrollment_script(spark, sf0001).orderBy("step").collect()
    assert [r.step for r in steps] == list(range(1, 16))
    for question in ("scored_higher", "took_all", "average_below"):
        direct = getattr(enrollment, question)(spark, sf0001).collect()
        assert answer(steps, question) == sorted(map(tuple, direct), key=str)
    report = exams.exam_report(spark, sf0001).orderBy("step").collect()
    assert [r.step for r in report] == list(range(1, 13))
    for question in ("count_by_gender", "class_subject_max", "count_total_above"):
        direct = getattr(exams, question)(spark, sf0001).collect()
        assert answer(report, question) == sorted(map(tuple, direct), key=str)
    assert "12. qualified_averages" in capsys.readouterr().out


def test_enrollment_reload_replaces_tables(spark, sf0001):
    first = {r.table_name: r.row_count for r in
             enrollment.enrollment_table_load(spark, sf0001, database="reload_check").collect()}
    second = {r.table_name: r.row_count for r in
              enrollment.enrollment_table_load(spark, sf0001, database="reload_check").collect()}
    assert first == second
    raw = spark.read.parquet(os.path.join(sf0001, "score.parquet")).count()
    assert second["score"] == raw
