"""Exam report over the flat exam sheet (one row per person and subject).

The sheet arrives as text; ``age`` and ``score`` are typed with a strict
integer rule so that scores compare as numbers (100 beats 9).  A person is a
distinct ``(class_id, name, age, gender)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.parsing import strict_int
from kestrel.plans.reports import write_answers
from kestrel.session import fresh_path
from kestrel.sources.catalog import read_delimited
from kestrel.sources.tables import SCHEMAS, read_table

PERSON = ["class_id", "name", "age", "gender"]
COLUMNS = ["class_id", "name", "age", "gender", "subject", "score"]


def read_exam_text(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Read the header-named, space-separated sheet under the text schema."""
    return read_delimited(spark, path, SCHEMAS["exam_sheet"], sep=sep, header=True)


def type_sheet(raw: DataFrame) -> DataFrame:
    """Typed sheet: ``age`` and ``score`` as integers, null when the text is
    not one; all other columns keep their exact text."""
    return raw.select("class_id", "name", strict_int(F.col("age")).alias("age"), "gender",
                      "subject", strict_int(F.col("score")).alias("score"))


def untyped_rows(raw: DataFrame) -> DataFrame:
    """Rows whose age or score text is not an integer, with the failing field."""
    age, score = strict_int(F.col("age")), strict_int(F.col("score"))
    reason = F.concat_ws(",", F.when(age.isNull(), F.lit("age")),
                         F.when(score.isNull(), F.lit("score")))
    return raw.where(age.isNull() | score.isNull()).withColumn("reason", reason)


def sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_sheet(read_table(spark, tables_dir, "exam_sheet"))


def roster(typed: DataFrame) -> DataFrame:
    """Distinct people."""
    return typed.select(*PERSON).distinct()


def people_by_age(people: DataFrame, pivot: int) -> DataFrame:
    band = (F.when(F.col("age") < pivot, F.lit(f"age < {pivot}"))
             .when(F.col("age") == pivot, F.lit(f"age = {pivot}"))
             .when(F.col("age") > pivot, F.lit(f"age > {pivot}")))
    return people.groupBy(band.alias("age_group")).agg(F.count(F.lit(1)).alias("count"))


def people_by(people: DataFrame, column: str) -> DataFrame:
    return people.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def mean_by(typed: DataFrame, *keys: str) -> DataFrame:
    return typed.groupBy(*keys).agg(F.avg("score").alias("average_score"))


def person_totals(typed: DataFrame) -> DataFrame:
    """Each person's total over non-null scores; people without one drop out."""
    return (typed.groupBy(*PERSON)
                 .agg(F.sum("score").alias("total"), F.count("score").alias("_scored"))
                 .where(F.col("_scored") > 0).drop("_scored"))


def mean_and_total_by_class_gender(typed: DataFrame) -> DataFrame:
    scores = mean_by(typed, "class_id", "gender")
    per_total = person_totals(typed).groupBy("class_id", "gender").agg(
        F.avg("total").alias("average_total"))
    return scores.join(per_total, ["class_id", "gender"], "left").select(
        "class_id", "gender", "average_score", "average_total")


def extreme(typed: DataFrame, fn, name: str, **equal) -> DataFrame:
    cond = F.lit(True)
    for col, value in equal.items():
        cond = cond & (F.col(col) == value)
    return typed.where(cond).groupBy(*equal.keys()).agg(fn("score").alias(name))


def totals_above(typed: DataFrame, class_id: str, gender: str, total: int) -> DataFrame:
    people = person_totals(typed.where((F.col("class_id") == class_id) & (F.col("gender") == gender)))
    return people.agg(F.count_if(F.col("total") > total).cast("bigint").alias("count"))


def strong_rows_with_name_totals(typed: DataFrame, total: int, subject: str, score: int,
                                 age: int) -> DataFrame:
    rows = typed.where((F.col("subject") == subject) & (F.col("score") >= score)
                       & (F.col("age") >= age))
    names = (typed.groupBy("name")
                  .agg(F.sum("score").cast("bigint").alias("total_score"),
                       F.avg("score").alias("average_score"))
                  .where(F.col("total_score") > total))
    return rows.join(names, "name").select(*COLUMNS, "total_score", "average_score")


def places(typed: DataFrame) -> DataFrame:
    """Everyone's total over their best score in each subject, with their places.

    A place is one more than the number of people with a higher total.  People
    are counted per class and total first, so the places are worked out over the
    distinct totals and not over one long list of people.
    """
    best = typed.groupBy(*PERSON, "subject").agg(F.max("score").alias("score"))
    people = best.groupBy(*PERSON).agg(F.count("score").alias("subject_count"), F.sum("score").alias("total_score"))
    in_class = (people.where(F.col("total_score").isNotNull()).groupBy("class_id", "total_score")
                .agg(F.count("*").alias("n")))
    in_school = in_class.groupBy("total_score").agg(F.sum("n").alias("n"))

    def placed(counts: DataFrame, name: str, *group: str) -> DataFrame:
        higher = (Window.partitionBy(*group).orderBy(F.desc("total_score"))
                  .rowsBetween(Window.unboundedPreceding, -1))
        return counts.select(*group, "total_score", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias(name))

    return (people.join(placed(in_class, "class_place", "class_id"), ["class_id", "total_score"], "left")
            .join(placed(in_school, "school_place"), "total_score", "left")
            .select(*PERSON, "subject_count", "total_score", "class_place", "school_place"))


# ------------------------------------------------------------ jobs


def exam_sheet_load(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """The typed exam sheet; rows whose age or score is not an integer are
    reported to a quarantine folder (they stay in the sheet with nulls)."""
    raw = read_table(spark, tables_dir, "exam_sheet")
    untyped_rows(raw).write.mode("overwrite").parquet(quarantine or fresh_path(spark, "exam_untyped"))
    return type_sheet(raw)


def exam_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct people who sat the exam."""
    return roster(sheet(spark, tables_dir))


def exam_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking list of the exam, by class and for the whole school."""
    return places(sheet(spark, tables_dir))


def count_by_age_band(spark: SparkSession, tables_dir: str, pivot: int = 20) -> DataFrame:
    """People under, at and over the pivot age; a null age gives a null band."""
    return people_by_age(roster(sheet(spark, tables_dir)), pivot)


def count_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per gender."""
    return people_by(roster(sheet(spark, tables_dir)), "gender")


def count_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per class."""
    return people_by(roster(sheet(spark, tables_dir)), "class_id")


def average_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per subject."""
    return mean_by(sheet(spark, tables_dir), "subject")


def average_by_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per name; namesakes merge."""
    return mean_by(sheet(spark, tables_dir), "name")


def average_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per class."""
    return mean_by(sheet(spark, tables_dir), "class_id")


def average_by_class_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and mean per-person total per class and gender."""
    return mean_and_total_by_class_gender(sheet(spark, tables_dir))


def subject_max(spark: SparkSession, tables_dir: str, subject: str = "chinese") -> DataFrame:
    """Highest score in a subject across the school."""
    return extreme(sheet(spark, tables_dir), F.max, "max_score", subject=subject)


def class_subject_min(spark: SparkSession, tables_dir: str, class_id: str = "12",
                      subject: str = "chinese") -> DataFrame:
    """Lowest score in one subject within one class."""
    return extreme(sheet(spark, tables_dir), F.min, "min_score", class_id=class_id, subject=subject)


def class_subject_max(spark: SparkSession, tables_dir: str, class_id: str = "13",
                      subject: str = "math") -> DataFrame:
    """Highest score in one subject within one class."""
    return extreme(sheet(spark, tables_dir), F.max, "max_score", class_id=class_id, subject=subject)


def count_total_above(spark: SparkSession, tables_dir: str, class_id: str = "12",
                      gender: str = "女", total: int = 150) -> DataFrame:
    """How many people of one class and gender have a total above the threshold."""
    return totals_above(sheet(spark, tables_dir), class_id, gender, total)


def qualified_averages(spark: SparkSession, tables_dir: str, total: int = 150,
                       subject: str = "math", score: int = 70, age: int = 19) -> DataFrame:
    """Strong older students' subject rows with their name's total and mean."""
    return strong_rows_with_name_totals(sheet(spark, tables_dir), total, subject, score, age)


def exam_answers(typed: DataFrame, people: DataFrame) -> list[tuple[str, DataFrame]]:
    """The report's answers in question order (questions 2 to 23)."""
    return [
        ("count_by_age_band", people_by_age(people, 20)),
        ("count_by_gender", people_by(people, "gender")),
        ("count_by_class", people_by(people, "class_id")),
        ("average_by_subject", mean_by(typed, "subject")),
        ("average_by_student", mean_by(typed, "name")),
        ("average_by_class", mean_by(typed, "class_id")),
        ("average_by_class_gender", mean_and_total_by_class_gender(typed)),
        ("subject_max", extreme(typed, F.max, "max_score", subject="chinese")),
        ("class_subject_min", extreme(typed, F.min, "min_score", class_id="12", subject="chinese")),
        ("class_subject_max", extreme(typed, F.max, "max_score", class_id="13", subject="math")),
        ("count_total_above", totals_above(typed, "12", "女", 150)),
        ("qualified_averages", strong_rows_with_name_totals(typed, 150, "math", 70, 19)),
    ]


def exam_report(spark: SparkSession, tables_dir: str, show: bool = True,
                output: str | None = None) -> DataFrame:
    """The exam report end to end: load the sheet, then write and print the
    answer to every question in order.  Returns ``step, question,
    answer_rows, path``.  The head counts share one roster, which is kept for
    the run of the report only."""
    typed = exam_sheet_load(spark, tables_dir)
    people = roster(typed).persist()
    try:
        return write_answers(spark, exam_answers(typed, people),
                             output or fresh_path(spark, "exam_report"), show)
    finally:
        people.unpersist()


# ------------------------------------------------------------ results as SQL
# DuckDB statements over the raw exam_sheet table, stating what each job
# returns with its default parameters.

_INT = ("CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') "
        "THEN TRY_CAST(trim({c}) AS INTEGER) END")
_TYPED = (f"(SELECT class_id, name, {_INT.format(c='age')} AS age, gender, subject, "
          f"{_INT.format(c='score')} AS score FROM exam_sheet)")
_PEOPLE = f"(SELECT DISTINCT class_id, name, age, gender FROM {_TYPED})"

EXAM_SHEET_LOAD_SQL = f"SELECT * FROM {_TYPED}"

EXAM_ROSTER_SQL = f"SELECT * FROM {_PEOPLE}"

COUNT_BY_AGE_BAND_SQL = f"""
SELECT CASE WHEN age < 20 THEN 'age < 20' WHEN age = 20 THEN 'age = 20'
            WHEN age > 20 THEN 'age > 20' END AS age_group, count(*) AS count
FROM {_PEOPLE} GROUP BY 1
"""

COUNT_BY_GENDER_SQL = f"SELECT gender, count(*) AS count FROM {_PEOPLE} GROUP BY 1"

COUNT_BY_CLASS_SQL = f"SELECT class_id, count(*) AS count FROM {_PEOPLE} GROUP BY 1"

AVERAGE_BY_SUBJECT_SQL = f"SELECT subject, avg(score) AS average_score FROM {_TYPED} GROUP BY 1"

AVERAGE_BY_STUDENT_SQL = f"SELECT name, avg(score) AS average_score FROM {_TYPED} GROUP BY 1"

AVERAGE_BY_CLASS_SQL = f"SELECT class_id, avg(score) AS average_score FROM {_TYPED} GROUP BY 1"

AVERAGE_BY_CLASS_GENDER_SQL = f"""
WITH s AS (SELECT class_id, gender, avg(score) AS average_score FROM {_TYPED} GROUP BY 1, 2),
p AS (SELECT class_id, name, age, gender, sum(score) AS total FROM {_TYPED}
      GROUP BY 1, 2, 3, 4 HAVING count(score) > 0),
q AS (SELECT class_id, gender, avg(total) AS average_total FROM p GROUP BY 1, 2)
SELECT s.class_id, s.gender, s.average_score, q.average_total
FROM s LEFT JOIN q ON q.class_id = s.class_id AND q.gender = s.gender
"""

SUBJECT_MAX_SQL = f"""
SELECT subject, max(score) AS max_score FROM {_TYPED} WHERE subject = 'chinese' GROUP BY 1
"""

CLASS_SUBJECT_MIN_SQL = f"""
SELECT class_id, subject, min(score) AS min_score FROM {_TYPED}
WHERE class_id = '12' AND subject = 'chinese' GROUP BY 1, 2
"""

CLASS_SUBJECT_MAX_SQL = f"""
SELECT class_id, subject, max(score) AS max_score FROM {_TYPED}
WHERE class_id = '13' AND subject = 'math' GROUP BY 1, 2
"""

COUNT_TOTAL_ABOVE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS count FROM (
  SELECT sum(score) AS total FROM {_TYPED} WHERE class_id = '12' AND gender = '女'
  GROUP BY class_id, name, age, gender) WHERE total > 150
"""

QUALIFIED_AVERAGES_SQL = f"""
WITH t AS {_TYPED},
n AS (SELECT name, CAST(sum(score) AS BIGINT) AS total_score, avg(score) AS average_score
      FROM t GROUP BY name HAVING sum(score) > 150)
SELECT t.class_id, t.name, t.age, t.gender, t.subject, t.score, n.total_score, n.average_score
FROM t JOIN n ON n.name = t.name
WHERE t.subject = 'math' AND t.score >= 70 AND t.age >= 19
"""

EXAM_PLACES_SQL = f"""
WITH b AS (SELECT class_id, name, age, gender, subject, max(score) AS score FROM {_TYPED} GROUP BY ALL),
p AS (SELECT class_id, name, age, gender, count(score) AS subject_count, CAST(sum(score) AS BIGINT) AS total_score
      FROM b GROUP BY ALL)
SELECT *, CASE WHEN total_score IS NOT NULL THEN
              rank() OVER (PARTITION BY class_id ORDER BY total_score DESC NULLS LAST) END AS class_place,
       CASE WHEN total_score IS NOT NULL THEN rank() OVER (ORDER BY total_score DESC NULLS LAST) END AS school_place
FROM p
"""
