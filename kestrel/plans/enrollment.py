"""Enrollment analytics over student, course, teacher and score.

Student rows are the distinct ``(s_id, s_name, s_birth, s_sex)`` rows and
score rows count once per distinct ``(s_id, c_id, s_score)``; text compares
exactly.  Scores are aggregated per student before they are joined to the
roster, so each join sees one row per student.

Every question has a DataFrame-level function taking the tables, used both
by the ``(spark, tables_dir)`` jobs and by :func:`enrollment_script`, which
answers all questions over catalog tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import membership as M
from kestrel.plans.reports import write_answers
from kestrel.session import fresh_path
from kestrel.sources import catalog
from kestrel.sources.tables import SCHEMAS, read_table

STUDENT_COLS = ["s_id", "s_name", "s_birth", "s_sex"]
TABLES = ("student", "course", "teacher", "score")


@dataclass
class Enrollment:
    """The four enrollment tables."""
    student: DataFrame
    course: DataFrame
    teacher: DataFrame
    score: DataFrame

    @classmethod
    def from_files(cls, spark: SparkSession, tables_dir: str) -> "Enrollment":
        return cls(*(read_table(spark, tables_dir, t) for t in TABLES))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Enrollment":
        return cls(*(spark.table(f"{database}.{t}") for t in TABLES))

    def students(self) -> DataFrame:
        return self.student.select(*STUDENT_COLS).distinct()

    def names(self) -> DataFrame:
        return self.student.select("s_id", "s_name").distinct()

    def scores(self) -> DataFrame:
        return self.score.select("s_id", "c_id", "s_score").distinct()

    def enrolled(self) -> DataFrame:
        """Score rows of known students only (a null ``s_id`` matches nobody)."""
        return self.scores().where(F.col("s_id").isNotNull())


# ------------------------------------------------------------ questions


def compare_two_courses(t: Enrollment, a: str, b: str, higher: bool) -> DataFrame:
    """Students with a score in course ``a`` strictly above (or below) one in ``b``."""
    sc = t.enrolled().where(F.col("s_score").isNotNull())
    sa = sc.where(F.col("c_id") == a).select("s_id", F.col("s_score").alias("score_a"))
    sb = sc.where(F.col("c_id") == b).select("s_id", F.col("s_score").alias("score_b"))
    cmp = F.col("score_a") > F.col("score_b") if higher else F.col("score_a") < F.col("score_b")
    pairs = sa.join(sb, "s_id").where(cmp)
    return t.students().join(pairs, "s_id").select(*STUDENT_COLS, "score_a", "score_b")


def mean_scores(t: Enrollment) -> DataFrame:
    """Every (s_id, s_name) with the mean of its non-null scores (null if none)."""
    means = t.enrolled().groupBy("s_id").agg(F.avg("s_score").alias("avg_score"))
    return t.names().join(means, "s_id", "left").select("s_id", "s_name", "avg_score")


def mean_at_least(t: Enrollment, mark: float) -> DataFrame:
    return mean_scores(t).where(F.col("avg_score") >= mark)


def mean_below(t: Enrollment, mark: float) -> DataFrame:
    return mean_scores(t).where((F.col("avg_score") < mark) | F.col("avg_score").isNull())


def totals(t: Enrollment) -> DataFrame:
    """Enrollments (score rows, null scores included) and total score per student."""
    per = t.enrolled().groupBy("s_id").agg(
        F.count(F.lit(1)).alias("course_count"),
        F.sum("s_score").cast("bigint").alias("total_score"))
    return t.names().join(per, "s_id", "left").select(
        "s_id", "s_name", F.coalesce("course_count", F.lit(0)).cast("bigint").alias("course_count"),
        "total_score")


def count_teachers_with_prefix(t: Enrollment, prefix: str) -> DataFrame:
    """Distinct teachers whose name starts with ``prefix`` (no trimming)."""
    return t.teacher.where(F.col("t_name").startswith(prefix)).agg(
        F.count_distinct("t_id").cast("bigint").alias("teacher_count"))


def teacher_score_ids(t: Enrollment, name: str) -> DataFrame:
    """``s_id`` of score rows in courses of every teacher named ``name``
    (null ids included).  Courses with a null or unknown teacher belong to
    nobody."""
    teachers = t.teacher.where(F.col("t_name") == name).select("t_id")
    courses = t.course.join(teachers, "t_id", "left_semi").select("c_id")
    return t.score.join(courses, "c_id", "left_semi").select("s_id")


def taught(t: Enrollment, name: str) -> DataFrame:
    ids = teacher_score_ids(t, name).where(F.col("s_id").isNotNull())
    return t.students().join(ids, "s_id", "left_semi")


def not_taught(t: Enrollment, name: str) -> DataFrame:
    """Students outside the teacher's score ids, with SQL ``NOT IN`` meaning:
    a null id among them empties the result.  Planned as an anti join plus an
    uncorrelated EXISTS check, never as a nested-loop null-aware join."""
    ids = teacher_score_ids(t, name)
    unknown = ids.where(F.col("s_id").isNull())
    return (t.students().join(ids.where(F.col("s_id").isNotNull()), "s_id", "left_anti")
             .where(~unknown.exists()))


def took_every(t: Enrollment, courses) -> DataFrame:
    return t.students().join(M.having_all(t.score, "s_id", "c_id", courses), "s_id", "left_semi")


def took_one_not_other(t: Enrollment, has: str, lacks: str) -> DataFrame:
    return t.students().join(M.having_except(t.score, "s_id", "c_id", has, lacks),
                             "s_id", "left_semi")


def missing_some(t: Enrollment) -> DataFrame:
    """Students who took fewer distinct catalog courses than the catalog holds."""
    catalog_size = t.course.select(F.count_distinct("c_id")).scalar()
    taken = M.members_in_universe(t.score, "s_id", "c_id", t.course, "c_id")
    return (t.students().join(taken, "s_id", "left")
             .where(F.coalesce("members", F.lit(0)) < catalog_size)
             .select(*STUDENT_COLS))


def sharing_course(t: Enrollment, anchor: str) -> DataFrame:
    return t.students().join(M.overlapping(t.score, "s_id", "c_id", anchor), "s_id", "left_semi")


def same_course_set(t: Enrollment, anchor: str) -> DataFrame:
    return t.students().join(M.same_set(t.score, "s_id", "c_id", anchor), "s_id", "left_semi")


def names_not_taught(t: Enrollment, name: str) -> DataFrame:
    return not_taught(t, name).select("s_id", "s_name").distinct()


def repeated_failures(t: Enrollment, mark: float, at_least: int) -> DataFrame:
    """Students with ``at_least`` failing scores, with their mean over all scores."""
    per = (t.enrolled().groupBy("s_id")
             .agg(F.count_if(F.col("s_score") < mark).alias("_fails"),
                  F.avg("s_score").alias("avg_score"))
             .where(F.col("_fails") >= at_least))
    return t.names().join(per, "s_id").select("s_id", "s_name", "avg_score")


def course_sets(t: Enrollment) -> DataFrame:
    return M.signature(t.score, "s_id", "c_id", ",", "courses")


# ------------------------------------------------------------ jobs


def scored_higher(spark: SparkSession, tables_dir: str, a: str = "001", b: str = "002") -> DataFrame:
    """Students who took both courses and scored strictly higher in the first."""
    return compare_two_courses(Enrollment.from_files(spark, tables_dir), a, b, higher=True)


def scored_lower(spark: SparkSession, tables_dir: str, a: str = "001", b: str = "002") -> DataFrame:
    """Students who took both courses and scored strictly lower in the first."""
    return compare_two_courses(Enrollment.from_files(spark, tables_dir), a, b, higher=False)


def average_at_least(spark: SparkSession, tables_dir: str, mark: float = 60) -> DataFrame:
    """Students whose mean score is at least the pass mark."""
    return mean_at_least(Enrollment.from_files(spark, tables_dir), mark)


def average_below(spark: SparkSession, tables_dir: str, mark: float = 60) -> DataFrame:
    """Students whose mean score is below the pass mark, or who have none."""
    return mean_below(Enrollment.from_files(spark, tables_dir), mark)


def enrollment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course enrollments and total score for every student."""
    return totals(Enrollment.from_files(spark, tables_dir))


def teachers_by_prefix(spark: SparkSession, tables_dir: str, prefix: str = "李") -> DataFrame:
    """How many teachers have a name starting with ``prefix``."""
    return count_teachers_with_prefix(Enrollment.from_files(spark, tables_dir), prefix)


def taught_by(spark: SparkSession, tables_dir: str, name: str = "王晨欣") -> DataFrame:
    """Students who took any course of the named teacher."""
    return taught(Enrollment.from_files(spark, tables_dir), name)


def not_taught_by(spark: SparkSession, tables_dir: str, name: str = "王晨欣") -> DataFrame:
    """Students who took no course of the named teacher (SQL NOT IN meaning)."""
    return not_taught(Enrollment.from_files(spark, tables_dir), name)


def took_all(spark: SparkSession, tables_dir: str, courses=("001", "002")) -> DataFrame:
    """Students who took every listed course."""
    return took_every(Enrollment.from_files(spark, tables_dir), courses)


def took_but_not(spark: SparkSession, tables_dir: str, has: str = "001",
                 lacks: str = "002") -> DataFrame:
    """Students who took one course but not the other."""
    return took_one_not_other(Enrollment.from_files(spark, tables_dir), has, lacks)


def missing_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students who have not taken every catalog course, including those with none."""
    return missing_some(Enrollment.from_files(spark, tables_dir))


def shares_course(spark: SparkSession, tables_dir: str, anchor: str = "0000000001") -> DataFrame:
    """Students other than the anchor sharing at least one course with it."""
    return sharing_course(Enrollment.from_files(spark, tables_dir), anchor)


def same_courses(spark: SparkSession, tables_dir: str, anchor: str = "0000000001") -> DataFrame:
    """Students other than the anchor with exactly the anchor's course set."""
    return same_course_set(Enrollment.from_files(spark, tables_dir), anchor)


def names_not_taught_by(spark: SparkSession, tables_dir: str, name: str = "王晨欣") -> DataFrame:
    """Ids and names of students who took no course of the named teacher."""
    return names_not_taught(Enrollment.from_files(spark, tables_dir), name)


def repeat_failures(spark: SparkSession, tables_dir: str, mark: float = 60,
                    at_least: int = 2) -> DataFrame:
    """Students with two or more failing scores, with their mean over all scores."""
    return repeated_failures(Enrollment.from_files(spark, tables_dir), mark, at_least)


def course_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enrolled student's course set as one comma-joined text."""
    return course_sets(Enrollment.from_files(spark, tables_dir))


def load_enrollment(spark: SparkSession, source: Enrollment, database: str = "enrollment") -> None:
    """Create the database if missing, recreate the four typed tables and
    append the source rows, repeats included."""
    catalog.use_database(spark, database)
    for name in TABLES:
        full = f"{database}.{name}"
        catalog.recreate_table(spark, full, SCHEMAS[name])
        catalog.load_table(spark, full, getattr(source, name))


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows stored per enrollment table."""
    parts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
             for name in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrollment_table_load(spark: SparkSession, tables_dir: str,
                          database: str = "enrollment") -> DataFrame:
    """Set up the enrollment database from the input tables; returns the
    rows stored per table."""
    load_enrollment(spark, Enrollment.from_files(spark, tables_dir), database)
    return table_counts(spark, database)


def enrollment_answers(t: Enrollment, teacher: str = "王晨欣", prefix: str = "李",
                       anchor: str = "0000000001") -> list[tuple[str, DataFrame]]:
    """The fifteen questions of the enrollment report, in order."""
    return [
        ("scored_higher", compare_two_courses(t, "001", "002", True)),
        ("scored_lower", compare_two_courses(t, "001", "002", False)),
        ("average_at_least", mean_at_least(t, 60)),
        ("average_below", mean_below(t, 60)),
        ("enrollment_totals", totals(t)),
        ("teachers_by_prefix", count_teachers_with_prefix(t, prefix)),
        ("taught_by", taught(t, teacher)),
        ("not_taught_by", not_taught(t, teacher)),
        ("took_all", took_every(t, ("001", "002"))),
        ("took_but_not", took_one_not_other(t, "001", "002")),
        ("missing_courses", missing_some(t)),
        ("shares_course", sharing_course(t, anchor)),
        ("same_courses", same_course_set(t, anchor)),
        ("names_not_taught_by", names_not_taught(t, teacher)),
        ("repeat_failures", repeated_failures(t, 60, 2)),
    ]


def enrollment_script(spark: SparkSession, tables_dir: str, database: str = "enrollment",
                      show: bool = True, output: str | None = None) -> DataFrame:
    """The enrollment script end to end: load the four tables into the
    catalog, then write and print the answers to the fifteen questions in
    order.  Returns ``step, question, answer_rows, path``."""
    load_enrollment(spark, Enrollment.from_files(spark, tables_dir), database)
    answers = enrollment_answers(Enrollment.from_catalog(spark, database))
    return write_answers(spark, answers, output or fresh_path(spark, "enrollment_script"), show)


def transcripts(tables: Enrollment) -> DataFrame:
    """Best score, sittings and place of each student in each course.

    Places are read off the number of students per course and score, so a
    course that very many took is never sorted as a whole.  Equal scores share
    a place and the next one is skipped.
    """
    results = tables.enrolled().groupBy("s_id", "c_id").agg(
        F.count("*").alias("sittings"), F.max("s_score").alias("best_score"))
    better = Window.partitionBy("c_id").orderBy(F.col("best_score").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    places = (results.where(F.col("best_score").isNotNull()).groupBy("c_id", "best_score").agg(
        F.count("*").alias("n")).select(
        "c_id", "best_score", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("place")))
    names = tables.course.select("c_id", "c_name")
    return (results.join(places, ["c_id", "best_score"], "left").join(names, "c_id", "left")
            .select("s_id", "c_id", "c_name", "sittings", "best_score", "place"))


def transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student's transcript."""
    return transcripts(Enrollment.from_files(spark, tables_dir))


# ------------------------------------------------------------ results as SQL
# DuckDB statements over the raw tables, registered as views under their
# names, stating what each job returns with its default parameters.

_ST = "(SELECT DISTINCT s_id, s_name, s_birth, s_sex FROM student)"
_NAMES = "(SELECT DISTINCT s_id, s_name FROM student)"
_SC = "(SELECT DISTINCT s_id, c_id, s_score FROM score WHERE s_id IS NOT NULL)"
_TEACHER_IDS = """(SELECT s_id FROM score WHERE c_id IN (
    SELECT c_id FROM course WHERE t_id IN (SELECT t_id FROM teacher WHERE t_name = '王晨欣')))"""

SCORED_HIGHER_SQL = f"""
SELECT st.s_id, st.s_name, st.s_birth, st.s_sex, a.s_score AS score_a, b.s_score AS score_b
FROM {_ST} st JOIN {_SC} a ON a.s_id = st.s_id AND a.c_id = '001'
JOIN {_SC} b ON b.s_id = st.s_id AND b.c_id = '002'
WHERE a.s_score > b.s_score
"""

SCORED_LOWER_SQL = SCORED_HIGHER_SQL.replace("a.s_score > b.s_score", "a.s_score < b.s_score")

_MEANS = f"""
SELECT n.s_id, n.s_name, m.avg_score
FROM {_NAMES} n LEFT JOIN (SELECT s_id, avg(s_score) AS avg_score FROM {_SC} GROUP BY s_id) m
  ON m.s_id = n.s_id
"""

AVERAGE_AT_LEAST_SQL = f"SELECT * FROM ({_MEANS}) WHERE avg_score >= 60"

AVERAGE_BELOW_SQL = f"SELECT * FROM ({_MEANS}) WHERE avg_score < 60 OR avg_score IS NULL"

ENROLLMENT_TOTALS_SQL = f"""
SELECT n.s_id, n.s_name, CAST(coalesce(t.c, 0) AS BIGINT) AS course_count,
       CAST(t.total AS BIGINT) AS total_score
FROM {_NAMES} n LEFT JOIN (SELECT s_id, count(*) AS c, sum(s_score) AS total
                           FROM {_SC} GROUP BY s_id) t ON t.s_id = n.s_id
"""

TEACHERS_BY_PREFIX_SQL = """
SELECT CAST(count(DISTINCT t_id) AS BIGINT) AS teacher_count FROM teacher
WHERE starts_with(t_name, '李')
"""

TAUGHT_BY_SQL = f"SELECT * FROM {_ST} WHERE s_id IN {_TEACHER_IDS}"

NOT_TAUGHT_BY_SQL = f"SELECT * FROM {_ST} WHERE s_id NOT IN {_TEACHER_IDS}"

TOOK_ALL_SQL = f"""
SELECT * FROM {_ST} WHERE s_id IN (
  SELECT s_id FROM score WHERE c_id IN ('001', '002') GROUP BY s_id
  HAVING count(DISTINCT c_id) = 2)
"""

TOOK_BUT_NOT_SQL = f"""
SELECT * FROM {_ST} WHERE s_id IN (
  SELECT s_id FROM score GROUP BY s_id
  HAVING bool_or(c_id = '001') AND NOT bool_or(c_id = '002'))
"""

MISSING_COURSES_SQL = f"""
SELECT st.* FROM {_ST} st
LEFT JOIN (SELECT s_id, count(DISTINCT c_id) AS n FROM score
           WHERE c_id IN (SELECT c_id FROM course) GROUP BY s_id) t ON t.s_id = st.s_id
WHERE coalesce(t.n, 0) < (SELECT count(DISTINCT c_id) FROM course)
"""

SHARES_COURSE_SQL = f"""
SELECT * FROM {_ST} WHERE s_id <> '0000000001' AND s_id IN (
  SELECT s_id FROM score WHERE c_id IN (SELECT c_id FROM score WHERE s_id = '0000000001'))
"""

SAME_COURSES_SQL = f"""
WITH sig AS (SELECT s_id, string_agg(DISTINCT c_id, ',' ORDER BY c_id) AS cs
             FROM score WHERE s_id IS NOT NULL GROUP BY s_id)
SELECT * FROM {_ST} WHERE s_id <> '0000000001' AND s_id IN (
  SELECT s_id FROM sig WHERE cs = (SELECT cs FROM sig WHERE s_id = '0000000001'))
"""

NAMES_NOT_TAUGHT_BY_SQL = f"SELECT DISTINCT s_id, s_name FROM ({NOT_TAUGHT_BY_SQL})"

REPEAT_FAILURES_SQL = f"""
SELECT n.s_id, n.s_name, f.avg_score
FROM {_NAMES} n JOIN (SELECT s_id, avg(s_score) AS avg_score FROM {_SC} GROUP BY s_id
                      HAVING count(*) FILTER (WHERE s_score < 60) >= 2) f ON f.s_id = n.s_id
"""

COURSE_SIGNATURE_SQL = """
SELECT s_id, string_agg(DISTINCT c_id, ',' ORDER BY c_id) AS courses
FROM score WHERE s_id IS NOT NULL GROUP BY s_id
"""

ENROLLMENT_TABLE_LOAD_SQL = """
SELECT 'student' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM student
UNION ALL SELECT 'course', CAST(count(*) AS BIGINT) FROM course
UNION ALL SELECT 'teacher', CAST(count(*) AS BIGINT) FROM teacher
UNION ALL SELECT 'score', CAST(count(*) AS BIGINT) FROM score
"""

TRANSCRIPT_SQL = """
WITH r AS (SELECT s_id, c_id, count(*) AS sittings, max(s_score) AS best_score
           FROM (SELECT DISTINCT s_id, c_id, s_score FROM score WHERE s_id IS NOT NULL) GROUP BY 1, 2)
SELECT s_id, c_id, c_name, sittings, best_score,
       CASE WHEN best_score IS NOT NULL
            THEN rank() OVER (PARTITION BY c_id ORDER BY best_score DESC NULLS LAST) END AS place
FROM r LEFT JOIN course USING (c_id)
"""
