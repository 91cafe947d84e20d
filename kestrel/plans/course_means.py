"""How generously courses are marked, apart from how strong their students are.

Every score is explained as the overall mean, plus a level of its student, plus
an offset of its course, with small levels and offsets preferred.  The students'
levels follow from the offsets, which leaves one equation for each course.  The
equations are solved by conjugate gradients: their matrix is never written down,
each step is one pass over the marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import delete_folder, fresh_path
from kestrel.sources.tables import read_table


def student_levels(marks: DataFrame, value: Column) -> DataFrame:
    """Per course, the summed levels of its students when their marks come to ``value``.

    A student has one row a course here, so their window holds no more rows
    than there are courses.
    """
    student = Window.partitionBy("s_id")
    level = F.sum(value).over(student) / (F.sum("n").over(student) + 1)
    return (marks.select("c_id", (F.col("n") * level).alias("levels"))
            .groupBy("c_id").agg(F.sum("levels").alias("levels")))


def course_means(score: DataFrame, precision: float = 1e-6, most_steps: int = 500) -> DataFrame:
    """Each course's plain mean, and its mean for students of equal strength.

    Rows that are equal count once, and rows without a student or a score are
    left out.  No offset is further from its exact value than the steps' rest,
    which ends below ``precision`` times the overall mean.
    """
    spark = score.sparkSession
    path = fresh_path(spark, "marks")
    (score.where(F.col("s_id").isNotNull() & F.col("s_score").isNotNull()).select("s_id", "c_id", "s_score").distinct()
     .groupBy("s_id", "c_id").agg(F.count("*").alias("n"), F.sum("s_score").cast("double").alias("total"))
     .write.parquet(path))
    marks = spark.read.parquet(path)
    mean = marks.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    above = F.col("total") - F.col("n") * mean
    rest = F.col("above") - F.col("levels")
    courses = (marks.groupBy("c_id").agg(F.sum("n").alias("score_count"), F.sum("total").alias("total"),
                                         F.sum(above).alias("above"))
               .join(student_levels(marks, above), "c_id")
               .select("c_id", "score_count", (F.col("total") / F.col("score_count")).alias("mean_score"),
                       F.lit(0.0).alias("offset"), rest.alias("rest"),
                       (rest / (F.col("score_count") + 1)).alias("step")))
    last = fresh_path(spark, "course-offsets")
    courses.write.parquet(last)
    courses, size = spark.read.parquet(last), F.col("score_count") + 1
    for _ in range(most_steps):
        # What one step does to each equation; the step's length follows from it.
        pulled = student_levels(marks.join(courses.select("c_id", "step"), "c_id"), F.col("n") * F.col("step"))
        path = fresh_path(spark, "course-offsets")
        (courses.join(pulled, "c_id").withColumn("change", size * F.col("step") - F.col("levels"))
         .drop("levels").write.parquet(path))
        delete_folder(spark, last)
        state, last = spark.read.parquet(path), path
        weight, along = state.agg(F.sum(F.col("rest") ** 2 / size), F.sum(F.col("step") * F.col("change"))).first()
        length = weight / along if along else 0.0
        rest = F.col("rest") - length * F.col("change")
        left, off = state.agg(F.sum(rest ** 2 / size), F.sqrt(F.sum(rest ** 2))).first()
        courses = state.select(
            "c_id", "score_count", "mean_score", (F.col("offset") + length * F.col("step")).alias("offset"),
            rest.alias("rest"), (rest / size + F.col("step") * (left / weight if weight else 0.0)).alias("step"))
        if not off or off <= precision * abs(mean):
            break
    return courses.select("c_id", "score_count", "mean_score", (F.col("offset") + mean).alias("fair_mean"))


def fair_course_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare courses by their marks, with the strength of their students taken out."""
    return course_means(read_table(spark, tables_dir, "score"))
