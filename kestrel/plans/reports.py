"""Answering a list of questions in order, each as a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_answers(spark: SparkSession, answers: list[tuple[str, DataFrame]], output: str,
                  show: bool = True) -> DataFrame:
    """Write each answer to ``<output>/<question>`` and print it from there.

    Returns ``step, question, answer_rows, path`` in the order of the
    questions, so a caller can read any answer back.
    """
    steps = []
    for step, (question, answer) in enumerate(answers, start=1):
        path = f"{output}/{question}"
        answer.write.mode("overwrite").parquet(path)
        written = spark.read.schema(answer.schema).parquet(path)
        if show:
            print(f"{step}. {question}")
            written.show(truncate=False)
        steps.append((step, question, written.count(), path))
    return spark.createDataFrame(steps, "step int, question string, answer_rows long, path string")
