"""Readers and loaders on small files written here: the space-separated exam
sheet with its header, comma-separated table files, raw behavior lines."""

import os

from pyspark.sql import functions as F

from kestrel.functions.parsing import parse_behavior_lines
from kestrel.plans import exams
from kestrel.sources import catalog
from kestrel.sources.tables import SCHEMAS, exact_glob


def test_exam_text_with_header_and_spaces(spark, tmp_path):
    path = tmp_path / "exam.txt"
    path.write_text("班级 姓名 年龄 性别 科目 成绩\n"
                    "12 张三 19 男 chinese 85\n"
                    "12 张三 19 男 math 缺考\n"
                    "13 李四 20 女 chinese 100.0\n", encoding="utf-8")
    raw = exams.read_exam_text(spark, str(path))
    typed = exams.type_sheet(raw).collect()
    assert [r.score for r in typed] == [85, None, None]
    assert typed[0].name == "张三" and typed[2].class_id == "13"
    bad = exams.untyped_rows(raw).collect()
    assert sorted(r.reason for r in bad) == ["score", "score"]


def test_delimited_files_load_into_recreated_tables(spark, tmp_path):
    db = "loader_check"
    catalog.use_database(spark, db)
    catalog.recreate_table(spark, f"{db}.score", SCHEMAS["score"])
    path = tmp_path / "score.csv"
    path.write_text("0001,001,90\n0002,001,\n0002,002,70\n", encoding="utf-8")
    catalog.load_delimited(spark, f"{db}.score", str(path), SCHEMAS["score"])
    rows = sorted(spark.table(f"{db}.score").collect())
    assert rows[0].s_id == "0001" and rows[1].s_score is None and len(rows) == 3
    catalog.recreate_table(spark, f"{db}.score", SCHEMAS["score"])
    catalog.load_delimited(spark, f"{db}.score", str(path), SCHEMAS["score"])
    assert spark.table(f"{db}.score").count() == 3


def test_behavior_lines(spark, tmp_path):
    # Made-up log lines, two of them broken.
    path = tmp_path / "behavior.csv"
    path.write_text("1,77,7,pv,1740960005\n2,78,,cart,1740960006\nbad line\n3,x,1,pv,1\n")
    lines = spark.read.text(str(path))
    rows, rejects = parse_behavior_lines(lines)
    got = sorted((r.user_id, r.item_id, r.category_id, r.behavior) for r in rows.collect())
    assert got == [(1, 77, 7, "pv"), (2, 78, None, "cart")]
    assert sorted(r.reason for r in rejects.collect()) == ["bad_number", "too_few_fields"]


def test_single_file_and_folder_stream_paths(spark, tmp_path):
    folder = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(folder)
    stream = spark.readStream.schema("id long").parquet(exact_glob(folder))
    q = stream.writeStream.format("memory").queryName("glob_check").start()
    q.processAllAvailable()
    q.stop()
    assert spark.table("glob_check").agg(F.sum("id")).collect()[0][0] == 3
    assert exact_glob("/a/b.parquet/") == "/a/b.parque[t]" and os.sep == "/"


def test_behavior_lines_as_a_stream(spark, tmp_path):
    from kestrel.sources.text import read_lines
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.csv").write_text("1,77,7,pv,1740960005\n1,77,7,pv,1740960006\n")
    rows, _ = parse_behavior_lines(read_lines(spark, str(folder), streaming=True))
    q = rows.writeStream.format("memory").queryName("lines_check").start()
    q.processAllAvailable()
    q.stop()
    assert spark.table("lines_check").count() == 2


def test_reloading_a_table_leaves_one_copy(spark):
    import os

    from kestrel.session import work_dir
    from kestrel.sources import catalog

    rows = spark.range(3)
    for _ in range(3):
        catalog.recreate_table(spark, "default.one_copy", rows.schema)
        catalog.load_table(spark, "default.one_copy", rows)
    assert spark.table("default.one_copy").count() == 3
    folder = work_dir(spark).removeprefix("file:")
    assert len([name for name in os.listdir(folder) if name.startswith("table-default.one_copy")]) == 1


def test_a_stream_prints_its_rows(spark, tmp_path):
    from kestrel.sources.text import read_lines, to_console

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.log").write_text("a line to print\n")
    query = to_console(read_lines(spark, str(tmp_path / "in"), streaming=True))
    query.processAllAvailable()
    query.stop()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1
