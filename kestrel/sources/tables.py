"""Explicit schemas of the raw input tables and readers for them.

Every table is read with its declared schema, so a drifted file fails loudly
instead of being silently re-typed, and only the columns a query selects are
read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel.session import table_path

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # user actions on items; ts in epoch seconds
    "behavior_events": _schema(("user_id", L), ("item_id", L), ("category_id", L),
                               ("behavior", S), ("ts", L)),
    # raw web access log, one text line per row
    "access_lines": _schema(("line_no", L), ("line", S)),
    "login_events": _schema(("seq", L), ("ip", S), ("username", S), ("operate_url", S),
                            ("time", S), ("login_attempt", S)),
    "order_events": _schema(("seq", L), ("order_id", S), ("status", S), ("time", S),
                            ("price", D)),
    # lines of the raw behavior, login and order files as they were delivered
    "log_deliveries": _schema(("line_no", L), ("delivered_at", TS), ("log", S), ("line", S)),
    "measurement_messages": _schema(("msg_offset", L), ("topic_partition", I),
                                    ("broker_ts", TS), ("value", S)),
    "area_snapshots": _schema(("snapshot_id", L), ("loaded_at", TS), ("area", S),
                              ("countries", S)),
    "student": _schema(("s_id", S), ("s_name", S), ("s_birth", S), ("s_sex", S)),
    "teacher": _schema(("t_id", S), ("t_name", S)),
    "course": _schema(("c_id", S), ("c_name", S), ("t_id", S)),
    "score": _schema(("s_id", S), ("c_id", S), ("s_score", I)),
    # exam sheet as read from text: every column is text
    "exam_sheet": _schema(("class_id", S), ("name", S), ("age", S), ("gender", S),
                          ("subject", S), ("score", S)),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a file source accepts a single
    file as well as a folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table (a Parquet file or folder of files) as a stream under
    its declared schema; files are taken oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(table_path(tables_dir, name)))
