"""Loading raw log files into typed tables, and the rows that do not read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import parsing
from kestrel.session import fresh_path, use_utc
from kestrel.sources.tables import read_table


def write_log_tables(lines: DataFrame, path: str) -> DataFrame:
    """Write raw ``lines (line_no, log, line)`` as one typed table per log file.

    The lines are read and parsed once.  ``<path>/kind=behavior``, ``login`` and
    ``order`` are the tables and ``kind=unusable`` is the quarantine, with the
    text of each line.  Returns everything that was written.
    """
    typed = parsing.parse_log_lines(lines).withColumn(
        "kind", F.when(F.col("usable"), F.col("log")).otherwise("unusable")).withColumn(
        "line", F.when(~F.col("usable"), F.col("line"))).drop("usable")
    typed.write.mode("overwrite").partitionBy("kind").parquet(path)
    return lines.sparkSession.read.schema(typed.schema).parquet(path)


def log_table(spark: SparkSession, path: str, log: str) -> DataFrame:
    """One of the tables that :func:`write_log_tables` wrote, with its own columns."""
    columns = ["line_no", "event_time", *(c for c in parsing.LOG_FIELDS[log] if c != "time")]
    return spark.read.schema(parsing.LOG_SCHEMA).parquet(path).where(F.col("kind") == log).select(*columns)


def raw_log_load(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All usable lines of the raw logs, typed, in one table."""
    use_utc(spark)
    written = write_log_tables(read_table(spark, tables_dir, "log_deliveries"),
                               output or fresh_path(spark, "raw-logs"))
    return written.where(F.col("kind") != "unusable").drop("kind", "line")


def order_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Order and login rows whose time does not read, with the reason.

    The quarantine folder gets the rows whole, in one table per log.
    """
    use_utc(spark)
    path, found = quarantine or fresh_path(spark, "unreadable-times"), []
    for name, parse in (("order_events", parsing.parse_orders), ("login_events", parsing.parse_logins)):
        rejects = parse(read_table(spark, tables_dir, name))[1]
        rejects.write.mode("overwrite").parquet(f"{path}/{name}")
        found.append(spark.read.schema(rejects.schema).parquet(f"{path}/{name}").select(
            F.lit(name).alias("source"), "seq", "time", "reason"))
    return found[0].union(found[1])


# ------------------------------------------------------------ results as SQL
# DuckDB statements over the raw tables, stating what each job returns.

_STAMP = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

RAW_LOG_LOAD_SQL = f"""
WITH p AS (SELECT line_no, log, string_split(line, ',') AS f FROM log_deliveries),
t AS (SELECT *, CASE WHEN log = 'behavior' AND regexp_full_match(f[5], '[0-9]{{1,18}}') THEN CAST(f[5] AS BIGINT)
        WHEN log = 'login' AND regexp_full_match(f[4], {_STAMP})
        THEN CAST(epoch(try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) AS BIGINT)
        WHEN log = 'order' AND regexp_full_match(f[3], {_STAMP})
        THEN CAST(epoch(try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS event_time FROM p)
SELECT line_no, log, event_time,
  CASE WHEN log = 'behavior' THEN CAST(f[1] AS BIGINT) END AS user_id,
  CASE WHEN log = 'behavior' THEN CAST(f[2] AS BIGINT) END AS item_id,
  CASE WHEN log = 'behavior' THEN CAST(f[3] AS BIGINT) END AS category_id,
  CASE WHEN log = 'behavior' THEN f[4] END AS behavior,
  CASE WHEN log = 'login' THEN f[1] END AS ip, CASE WHEN log = 'login' THEN f[2] END AS username,
  CASE WHEN log = 'login' THEN f[3] END AS operate_url,
  CASE WHEN log = 'login' THEN nullif(f[5], '') END AS login_attempt,
  CASE WHEN log = 'order' THEN f[1] END AS order_id, CASE WHEN log = 'order' THEN f[2] END AS status,
  CASE WHEN log = 'order' THEN CAST(f[4] AS DOUBLE) END AS price
FROM t
WHERE event_time IS NOT NULL AND CASE log
  WHEN 'behavior' THEN regexp_full_match(f[1], '[0-9]{{1,18}}') AND regexp_full_match(f[2], '[0-9]{{1,18}}')
    AND regexp_full_match(f[3], '[0-9]{{1,18}}')
  WHEN 'order' THEN coalesce(regexp_full_match(f[4], '[0-9]+([.][0-9]+)?'), false)
  ELSE true END
"""

ORDER_REJECTS_SQL = f"""
WITH r AS (SELECT 'order_events' AS source, seq, time FROM order_events
           UNION ALL SELECT 'login_events', seq, time FROM login_events)
SELECT source, seq, time,
  CASE WHEN coalesce(time, '') = '' THEN 'no_time'
       WHEN NOT regexp_full_match(time, {_STAMP}) THEN 'bad_format' ELSE 'no_such_time' END AS reason
FROM r
WHERE time IS NULL OR NOT regexp_full_match(time, {_STAMP}) OR try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NULL
"""
