"""Catalog tables: create a database, recreate typed tables and load them.

A recreated table gets a new, empty folder (under the work folder unless a
location is given), so a reload replaces rather than doubles its rows, even
when a catalog that does not outlive the session has forgotten a table whose
files are still there.  The folder that an earlier reload of the same run made
is deleted with its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel.session import delete_folder, fresh_path

# Folders made by this run, by the application and the full name of their table.
_own_folders: dict[tuple[str, str], str] = {}


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def use_database(spark: SparkSession, name: str) -> None:
    """Create the database if missing and make it the current one."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}")
    spark.catalog.setCurrentDatabase(name)


def recreate_table(spark: SparkSession, name: str, schema: T.StructType,
                   fmt: str = "parquet", location: str | None = None) -> None:
    """Drop the table if it exists and create it empty with ``schema`` in a
    new folder."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = location or fresh_path(spark, f"table-{name}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING {fmt} LOCATION '{where}'")
    full_name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    table = (spark.sparkContext.applicationId, full_name)
    if old := _own_folders.pop(table, None):
        delete_folder(spark, old)
    if location is None:
        _own_folders[table] = where


def load_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows to a table, matching columns by name."""
    target = spark.table(name).columns
    rows.select(*target).write.insertInto(name)


def load_delimited(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   sep: str = ",", header: bool = False) -> None:
    """Append a delimited text file to a table, read under ``schema``."""
    load_table(spark, name, read_delimited(spark, path, schema, sep, header))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",", header: bool = False, encoding: str = "UTF-8") -> DataFrame:
    """Read delimited text under an explicit schema (no inference)."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
                 .option("encoding", encoding).option("mode", "PERMISSIVE").csv(path))
