"""What happened to a key before a row, without one task per key.

A plain window over a key's whole history runs in one task, however many rows
the key has.  Here the history is cut into blocks of time: a row looks back
within its own block, and what earlier blocks left behind comes from one
summary row per key and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequent_keys(df: DataFrame, key: str, most: int = 1000, least_rows: int = 1000) -> list:
    """Keys with more than one in ``most`` of all rows, and more than ``least_rows``.

    There are fewer than ``most`` of them however large ``df`` is.  They are found
    with a sketch, so no rows move.  It may miss a key close to the limit: use it to
    spread work, not for results.
    """
    found = df.agg(F.count("*").alias("rows"), F.call_function(
        "approx_top_k", F.col(key), F.lit(most), F.lit(5 * most)).alias("top")).first()
    return [item for item, n in found["top"] if item is not None and n > max(least_rows, found["rows"] / most)]


def with_latest_before(df: DataFrame, key: str, block: Column | None, order: list[str],
                       **values: Column) -> DataFrame:
    """Add, per name, the latest non-null value among the key's earlier rows.

    Rows of a key are taken in ``order``.  Values must never fall along it (as
    times do), so the latest is the greatest.  ``block`` must not fall either.
    Null keys see only their own block.  Without a ``block`` a key's whole history is
    read in one task, and rows move only once; that suits keys that are not among
    the :func:`frequent_keys`.
    """
    if block is None:
        history = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select(*df.columns, *(F.max(value).over(history).alias(name) for name, value in values.items()))
    staged = df.withColumns({"_block": block} | {f"_{name}": v for name, v in values.items()})
    left_behind = staged.groupBy(key, "_block").agg(*(F.max(f"_{name}").alias(f"_{name}") for name in values))
    blocks_before = (Window.partitionBy(key).orderBy("_block")
                     .rowsBetween(Window.unboundedPreceding, -1))
    carried = left_behind.select(
        key, "_block", *(F.max(f"_{name}").over(blocks_before).alias(f"_{name}_carried") for name in values))
    rows_before = (Window.partitionBy(key, "_block").orderBy(*order)
                   .rowsBetween(Window.unboundedPreceding, -1))
    return staged.join(carried, [key, "_block"], "left").select(
        *df.columns,
        *(F.coalesce(F.max(f"_{name}").over(rows_before), f"_{name}_carried").alias(name) for name in values))
