"""Sliding-window counts and per-window rankings over epoch-second times.

Windows are epoch-aligned, cover ``[start, end)`` and start every ``slide``
seconds; ``size`` must be a whole number of slides.  Instead of copying every
row into all ``size / slide`` windows it belongs to, rows are first counted
per key and slide-long pane, and window counts are read off the sorted pane
counts ("no pane, no gain").  Most keys have a row or two in a pane, so rows are
dealt out by key and pane before they are counted: a task that counted those of
its own file first would hold nearly all of them in memory.  A hot key's panes
go to many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.durations import seconds


def floor_div(col: Column, divisor: int) -> Column:
    """Floor division in whole numbers, exact over the full range of a long."""
    by = F.lit(divisor)
    return F.call_function("div", col - F.pmod(col, by), by)


def tasks_for(df: DataFrame, rows_per_task: int = 500_000) -> int:
    """As many tasks as it takes to count the rows of ``df`` in little memory, however many there are."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def pane_counts(df: DataFrame, key: str, ts: str, slide, tasks: int) -> DataFrame:
    """Rows per key and slide-long pane, counted in ``tasks`` tasks: ``key, pane, n``."""
    return (df.select(key, floor_div(F.col(ts), seconds(slide)).alias("pane"))
              .repartition(tasks, key, "pane").groupBy(key, "pane").agg(F.count(F.lit(1)).alias("n")))


def sliding_counts(df: DataFrame, key: str, ts: str, size, slide, count_col: str = "view_count",
                   block_panes: int = 4096, tasks: int | None = None) -> DataFrame:
    """Count rows per key in every sliding window that holds one.

    Returns ``window_end, <key>, <count_col>`` with ``window_end`` in epoch
    seconds.  Windows and keys without rows give no row.  Rows are first
    counted per key and pane, then :func:`windows_from_panes` reads each
    window's count off the sorted pane counts.  Both use ``tasks`` tasks, by
    default those of :func:`tasks_for`.
    """
    step = seconds(slide)
    tasks = tasks or tasks_for(df)
    return windows_from_panes(pane_counts(df, key, ts, step, tasks), key, size, step, tasks,
                              count_col=count_col, block_panes=block_panes)


def windows_from_panes(per_pane: DataFrame, key: str, size, slide, tasks: int,
                       count_col: str = "view_count", block_panes: int = 4096,
                       first_end=None, last_end=None) -> DataFrame:
    """Window counts from ``key, pane, n`` pane counts.

    Each window end is produced once, from the key's last pane before it: a
    pane ``p`` whose next pane is ``q`` produces the ends ``p+1 .. min(q, p+k)``
    (in panes, ``k = size / slide``), and a window's count is the sum of the
    key's panes in its last ``k`` panes, read from a range frame over the
    sorted panes.  No row is copied into every window it belongs to and then
    re-aggregated.  The panes of a key are processed in blocks of
    ``block_panes`` (each block also sees the last ``k - 1`` panes of the
    block before), so one busy key is spread over many of the ``tasks`` tasks.  With
    ``first_end`` / ``last_end`` (in panes) only those window ends are made.
    """
    width, step = seconds(size), seconds(slide)
    if width % step:
        raise ValueError("window size must be a whole number of slides")
    k = width // step
    block_panes = max(block_panes, k)
    block = floor_div(F.col("pane"), block_panes)
    next_block = floor_div(F.col("pane") + (k - 1), block_panes)
    own = per_pane.select(key, "pane", "n", block.alias("_block"))
    halo = per_pane.where(next_block != block).select(key, "pane", "n", next_block.alias("_block"))
    ordered = Window.partitionBy(key, "_block").orderBy("pane")
    framed = own.unionByName(halo).repartition(tasks, key, "_block").select(
        key, "pane", "n", "_block",
        F.collect_list(F.struct("pane", "n")).over(ordered.rangeBetween(-(k - 1), 0))
         .alias("_recent"),
        F.lead("pane").over(ordered).alias("_next"))
    lo = F.greatest(F.col("pane") + 1, F.col("_block") * block_panes + 1)
    hi = F.least(F.col("pane") + k, F.coalesce(F.col("_next"), F.col("pane") + k),
                 (F.col("_block") + 1) * block_panes)
    if first_end is not None:
        lo = F.greatest(lo, F.lit(first_end))
    if last_end is not None:
        hi = F.least(hi, F.lit(last_end))
    spans = framed.where(lo <= hi).select(
        key, "n", "_recent", F.explode(F.sequence(lo, hi)).alias("_end"))
    in_window = F.aggregate(F.filter("_recent", lambda x: x["pane"] >= F.col("_end") - k),
                            F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"])
    count = F.when(F.size("_recent") == 1, F.col("n")).otherwise(in_window)
    return spans.select((F.col("_end") * F.lit(step)).cast("bigint").alias("window_end"), key,
                        count.cast("bigint").alias(count_col))


def top_n(df: DataFrame, group: str, metric: str, key: str, n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the ``n`` rows with the greatest ``metric`` per ``group``.

    Ties are broken by ascending ``key`` so ranks are distinct and
    deterministic.  Planned as a window group limit: each task keeps only its
    local top ``n`` per group before the shuffle.
    """
    order = Window.partitionBy(group).orderBy(F.col(metric).desc(), F.col(key).asc())
    return (df.withColumn(rank_col, F.row_number().over(order).cast("bigint"))
              .where(F.col(rank_col) <= n))
