"""Shuffle rows uniformly into shards of exact sizes.

Sizes differ by at most one row.  How many rows each partition sends to each
shard is drawn first, from the multivariate hypergeometric distribution: the
counts that a uniform shuffle of all rows would give.  Each partition then
permutes its rows and deals them out by its counts, and each shard permutes
what it receives.  Together this is a uniform shuffle in which only the small
matrix of counts passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, written

SHARDS = 16
SEED = 20
LIBRARY_LIMIT = 900_000_000     # rows up to which numpy draws these counts
CHUNK = 1_000_000               # rows that one permutation covers at most


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` from ``good + bad``, of any size."""
    if good + bad <= LIBRARY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws)) if draws and good + bad else 0
    mean = draws * good / (good + bad)
    spread = math.sqrt(mean * (1 - good / (good + bad)) * (good + bad - draws) / (good + bad)) + 1
    low = max(0, draws - bad, int(mean - 12 * spread))
    high = min(good, draws, int(mean + 12 * spread))
    # Ratios of neighbouring probabilities, summed from the lowest value on.
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.r_[0.0, np.cumsum(steps)]
    chance = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1]))


def communication_matrix(parts: np.ndarray, shards: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rows that each part sends to each shard; both sums are as given.

    Parts are halved again and again, and each half's share of every shard is
    drawn on the way down.
    """
    out = np.zeros((len(parts), len(shards)), np.int64)
    before = np.r_[0, np.cumsum(parts)]
    todo = [(0, len(parts), shards.astype(np.int64))] if len(parts) else []
    while todo:
        lo, hi, due = todo.pop()
        if hi - lo == 1:
            out[lo] = due
            continue
        mid = (lo + hi) // 2
        rows, left, share = int(before[hi] - before[lo]), int(before[mid] - before[lo]), []
        for size in due.tolist():
            share.append(hypergeometric(rng, size, rows - size, left))
            rows, left = rows - size, left - share[-1]
        todo += [(lo, mid, np.array(share)), (mid, hi, due - np.array(share))]
    return out


def _numbered(schema_type: str, columns: list[str]):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each row's part, a bounded run of rows of one task, and its place there."""
        base, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            at = np.arange(seen, seen + batch.num_rows)
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(base + at // CHUNK), pa.array(at % CHUNK)],
                [*columns, "part", "place"])
    return number, f"{schema_type}, part long, place long"


def _types(df: DataFrame) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)


def _dealt(columns: list[str], seed: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Permute each part and cut it at its counts; add a random key for the second shuffle."""
        now, order = None, None
        for batch in batches:
            part, place = batch["part"].to_numpy(), batch["place"].to_numpy()
            counts = batch["counts"]
            shard, key = np.zeros(len(part), np.int32), np.zeros(len(part), np.int64)
            for p in np.unique(part).tolist():
                rows = np.flatnonzero(part == p)
                due = np.array(counts[int(rows[0])].as_py(), np.int64)
                if p != now:
                    rng = np.random.default_rng([seed, p])
                    now, order = p, rng.permutation(due.sum())
                    keys = rng.integers(0, 1 << 62, due.sum())
                shard[rows] = np.searchsorted(np.cumsum(due), order[place[rows]], side="right")
                key[rows] = keys[place[rows]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(shard), pa.array(key)],
                [*columns, "shard", "_key"])
    return deal


def _ranked(columns: list[str]):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number each shard's rows within the task, in the order of their keys."""
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            shard = batch["shard"].to_numpy()
            place = np.zeros(len(shard), np.int64)
            for s in np.unique(shard).tolist():
                rows = np.flatnonzero(shard == s)
                place[rows] = seen.get(s, 0) + np.arange(len(rows))
                seen[s] = seen.get(s, 0) + len(rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), batch["shard"], pa.array(np.full(len(shard), task)),
                 pa.array(place)], [*columns, "shard", "_task", "_place"])
    return rank


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    Any such columns are replaced.  Columns may be null, rows may repeat, and a
    table without rows gives none.  Rows, not their values, are dealt out, so
    no value is a hot key.  A shard may be of any size: its final order comes
    from a range sort by random keys over many tasks.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    names, types = rows.columns, _types(rows)
    number, schema = _numbered(types, names)
    numbered = written(rows.mapInArrow(number, schema), "numbered-rows")
    parts = numbered.groupBy("part").count().orderBy("part").toPandas()
    total = int(parts["count"].sum())
    sizes = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    matrix = communication_matrix(parts["count"].to_numpy(np.int64), sizes, np.random.default_rng(seed))
    sent = spark.createDataFrame(pa.table({"part": pa.array(parts["part"], pa.int64()),
                                           "counts": pa.array(list(matrix), pa.list_(pa.int64()))}))
    dealt = numbered.join(sent, "part").mapInArrow(_dealt(names, seed), f"{types}, shard int, _key long")
    placed = written(dealt.repartitionByRange("shard", "_key").sortWithinPartitions("shard", "_key")
                     .mapInArrow(_ranked(names), f"{types}, shard int, _task long, _place long"),
                     "placed-rows")
    held = placed.groupBy("shard", "_task").count().toPandas().sort_values(["shard", "_task"])
    held["before"] = held.groupby("shard")["count"].cumsum() - held["count"]
    before = spark.createDataFrame(pa.table(
        {c: pa.array(held[c], pa.int64()) for c in ("shard", "_task", "before")}))
    return placed.join(before, ["shard", "_task"]).select(
        *(F.col(f"`{c}`") for c in names), F.col("shard").cast("int").alias("shard"),
        (F.col("before") + F.col("_place")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into sixteen shards, with each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
