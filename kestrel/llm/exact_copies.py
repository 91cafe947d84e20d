"""Drop exact copies of texts, found through counting quotient filters.

Only keys move; texts stay where they are.  A text's fingerprint is a part of its
hash.  Each task keeps those of its own texts in quotient filters: the leading
bits of a fingerprint, its quotient, name the run that holds the remaining bits,
and remainders that occur more than once have a counter.  Filters merge without
loss: their runs in order are sorted fingerprints again, whose counts add up.
Texts whose fingerprint has a count above one are then told apart by the SHA-256
of all their bytes; all others are known to be single.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, written

PRINT_BITS = 48
SLICE_BITS = 10                 # leading bits of a fingerprint: filters that are merged together
REST_BITS = PRINT_BITS - SLICE_BITS
REMAINDER_BYTES = 5             # room for a remainder
FILTER = "slice int, runs binary, remainders binary, repeated binary, counts binary"


def merge(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes with their counts added up."""
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def packed(prints: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A filter of sorted distinct fingerprints, without the bits that name the slice."""
    quotient_bits = len(prints).bit_length()            # one remainder in two runs, or more
    shift = np.uint64(REST_BITS - quotient_bits)
    runs = np.bincount((prints >> shift).astype(np.int64), minlength=1 << quotient_bits)
    remainders = (prints & ((np.uint64(1) << shift) - np.uint64(1))).astype("<u8").view(np.uint8)
    repeated = np.flatnonzero(counts > 1)
    return [runs.astype("<u2").tobytes(), remainders.reshape(-1, 8)[:, :REMAINDER_BYTES].tobytes(),
            repeated.astype("<u4").tobytes(), counts[repeated].astype("<i8").tobytes()]


def unpacked(runs: bytes, remainders: bytes, repeated: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter, and how often each occurs."""
    sizes = np.frombuffer(runs, "<u2")
    shift = REST_BITS - (len(sizes).bit_length() - 1)
    wide = np.zeros((len(remainders) // REMAINDER_BYTES, 8), np.uint8)
    wide[:, :REMAINDER_BYTES] = np.frombuffer(remainders, np.uint8).reshape(-1, REMAINDER_BYTES)
    prints = (np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(shift)) | wide.view("<u8").ravel()
    times = np.ones(len(prints), np.int64)
    times[np.frombuffer(repeated, "<u4")] = np.frombuffer(counts, "<i8")
    return prints, times


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints in, one filter per slice out."""
    prints, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []

    def add() -> None:
        nonlocal prints, counts
        new = np.concatenate([*waiting, prints])
        prints, counts = merge(new, np.r_[np.ones(len(new) - len(prints), np.int64), counts])
        waiting.clear()

    for batch in batches:
        waiting.append(batch[0].to_numpy().view(np.uint64))
        if sum(map(len, waiting)) > 1_000_000:
            add()
    add()
    slices = (prints >> np.uint64(REST_BITS)).astype(np.int64)
    rest = prints & np.uint64((1 << REST_BITS) - 1)
    starts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]][:len(slices)])
    ends = np.r_[starts[1:], len(slices)]
    filters = [packed(rest[a:b], counts[a:b]) for a, b in zip(starts, ends)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(slices[starts], pa.int32()), *(pa.array([f[i] for f in filters], pa.binary()) for i in range(4))],
        ["slice", "runs", "remainders", "repeated", "counts"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filters of all tasks, which come sorted by slice; return repeated fingerprints."""
    def repeated() -> pa.RecordBatch:
        prints, counts = merge(*(np.concatenate(x) for x in zip(*parts)))
        return pa.RecordBatch.from_arrays([pa.array(prints[counts > 1].astype(np.int64) | (now << REST_BITS))], ["print"])

    now, parts = None, []
    for batch in batches:
        for number, *held in zip(*(c.to_pylist() for c in batch.columns)):
            if parts and number != now:
                yield repeated()
                parts = []
            now = number
            parts.append(unpacked(*held))
            if len(parts) == 256:
                parts = [merge(*(np.concatenate(x) for x in zip(*parts)))]
    if parts:
        yield repeated()


def repeated_prints(prints: DataFrame) -> DataFrame:
    """The fingerprints that occur more than once in ``prints (print long)``."""
    return (prints.mapInArrow(_build, FILTER).repartition("slice").sortWithinPartitions("slice")
            .mapInArrow(_merged, "print long"))


def text_digest() -> Column:
    """SHA-256 of a row's text; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def text_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, print, sha`` of each row, written once; nothing later needs the texts."""
    hashed = F.xxhash64(F.coalesce("text", F.lit("")))
    return written(docs.select("doc_id", F.shiftrightunsigned(hashed, 64 - PRINT_BITS).alias("print"),
                               text_digest().alias("sha")), "text-keys")


def copy_groups(keys: DataFrame) -> DataFrame:
    """``sha, keep_id, group_size`` of each text that several rows of ``keys`` hold.

    Equal keys are counted within each task before they move, so a text that a
    third of all rows hold moves once per task.
    """
    routed = keys.join(repeated_prints(keys.select("print")), "print", "left_semi")
    return written(routed.groupBy("sha").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                   .where("group_size > 1"), "copy-groups")


def copy_decisions(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: its group and whether it stays.

    Of equal texts the row with the largest ``doc_id`` stays; null ids come
    last.  Of rows that repeat both text and id one stays.  Null texts count
    as empty, texts of any length as a whole; other columns are ignored.
    """
    keys = text_keys(docs)
    joined = written(keys.join(copy_groups(keys), "sha", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
        .alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.lower(F.hex("sha")).alias("text_sha256")), "copy-decisions")
    first = (F.col("group_size") > 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    others = joined.where(~first).select(*columns, (F.col("group_size") == 1).alias("kept"))
    ties = (joined.where(first).groupBy(*columns).count()
            .select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("k")))
    return (others.union(ties.select(*columns, (F.col("k") == 1).alias("kept")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, chosen as in ``copy_decisions``.

    Which rows go is decided on their keys; whole rows move once at most, to
    meet the keys of those that go.
    """
    keys = text_keys(docs)
    groups = copy_groups(keys)
    # Counted before the join, so that the members of a large group can be dealt to many tasks.
    members = written(keys.groupBy("sha", "doc_id").agg(F.count("*").alias("n")).join(
        groups.select("sha", "keep_id"), "sha"), "copies")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    key = F.struct("doc_id", "sha").alias("_copy")
    leaving, repeated = members.where(~stays | (F.col("n") > 1)).select(key), members.where(stays & (F.col("n") > 1)).select(key)
    same = docs["doc_id"].eqNullSafe(F.col("_copy.doc_id")) & (text_digest() == F.col("_copy.sha"))
    single = docs.join(leaving, same, "left_anti")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, same).dropDuplicates(["_copy"]).select(*docs.columns))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents are copies, and which row of each group stays."""
    return copy_decisions(read_table(spark, tables_dir, "documents"))
