"""Compress vectors to short codes, one entry number per part of the vector.

Each part position has a codebook of up to 64 entries.  The nearest entry is
found without comparing all of them: for every dimension the codebook keeps its
coordinates in order, and before each place a 64-bit mask of the entries that
come earlier.  The distance to some entry close by gives a radius; in each
dimension the entries within it are those between two places, so two masks give
them as one.  The masks of all dimensions ANDed leave the candidates, the
nearest entry among them, which are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, written

PARTS = 16
ENTRIES = 64                    # one bit of a mask each
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 29               # whole numbers whose squared distances no long overflows
CHUNK = 4096                    # vectors worked on at once


class Slices(NamedTuple):
    """One part's codebook, ready for searches."""

    entries: np.ndarray         # [entry, dimension]
    order: np.ndarray           # [dimension, place]: entries by coordinate
    sorted: np.ndarray          # [dimension, place]: their coordinates
    before: np.ndarray          # [dimension, place]: mask of the entries at earlier places


def sliced(entries: np.ndarray) -> Slices:
    order = np.argsort(entries.T, axis=1, kind="stable")
    bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
    before = np.zeros((len(order), len(entries) + 1), np.uint64)
    before[:, 1:] = np.bitwise_or.accumulate(bits, axis=1)
    return Slices(entries, order, np.take_along_axis(entries.T, order, 1), before)


def _distance(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points - entries) ** 2).sum(1)


def nearest(points: np.ndarray, book: Slices) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest entry; of equal ones the lowest."""
    near = np.full(len(points), np.iinfo(np.int64).max)
    for j, column in enumerate(points.T):       # the entry that is next in one dimension gives a radius
        place = np.minimum(np.searchsorted(book.sorted[j], column), len(book.entries) - 1)
        near = np.minimum(near, _distance(points, book.entries[book.order[j, place]]))
    radius = np.sqrt(near.astype(np.float64)).astype(np.int64) + 1
    within = np.full(len(points), ~np.uint64(0))
    for j, column in enumerate(points.T):
        first = np.searchsorted(book.sorted[j], column - radius, side="left")
        last = np.searchsorted(book.sorted[j], column + radius, side="right")
        within &= book.before[j, last] & ~book.before[j, first]
    best, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    rows = np.arange(len(points))
    while len(rows):                            # the lowest candidate of every point that has one left
        mask = within[rows]
        lowest = mask & (~mask + np.uint64(1))
        entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
        new = _distance(points[rows], book.entries[entry])
        closer = new < distance[rows]
        best[rows[closer]], distance[rows[closer]] = entry[closer], new[closer]
        within[rows] = mask ^ lowest
        rows = rows[within[rows] != 0]
    return best, distance


def whole_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and those vectors as whole numbers.

    Left out are null vectors, those of another length and those with a
    component that is null, not finite or beyond ``LARGEST``.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == length)
    flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = SCALE * flat.reshape(len(rows), length)
    usable = (np.abs(scaled) <= LARGEST).all(1)     # false for NaN
    return rows[usable], np.floor(scaled[usable]).astype(np.int64)


def first_entries(vectors: DataFrame, parts: int) -> np.ndarray | None:
    """``[part, entry, dimension]`` of the usable vectors with the smallest ids.

    Every task passes on its own smallest ones only.
    """
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & (SCALE * x.cast("double")).between(-LARGEST, LARGEST))
    few = (vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
           .orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).collect())
    if not few:
        return None
    length = len(few[0].embedding)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    _, whole = whole_vectors(pa.array([r.embedding for r in few], pa.list_(pa.float64())), length)
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def _chunks(batch: pa.RecordBatch, books: list[Slices]) -> Iterator[tuple]:
    """Rows, vectors by part, entries and squared distances, a bounded number at a time."""
    length = len(books) * books[0].entries.shape[1]
    for at in range(0, batch.num_rows, CHUNK):
        rows, whole = whole_vectors(batch["embedding"].slice(at, CHUNK), length)
        points = whole.reshape(len(rows), len(books), -1)
        found = [nearest(points[:, p], book) for p, book in enumerate(books)]
        yield rows + at, points, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def train(vectors: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks ``[part, entry, dimension]`` fitted to all vectors; None if there are none.

    In each round every task adds up what it assigns to each entry; only these
    sums, of a fixed number, leave it.
    """
    books = first_entries(vectors, parts)
    if books is None:
        return None
    dims = [f"d{j}" for j in range(books.shape[2])]
    for _ in range(rounds):
        slices = [sliced(b) for b in books]

        def add_up(batches: Iterator[pa.RecordBatch], slices=slices) -> Iterator[pa.RecordBatch]:
            entries = len(slices[0].entries)
            count = np.zeros(len(slices) * entries, np.int64)
            sums = np.zeros((len(count), len(dims)), np.int64)
            for batch in batches:
                for _, points, best, _ in _chunks(batch, slices):
                    slots = best + np.arange(len(slices))[:, None] * entries
                    count += np.bincount(slots.ravel(), minlength=len(count))
                    np.add.at(sums, slots.T, points)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, count[used], *sums[used].T)],
                                             ["slot", "n", *dims])

        sums = (vectors.select("embedding")
                .mapInArrow(add_up, "slot long, n long, " + ", ".join(f"{d} long" for d in dims))
                .groupBy("slot").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", *dims))).collect())
        books = books.copy()
        for r in sums:
            books[r.slot // books.shape[1], r.slot % books.shape[1]] = [int(r[d]) // int(r.n) for d in dims]
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of the usable rows of ``vectors (vec_id, embedding, label)``.

    ``code`` has two hex digits per part, ``error`` is the squared distance
    between the vector and what its code stands for.
    """
    slices = [sliced(b) for b in books]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, best, distance in _chunks(batch, slices):
                texts = best.T.astype(np.uint8).tobytes().hex()
                width = 2 * len(slices)
                kept = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(kept), batch["label"].take(kept),
                     pa.array([texts[i:i + width] for i in range(0, len(texts), width)], pa.string()),
                     pa.array(distance.sum(0, dtype=np.int64))], ["vec_id", "label", "code", "error"])

    types = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        code, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> DataFrame:
    """Fit codebooks to ``vectors (vec_id, embedding, label)`` and encode all of them.

    Returns ``vec_id, code, error, label_error, codebooks_sha256``;
    ``label_error`` is the error summed over the rows with an equal label, null
    ones together.  Null vectors and those with a component that is null or not
    finite are dropped, as are those of another length than the one with the
    smallest id, or with components beyond two million.  Repeated rows are coded
    one by one; a table without usable vectors gives no rows; extra columns are
    ignored.
    """
    books = train(vectors, parts, rounds)
    if books is None:
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {dict(vectors.dtypes)['vec_id']}, code string, error long, label_error long, "
                "codebooks_sha256 string")
    coded = written(encode(vectors, books), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings and what they lose, in all and per label."""
    return compress(read_table(spark, tables_dir, "embeddings"))
