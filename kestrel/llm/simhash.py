"""Find near copies by fingerprints that differ in a few bits.

1. Each text gets a 64-bit fingerprint: a bit is set if it is set in more than
   half of the hashes of the text's word shingles.
2. Two fingerprints within three bits agree on at least two of five blocks of
   bits.  Each fingerprint therefore goes to the ten shards that its pairs of
   blocks name, and every close pair meets in one of them.
3. A shard is a BK-tree: the children of a node are keyed by their Hamming
   distance to it, and a search follows only the edges whose distance is
   within the radius of its own.  Searches run for all fingerprints of a shard
   at once, and a shard returns links that join what belongs together, not
   every pair.
4. Connected components over all links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import smallest_reachable
from kestrel.llm.tables import read_table, written

SHINGLE = 3
RADIUS = 3
SEED = 42
LEAF = 64                       # fingerprints that a leaf of the tree holds at most


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's fingerprint; zero if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams, n = [b" ".join(words)], 1
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp``, the fingerprint as a signed long, for each row."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fp"])

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        add, f"doc_id {id_type}, text_hash long, fp long")


def shard_keys(fp: Column, radius: int = RADIUS) -> Column:
    """Array of shard numbers: the blocks that two close fingerprints may share."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned(fp, lo).bitwiseAND((1 << (hi - lo)) - 1)
            for lo, hi in zip(edges, edges[1:])]
    return F.array(*(F.shiftleft(F.lit(k).cast("long"), 40)
                     .bitwiseOR(F.shiftleft(part[i], 20)).bitwiseOR(part[j])
                     for k, (i, j) in enumerate(combinations(range(blocks), 2))))


class Shard:
    """A BK-tree over distinct fingerprints that joins those within the radius."""

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.prints, self.radius = prints, radius
        self.group = np.arange(len(prints))
        self.links: list[tuple[int, int]] = []

    def join(self) -> list[tuple[int, int]]:
        every = np.arange(len(self.prints))
        self._search(every, every)
        return self.links

    def _root(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def _link(self, a: np.ndarray, b: int) -> None:
        """Join each of ``a`` with ``b``; those known to belong together cost nothing more."""
        apart = a[self.group[a] != self.group[b]]
        for x in apart.tolist():
            p, q = self._root(x), self._root(b)
            if p != q:
                self.group[max(p, q)] = min(p, q)
                self.links.append((x, b))
        while len(apart) and (self.group != (above := self.group[self.group])).any():
            self.group = above

    def _search(self, nodes: np.ndarray, asking: np.ndarray) -> None:
        """Build the subtree of ``nodes`` and send the searches down it at once."""
        if len(nodes) <= LEAF:
            for node in nodes.tolist():
                near = asking[np.bitwise_count(self.prints[asking] ^ self.prints[node]) <= self.radius]
                self._link(near, node)
            return
        top = self.prints[nodes[0]]
        away = np.bitwise_count(self.prints[asking] ^ top).astype(np.int64)
        near = asking[away <= self.radius]
        self._link(near, int(nodes[0]))
        rest = nodes[1:]
        edge = np.bitwise_count(self.prints[rest] ^ top).astype(np.int64)
        for distance in np.unique(edge).tolist():
            follow = asking[np.abs(away - distance) <= self.radius]
            if len(follow):
                self._search(rest[edge == distance], follow)


def _join_shards(radius: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard; a shard may go on in the next batch."""
        def links(shard: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
            sizes = np.diff(np.r_[starts, len(shard)])
            two = starts[sizes == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius] if len(two) else two
            a, b = [prints[two]], [prints[two + 1]] if len(two) else [prints[two]]
            for i, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = prints[i:i + n]
                if found := Shard(own, radius).join():
                    x, y = np.array(found).T
                    a.append(own[x])
                    b.append(own[y])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

        kept: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            shard, prints = batch["shard"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
            last = int(np.searchsorted(shard, shard[-1]))
            if kept and (last or kept[-1][0][-1] != shard[0]):
                kept.append((shard[:last], prints[:last]))
                yield links(*(np.concatenate(x) for x in zip(*kept)))
                kept = []
            elif last:
                yield links(shard[:last], prints[:last])
            kept.append((shard[last:], prints[last:]))
        if kept:
            yield links(*(np.concatenate(x) for x in zip(*kept)))
    return join


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` within ``radius`` bits."""
    shards = (prints.select("fp", F.explode(shard_keys(F.col("fp"), radius)).alias("shard"))
              .repartition("shard").sortWithinPartitions("shard"))
    return shards.mapInArrow(_join_shards(radius), "a long, b long")


def near_copy_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, text_hash, fp, root, component_id`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that chains of close
    fingerprints reach; null ids are passed over, and a group of null ids only
    has a null one.  Null and empty texts have fingerprint zero and are linked
    like any other.  Repeated rows share a group; other columns are ignored.
    """
    prints = written(with_fingerprints(docs, shingle), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = smallest_reachable(close_links(distinct, radius))
    grouped = (distinct.join(roots, distinct.fp == roots.node, "left")
               .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(smallest, "root").select("fp", "root", "component_id"), "fp").select(
        "doc_id", "text_hash", "fp", "root", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest ``doc_id``, null ids first.

    Of rows with the same id and text one stays.
    """
    groups = near_copy_groups(docs, shingle, radius)
    stays = (groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("stays")))
    same = groups.groupBy("doc_id", "text_hash").count().select(F.struct("doc_id", "text_hash").alias("stays"), "count")
    keys = written(stays.join(same, "stays").select(F.struct("stays", "count").alias("_key")), "kept-rows")
    match = (docs["doc_id"].eqNullSafe(F.col("_key.stays.doc_id"))
             & (F.xxhash64(docs["text"]) == F.col("_key.stays.text_hash")))
    single = docs.join(keys.where("_key.count = 1"), match, "left_semi")
    repeated = docs.join(keys.where("_key.count > 1"), match).dropDuplicates(["_key"]).drop("_key")
    return single.union(repeated)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")
