"""Rank documents for queries by the words they share, exactly.

A document is a sparse vector with one whole number per word, a query a set of
words with a weight each; the score is their inner product.  Documents far from
everything that a query asks for need not be scored:

1. ``term_counts`` counts, in each document, the words that some query holds.
2. The number of documents that hold a word gives its weight.
3. Every task puts some thousand of its documents at a time into a ball tree.
   A node has the centroid of its documents and a radius that covers them all,
   so no document below it scores more than the centroid plus the radius times
   the length of the query, nor more than the largest value of each word allows.
   Each query visits the nodes with the highest bounds first and stops at the
   first that cannot reach its ranking any more.
4. Leaves are scored in whole numbers, and each query's best rows of all tasks
   are ranked together.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, written

BEST = 50
TERMS = 100_000                 # words of queries looked for at once; further queries follow in blocks
TREE = 16_384                   # documents in a tree, fewer if they are long
TREE_BYTES = 32_000_000
LEAF = 128
LAST = np.iinfo(np.int64).max   # stands for a null id, which ranks last among equals
# ASCII letters and digits, in lower case, and all bytes beyond ASCII stay; the rest separates words.
WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case."""
    return (text or b"").lower().translate(WORDS).split()


def query_terms(items: DataFrame) -> DataFrame:
    """``item_id, terms`` with the distinct words of each item; rows that share an id are one item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], pa.array([sorted(set(terms_of(t))) for t in batch["text"].to_pylist()],
                                            pa.list_(pa.binary()))], ["item_id", "terms"])

    id_type = dict(items.dtypes)["item_id"]
    found = items.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        split, f"item_id {id_type}, terms array<binary>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, n, terms, counts``: all words of each document, and how often it
    holds words of ``vocabulary``, as 32-bit numbers.  Documents without words are left out."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {w: i for i, w in enumerate(sent.value)}
        for batch in batches:
            rows, sizes, terms, counts = [], [], [], []
            for i, text in enumerate(batch["text"]):
                words = terms_of(text.as_py())
                if not words:
                    continue
                known = np.array([k for k in map(numbers.get, words) if k is not None], np.int64)
                held, times = np.unique(known, return_counts=True)
                rows.append(i)
                sizes.append(len(words))
                terms.append(held.astype("<u4").tobytes())
                counts.append(times.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()),
                 pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n long, terms binary, counts binary")


def holders(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of ``size`` words.  Each task adds up its own."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch[0].to_pylist()), "<u4"), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    out = np.zeros(size, np.int64)
    for r in counted.select("terms").mapInArrow(add_up, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[r[0]] = r[1]
    return out


def weights(df: np.ndarray, docs: int) -> np.ndarray:
    """Rare words weigh more; whole numbers."""
    return np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)


class Vectors:
    """Sparse vectors: row i lies between ``starts[i]`` and ``starts[i + 1]``; none is empty."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> None:
        self.terms, self.values, self.sizes = terms, values, sizes
        self.starts = np.r_[0, np.cumsum(sizes)]

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.sizes[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        return Vectors(self.terms[at], self.values[at], sizes)

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of each row with a dense vector, in whole numbers if that has them."""
        return np.add.reduceat(dense[self.terms] * self.values, self.starts[:-1])

    def squares(self) -> np.ndarray:
        return np.bincount(np.repeat(np.arange(len(self.sizes)), self.sizes), self.values.astype(float) ** 2, len(self.sizes))


class Queries:
    """Words of each query, one after the other."""

    def __init__(self, terms: list[np.ndarray]) -> None:
        self.terms = terms
        self.flat, self.number = np.concatenate(terms), np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        self.length = np.sqrt([len(t) for t in terms])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.bincount(self.number, dense[self.flat], len(self.terms))


class BallTree:
    """Bounds for every query at each node, and the rows of each leaf."""

    def __init__(self, vectors: Vectors, queries: Queries, size: int) -> None:
        self.queries, self.size = queries, size
        self.bounds: list[np.ndarray] = []
        self.below: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, Vectors]] = {}
        self._add(vectors, np.arange(len(vectors.sizes)))

    def _add(self, own: Vectors, rows: np.ndarray) -> int:
        node = len(self.bounds)
        centre = np.bincount(own.terms, own.values, self.size) / len(rows)
        squares, middle = own.squares(), float(centre @ centre)
        # Each sum of doubles may be off by its share of the last digits; the bound takes that in.
        slack = 1e-9 * (squares.max() + middle) + 1
        radius = math.sqrt(max(0.0, float((squares - 2 * own.dot(centre)).max()) + middle) + slack)
        largest = np.zeros(self.size)
        np.maximum.at(largest, own.terms, own.values)
        self.bounds.append(np.minimum(self.queries.dot(centre) + self.queries.length * radius,
                                      self.queries.dot(largest)) * (1 + 1e-9) + 1)
        self.below.append(None)
        if len(rows) <= LEAF:
            self.leaves[node] = rows, own
            return node
        side = self._side(own, squares)
        # Copies all lie on one side, so that each child gets its share in any case.
        least = max(1, len(rows) // 8)
        cut = min(max(int((side < 0).sum()), least), len(rows) - least)
        parts = np.split(np.argsort(side, kind="stable"), [cut])
        self.below[node] = tuple(self._add(own.take(part), rows[part]) for part in parts)
        return node

    def _side(self, own: Vectors, squares: np.ndarray) -> np.ndarray:
        """How much nearer each row is to one far row than to another; negative on its side."""
        def distances(row: int) -> np.ndarray:
            part = slice(own.starts[row], own.starts[row + 1])
            dense = np.zeros(self.size)
            dense[own.terms[part]] = own.values[part]
            return squares - 2 * own.dot(dense) + squares[row]

        one = distances(int(distances(0).argmax()))
        return one - distances(int(one.argmax()))

    def search(self, query: int, least) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of the leaves that may reach the score ``least()``, best bounds first."""
        wanted = np.zeros(self.size, np.int64)
        wanted[self.queries.terms[query]] = 1
        heap = [(-self.bounds[0][query], 0)]
        while heap and -heap[0][0] >= least():
            _, node = heapq.heappop(heap)
            if self.below[node]:
                for child in self.below[node]:
                    heapq.heappush(heap, (-self.bounds[child][query], child))
            else:
                rows, own = self.leaves[node]
                yield rows, own.dot(wanted)


class Ranking:
    """The best rows of one query so far; equal scores by ascending id."""

    def __init__(self, best: int) -> None:
        self.best = best
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A score below this cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.best else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least()
        if good.any():
            ids, scores = np.r_[self.ids, ids[good]], np.r_[self.scores, scores[good]]
            order = np.lexsort((ids, -scores))[:self.best]
            self.ids, self.scores = ids[order], scores[order]


def best_rows(counted: DataFrame, queries: list[tuple], weight: np.ndarray, docs: int, words: int,
              best: int = BEST) -> DataFrame:
    """``item, doc_id, score``: each task's best documents for each of ``queries``, by number."""
    sent = counted.sparkSession.sparkContext.broadcast((queries, weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight = sent.value
        asked, rankings = Queries(terms), [Ranking(best) for _ in terms]

        def score(ids: np.ndarray, n: np.ndarray, held: list[bytes], times: list[bytes]) -> None:
            sizes = np.array([len(h) // 4 for h in held])
            terms_, tf = (np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in (held, times))
            m = 50 + (50 * n * docs) // words
            values = weight[terms_] * ((1_000_000_000 * tf) // (1000 * tf + 20 * np.repeat(m, sizes)))
            tree = BallTree(Vectors(terms_, values, sizes), asked, len(weight))
            for q, ranking in enumerate(rankings):
                for rows, scores in tree.search(q, ranking.least):
                    ranking.add(ids[rows], scores)

        waiting: list[pa.RecordBatch] = []

        def take_all() -> None:
            table = pa.Table.from_batches(waiting)
            score(table["doc_id"].fill_null(LAST).to_numpy(), table["n"].to_numpy(), table["terms"].to_pylist(),
                  table["counts"].to_pylist())
            waiting.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                waiting.append(batch.slice(at, 1024))
                if sum(b.num_rows for b in waiting) >= TREE or sum(b.nbytes for b in waiting) >= TREE_BYTES:
                    take_all()
        if waiting:
            take_all()
        ids = np.concatenate([r.ids for r in rankings])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(rankings)), [len(r.ids) for r in rankings])),
             pa.array(ids, mask=ids == LAST), pa.array(np.concatenate([r.scores for r in rankings]))],
            ["item", "doc_id", "score"])

    return counted.where(F.length("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each item, highest first.

    A word's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with ``N``
    documents that have words and ``df`` that hold this one.  A document that
    holds it ``tf`` times adds ``10^9 tf div (1000 tf + 20 m)`` of it, where
    ``m = 50 + 50 n N div L`` for a document of ``n`` words, out of ``L`` in all.
    Equal scores rank by ascending ``doc_id``, a null one last; documents that
    share no word with an item are left out.

    Null and empty texts have no words.  Repeated documents rank one by one,
    items that share an id are one item, and extra columns are ignored.  Texts
    count as a whole, however long.  Items are taken in blocks, so that the
    words looked for at once stay about ``TERMS`` in number.
    """
    spark = docs.sparkSession
    wanted = written(query_terms(items).where(F.size("terms") > 0), "query-words")
    blocks = -(-(wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS)
    found = []
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if not rows:
            continue
        vocabulary = sorted({bytes(t) for r in rows for t in r.terms})
        number = {t: i for i, t in enumerate(vocabulary)}
        counted = written(term_counts(docs, vocabulary), "word-counts")
        n_docs, n_words = counted.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            break
        weight = weights(holders(counted, len(vocabulary)), n_docs)
        queries = [np.array([number[bytes(t)] for t in r.terms]) for r in rows]
        ids = spark.createDataFrame(list(enumerate(r.item_id for r in rows)), f"item long, item_id {dict(wanted.dtypes)['item_id']}")
        found.append(best_rows(counted, queries, weight, n_docs, n_words, best).join(F.broadcast(ids), "item"))
    if not found:
        return spark.createDataFrame([], f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each item of the benchmark."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
