"""Find documents that hold passages of benchmark items.

An item is cut into windows of ``width`` words.  A document holds a window
only if it holds the window's rarest word, so windows are looked up by that
word alone: corpus counts order each window's words by rarity, and its prefix
of necessary words has length one because every word must occur.  Where the
word occurs, its place in the window fixes where the window would begin; that
it fits into the document and that all words are equal is checked on the spot.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, written

WIDTH = 10
BLOCK = 200_000                 # windows or words broadcast at once; further ones follow in blocks
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def item_windows(items: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct windows of ``items (item_id, text)`` with the items that hold them."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"),
                         words_of(ascii_lower("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    return (words.select("item_id", "w", F.explode(starts).alias("at"))
            .select("item_id", F.slice("w", F.col("at"), width).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def _occurrences(docs: DataFrame) -> DataFrame:
    """A row per word of each document, with the document's words at hand.

    Words are compared in full lower case first, which finds all that agree in
    ASCII lower case.  The outer form keeps Spark from splitting each text
    twice, to filter out those without words.
    """
    return (docs.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))
            .select("*", F.posexplode_outer("words").alias("place", "w")).withColumn("w", F.lower("w")))


def rarest_words(docs: DataFrame, windows: DataFrame, block: int = BLOCK) -> DataFrame:
    """``windows`` with their rarest word in ``docs`` and its place in the window.

    Words are counted in blocks of bounded size, whose counts meet the windows
    without gathering those that hold a frequent word.
    """
    wanted = windows.select(F.explode("window").alias("w")).select(F.lower("w").alias("w")).distinct()
    places = windows.select("window", "items", F.posexplode("window").alias("place_in", "w")).withColumn("w", F.lower("w"))
    blocks = max(1, -(-wanted.count() // block))
    counted = []
    for i in range(blocks):
        own = F.pmod(F.xxhash64("w"), F.lit(blocks)) == i
        counts = _occurrences(docs).select("w").join(F.broadcast(wanted.where(own)), "w").groupBy("w").count()
        counted.append(places.where(own).join(F.broadcast(counts), "w"))
    return (reduce(DataFrame.union, counted)
            .groupBy("window").agg(F.min(F.struct("count", "w", "place_in")).alias("rarest"),
                                   F.count("*").alias("found"), F.first("items").alias("items"))
            .where(F.col("found") == F.size("window"))
            .select("window", "items", F.size("window").alias("width"), "rarest.w", "rarest.place_in"))


def window_hits(docs: DataFrame, windows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Where windows occur: ``doc_id, text_hash, start, stop, items``; places from zero.

    The comparison uses functions with generated code only: then a document's
    words are referred to, not copied, for each of its words.
    """
    blocks = max(1, -(-windows.count() // block))
    hits = None
    for i in range(blocks):
        some = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i)
        places = _occurrences(docs)
        start = F.col("place") - F.col("place_in")
        fits = (start >= 0) & (start + F.col("width") <= F.size("words"))
        held = F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("width")), " ")
        same = ascii_lower(held) == F.array_join("window", " ")
        found = (places.join(F.broadcast(some), "w").where(F.when(fits, same).otherwise(False))
                 .select("doc_id", "text_hash", start.alias("start"),
                         (start + F.col("width")).alias("stop"), "items"))
        hits = found if hits is None else hits.union(found)
    return hits


def covered(spans: Column) -> Column:
    """Length of the union of sorted ``(start, stop)`` spans."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        spans, zero,
        lambda a, s: F.struct((a["n"] + F.greatest(s["stop"] - F.greatest(s["start"], a["end"]), F.lit(0)))
                              .cast("long").alias("n"), F.greatest(a["end"], s["stop"]).alias("end")),
        lambda a: a["n"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, text_hash, n_hit, item_ids`` of the documents that hold a window.

    ``n_hit`` counts the words inside any occurrence.  Null texts have no
    words, neither as documents nor as items.  Rows that repeat an id and a
    text share one result row.  Extra columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    windows = written(item_windows(items, width), "item-windows")
    rarest = written(rarest_words(docs, windows), "rarest-words")
    return (window_hits(docs, rarest).groupBy("doc_id", "text_hash")
            .agg(covered(F.array_sort(F.collect_set(F.struct("start", "stop")))).alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))


def without_benchmark(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` without the rows whose text holds a window of an item."""
    found = benchmark_overlap(docs, items, width).select(
        F.struct(F.col("doc_id").alias("id"), "text_hash").alias("_found"))
    return docs.join(found, docs["doc_id"].eqNullSafe(F.col("_found.id"))
                     & (F.xxhash64(docs["text"]) == F.col("_found.text_hash")), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    docs = read_table(spark, tables_dir, "documents")
    overlap = benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark"))
    found = overlap.select(F.col("doc_id").alias("id"), "text_hash", "n_hit", "item_ids")
    every = docs.select("doc_id", F.xxhash64("text").alias("hash"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (every.join(found, every["doc_id"].eqNullSafe(found["id"]) & (F.col("hash") == F.col("text_hash")), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))
