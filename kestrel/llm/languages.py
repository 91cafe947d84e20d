"""Predict the language of texts by the nearest of several centroids per language.

A text becomes a vector of hashed character trigrams and bigrams, weighted by
TF-IDF and scaled to length one.  The labelled texts of a language are
clustered, so that, say, short notices and long articles get centroids of
their own.  A text takes the language of the centroid at the smallest cosine
distance, and is rejected if even that one is too far away.  Short texts fill
few buckets and so lie farther from any centroid; less is asked of them.

The model is fitted on at most ``per_language`` distinct labelled texts of each
language, chosen by hash; every text is then predicted as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import id_remainder, read_table

SIZE = 4096                     # hash buckets of a vector
PER_LANGUAGE = 250
CENTROIDS = 4
# To the nearest centroid, for a long text.  With the length allowed for, new
# texts of learned languages reach 0.4 and more; of texts in a language left out
# of the labels, 95 in 100 stay below 0.3.
MIN_COSINE = 0.35
SHORT = 500                     # letter pairs and triples below which less is asked
UNDETERMINED = "und"
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


class Model(NamedTuple):
    weights: np.ndarray         # inverse document frequency of each bucket
    centroids: np.ndarray       # [centroid, bucket]
    languages: list             # of each centroid


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed letter bigrams and trigrams over the whole text."""
    words = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    counts = np.zeros(SIZE, np.float32)
    for i in range(0, max(len(data) - 1, 0), 1 << 20):
        part = data[i:i + (1 << 20) + 2].astype(np.uint32)
        pairs = part[:-1] * np.uint32(257) + part[1:]
        pairs = pairs[:1 << 20]
        triples = part[:-2] * np.uint32(66049) + part[1:-1] * np.uint32(257) + part[2:] + np.uint32(1 << 25)
        for grams in (pairs, triples[:1 << 20]):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=SIZE)
    return counts


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, centroids: int) -> np.ndarray:
    """Spherical k-means, begun with vectors that are far from each other."""
    chosen = [vectors.mean(0)]
    while len(chosen) < min(centroids, len(vectors)):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(1))])
    centers = np.array(chosen)
    for _ in range(10):
        nearest = np.argmax(vectors @ centers.T, 1)
        centers = np.array([vectors[nearest == i].mean(0) if (nearest == i).any() else centers[i]
                            for i in range(len(centers))])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    return centers


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS) -> Model | None:
    """A model from ``labelled (text, lang)``; None if nothing is labelled."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    mix = F.xxhash64("text")
    # Copies count once: they say nothing new about a language.
    sizes = {r.lang: r["count"] for r in
             rows.select("lang", mix).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    # A share of each language by hash comes near the wanted number; ranks make it exact.
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items()
                                        for x in (lang, min(1.0, 4 * per_language / n)))), F.col("lang"))
    best = Window.partitionBy("lang").orderBy("mix", "text")
    few = (rows.select("lang", "text", mix.alias("mix"))
           .where((F.pmod("mix", F.lit(1_000_000)) < share * 1_000_000)).distinct()
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([gram_counts(t.as_py()).tobytes() for t in batch["text"]],
                                         pa.binary())], ["lang", "grams"])

    found = few.select("lang", "text").mapInArrow(vectors, "lang string, grams binary").toArrow()
    if not found.num_rows:
        return None
    langs = np.array(found["lang"].to_pylist(), object)
    counts = np.array([np.frombuffer(g, np.float32) for g in found["grams"].to_pylist()])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    own = {lang: cluster(unit_vectors(counts[langs == lang], weights), centroids)
           for lang in sorted(set(langs))}
    return Model(weights.astype(np.float32), np.concatenate(list(own.values())).astype(np.float32),
                 [lang for lang, c in own.items() for _ in c])


def predict(docs: DataFrame, model: Model | None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` in place of any such columns.

    ``score`` is the cosine to the nearest centroid.  A text that is null or
    has no letter, and every text if there is no model, gets ``und`` with
    score 0 and is rejected.  Extra columns stay as they are.
    """
    schema = docs.drop("lang_pred", "score", "rejected").schema
    kept = schema.names

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = batch["text"].to_pylist()
                known = [i for i, t in enumerate(texts) if model is not None and _has_letter(t)]
                langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                far = np.ones(len(texts), bool)
                if known:
                    counts = np.array([gram_counts(texts[i]) for i in known])
                    near = unit_vectors(counts, model.weights) @ model.centroids.T
                    for i, j in zip(known, near.argmax(1).tolist()):
                        langs[i] = model.languages[j]
                    scores[known] = np.clip(near.max(1), 0, 1)
                    size = counts.sum(1)
                    far[known] = scores[known] < min_cosine * np.sqrt(size / (size + SHORT))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in kept), pa.array(langs, pa.string()), pa.array(scores), pa.array(far)],
                    [*kept, "lang_pred", "score", "rejected"])

    out = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(
        add, f"{out}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them by id."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (id_remainder("doc_id", 4) == 2).alias("held_out"))
    model = fit(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")
