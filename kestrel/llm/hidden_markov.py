"""Score texts with a hidden Markov language model trained on the corpus.

A text is a chain of hidden states, each of which emits one word.  A state
chooses among word classes (words by hash), and a class chooses among its
words by their corpus counts, so the model that every task needs has a fixed
size while the word counts behind it grow with the corpus and stay
distributed.

1. ``encode_blocks`` turns texts into integer codes, with one small
   dictionary per block of texts.
2. ``corpus_counts`` adds the dictionaries up by word over all blocks and
   returns each block its words' totals.
3. ``train`` runs Baum-Welch: every task adds up expected counts over its
   texts, Spark sums them by word class, and the next pass uses the result.
   The starting point comes from a few runs of tokens out of texts of every
   length; all training texts enter every pass that follows.
4. ``score_texts`` runs the scaled forward recursion over each whole text,
   which gives its exact probability under the model.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import id_remainder, read_table, written

STATES = 8
CLASSES = 8192                  # one more class holds the end of a text
INDEX_BITS = 18                 # of a code: the word's number within its class and block
BLOCK_WORDS = 200_000           # distinct words after which a block is closed
BLOCK_TOKENS = 2_000_000
RUN = 256                       # training cuts texts into runs of this many tokens
CONTEXT = 16                    # tokens read on either side of a run
RUNS_AT_ONCE = 512
PRIOR = 50.0                    # weight of the overall class frequencies in each state
START_RUNS = 600                # runs behind the starting point

ENCODED = ("block long, doc_id {id}, held_out boolean, codes binary, "
           "word binary, code long, n long")


class Model(NamedTuple):
    start: np.ndarray           # [state]
    move: np.ndarray            # [state, next state]
    emit: np.ndarray            # [class, state]


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


class _Block:
    """Texts that share one dictionary; closed before it grows large."""

    def __init__(self) -> None:
        self.numbers: dict = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.end = self.numbers[b" end"]      # no word holds a space
        self.ids: list = []
        self.held: list = []
        self.parts: list = []
        self.tokens = 0

    def add(self, doc_id, held: bool, text: str | None) -> None:
        words = tokens_of(text)
        part = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.parts.append(np.append(part, self.end))
        self.ids.append(doc_id)
        self.held.append(held)
        self.tokens += len(words) + 1

    def full(self) -> bool:
        return self.tokens >= BLOCK_TOKENS or len(self.numbers) >= BLOCK_WORDS

    def batches(self, number: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        words = list(self.numbers)
        classes = np.fromiter((zlib.crc32(w) % CLASSES for w in words), np.int64, len(words))
        classes[self.end] = CLASSES
        order = np.argsort(classes, kind="stable")
        first = np.searchsorted(classes[order], classes[order])
        codes = np.empty(len(words), np.int64)
        codes[order] = (classes[order] << INDEX_BITS) | (np.arange(len(words)) - first)
        seen = np.zeros(len(words), np.int64)
        for held, part in zip(self.held, self.parts):
            if not held:
                seen += np.bincount(part, minlength=len(words)) if len(part) > 5000 else 0
                if len(part) <= 5000:
                    np.add.at(seen, part, 1)
        yield _batch(schema, len(self.ids), block=pa.array([number] * len(self.ids), pa.int64()),
                     doc_id=pa.array(self.ids, schema.field("doc_id").type),
                     held_out=pa.array(self.held, pa.bool_()),
                     codes=pa.array([codes[p].astype("<u4").tobytes() for p in self.parts],
                                    pa.binary()))
        yield _batch(schema, len(words), block=pa.array([number] * len(words), pa.int64()),
                     word=pa.array(words, pa.binary()), code=pa.array(codes),
                     n=pa.array(seen))


def _batch(schema: pa.Schema, rows: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Rows of two kinds: texts as codes, and the words behind each block's codes.

    ``docs`` has ``doc_id``, ``held_out`` and ``text``; texts that are held
    out add nothing to the counts ``n``.
    """
    id_type = dict(docs.dtypes)["doc_id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, schema = TaskContext.get().partitionId() << 32, _Block(), None
        for batch in batches:
            if schema is None:
                schema = pa.schema([("block", pa.int64()), ("doc_id", batch.schema.field("doc_id").type),
                                    ("held_out", pa.bool_()), ("codes", pa.binary()),
                                    ("word", pa.binary()), ("code", pa.int64()), ("n", pa.int64())])
            for row in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(),
                           batch["text"]):
                block.add(row[0], row[1], row[2].as_py())
                if block.full():
                    yield from block.batches(number, schema)
                    number, block = number + 1, _Block()
        if block.ids:
            yield from block.batches(number, schema)

    rows = docs.select("doc_id", "held_out", "text")
    return rows.mapInArrow(encode, ENCODED.format(id=id_type))


def corpus_counts(encoded: DataFrame) -> DataFrame:
    """Each block's words with their counts over the whole corpus.

    ``first`` marks one row of each word that training texts hold.  A word has
    one row per block, so no word is a hot key.
    """
    same = Window.partitionBy("word")
    total = F.sum("n").over(same)
    return (encoded.where(F.col("word").isNotNull())
            .select("block", "code", "n", total.alias("total"),
                    ((F.min("block").over(same) == F.col("block")) & (total > 0)).alias("first")))


def class_totals(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and distinct words of each class in the training texts."""
    rows = (counts.groupBy(F.shiftright("code", INDEX_BITS).alias("c"))
            .agg(F.sum("n").alias("n"), F.count_if("first").alias("v")).collect())
    tokens, words = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    for r in rows:
        tokens[r.c], words[r.c] = r.n, r.v
    return tokens, words


class _Run(NamedTuple):
    """A stretch of a text, with the neighbours that tell the states at its ends."""
    classes: np.ndarray
    first: int                  # of the stretch within ``classes``
    length: int
    begins: bool                # the text begins here


def _runs(parts: list[np.ndarray]) -> Iterator[list[_Run]]:
    """The texts in runs, a bounded number of runs at a time, longest first."""
    runs = [_Run(p[max(i - CONTEXT, 0):i + RUN + CONTEXT], min(i, CONTEXT), min(RUN, len(p) - i), i == 0)
            for p in parts for i in range(0, len(p), RUN)]
    runs.sort(key=lambda r: len(r.classes), reverse=True)
    for i in range(0, len(runs), RUNS_AT_ONCE):
        yield runs[i:i + RUNS_AT_ONCE]


def expected_counts(model: Model, parts: list[np.ndarray]) -> np.ndarray:
    """Forward-backward over the given texts.

    Rows of the result: expected emissions of each class, then moves out of
    each state, then starts; columns are states.  Every token, every move
    between two tokens and every beginning of a text counts once, wherever the
    texts are cut into runs.
    """
    states = len(model.start)
    out = np.zeros((CLASSES + 1 + states + 1, states))
    usual = np.linalg.matrix_power(model.move, 256)[0]      # states far from the start of a text
    for runs in _runs(parts):
        lengths = np.array([len(r.classes) for r in runs])
        steps, n = int(lengths[0]), len(runs)
        classes = np.zeros((steps, n), np.int64)
        for i, r in enumerate(runs):
            classes[:len(r.classes), i] = r.classes
        first, begins = np.array([r.first for r in runs]), np.array([r.begins for r in runs])
        time = np.arange(steps)[:, None]
        own = (time >= first) & (time < first + np.array([r.length for r in runs]))
        alive = np.searchsorted(-lengths, -np.arange(steps), side="left")   # runs longer than t
        seen = model.emit[classes]
        forward, scale = np.zeros((steps, n, states)), np.ones((steps, n))
        now = np.where(begins[:, None], model.start, usual) * seen[0]
        for t in range(steps):
            if t:
                now = (forward[t - 1, :alive[t]] @ model.move) * seen[t, :alive[t]]
            scale[t, :alive[t]] = now.sum(1)
            forward[t, :alive[t]] = now / scale[t, :alive[t], None]
        later = np.ones((n, states))
        for t in range(steps - 1, -1, -1):
            m = alive[t]
            belief = forward[t, :m] * later[:m]
            if t:
                ahead = seen[t, :m] * later[:m] / scale[t, :m, None]
                out[CLASSES + 1:-1] += model.move * (forward[t - 1, :m].T @ (ahead * own[t, :m, None]))
                later[:m] = ahead @ model.move.T
            forward[t, :m] = belief
        out[-1] += forward[0, begins].sum(0)
        flat, beliefs = classes[own], forward[own]
        for s in range(states):
            out[:CLASSES + 1, s] += np.bincount(flat, beliefs[:, s], CLASSES + 1)
    return out


def model_from(counts: np.ndarray, tokens: np.ndarray) -> Model:
    """The model that expected counts describe, smoothed by the class frequencies."""
    common = (tokens + 1) / (tokens.sum() + len(tokens))
    emit = counts[:CLASSES + 1] + PRIOR * common[:, None]
    move = counts[CLASSES + 1:-1] + 1
    start = counts[-1] + 1
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def starting_model(parts: list[np.ndarray], tokens: np.ndarray, states: int = STATES,
                   passes: int = 12) -> Model:
    """A first model from a few runs of tokens, each begun in a state of its own choice."""
    rng = np.random.default_rng(7)
    counts = np.zeros((CLASSES + 1 + states + 1, states))
    for p in parts:
        counts[:CLASSES + 1, rng.integers(states)] += np.bincount(p, minlength=CLASSES + 1)
    counts[CLASSES + 1:-1] = np.eye(states) * 50
    model = model_from(counts, tokens)
    for _ in range(passes if parts else 0):
        model = model_from(expected_counts(model, parts), tokens)
    return model


def classes_of(codes: bytes) -> np.ndarray:
    return (np.frombuffer(codes, "<u4") >> INDEX_BITS).astype(np.int64)


def train(encoded: DataFrame, tokens: np.ndarray, passes: int = 2) -> Model:
    """Baum-Welch over every training text, from a start that a few runs of tokens give."""
    texts = encoded.where(F.col("codes").isNotNull() & ~F.col("held_out"))
    # The class of text ends counts the texts, each of which may end with a shorter run.
    # A share of the runs by hash keeps what tasks send small.
    share = min(1.0, 4 * START_RUNS / max(tokens[CLASSES] + tokens.sum() / RUN, 1))
    width = 4 * RUN
    runs = F.transform(F.sequence(F.lit(0), ((F.octet_length("codes") - 1) / width).cast("int")),
                       lambda i: F.substring(F.col("codes"), i * width + 1, F.lit(width)))
    few = (texts.select("doc_id", F.explode(F.filter(
        runs, lambda r: F.pmod(F.xxhash64("doc_id", r), F.lit(1_000_000_000)) < int(share * 1_000_000_000)))
        .alias("run")).orderBy(F.xxhash64("doc_id", "run")).select("run").limit(START_RUNS).collect())
    model = starting_model([classes_of(r.run) for r in few], tokens)
    names = [f"s{i}" for i in range(len(model.start))]
    for _ in range(passes):
        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + 2 + len(names), len(names)))
            for batch in batches:
                total += expected_counts(model, [classes_of(c) for c in batch[0].to_pylist()])
            kept = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept), *(pa.array(total[kept, i]) for i in range(len(names)))],
                ["row", *names])

        sums = (texts.select("codes")
                .mapInArrow(count, "row long, " + ", ".join(f"{s} double" for s in names))
                .groupBy("row").agg(*(F.sum(s).alias(s) for s in names)).collect())
        counts = np.zeros((CLASSES + 2 + len(names), len(names)))
        for r in sums:
            counts[r[0]] = r[1:]
        model = model_from(counts, tokens)
    return model


def log10_forward(model: Model, parts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each chain of classes, by the scaled forward recursion."""
    if not parts:
        return np.zeros(0)
    lengths = np.array([len(p) for p in parts])
    order = np.argsort(-lengths, kind="stable")
    flat = np.concatenate([parts[i] for i in order])
    ends = np.cumsum(lengths[order])
    first = ends - lengths[order]
    alive = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    total = np.zeros(len(parts))
    now = model.start * model.emit[flat[first]]
    for t, m in enumerate(alive.tolist()):
        if t:
            now = (now[:m] @ model.move) * model.emit[flat[first[:m] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        total[:m] += np.log10(scale)
    out = np.empty(len(parts))
    out[order] = total
    return out


def score_texts(encoded: DataFrame, counts: DataFrame, model: Model, tokens: np.ndarray,
                words: np.ndarray) -> DataFrame:
    """One row per text with its length, known tokens and both scores.

    ``score`` is the model's log10 probability, ``base_score`` that of single
    words by their smoothed counts.  A word that training texts lack has the
    probability of one unseen word of its class.
    """
    all_tokens, all_words = int(tokens.sum()), int(words.sum())
    texts = encoded.where(F.col("codes").isNotNull()).select("block", "doc_id", "held_out", "codes")

    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        codes = totals["code"].to_numpy()
        total = totals["total"].to_numpy()
        classes, index = codes >> INDEX_BITS, codes & ((1 << INDEX_BITS) - 1)
        width = int(index.max()) + 1
        seen = np.zeros((CLASSES + 1) * width, np.int64)
        seen[classes * width + index] = total
        in_class = np.repeat(tokens + words + 1, width)
        word_log = np.log10((seen + 1) / in_class)
        base_log = np.log10((seen + 1) / (all_tokens + all_words + 1))
        parts, known, base, extra = [], [], [], []
        for c in docs["codes"].to_pylist():
            code = np.frombuffer(c, "<u4").astype(np.int64)
            part = code >> INDEX_BITS
            at = part * width + (code & ((1 << INDEX_BITS) - 1))
            parts.append(part)
            known.append(int(np.count_nonzero(seen[at])))
            base.append(float(base_log[at].sum()))
            extra.append(float(word_log[at].sum()))
        return pa.table({
            "doc_id": docs["doc_id"], "held_out": docs["held_out"],
            "n_tokens": pa.array([len(p) for p in parts], pa.int64()),
            "n_known": pa.array(known, pa.int64()),
            "train_tokens": pa.array([all_tokens] * len(parts), pa.int64()),
            "base_score": pa.array(base, pa.float64()),
            "score": pa.array(log10_forward(model, parts) + np.array(extra), pa.float64())})

    schema = (f"doc_id {dict(encoded.dtypes)['doc_id']}, held_out boolean, n_tokens long, "
              "n_known long, train_tokens long, base_score double, score double")
    return (texts.groupBy("block")
            .cogroup(counts.select("block", "code", "total").groupBy("block"))
            .applyInArrow(score, schema))


def score_documents(docs: DataFrame, passes: int = 2) -> DataFrame:
    """Train on the texts that ``held_out`` leaves and score them all.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; other columns are
    ignored.  A null text is an empty one, which holds only its end.  Repeated
    rows are scored one by one, and a table without rows gives none.
    """
    encoded = written(encode_blocks(docs), "encoded-texts")
    counts = written(corpus_counts(encoded), "word-counts")
    tokens, words = class_totals(counts)
    return score_texts(encoded, counts, train(encoded, tokens, passes), tokens, words)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a seventh of them, chosen by id, is not learned from."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs.select("doc_id", "text",
                                       (id_remainder("doc_id", 7) == 2).alias("held_out")))
