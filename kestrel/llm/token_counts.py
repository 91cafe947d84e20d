"""Count the tokens of texts without keeping any.

Texts are taken in groups of about equal bytes.  Long ones are first cut where
no token can lie across: after white space or an ASCII digit.  A group's
distinct pieces between white space go to the tokenizer in batches, again of
about equal bytes, and only the lengths of what it returns are kept.  Counts of
pieces are remembered within a task, up to a fixed size, as most words come up
again and again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table

LIMIT = 2048                    # tokens that a training example may have
GROUP_BYTES = 4_000_000         # texts worked on at once; longer ones are cut
BATCH_BYTES = 250_000           # pieces that go to the tokenizer at once
KNOWN_BYTES = 16_000_000        # pieces whose counts are remembered
SAFE = re.compile(rb"[\t-\r 0-9]")


def cut(text: bytes, longest: int = GROUP_BYTES) -> Iterator[bytes]:
    """Parts of about ``longest`` bytes whose token counts add up to that of ``text``."""
    start = 0
    while len(text) - start > longest and (place := SAFE.search(text, start + longest - 1)):
        yield text[start:place.end()]
        start = place.end()
    yield text[start:]


def balanced(parts: Iterable, size, most: int) -> Iterator[list]:
    """``parts`` in lists, each closed once its sizes add up to ``most``."""
    group, held = [], 0
    for part in parts:
        group.append(part)
        held += size(part)
        if held >= most:
            yield group
            group, held = [], 0
    if group:
        yield group


class Counter:
    """Token counts for a tokenizer that drops white space and keeps digits apart."""

    def __init__(self, vocabulary: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # the task has one core
        self.tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
        self.known: dict[bytes, int] = {}
        self.held = 0

    def _learn(self, words: set[bytes]) -> None:
        self.held += sum(map(len, words))
        for some in balanced(words, len, BATCH_BYTES):
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in some],
                                                     add_special_tokens=False)
            self.known.update(zip(some, map(len, found)))

    def __call__(self, parts: list[bytes]) -> list[int]:
        """Tokens of each part."""
        words = [p.split() for p in parts]
        if self.held > KNOWN_BYTES:
            self.known, self.held = {}, 0
        self._learn(set().union(*words).difference(self.known))
        return [sum(map(self.known.__getitem__, w)) for w in words]


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each row of ``docs (doc_id, text)``.

    ``vocabulary_file`` is a ``tokenizers`` file, read here and sent along; its
    tokenizer must drop white space and keep each digit apart, as a word-level
    vocabulary does.  Special strings in a text count as the tokenizer takes
    them; nothing is added, truncated or padded.  Null and empty texts have no
    tokens.  Texts of any length are counted whole, repeated rows one by one,
    and extra columns are ignored.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or Counter(vocabulary.value)
            texts = [t or b"" for t in batch["text"].to_pylist()]
            totals = [0] * len(texts)
            parts = ((i, part) for i, t in enumerate(texts) for part in cut(t))
            for group in balanced(parts, lambda p: len(p[1]), GROUP_BYTES):
                for (i, _), n in zip(group, counter([part for _, part in group])):
                    totals[i] += n
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document; the vocabulary is in the folder that TOKENIZER_DIR names."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
