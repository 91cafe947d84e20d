"""Pack tokenized examples into training sequences of a fixed length.

A sequence has three limits at once: tokens, segments (examples it holds) and
tokens that bear loss.  The next example for a sequence is the one whose
demand, as a vector of the three, has the largest dot product with what is
still free, among those that fit.  Every task packs its own examples a few
thousand at a time, and what does not fill a sequence waits for the next ones.

Texts may be cut: full sequences are cut off first, only the rests are packed,
and a gap that no rest fits is filled with a part of one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table

LENGTH = 1024
SEGMENTS = 128
WAITING = 2048                  # examples among which each choice is made
GAP = 4                         # free tokens for which no text is cut
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0                         # token after each text


class Limits(NamedTuple):
    tokens: int = LENGTH
    segments: int = SEGMENTS
    loss_tokens: int = LENGTH


class Packer:
    """Chooses what goes into each sequence."""

    def __init__(self, limits: Limits) -> None:
        self.limits = np.array(limits, float)

    def fill(self, sizes: np.ndarray, cuttable: bool) -> tuple[list[int], int]:
        """Rows of ``sizes`` (tokens, 1, loss) for one sequence, and how much to cut off the last.

        Zero means that the last one goes in whole.
        """
        free, open_, chosen = self.limits.copy(), np.ones(len(sizes), bool), []
        shares = sizes / self.limits
        while True:
            fits = open_ & (sizes <= free).all(1)
            last = free[1] == 1 and cuttable
            if fits.any() and not last:
                best = int(np.argmax(np.where(fits, shares @ (free / self.limits), -1)))
                chosen.append(best)
                open_[best] = False
                free -= sizes[best]
                continue
            room = int(min(free[0], free[2]))
            if cuttable and free[1] >= 1 and room > (0 if last else GAP):
                large = open_ & (sizes[:, 0] > room)
                if large.any():
                    return [*chosen, int(np.argmax(np.where(large, sizes[:, 0], -1)))], room
                if fits.any():
                    chosen.append(int(np.argmax(np.where(fits, sizes[:, 0], -1))))
            return chosen, 0


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``examples`` with ``sequence_id`` and ``offset``; each stays whole.

    Needs the columns ``tokens`` and ``loss_tokens`` (null: 0).  An example
    that exceeds a limit by itself gets a null sequence.  Existing columns of
    the result's names are replaced, all others stay; repeated rows are packed
    one by one.
    """
    rows = examples.drop("sequence_id", "offset")
    names = rows.columns
    types = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(limits), TaskContext.get().partitionId() << 32
        table = None

        def sequences(table: pa.Table, all_: bool) -> tuple[list[pa.RecordBatch], pa.Table]:
            nonlocal number
            sizes = np.ones((table.num_rows, 3))
            for i, c in ((0, "tokens"), (2, "loss_tokens")):
                sizes[:, i] = table[c].fill_null(0).to_numpy()
            left = np.flatnonzero((sizes <= packer.limits).all(1))
            over = np.setdiff1d(np.arange(len(sizes)), left)
            order, ids, offsets = list(over), [None] * len(over), [None] * len(over)
            while len(left) > (0 if all_ else WAITING // 2):
                chosen, _ = packer.fill(sizes[left], cuttable=False)
                rows_ = left[chosen]
                order += rows_.tolist()
                ids += [number] * len(rows_)
                offsets += (np.cumsum(sizes[rows_, 0]) - sizes[rows_, 0]).astype(int).tolist()
                left, number = np.delete(left, chosen), number + 1
            out = table.take(pa.array(order, pa.int64()))
            out = out.append_column("sequence_id", pa.array(ids, pa.int64()))
            return (out.append_column("offset", pa.array(offsets, pa.int64())).combine_chunks().to_batches(),
                    table.take(pa.array(left, pa.int64())))

        for batch in batches:
            for at in range(0, batch.num_rows, WAITING):
                new = pa.Table.from_batches([batch.slice(at, WAITING)])
                table = new if table is None else pa.concat_tables([table, new])
                if table.num_rows > WAITING:
                    done, table = sequences(table, False)
                    yield from done
        if table is not None and table.num_rows:
            yield from sequences(table, True)[0]

    return rows.select(*(F.col(f"`{n.replace('`', '``')}`") for n in names)).mapInArrow(
        pack, f"{types}, sequence_id long, offset long")


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers.

    ``ranks`` holds the vocabulary of ``vocabulary`` as ranks, which encodes
    about three times as fast; texts with one of its special tokens go through
    the full tokenizer.
    """

    def __init__(self, vocabulary: bytes, ranks: bytes) -> None:
        self.full = tokenizers.Tokenizer.from_buffer(vocabulary)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.full.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


class _Texts:
    """Packs the texts of one task; pieces are (doc, start, ids, tokens of the doc)."""

    def __init__(self, limits: Limits, number: int) -> None:
        self.limits, self.packer, self.number = limits, Packer(limits), number
        self.rests: list[tuple] = []
        self.out: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, full = len(ids) // 4, min(self.limits.tokens, self.limits.loss_tokens)
        for start in range(0, total, full):
            piece = (doc_id, start, ids[4 * start:4 * (start + full)], total)
            if total - start >= full:
                self._close([piece])
            else:
                self.rests.append(piece)
        if len(self.rests) >= WAITING:
            self._pack(self.packer, WAITING // 2)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.out.append((*piece, self.number, offset))
            offset += len(piece[2]) // 4
        self.number += 1

    def _pack(self, packer: Packer, leave: int) -> None:
        sizes = np.ones((len(self.rests), 3))
        sizes[:, 0] = sizes[:, 2] = [len(r[2]) // 4 for r in self.rests]
        left = np.arange(len(self.rests))
        while len(left) > leave and sizes[left, 0].sum() >= packer.limits[0]:
            chosen, cut = packer.fill(sizes[left], cuttable=True)
            rows = left[chosen].tolist()
            pieces = [self.rests[i] for i in rows]
            if cut:
                doc, start, ids, total = pieces[-1]
                pieces[-1] = (doc, start, ids[:4 * cut], total)
                self.rests[rows[-1]] = (doc, start + cut, ids[4 * cut:], total)
                sizes[rows[-1], [0, 2]] -= cut
                chosen = chosen[:-1]
            self._close(pieces)
            left = np.delete(left, chosen)
        self.rests = [self.rests[i] for i in left.tolist()]

    def finish(self) -> None:
        """The last tokens fill sequences whose lengths are powers of two, which need no padding."""
        self._pack(self.packer, 0)
        while self.rests:
            size = 1 << (sum(len(r[2]) // 4 for r in self.rests).bit_length() - 1)
            size = min(size, 1 << (self.limits.tokens.bit_length() - 1))
            pieces, room = [], size
            while self.rests and room and len(pieces) < self.limits.segments:
                doc, start, ids, total = self.rests.pop()
                pieces.append((doc, start, ids[:4 * room], total))
                if len(ids) > 4 * room:
                    self.rests.append((doc, start + room, ids[4 * room:], total))
                room -= len(pieces[-1][2]) // 4
            self._close(pieces)


def pack_texts(docs: DataFrame, tokenizer_dir: str, name: str = "byte_bpe_50k",
               limits: Limits = Limits(segments=LENGTH)) -> DataFrame:
    """Pieces of the texts of ``docs (doc_id, text)`` with their places in sequences.

    Returns ``doc_id, start, ids, doc_tokens, sequence_id, offset``; ``ids``
    holds little-endian 32-bit token ids, and every token of a text, with the
    closing one, is in one piece.  All tokens bear loss, and a sequence may be
    full of texts of one token.  Null and empty texts
    have only the closing token.  Repeated rows are packed one by one, extra
    columns are ignored.  The vocabulary, a bounded file, travels with the job.
    """
    files = []
    for kind in ("json", "tiktoken"):
        with open(os.path.join(tokenizer_dir, f"{name}.{kind}"), "rb") as f:
            files.append(f.read())
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(files))
    end = np.array([END], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, texts, schema = None, _Texts(limits, TaskContext.get().partitionId() << 32), None

        def taken() -> pa.RecordBatch:
            columns = list(zip(*texts.out))
            texts.out = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            encode = encode or Encoder(*vocabulary.value)
            schema = schema or pa.schema([
                batch.schema.field("doc_id"), ("start", pa.int64()), ("ids", pa.binary()),
                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                texts.add(doc_id, encode(text.as_py() or "") + end)
                if len(texts.out) >= 2000:
                    yield taken()
        texts.finish()
        if texts.out:
            yield taken()

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents; the vocabulary is in the folder that TOKENIZER_DIR names."""
    pieces = pack_texts(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
