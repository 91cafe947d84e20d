"""Token counts against the tokenizer's own, text by text."""

import os
import random

import pytest
import tokenizers

from kestrel.llm import token_counts
from rows import no_docs, odd_docs


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_texts(n):
    """Made-up texts out of pieces that tokenizers treat in ways of their own."""
    rng = random.Random(5)
    pieces = ["Hello", "it's", "'", "s", " ", "\n", "\t", " ", " ", "\x1c", "\x85", "1", "2024", "é", "́", "é", "<|endoftext|>",
              "<|startoftext|>", "<|", "...", "日本語", "ΑΣ", "Σ", "😀", "don't", "x" * 50, "​", "½", "=", "̸"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(n)]


def test_counts_are_those_of_the_tokenizer(spark, vocabulary):
    texts = mixed_texts(400)
    docs, rows = odd_docs(spark, [(1000 + i, t) for i, t in enumerate(texts)])
    plain = tokenizers.Tokenizer.from_file(vocabulary)
    expected = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    got = [tuple(r) for r in token_counts.count_tokens(docs, vocabulary).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert token_counts.count_tokens(no_docs(spark), vocabulary).count() == 0


def test_cuts_lose_no_token(vocabulary):
    with open(vocabulary, "rb") as f:
        counter = token_counts.Counter(f.read())
    for text in [*mixed_texts(300), "a" * 500, "ab1" * 300, ""]:
        parts = list(token_counts.cut(text.encode(), 20))
        assert b"".join(parts) == text.encode()
        assert sum(counter(parts)) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_forgetting_counts_changes_nothing(vocabulary, monkeypatch):
    with open(vocabulary, "rb") as f:
        counter = token_counts.Counter(f.read())
    parts = [t.encode() for t in mixed_texts(50)]
    once = counter(parts)
    monkeypatch.setattr(token_counts, "KNOWN_BYTES", 0)
    assert [counter([p])[0] for p in parts] == once
