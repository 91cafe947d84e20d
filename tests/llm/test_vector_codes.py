"""Vector codes against a plain search over all entries."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


@pytest.mark.parametrize("spread,entries", [(3, 64), (40, 64), (1000, 17), (1, 1)])
def test_masks_find_the_nearest_entry(spread, entries):
    rng = np.random.default_rng(3)
    book, points = rng.integers(-spread, spread + 1, (entries, 4)), rng.integers(-2 * spread, 2 * spread + 1, (3000, 4))
    all_distances = ((points[:, None] - book) ** 2).sum(2)
    best, distance = vector_codes.nearest(points, vector_codes.sliced(book))
    assert (best == all_distances.argmin(1)).all()
    assert (distance == all_distances.min(1)).all()


def plain_codes(rows, parts, rounds=2):
    """The codes of ``(vec_id, vector, label)``, one comparison at a time."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:64]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def assign(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for x in cut:
                groups[assign(p, x[p])[1]].append(x[p])
            for k, xs in groups.items():
                books[p][k] = [sum(c) // len(xs) for c in zip(*xs)]
    sha = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    found = [[assign(p, x[p]) for p in range(parts)] for x in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = Counter()
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    return Counter((i, "".join(f"{k:02x}" for _, k in f), e, by_label[label], sha)
                   for (i, _, label), f, e in zip(kept, found, errors))


def test_codes_match_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], rng.choice([1, 2, None])) for i in range(150)]
    rows = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    rows += [rows[3], rows[3], (3, rows[9][1], 2), (None, rows[5][1], None), (200, None, 1), (201, [0.0] * 7 + [None], 1),
             (-5, [0.0] * 7 + [float("nan")], 2), (-4, [float("-inf")] + [1.0] * 7, 2), (202, [5.0] * 8, 2)]
    shorter = [(500, [0.5] * 4, 1)]         # dropped: not as long as the first one
    vectors = spark.createDataFrame([(*r, "c", "e") for r in rows + shorter], SCHEMA).repartition(3)
    got = Counter(tuple(r) for r in vector_codes.compress(vectors, parts=4).collect())
    assert got == plain_codes(rows, 4)
    assert vector_codes.compress(vectors.limit(0)).count() == 0
    assert vector_codes.compress(vectors.where("embedding is null")).count() == 0


def test_vectors_that_do_not_divide_are_an_error(spark):
    vectors = spark.createDataFrame([(1, [0.5] * 9, 1, "", "")], SCHEMA)
    with pytest.raises(ValueError, match="9 components"):
        vector_codes.compress(vectors, parts=4)
