"""Exact copies, near copies, repeated lines and benchmark passages against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from kestrel.llm import components, contamination, exact_copies, simhash
from rows import SCHEMA, no_docs, odd_docs, words


def test_exact_copies_keep_the_largest_id(spark):
    docs, rows = odd_docs(spark)
    got = exact_copies.copy_decisions(docs).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    assert len(got) == len(rows)
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_sha[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(dict.fromkeys(by_sha, 1))


def test_without_copies_returns_whole_rows(spark):
    docs, rows = odd_docs(spark)
    out = exact_copies.without_copies(docs)
    assert out.columns == docs.columns
    assert sorted((r.text or "") for r in out.collect()) == sorted({t or "" for _, t in rows})
    once = docs.where("doc_id is not null").dropDuplicates(["doc_id"])       # ids that do not repeat
    kept = {t or "": i for i, t in sorted((i, t) for i, t in dict(r for r in rows if r[0] is not None).items())}
    assert {r.text or "": r.doc_id for r in exact_copies.without_copies(once).collect()} == kept
    assert exact_copies.without_copies(no_docs(spark)).count() == 0
    assert exact_copies.copy_decisions(no_docs(spark)).count() == 0


@pytest.mark.parametrize("kinds", [1, 50, 100_000])
def test_filters_merge_without_loss(kinds):
    rng = np.random.default_rng(1)
    prints = rng.choice(rng.integers(0, 1 << exact_copies.REST_BITS, kinds).astype(np.uint64), 20_000)
    parts = [exact_copies.merge(p, np.ones(len(p), np.int64)) for p in np.array_split(prints, 7)]
    filters = [exact_copies.packed(*p) for p in parts]
    opened = [exact_copies.unpacked(*f) for f in filters]
    assert all((a == b).all() for p, q in zip(parts, opened) for a, b in zip(p, q))
    values, counts = exact_copies.merge(*(np.concatenate(x) for x in zip(*opened)))
    assert dict(zip(values.tolist(), counts.tolist())) == Counter(prints.tolist())


def plain_fingerprint(text):
    w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not w:
        return 0
    grams = [b" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over fingerprints at most three bits apart."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(5)
    base = words(rng, 400).split()
    edited = []
    for i in range(60):
        w = list(base)
        for _ in range(rng.randint(0, 4)):
            w[rng.randrange(len(w))] = "changed"
        edited.append((100 + i, " ".join(w)))
    docs, rows = odd_docs(spark, edited)
    prints = [plain_fingerprint(t) for _, t in rows]
    group = plain_components(prints)
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None)
             for g in set(group)}
    expected = Counter((i, p, least[g]) for (i, _), p, g in zip(rows, prints, group))
    got = Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in simhash.near_copy_groups(docs).collect())
    assert got == expected
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_copy_groups(no_docs(spark)).count() == 0


def test_shard_tree_joins_like_all_pairs():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 62, 5).astype(np.uint64)
    prints = np.unique([c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))))
                        for c in centre for _ in range(120)]).astype(np.uint64)
    rng.shuffle(prints)
    tree = simhash.Shard(prints, 3)
    tree.join()
    plain = plain_components(prints.tolist())
    roots = [tree._root(i) for i in range(len(prints))]
    assert len(prints) > simhash.LEAF
    assert len(set(zip(roots, plain))) == len(set(roots)) == len(set(plain))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    got = components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}
    assert len(got) == 203


def plain_repeats(docs, least=10, common=10):
    """Places ``(id, text, start, end)`` of the lines to remove, by comparing everything with everything."""
    places, runs = defaultdict(list), defaultdict(list)
    for doc, text in docs:
        own, start = [], 0
        for line in (text or "").splitlines(keepends=True):
            key = " ".join(line.lower().split()).strip(" .,;:!?-\"'")
            if key:
                own.append(((doc is not None, doc or 0, xxhash_of(text), start), start + len(line), key, len(line.split())))
            start += len(line)
        for line in own:
            places[line[2]].append(line)
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                size = sum(u[3] for u in own[a:b])
                forward = own[a][3] < least <= size and size - own[b - 1][3] < least
                backward = own[b - 1][3] < least <= size and size - own[a][3] < least
                if forward or backward:
                    runs[tuple(u[2] for u in own[a:b])].append(own[a:b])
    in_runs = {u[0] for found in runs.values() if len(found) > 1 for run in found
               if run[0][0] != min(r[0][0] for r in found) for u in run}
    gone = set()
    for key, found in places.items():
        for place, end, _, size in found:
            holders = len({p[:3] for p, *_ in found})
            if place != min(found)[0] and (size >= least or holders >= common or place in in_runs):
                gone.add((place[1] if place[0] else None, place[2], place[3], end))
    return gone


def xxhash_of(text):
    """The hash of a text as Spark has it: a signed long."""
    return int.from_bytes(xxhash.xxh64(text.encode(), 42).digest(), "big", signed=True)


def plain_hits(text, items, width=10):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = split(text), set(), set()
    for item, t in items:
        w = split(t)
        for i in range(max(len(w) - width + 1, 1) if w else 0):
            window = w[i:i + width]
            for j in range(len(doc) - len(window) + 1):
                if doc[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item))
    return len(hit), sorted(found)


def test_benchmark_passages_match_a_plain_search(spark):
    rng = random.Random(8)
    items = [(i, words(rng, 25)) for i in range(12)] + [(30, "Éa b"), (31, None), (32, ""), (33, "a a a a a a a a a a a a")]
    items.append((34, items[0][1]))
    extra = [(100 + i, f"{words(rng, 5)}, {' '.join(t.split()[3:3 + n])}! {words(rng, 4)}".upper())
             for i, (_, t) in enumerate(items[:12]) for n in (9, 12)]
    extra += [(200, "x éa b"), (201, "x Éa, B y"), (202, "a " * 30), (203, items[2][1] + " " + items[2][1])]
    docs, rows = odd_docs(spark, extra)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.n_hit, tuple(r.item_ids)) for r in contamination.benchmark_overlap(docs, table).collect()}
    expected = {(i, n, tuple(ids)) for i, t in rows for n, ids in [plain_hits(t, items)] if n}
    assert got == expected and len(got) > 10
    kept = contamination.without_benchmark(docs, table)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not plain_hits(t, items)[0] for _, t in rows)
    assert contamination.without_benchmark(docs, table.limit(0)).count() == len(rows)
    assert contamination.without_benchmark(no_docs(spark), table).count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_blocks_of_windows_find_the_same(spark, block):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m", "", "", "", "")], SCHEMA).selectExpr(
        "doc_id", "text", "xxhash64(text) text_hash")
    items = spark.createDataFrame([(1, "b c d e f g h i j k l m")], "item_id long, text string")
    windows = contamination.rarest_words(docs, contamination.item_windows(items), max(block, 5))
    assert contamination.window_hits(docs, windows, block).count() == 3
