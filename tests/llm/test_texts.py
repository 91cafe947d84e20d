"""Scores, languages, URLs, personal data, packing and sharding on small made-up tables."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from kestrel.llm import hidden_markov as hmm
from kestrel.llm import languages, packing, personal_data, sharding, urls
from pyspark.sql import functions as F
from rows import no_docs, odd_docs


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    start, move = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2)
    model = hmm.Model(start, move, rng.random((5, 2)))
    texts = [np.array([0, 3, 4]), np.array([2]), np.array([1, 1, 0, 4])]

    def total(text):
        paths = [(p,) for p in range(2)]
        for _ in text[1:]:
            paths = [(*p, s) for p in paths for s in range(2)]
        return sum(start[p[0]] * np.prod([move[a, b] for a, b in zip(p, p[1:])])
                   * np.prod([model.emit[w, s] for w, s in zip(text, p)]) for p in paths)

    assert np.allclose(hmm.log10_forward(model, texts), [np.log10(total(t)) for t in texts])


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(1)
    parts = [np.append(rng.integers(0, 9, 40) + 9 * (i % 2), hmm.CLASSES) for i in range(60)]
    tokens = np.bincount(np.concatenate(parts), minlength=hmm.CLASSES + 1).astype(float)
    first = hmm.starting_model(parts, tokens, states=3, passes=1)
    last = hmm.starting_model(parts, tokens, states=3, passes=10)
    counts = hmm.expected_counts(last, parts)
    assert np.isclose(counts[:hmm.CLASSES + 1].sum(), tokens.sum())
    assert hmm.log10_forward(last, parts).sum() > hmm.log10_forward(first, parts).sum()


def test_cutting_texts_into_runs_changes_no_count():
    rng = np.random.default_rng(5)
    start, move = rng.dirichlet([1] * 3), rng.dirichlet([2] * 3, 3)
    model = hmm.Model(start, move, rng.random((hmm.CLASSES + 1, 3)))
    texts = [rng.integers(0, 30, n) for n in (1, hmm.RUN, hmm.RUN + 1, 3 * hmm.RUN + 7)]
    want = np.zeros((hmm.CLASSES + 5, 3))
    for text in texts:
        seen = model.emit[text]
        forward, later = [start * seen[0]], [np.ones(3)]
        for now in seen[1:]:
            forward.append(forward[-1] / forward[-1].sum() @ move * now)
        for now in seen[:0:-1]:
            back = move @ (now * later[-1])
            later.append(back / back.sum())
        later.reverse()
        beliefs = np.array([f * b / (f @ b) for f, b in zip(forward, later)])
        np.add.at(want, text, beliefs)
        want[-1] += beliefs[0]
        for before, now, after in zip(forward, seen[1:], later[1:]):
            both = before[:, None] * move * (now * after)
            want[hmm.CLASSES + 1:-1] += both / both.sum()
    found = hmm.expected_counts(model, texts)
    assert np.isclose(found[-1].sum(), len(texts))
    assert np.isclose(found[hmm.CLASSES + 1:-1].sum(), sum(len(t) - 1 for t in texts))
    assert np.allclose(found, want, atol=1e-4)


def test_long_texts_alone_give_states_that_differ(spark):
    rng = random.Random(2)
    topics = [[f"{t}{i}" for i in range(30)] for t in "ab"]
    texts = [" ".join(w for part in range(20) for w in rng.choices(topics[part % 2], k=300)) for _ in range(6)]
    docs = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)],
                                 "doc_id long, text string, held_out boolean")
    encoded = hmm.encode_blocks(docs).cache()
    tokens, _ = hmm.class_totals(hmm.corpus_counts(encoded))
    model = hmm.train(encoded, tokens)
    alike = hmm.starting_model([], tokens)
    parts = [hmm.classes_of(r.codes) for r in encoded.where("codes is not null").collect()]
    gain = hmm.log10_forward(model, parts).sum() - hmm.log10_forward(alike, parts).sum()
    assert gain > 0.2 * sum(map(len, parts))


def test_text_scores_of_odd_rows(spark):
    docs, rows = odd_docs(spark)
    docs = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False)))
    got = hmm.score_documents(docs).collect()
    assert len(got) == len(rows)
    train = Counter()
    for i, t in rows:
        if i is None or i % 5 != 2:
            train.update([*(t or "").split(), None])
    total, kinds = sum(train.values()), len(train)
    texts = defaultdict(list)
    for i, t in rows:
        tokens = [*(t or "").split(), None]
        texts[i].append((len(tokens), sum(train[w] > 0 for w in tokens),
                         round(sum(np.log10((train[w] + 1) / (total + kinds + 1)) for w in tokens), 4)))
    found = defaultdict(list)
    for r in got:
        assert r.train_tokens == total and r.score < 0
        found[r.doc_id].append((r.n_tokens, r.n_known, round(r.base_score, 4)))
    assert {i: sorted(x) for i, x in found.items()} == {i: sorted(x) for i, x in texts.items()}
    assert hmm.score_documents(no_docs(spark).withColumn("held_out", F.lit(False))).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    common = {"en": "the of and with that this from which were their", "de": "der und nicht mit einer auch sich werden",
              "fr": "les des une dans pour avec nous cette vous"}
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=rng.randint(3, 80))), lang)
            for i, lang in enumerate(list(common) * 60)]
    known = spark.createDataFrame(rows[:120], "doc_id long, text string, lang string")
    model = languages.fit(known)
    odd = [(900, None, "en"), (901, "", None), (902, "123 !?", None), (903, "其他語言的文字" * 60, None), (904, "THE", None)]
    docs = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in languages.predict(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[120:]) >= 58
    assert not any(got[i].rejected for i, _, _ in rows[120:])
    assert [got[i].lang_pred for i in (900, 901, 902, 904)] == ["und", "und", "und", "en"]
    assert [got[i].rejected for i in (900, 901, 902, 903, 904)] == [True, True, True, True, False]
    assert languages.fit(known.limit(0)) is None
    assert {r.lang_pred for r in languages.predict(docs, None).collect()} == {"und"}
    assert languages.predict(docs.limit(0), model).count() == 0


def test_a_language_without_labels_is_rejected_in_the_same_script(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text rlike '[a-z]'")
    new = F.col("doc_id") % 4 == 1
    for left_out in ("en", "fr"):
        model = languages.fit(docs.where(~new & (F.col("lang") != left_out)))
        got = languages.predict(docs.where(new), model).select("lang", "rejected").collect()
        strange = [r.rejected for r in got if r.lang == left_out]
        assert sum(strange) >= 0.9 * len(strange) > 0
        assert not any(r.rejected for r in got if r.lang != left_out)


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(8)
    texts = {lang: [" ".join(rng.choices(common.split(), k=40)) for _ in range(20)] for lang, common in
             {"en": "the of and with that this from which", "de": "der und nicht mit einer auch sich"}.items()}
    rows = spark.createDataFrame([(t, lang) for lang in texts for t in texts[lang]], "text string, lang string")
    many = rows.where("lang = 'de'").crossJoin(spark.range(20_000)).select("text", "lang")
    once, copied = languages.fit(rows), languages.fit(rows.where("lang = 'en'").union(many))
    assert copied.languages == once.languages
    assert np.allclose(copied.weights, once.weights) and np.allclose(copied.centroids, once.centroids, atol=1e-5)


def test_urls_follow_rules_then_the_classifier(spark):
    rows = [("http://WWW.Example.com/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
            ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
            ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
            ("x://shop.net/fr/a#b", "shop.net", "/fr/a", "net/fr/", "block"),
            ("http://library.example.org", "library.example.org", "", None, "allow"),
            ("http://casino-bonus.example.org/en/5://x", "casino-bonus.example.org", "/en/5://x", None, "block"),
            ("no address", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")]
    pages = spark.createDataFrame([(i, r[0], "old") for i, r in enumerate(rows)], "page_id int, url string, rule string")
    model = urls.fit(urls.labelled_urls(spark))
    out = urls.judge_urls(pages, model)
    got = {r.page_id: (r.url, r.host, r.path, r.rule, r.verdict) for r in out.collect()}
    assert got == dict(enumerate(rows))
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
    own = urls.judge_urls(urls.labelled_urls(spark), model, rules=()).collect()
    assert sum((r.verdict == "block") == (r.blocked == 1) for r in own) >= 0.95 * len(own)


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0

    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(d) <= 19 and luhn(d), "phone": 9 <= len(d) <= 15}[kind]:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(out))


def test_personal_data_matches_plain_patterns(spark):
    # All names, numbers and addresses are made up for the test.
    rng = random.Random(6)
    pieces = ["a.b@c.de", "@", ".", " ", "-", "+1 (743) 555-3824", "4111 1111 1111 1111", "10.0.0.256", "1.2.3.4", "é",
              "5500005555555559", "+", "(", "x_y@z", "@q.r", "12", "😀", "\n", "000001.2.3.4.5"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "a" * 200_000, "1" * 100_000, "a@b" + ".c" * 20_000, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = personal_data.find_personal_data(docs)
    base = F.filter("personal_data", lambda s: s["kind"].isin(*PLAIN))
    got = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.listed(base).alias("spans")).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_checksums_and_context_decide(spark):
    # Made-up numbers; the first account number is a published example.
    texts = ["GB82 WEST 1234 5698 7654 32 is it", "GB83 WEST 1234 5698 7654 32 is not", "phone: 743-555-3824",
             "part 743-555-3824", "SSN 123-45-6789", "lot 123-45-6789"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: [s.kind for s in r.personal_data] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {0: ["iban"], 1: [], 2: ["local_phone"], 3: [], 4: ["social_security"], 5: []}


def test_account_numbers_end_where_their_country_says(spark):
    # Published examples of account numbers, in made-up sentences.
    numbers = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947",
               "FR14 2004 1010 0505 0001 3M02 606"]
    after = [" Please pay", " BIC COBADEFFXXX", " 2024 was", " A", ".", "", " DE89370400440532013000"]
    texts = [(n, n + a) for n in numbers for a in after]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data if s.kind == "iban"]
           for r in personal_data.find_personal_data(docs).collect()}
    assert got == {i: [("iban", 0, len(n))] + [("iban", len(n) + 1, len(t))] * t[len(n):].startswith(" DE")
                   for i, (n, t) in enumerate(texts)}


def test_context_counts_on_both_sides(spark):
    # Made-up numbers.
    texts = ["743-555-3824 (phone)", "123-45-6789 is my SSN", "743-555-3824 " + "x" * 40 + " phone"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: [s.kind for s in r.personal_data] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {0: ["local_phone"], 1: ["social_security"], 2: []}


def test_packed_texts_give_back_every_token(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs, rows = odd_docs(spark, [(300, "before <|endoftext|> after"), (301, "日本語 " * 50)])
    full = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_texts(docs.coalesce(2), folder).collect()
    texts = defaultdict(list)
    for i, t in rows:
        texts[i].append([*full.encode(t or "", add_special_tokens=False).ids, 0])
    held, sequences = defaultdict(Counter), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert any(len(t) == p.doc_tokens and t[p.start:p.start + len(ids)] == ids for t in texts[p.doc_id])
        held[p.doc_id].update(ids)
        sequences[p.sequence_id].append((p.offset, len(ids)))
    assert held == {i: sum(map(Counter, t), Counter()) for i, t in texts.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end >= 1020 or end.bit_count() == 1
    assert packing.pack_texts(no_docs(spark), folder).count() == 0


def test_very_short_texts_leave_no_padding(spark):
    docs = spark.createDataFrame([(i, "a" * (i % 3)) for i in range(5000)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_texts(docs, os.environ["TOKENIZER_DIR"]).collect()
    filled = Counter()
    for p in pieces:
        filled[p.sequence_id] += len(p.ids) // 4
    assert all(n == 1024 or n.bit_count() == 1 for n in filled.values())


def test_examples_stay_whole_within_all_limits(spark):
    rng = random.Random(9)
    rows = [(i, n := rng.randint(1, 700), rng.randint(0, n)) for i in range(3000)] + [(-1, 2000, 0), (-2, None, None)]
    examples = spark.createDataFrame(rows, "id int, tokens int, loss_tokens int").coalesce(1)
    limits = packing.Limits(1024, 6, 600)
    small = examples.where("loss_tokens <= 600 or loss_tokens is null")
    got = packing.pack_examples(small, limits).collect()
    assert {r.id for r in got if r.sequence_id is None} == {-1}
    sums = defaultdict(lambda: np.zeros(3))
    for r in sorted((r for r in got if r.id != -1), key=lambda r: (r.sequence_id, r.offset, r.tokens or 0)):
        assert r.offset == sums[r.sequence_id][0]
        sums[r.sequence_id] += (r.tokens or 0, 1, r.loss_tokens or 0)
    assert len(got) == small.count()
    assert all((s <= limits).all() for s in sums.values())
    assert sum(s[0] for s in sums.values()) / len(sums) > 0.85 * 1024


@pytest.mark.parametrize("good,bad,draws", [(3, 4, 2), (5_000_000_000, 9_000_000_000, 4_000_000_000)])
def test_hypergeometric_draws_have_the_right_mean(good, bad, draws):
    rng = np.random.default_rng(0)
    mean = good * draws / (good + bad)
    spread = (mean * bad / (good + bad) * (good + bad - draws) / (good + bad - 1)) ** 0.5
    got = [sharding.hypergeometric(rng, good, bad, draws) for _ in range(30)]
    assert abs(np.mean(got) - mean) < 4 * spread / 30 ** 0.5


def test_shards_have_exact_sizes_and_lose_no_row(spark):
    docs, rows = odd_docs(spark)
    got = sharding.shuffle_into_shards(docs.repartition(3), shards=5).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter((i, t, "s") for i, t in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(no_docs(spark)).count() == 0


def test_matrix_has_both_sums():
    parts, shards = np.array([5, 0, 9, 1]), np.array([4, 4, 4, 3])
    draws = np.array([sharding.communication_matrix(parts, shards, np.random.default_rng(i)) for i in range(400)])
    assert (draws.sum(2) == parts).all() and (draws.sum(1) == shards).all()
    assert np.allclose(draws.mean(0), np.outer(parts, shards) / 15, atol=0.25)


def test_crc_of_ids_counts_null_as_empty(spark):
    from kestrel.llm.tables import id_remainder

    docs = spark.createDataFrame([(12,), (None,)], "doc_id long")
    assert [r[0] for r in docs.select(id_remainder("doc_id", 7)).collect()] == [zlib.crc32(b"12") % 7, 0]
