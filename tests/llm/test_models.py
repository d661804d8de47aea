"""Language model, phrases and whitening against plain Python on small made-up tables."""
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gambit.llm import language_model, phrases, whitening
from gambit.llm.training_rows import fold


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def tokens(text):
    return re.findall("[^\\x20\\x09-\\x0D]+", lower(text)) + [None]


def made_up_texts(n, seed=1):
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "The", "of", "a", "É", "é", "ox", "cat", "dog", "sat", "on", "x" * 40])
    return [rng.choice([" ", "\t", "\n", ", "]).join(word() for _ in range(rng.choice([0, 1, 2, 30, 200]))) for _ in range(n)]


class PlainModel:
    """The model's probabilities worked out from dictionaries, for any context length."""

    def __init__(self, texts, order):
        self.order, self.count = order, Counter()
        for t in texts:
            for size in range(1, order + 1):
                self.count.update(tuple(t[i:i + size]) for i in range(len(t) - size + 1))
        self.all = sum(len(t) for t in texts)
        self.distinct = sum(len(g) == 1 for g in self.count)

    def chance(self, word, context):
        if not context:
            return (self.count[(word,)] + 0.5) / (self.all + 0.5 * (self.distinct + 1))
        prior = language_model.PRIOR_WORDS
        return (self.count[(*context, word)] + prior * self.chance(word, context[1:])) / (self.count[context] + prior)

    def score(self, t, order):
        return sum(math.log10(self.chance(w, tuple(t[max(0, i - order + 1):i]))) for i, w in enumerate(t))


def test_texts_are_scored_like_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 5000)  # several blocks and buckets
    texts = [*made_up_texts(150), None, "", " \n", "never seen before", "the cat"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash")], "doc_id long, text string, n_tokens string")
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    words = [tokens(t) for t in texts]
    for order in (1, 2, 3):
        model = PlainModel([w for i, w in enumerate(words) if not held(i)] + [words[0]] * (not held(0)), order)
        got = language_model.score_texts(docs, fold("doc_id", 5) == 1, order).collect()
        assert len(got) == len(texts) + 1
        for r in got:
            own = words[r.doc_id]
            assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(own), model.all)
            assert r.n_known == sum(model.count[(w,)] > 0 for w in own)
            assert math.isclose(r.base_score, model.score(own, 1), rel_tol=1e-9)
            assert math.isclose(r.score, model.score(own, order), rel_tol=1e-9)
    model = PlainModel(words, 3)  # after any context, all words and an unknown one have a chance of one together
    known = [g[0] for g in model.count if len(g) == 1]
    for context in ((), ("the",), ("the", "cat"), ("never",)):
        assert math.isclose(sum(model.chance(w, context) for w in [*known, "unknown"]), 1)


def test_scoring_without_texts_or_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].score) == (3, 0, 0, 0.0)
    assert got[None].n_tokens == 1


def test_held_out_documents_are_likelier_with_context(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = language_model.document_scores(spark, folder).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > 0.97 * rows[1]


def plain_phrases(rows, least, top):
    """Every phrase of every language, counted and scored one by one."""
    count, words = {}, Counter()
    for lang, text in rows:
        own = count.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lower(text)):
            found = re.findall("[^\\x20\\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                own.update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, own in count.items():
        candidates = {g: a for g, a in own.items() if len(g) > 1 and a >= least}
        longer = Counter()
        for g, a in candidates.items():
            if len(g) == 3:
                for part in (g[:2], g[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for g, a in candidates.items():
            if not longer[g] or 100 * longer[g] < 50 * a:
                cuts = [(1000000 * a * a // (own[g[:k]] * own[g[k:]]), k, own[g[:k]], own[g[k:]]) for k in range(1, len(g))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(g).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], start=1)]
    return sorted(result)


def test_the_automaton_takes_few_bytes_for_each_arc():
    rng = np.random.default_rng(3)
    grams = language_model.Grams([" ".join(map(str, rng.integers(0, 20_000, 100_000)))], 2)
    counts = [np.ones(len(d), np.int64) for d in grams.distinct]
    tracemalloc.start()
    automaton = language_model.Automaton(grams, counts, 100_001, 20_000)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60 * sum(map(len, counts)) and automaton.words == len(grams.distinct[0])


def test_phrases_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_CHARS", 3000)
    monkeypatch.setattr(phrases, "BUCKET_CHARS", 8000)
    rows = [(("en", "de", None, "und")[i % 4], t) for i, t in enumerate(made_up_texts(300, 2))]
    rows += [("en", None), ("fr", ""), ("fr", "..!?"), ("en", "new york city, " * 400), ("en", "New York\tis " * 500), ("es", "a b " * 9)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    for least, top in ((10, 2000), (3, 7)):
        got = [tuple(r) for r in phrases.mine_phrases(docs, least, top).collect()]
        assert sorted(got) == plain_phrases(rows, least, top)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_vectors_are_whitened(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    x[:120] = x[0]  # a large group of copies
    odd = [(1000, None), (1001, []), (1002, [None] + [1.0] * 5), (1003, [float("nan")] * 6), (1004, [float("inf")] * 6), (1005, [1.0, 2.0])]
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + [(*o, 1) for o in odd], "vec_id long, embedding array<double>, n int")
    whole = np.floor(x * 64).astype(int) + 1_000_000
    for weigh_copies in (True, False):
        fit = whole if weigh_copies else np.unique(whole, axis=0)
        values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
        want = (whole - fit.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        got = whitening.whiten_vectors(docs, 4, weigh_copies).toPandas()
        assert len(got) == 300 * 4 and (got["n"] == len(fit)).all() and (got["identity_error"] < 1e-9).all()
        table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
        assert np.allclose(np.abs((table * want).sum(0)), (want**2).sum(0))
        assert np.allclose(table * np.sign((table * want).sum(0)), want)
        share = got.groupby("component")["explained"].first().to_numpy()
        assert np.allclose(share, values[::-1][:4] / values.sum())
        exact = {i: sum((len(fit) * int(v) - int(s)) ** 2 for v, s in zip(row, fit.sum(0))) for i, row in enumerate(whole)}
        assert all(int(d) == exact[i] for i, d in zip(got["vec_id"], got["deviation"]))
    assert whitening.whiten_vectors(docs.limit(0)).count() == 0
    assert whitening.whiten_vectors(docs.where("vec_id < 120")).count() == 0


def test_merged_stripes_are_dealt_to_small_buckets(spark, monkeypatch):
    seen, count = [], phrases.count_phrases
    monkeypatch.setattr(phrases, "common_prefixes", lambda texts, chars: np.zeros(0, np.uint64))
    monkeypatch.setattr(phrases, "count_phrases", lambda texts, buckets, *rest: seen.append(buckets) or count(texts, buckets, *rest))
    docs = spark.createDataFrame([("en",)], "lang string").withColumn("text", F.expr("repeat('red fox. ', 1000000)"))
    row, = phrases.mine_phrases(docs).collect()
    assert (row.phrase, row.a, row.n) == ("red fox", 1_000_000, 2_000_000) and seen == [3]
