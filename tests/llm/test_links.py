"""Document and embedding links against brute force on small tables."""
import random

import numpy as np
from pyspark.sql import functions as F

from gambit.llm import components as graph
from gambit.llm.embedding_index import link_vectors
from gambit.llm.ngram_join import PrefixTree, link_documents, rarest_first


def components(ids, linked):
    """Smallest id reachable from each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def shingles(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    k = min(n, len(words))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()


def made_up_documents():
    """Invented texts: families of edited copies, short ones, empty ones and nulls."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(4))
    rows, i = [], 0
    for family in range(30):
        base = [word() for _ in range(rng.choice([3, 5, 8, 30, 90, 300]))]
        for _ in range(rng.choice([1, 2, 6])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                text[rng.randrange(len(text))] = word()
            rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
            i += 1
    return rows + [(i, None), (i + 1, ""), (i + 2, " \n\t "), (i + 3, "One"), (i + 4, "oNE"), (i + 5, "one two")]


def test_components_of_a_graph_of_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_EDGES", 40)
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(60)] + [(500, 501 + i) for i in range(70)] + [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(150)]
    edges += [(7, 7), (b := 900, a := 800), (a, b)]
    got = {r["id"]: r["component_id"] for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    ids = {i for e in edges for i in e if e[0] != e[1]}
    assert got == components(ids, edges)
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_document_links_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("clash"))
    for n, percent in ((4, 85), (5, 80)):
        sets = {i: shingles(t, n) for i, t in rows}
        linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                  and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = components(sets, linked)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(docs, n, percent).collect()}
        assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_short_texts_link_with_one_word_more(spark):
    rows = []
    for n in range(8, 45):
        for k in range(3):
            text = " ".join(f"w{n}x{k}x{i}" for i in range(n))
            rows += [(len(rows), text), (len(rows) + 1, text + " more")]
    got = link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i, _ in rows}


def test_no_documents(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_tree_connects_what_brute_force_links():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(40):
        base = rng.integers(0, 1 << 40, rng.integers(5, 80)).astype(np.uint64)
        for _ in range(6):
            s = base.copy()
            s[rng.integers(0, len(s), rng.integers(0, 1 + len(s) // 8))] = rng.integers(0, 1 << 40)
            sets.append(np.unique(s))
    tree = PrefixTree(85)
    for s in sets:
        tree.add(s)
    linked = [(i, j) for i in range(len(sets)) for j in range(i)
              if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
    assert components(range(len(sets)), linked) == components(range(len(sets)), tree.links)


def test_sets_are_compared_with_few_others(monkeypatch):
    """Sets in a chain of slight overlaps, and copies of one set, cost a few comparisons each."""
    compared = []
    walk = PrefixTree._walk
    monkeypatch.setattr(PrefixTree, "_walk", lambda tree, i, s, sets: compared.append(len(sets)) or walk(tree, i, s, sets))
    chain = [np.arange(20 * i, 20 * i + 24, dtype=np.uint64) for i in range(2000)]
    copies = [np.append(np.arange(100_000, 100_100, dtype=np.uint64), np.uint64(200_000 + i)) for i in range(500)]
    tree = PrefixTree(85)
    for s in rarest_first(chain + copies):
        tree.add(s)
    assert len(tree.links) == 499 and {i >= 2000 for link in tree.links for i in link} == {True}
    assert sum(compared) < 5 * len(chain + copies)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(120):
        base = rng.normal(size=16)
        for _ in range(rng.integers(1, 5)):
            rows.append((len(rows), (base + rng.normal(size=16) * rng.choice([0, 0.05, 0.3])).tolist(), i % 3))
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] + [1.0] * 15, 1), (1003, rows[0][1], None),
           (1004, [None] + [1.0] * 15, 1), (1005, [1.0, 2.0], 1)]
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hit = (x @ x.T >= 0.93) & (np.array([r[2] for r in rows])[:, None] == [r[2] for r in rows])
    np.fill_diagonal(hit, False)
    want = components(range(len(rows)), list(zip(*map(lambda v: v.tolist(), np.nonzero(hit)))))
    got = {r["vec_id"]: r for r in link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    assert len(got) == len(rows) + len(odd)
    for i in range(len(rows)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (hit[i].sum(), want[i], want[i] == i)
    for i, *_ in odd:
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)


def test_one_large_group_hides_no_other_links(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=16)
    x = [base + rng.normal(size=16) * 1e-3 for _ in range(4000)]
    for _ in range(60):
        other = rng.normal(size=16)
        x += [other, other + rng.normal(size=16) * 0.2]
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()
    assert {r["vec_id"]: r["n_links"] for r in got} == dict(enumerate((unit @ unit.T >= 0.93).sum(1) - 1))
