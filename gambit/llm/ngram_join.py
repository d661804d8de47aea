"""Link documents whose word n-gram sets overlap, with a prefix tree.

Sets that may be alike are brought together, their n-grams ordered from rare to
frequent, and stored in a prefix tree. Each new set walks only the branches of
sets that share one of its first elements: what it shares with a common
beginning is counted a single time for all sets below, and a branch is left as
soon as the elements still to come cannot lift the overlap to the threshold.

One tree over a whole corpus would be one task, so sets are dealt out first:
documents that share a mark meet in one group. A mark is the hash of the first
``MARK_ELEMENTS`` elements of a set under one of ``MARKS`` orders or, for sets
of many elements, within one of ``MARKS`` stretches of the hash range. In small
sets a few elements more or less change the first five too often, so there the
first two make a mark. At a similarity of 0.8 two sets miss each other in all
marks with a chance below 1e-6, at 0.85 below 1e-8; equal sets always meet.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import session
from gambit.llm.components import connected_components
from gambit.llm.text_hash import mix, shingle_set, words_by_text
from gambit.sources.tables import read_table

MARKS = 40
MARK_ELEMENTS, SMALL_MARK_ELEMENTS = 5, 2
#: Sets of fewer elements have small marks, sets of more the others; between the two, both.
SOME_ELEMENTS, SMALL_ELEMENTS = 24, 32
#: Sets of fewer elements are marked under several orders, sets of more by stretches;
#: between the two, both ways, so that alike sets on either side share a way.
MANY_ELEMENTS, FEW_ELEMENTS = 512, 1024
#: Elements of all sets that one tree holds; larger groups are compared block by block.
TREE_ELEMENTS = 1_000_000

_EDGES = np.array([(i << 64) // MARKS for i in range(1, MARKS)], dtype=np.uint64)
_ORDERS = mix(np.arange(1, MARKS + 1, dtype=np.uint64))[:, None] | np.uint64(1)
_SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                     ("set_b", pa.int64()), ("marks", pa.list_(pa.int64()))])


def _first_elements(elements: np.ndarray, k: int, tags: np.ndarray) -> np.ndarray:
    """Hash of the first k elements under each order."""
    first = np.partition(elements * _ORDERS, k - 1, axis=1)[:, :k]
    return mix(mix(first).sum(1) + tags)


def set_marks(elements: np.ndarray) -> np.ndarray:
    """Marks of a sorted set: the hash of a few of its elements per order or stretch."""
    marks, n, tags = [], len(elements), np.arange(1, MARKS + 1, dtype=np.uint64)
    if 0 < n < SMALL_ELEMENTS:
        marks.append(_first_elements(elements, min(SMALL_MARK_ELEMENTS, n), tags + np.uint64(2 * MARKS)))
    if SOME_ELEMENTS <= n < FEW_ELEMENTS:
        marks.append(_first_elements(elements, MARK_ELEMENTS, tags))
    if n >= MANY_ELEMENTS:
        starts = np.concatenate(([0], np.searchsorted(elements, _EDGES)))
        full = np.diff(np.append(starts, n)) >= MARK_ELEMENTS
        first = elements[starts[full][:, None] + np.arange(MARK_ELEMENTS)]
        marks.append(mix(mix(first).sum(1) + tags[full] + np.uint64(MARKS)))
    return np.concatenate(marks).view(np.int64) if marks else np.zeros(0, np.int64)


def _sign(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = words_by_text(batch.column(1).to_pylist())
            rows: list[tuple] = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                s = shingle_set(hashes[a:b], words)
                both = [int(x.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0
                        for x in (mix(s), mix(s ^ np.uint64(0x5DEECE66D)))]
                rows.append((len(s), *both, set_marks(s)))
            columns = list(zip(*rows)) if rows else [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(c, t.type) for c, t in zip(columns, list(_SIGNED)[1:]))],
                schema=_SIGNED)
    return run


class _Node:
    __slots__ = ("part", "above", "next", "ends", "depth")

    def __init__(self, part: np.ndarray, depth: int, above: _Node | None = None):
        self.part, self.depth, self.above = part, depth, above
        self.next: dict[int, _Node] = {}
        self.ends: list[int] = []


class PrefixTree:
    """Ordered sets in a tree; adding one links it with every group of sets like it.

    Alike sets share one of their first elements, so an index of those names
    the branches that a new set has to walk. A group that it is linked with
    already is left out.
    """

    def __init__(self, percent: int):
        self.percent, self.root = percent, _Node(np.zeros(0, np.uint64), 0)
        self.links: list[tuple[int, int]] = []
        self._first: dict[int, array] = {}
        self._leaves: list[_Node] = []
        #: Number of elements of each set, and the group it is linked with.
        self._sizes, self._groups = np.zeros(64, np.int64), np.zeros(64, np.int64)

    def _need(self, a: int, b: int) -> int:
        """Least overlap of sets of a and b elements that are alike."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def _others(self, i: int, sets: np.ndarray) -> np.ndarray:
        """Those of the sets that are not linked with set i yet."""
        return sets[self._groups[sets] != self._groups[i]]

    def _probe(self, i: int, s: np.ndarray, first: list[int]) -> None:
        n = len(s)
        met = [np.array(self._first[e]) for e in first if e in self._first]
        if not met:
            return
        newest = np.unique([x[-1] for x in met])
        _, one = np.unique(self._groups[newest], return_index=True)
        self._walk(i, s, newest[one])
        # A group may fill most of the index, so it is taken out as soon as one of its sets is alike.
        left = np.unique(np.concatenate([self._others(i, x) for x in met]))
        left, some = left[self._alike_in_size(left, n)], 4
        while len(left):
            self._walk(i, s, left[-some:])
            left, some = self._others(i, left[:-some]), some * 4

    def _alike_in_size(self, sets: np.ndarray, n: int) -> np.ndarray:
        sizes = self._sizes[sets]
        return (sizes * 100 >= self.percent * n) & (sizes * self.percent <= n * 100)

    def _walk(self, i: int, s: np.ndarray, sets: np.ndarray) -> None:
        """Link set i with those of the sets that are like it; common beginnings are counted once."""
        n, below, wanted = len(s), {}, set(sets.tolist())
        for x in wanted:
            node = self._leaves[x]
            while node.above is not None:
                known = below.setdefault(node.above, set())
                if node in known:
                    break
                known.add(node)
                node = node.above
        stack = [(self.root, 0, 0)] if wanted else []
        least = -(-self.percent * n // 100)
        while stack:
            node, at, shared = stack.pop()
            start, width = 0, 32
            while start < len(node.part):
                part = node.part[start : start + width]
                where = np.searchsorted(s[at:], part)
                inside = where < n - at
                shared += int((s[at:][where[inside]] == part[inside]).sum())
                start += len(part)
                at += int(np.searchsorted(s[at:], part[-1], side="right"))
                if shared + n - at < least:
                    break
                width *= 4
            else:
                for x in node.ends:
                    if x in wanted and shared >= self._need(n, node.depth) and self._groups[x] != self._groups[i]:
                        self.links.append((x, i))
                        groups = self._groups[: i + 1]
                        groups[groups == groups[i]] = groups[x]
                stack += [(x, at, shared) for x in below.get(node, ())]

    def _insert(self, i: int, s: np.ndarray) -> _Node:
        node, at, n = self.root, 0, len(s)
        while at < n:
            child = node.next.get(int(s[at]))
            if child is None:
                child = node.next[int(s[at])] = _Node(s[at:], n, node)
                node = child
                break
            m = min(len(child.part), n - at)
            differ = np.flatnonzero(child.part[:m] != s[at : at + m])
            k = int(differ[0]) if len(differ) else m
            if k < len(child.part):
                upper = _Node(child.part[:k], child.depth - len(child.part) + k, node)
                child.part, child.above = child.part[k:], upper
                upper.next[int(child.part[0])] = child
                node.next[int(s[at])] = child = upper
            node, at = child, at + k
        node.ends.append(i)
        return node

    def add(self, s: np.ndarray) -> None:
        i, n = len(self._leaves), len(s)
        if i == len(self._sizes):
            self._sizes, self._groups = np.tile(self._sizes, 2), np.tile(self._groups, 2)
        self._sizes[i], self._groups[i] = n, i
        first = s[: n + 1 - -(-self.percent * n // 100)].tolist()
        self._probe(i, s, first)
        self._leaves.append(self._insert(i, s))
        for e in first:
            self._first.setdefault(e, array("q")).append(i)


def rarest_first(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The sets with numbers for elements, ordered so that an element of few sets comes before one of many."""
    elements, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.empty(len(elements), np.int64)
    number[np.argsort(counts, kind="stable")] = np.arange(len(elements))
    return [np.sort(x) for x in np.split(number[at], np.cumsum([len(s) for s in sets])[:-1])]


def _join_groups(words: int, percent: int):
    """Links that keep each group's alike sets connected; rows come sorted by group."""
    def links(ids: list[int], texts: list[str]) -> Iterator[tuple[int, int]]:
        hashes, bounds = words_by_text(texts)
        tree = PrefixTree(percent)
        for s in rarest_first([shingle_set(hashes[a:b], words) for a, b in zip(bounds[:-1], bounds[1:])]):
            tree.add(s)
        return ((ids[x], ids[y]) for x, y in tree.links)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts, found = None, [], [], []
        for batch in batches:
            for *now, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now != key:
                    found += links(ids, texts) if len(ids) > 1 else []
                    key, ids, texts = now, [], []
                ids.append(doc_id)
                texts.append(text)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])
                found = []
        found += links(ids, texts) if len(ids) > 1 else []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])
    return run


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles are alike.

    Two documents link when the shared shingles are at least ``percent`` per
    cent of all their shingles. ``docs`` needs ``doc_id`` and ``text``. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id
    reachable by links. Documents without words link with nothing; a null
    doc_id is returned with a null component.
    """
    session.checkpoint_dir(docs.sparkSession)
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signed = slim.mapInArrow(_sign(words), "doc_id long, n_shingles long, set_a long, set_b long, marks array<long>"
                             ).checkpoint()
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    first = filled.groupBy(*same).agg(F.min(F.struct("doc_id", "marks")).alias("f")).select(*same, "f.*")
    marks = first.select(F.explode("marks").alias("mark"), "doc_id").repartition("mark")
    lead = marks.groupBy("mark").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    met = connected_components(marks.join(lead, "mark").where("doc_id <> lead")
                               .select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))
    met = met.join(first.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    blocks = met.groupBy("component_id").agg(
        F.ceil(F.sum("n_shingles") / F.lit(TREE_ELEMENTS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (met.join(blocks, "component_id").withColumn("own", own)
             .select(F.col("id").alias("doc_id"), "component_id", "n_shingles", "own",
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("doc_id", "component_id", "n_shingles", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j")))
    links = (slim.join(cells, "doc_id").repartition("component_id", "i", "j")
             .sortWithinPartitions("component_id", "i", "j", "n_shingles", "doc_id")
             .select("component_id", "i", "j", "doc_id", "text")
             .mapInArrow(_join_groups(words, percent), "a long, b long"))
    classes = connected_components(links)
    whole = first.select(*same, F.col("doc_id").alias("lead")).join(
        classes.withColumnRenamed("id", "lead"), "lead", "left").select(
        *same, F.coalesce("component_id", "lead").alias("component_id"))
    return signed.select("doc_id", *same).join(whole, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays."""
    kept = link_documents(docs, words, percent).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return link_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)
