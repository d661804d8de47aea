"""Score texts with a language model: a weighted backoff automaton over words.

A state stands for the last words read, as far as the training texts hold them.
Its arcs are the words seen after these, with their smoothed log-probability; a
failure arc leads to the state of one word less and carries the weight of all
words not seen there. A text is read once from left to right: where no arc fits,
the failure arc is followed, and the log-probabilities add up on the way.

The automaton of a large corpus fits no single machine, and no text needs all
of it. Texts are dealt to blocks. A block sends its distinct n-grams, with how
often they occur in its training texts, to buckets by hash; each bucket adds up
the counts and answers every block. From the answers a block builds the part of
the automaton that its own texts can reach, which scores them exactly as the
whole would.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.text_hash import mix, words_by_text
from gambit.llm.training_rows import fold
from gambit.sources.tables import read_table

#: Longest n-grams of the model.
ORDER = 2
#: Words that the shorter n-gram's distribution counts for in the longer one's.
PRIOR_WORDS = 300.0
#: Characters of text in a block, whose part of the automaton is held in memory.
BLOCK_CHARS = 3 << 22

_END = np.uint64(0x656E64)  # the token that closes every text
_ASKED = "block int, size int, bucket int, grams array<long>, n array<int>"
_ANSWERED = "block int, size int, bucket int, n array<long>, total long, distinct long"
_SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


class Grams:
    """The n-grams of some texts: the distinct ones of each size, and which of them ends at each token."""

    def __init__(self, texts: list[str | None], order: int):
        words, bounds = words_by_text(texts)
        tokens = np.insert(words, bounds[1:], _END)
        self.bounds = bounds + np.arange(len(bounds))
        place = np.arange(len(tokens)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        self.distinct: list[np.ndarray] = []
        self.first: list[np.ndarray] = []  # a token where each distinct n-gram ends
        self.at: list[np.ndarray] = []
        gram = mix(tokens)
        for size in range(1, order + 1):
            if size > 1:
                gram = mix(np.roll(gram, 1) * np.uint64(31) + mix(tokens))
            whole = np.flatnonzero(place >= size - 1)
            distinct, first, at = np.unique(gram[whole], return_index=True, return_inverse=True)
            self.distinct.append(distinct)
            self.first.append(whole[first])
            self.at.append(np.full(len(tokens), -1))
            self.at[-1][whole] = at


class Automaton:
    """States, arcs and failure arcs for the n-grams of some texts, from their counts in the training texts.

    The probability of a word after a context is (its count there + PRIOR_WORDS
    x its probability after the shorter context) / (count of the context +
    PRIOR_WORDS). Without context it is (count + 1/2) / (all + 1/2 for each
    distinct word and one for unknown ones).
    """

    def __init__(self, grams: Grams, counts: list[np.ndarray], total: int, distinct: int):
        self.grams, self.words = grams, len(grams.distinct[0])
        self.base = (counts[0] + 0.5) / (total + 0.5 * (distinct + 1))
        self.before = np.zeros(len(grams.at[0]), np.int64)  # the state in which each token is read
        weight, fail = [np.zeros(1)], [np.zeros(1, np.int64)]
        keys, gains = [np.arange(self.words)], [np.log10(self.base)]
        chance, context, offset = self.base, np.zeros(self.words, np.int64), 1
        for size, n in enumerate(counts, start=1):
            seen = n > 0
            if size > 1:
                last = grams.first[size - 1]
                shorter, before = grams.at[size - 2][last], grams.at[size - 2][last - 1]
                chance = (n + PRIOR_WORDS * chance[shorter]) / (counts[size - 2][before] + PRIOR_WORDS)
                keys.append(((before + previous) * self.words + grams.at[0][last])[seen])
                gains.append(np.log10(chance[seen]))
                context = shorter + previous
            if size < len(counts):
                # Every n-gram is the state of its words; its failure arc leads to the state without the first.
                weight.append(np.log10(PRIOR_WORDS / (n + PRIOR_WORDS)))
                fail.append(context)
                held = np.flatnonzero((grams.at[size - 1][:-1] >= 0) & seen[grams.at[size - 1][:-1]])
                self.before[held + 1] = grams.at[size - 1][held] + offset
                previous, offset = offset, offset + len(n)
        self.before[grams.bounds[:-1]] = 0
        self.weight, self.fail = np.concatenate(weight), np.concatenate(fail)
        arcs = np.concatenate(keys)
        order = np.argsort(arcs)
        self.arcs, self.gain = arcs[order], np.concatenate(gains)[order]

    def score(self) -> np.ndarray:
        """Log10 probability of every token after those before it in its text."""
        state, word = self.before, self.grams.at[0]
        left, total = np.arange(len(word)), np.zeros(len(word))
        while len(left):
            wanted = state * self.words + word[left]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            fits = self.arcs[arc] == wanted
            total[left[fits]] += self.gain[arc[fits]]
            left, state = left[~fits], state[~fits]
            total[left] += self.weight[state]
            state = self.fail[state]
        return total


def _ask(order: int, buckets: int):
    """A block's distinct n-grams with their counts in its training texts, a row for each size and bucket."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def run(table: pa.Table) -> pa.Table:
        grams = Grams(table["text"].to_pylist(), order)
        learned = np.repeat(~np.array(table["held_out"].to_pylist(), bool), np.diff(grams.bounds))
        parts = []
        for size, (distinct, at) in enumerate(zip(grams.distinct, grams.at), start=1):
            n = np.bincount(at[learned & (at >= 0)], minlength=len(distinct))
            cuts = pa.array(np.concatenate(([0], np.searchsorted(distinct, edges), [len(distinct)])), pa.int32())
            parts.append(pa.table({
                "block": pa.array([table["block"][0].as_py()] * buckets, pa.int32()), "size": pa.array([size] * buckets, pa.int32()),
                "bucket": pa.array(range(buckets), pa.int32()), "grams": pa.ListArray.from_arrays(cuts, pa.array(distinct.view(np.int64))),
                "n": pa.ListArray.from_arrays(cuts, pa.array(n.astype(np.int32)))}))
        return pa.concat_tables(parts)
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Counts over all blocks, in the order each block asked, and how many tokens and distinct n-grams a bucket has."""
    asked, n = table["grams"].combine_chunks(), table["n"].combine_chunks()
    known, at = np.unique(asked.flatten().to_numpy(), return_inverse=True)
    totals = np.zeros(len(known), np.int64)
    np.add.at(totals, at, n.flatten().to_numpy())
    size = len(table)
    cuts = np.concatenate(([0], np.cumsum(asked.value_lengths().to_numpy())))
    return pa.table({"block": table["block"], "size": table["size"], "bucket": table["bucket"],
                     "n": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(totals[at])),
                     "total": pa.array([int(totals.sum())] * size), "distinct": pa.array([int((totals > 0).sum())] * size)})


def _score(order: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(texts["text"].to_pylist(), order)
        answers = answers.sort_by([("size", "ascending"), ("bucket", "ascending")])
        counts = []
        for size in range(1, order + 1):
            own = answers.filter(pa.compute.equal(answers["size"], size))
            counts.append(own["n"].combine_chunks().flatten().to_numpy())
            if size == 1:
                total, distinct = (pa.compute.sum(own[c]).as_py() for c in ("total", "distinct"))
        automaton = Automaton(grams, counts, total, distinct)
        word, starts = grams.at[0], grams.bounds[:-1]
        rows = len(texts)
        scores = np.add.reduceat(automaton.score(), starts)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": np.diff(grams.bounds),
            "n_known": np.add.reduceat((counts[0] > 0)[word].astype(np.int64), starts), "train_tokens": pa.array([total] * rows, pa.int64()),
            "base_score": np.add.reduceat(np.log10(automaton.base)[word], starts), "score": pa.array(scores, pa.float64())})
    return run


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not held out.

    ``docs`` needs ``doc_id`` and ``text``; ``held_out`` is a condition on its
    columns, null counts as true. Words end at white space, A-Z is lower-cased,
    and every text closes with an end token. Null texts are empty and have that
    token only. Repeated rows count, and are returned, each time. Without any
    training text every word is unknown and the scores are 0.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the
    training texts hold), ``train_tokens``, ``base_score`` (single words only)
    and ``score``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), "text")
    chars = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = math.ceil((chars + 1) / BLOCK_CHARS)
    texts = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    answers = (texts.groupBy("block").applyInArrow(_ask(order, blocks), _ASKED)
               .groupBy("size", "bucket").applyInArrow(_answer, _ANSWERED))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(order), _SCORED)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; one in five is held out of the training texts."""
    return score_texts(read_table(spark, tables_dir, "documents"), fold("doc_id", 5) == 1)
