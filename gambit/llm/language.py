"""Tell a text's language from its words, with character n-grams for unseen ones.

Every known word has a log frequency per language. A word that was never seen
is judged by its character n-grams: the longest length of which any n-gram is
known counts, then progressively shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.llm.text_hash import WordBlock, word_blocks
from gambit.llm.training_rows import fold
from gambit.sources.tables import read_table

#: Documents drawn from all languages together, on which frequencies are counted.
FIT_ROWS = 10000
#: Documents that are drawn from each language besides.
LANGUAGE_ROWS = 200
#: Lengths of n-grams, longest first; whole words stand under length 0.
LENGTHS = (4, 3, 2, 1)
#: A word or n-gram is known when it occurs this often.
LEAST_COUNT = 3
HELD_OUT_FOLD, UNKNOWN = 1, "und"


def _grams(block: WordBlock, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of some words, and the place of each one's word in ``words``."""
    count = np.maximum(block.ends[words] - block.starts[words] - n + 1, 0)
    place = np.repeat(np.arange(len(words)), count)
    starts = block.starts[words][place] + np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
    return block.stretch(starts, starts + n), place


class Frequencies:
    """Log frequencies per language of known hashes; ``find`` gives their rows, -1 for others."""

    def __init__(self, hashes: np.ndarray, language: np.ndarray, count: np.ndarray, languages: int):
        self.known, place = np.unique(hashes, return_inverse=True)
        table = np.zeros((len(self.known), languages))
        np.add.at(table, (place, language), count)
        often = table.sum(1) >= LEAST_COUNT
        self.known, table = self.known[often], table[often] + 0.1
        self.log = np.log(table / np.maximum(table.sum(0), 1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)


class LanguageModel:
    def __init__(self, counts: pd.DataFrame):
        """``counts``: lang, length (0: whole words), hash and n."""
        self.languages = sorted(counts["lang"].unique())
        code = counts["lang"].map({v: i for i, v in enumerate(self.languages)}).to_numpy(np.int64)
        self.by_length = {}
        for n in (0, *LENGTHS):
            own = (counts["length"] == n).to_numpy()
            self.by_length[n] = Frequencies(counts["hash"].to_numpy(np.int64)[own].view(np.uint64), code[own],
                                            counts["n"].to_numpy(float)[own], len(self.languages))

    def _word_scores(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """Log frequencies of each distinct word of a block, and each word's number."""
        hashes, first, number = np.unique(block.words(), return_index=True, return_inverse=True)
        words = self.by_length[0]
        at = words.find(hashes)
        scores = np.zeros((len(hashes), len(self.languages)))
        scores[at >= 0] = words.log[at[at >= 0]]
        unseen = np.flatnonzero(at < 0)
        for n in LENGTHS:
            if not len(unseen):
                break
            table = self.by_length[n]
            grams, place = _grams(block, first[unseen], n)
            at = table.find(grams)
            place, at = place[at >= 0], at[at >= 0]
            hits = np.bincount(place, minlength=len(unseen))
            for k in range(len(self.languages)):
                scores[unseen, k] = np.bincount(place, table.log[at, k], len(unseen)) / np.maximum(hits, 1)
            unseen = unseen[hits == 0]
        return scores, number

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; texts without a letter are unknown."""
        total, words = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for block in word_blocks(texts, letters_only=True):
            words += np.bincount(block.owner, minlength=len(texts))
            if self.languages:
                scores, number = self._word_scores(block)
                for k in range(len(self.languages)):
                    total[:, k] += np.bincount(block.owner, scores[number, k], len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        odds = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        return ([self.languages[k] if n else UNKNOWN for k, n in zip(best, words)],
                np.where(words > 0, odds[np.arange(len(texts)), best] / odds.sum(1), 0.0))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count words and n-grams of documents of a known language outside the held-out fold.

    Up to FIT_ROWS are drawn from all, and up to LANGUAGE_ROWS from each
    language, so that rare ones are learned too.
    """
    known = docs.where(F.col("lang").isNotNull() & (fold("doc_id", 3) != HELD_OUT_FOLD)).select("doc_id", "lang")
    drawn = (F.xxhash64("doc_id"), F.col("doc_id"))
    each = known.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*drawn))).where(F.col("place") <= LANGUAGE_ROWS)
    chosen = known.orderBy(*drawn).limit(FIT_ROWS).select("doc_id").union(each.select("doc_id")).distinct()

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for lang, own in f.groupby("lang"):
                for block in word_blocks(own["text"].tolist(), letters_only=True):
                    every = np.arange(len(block.starts))
                    for n in (0, *LENGTHS):
                        hashes, count = np.unique(_grams(block, every, n)[0] if n else block.words(), return_counts=True)
                        yield pd.DataFrame({"lang": lang, "length": n, "hash": hashes.view(np.int64), "n": count})

    rows = docs.where("lang is not null and text is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    counts = rows.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text").mapInPandas(
        run, "lang string, length int, hash long, n long")
    often = counts.groupBy("length", "hash", "lang").agg(F.sum("n").alias("n")).where(F.col("n") > 1)
    return LanguageModel(often.toPandas())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (probability) of every document.

    A null text, or one without any letter, gets ``und`` and the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for at in range(0, len(f), 2000):
                part = f.iloc[at : at + 2000]
                language, score = shared.value.predict(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": language, "score": score})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    return predict_languages(docs, fit_languages(docs)).select(
        "doc_id", (fold("doc_id", 3) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score")
