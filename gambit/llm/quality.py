"""Score text quality with a factorisation machine.

A document's features are its hashed words, statistics of its structure (case,
symbols, repetition, line shape) and its length. Each feature has a weight and
a short vector; two features that occur together add the product of their
vectors. All pairs are summed in linear time, because the sum of products over
pairs is half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.text_hash import words_by_text
from gambit.llm.training_rows import fold, labelled_texts
from gambit.sources.tables import read_table

#: Labelled documents the model is fitted on at most.
FIT_ROWS = 8000
WORD_BITS, BINS, RANK, EPOCHS = 15, 12, 6, 10
HELD_OUT_FOLD, GOOD = 2, 0.7

_CLASSES = np.zeros((256, 7), dtype=np.float64)  # upper, lower, digit, space, line end, mark, other symbol
for _i in range(256):
    _c = chr(_i)
    _CLASSES[_i, 0 if "A" <= _c <= "Z" else 1 if "a" <= _c <= "z" or _i >= 128 else 2 if _c.isdigit() else
             3 if _c == " " else 4 if _c == "\n" else 5 if _c in ".,;:'\"-()" else 6] = 1
_STATISTICS = _CLASSES.shape[1] + 6


def n_features() -> int:
    return (1 << WORD_BITS) + (_STATISTICS + 2) * BINS


def _structure(text: str, words: np.ndarray) -> list[float]:
    """Shares between 0 and 1 that describe how a text is built."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(raw, minlength=256) @ _CLASSES / max(len(raw), 1)
    lines = text.split("\n")
    kinds, counts = np.unique(words, return_counts=True)
    n = max(len(words), 1)
    return [*shares, len(set(lines)) / len(lines), len(kinds) / n, counts.max(initial=0) / n,
            float((words[1:] == words[:-1]).sum()) / n, min(1.0, len(text) / n / 30), min(1.0, n / len(lines) / 100)]


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and where each text's features start."""
    hashes, bounds = words_by_text(texts)
    numbers, values, starts, total = [], [], [0], 0
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        text, words = text or "", hashes[a:b]
        buckets, counts = np.unique((words >> np.uint64(64 - WORD_BITS)).astype(np.int32), return_counts=True)
        weight = np.log1p(counts)
        shares = np.minimum((np.sqrt(_structure(text, words)) * BINS).astype(np.int32), BINS - 1)
        length = min(int(np.log2(len(text) + 1)), 2 * BINS - 1)
        binned = (1 << WORD_BITS) + np.append(np.arange(_STATISTICS) * BINS + shares, _STATISTICS * BINS + length)
        numbers += [buckets, binned.astype(np.int32)]
        values += [weight / max(np.sqrt((weight**2).sum()), 1e-9), np.full(len(binned), 0.3)]
        total += len(buckets) + len(binned)
        starts.append(total)
    return np.concatenate(numbers), np.concatenate(values).astype(np.float32), np.array(starts)


class FactorisationMachine:
    """Second-order factorisation machine for a yes-or-no label."""

    def __init__(self, size: int, seed: int = 7):
        self.bias, self.weight = 0.0, np.zeros(size, np.float32)
        #: Whether it has seen examples of both labels, without which it tells nothing apart.
        self.fitted = False
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (size, RANK)).astype(np.float32)

    def _sums(self, i: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vx = self.vectors[i] * x[:, None]
        total = np.add.reduceat(vx, starts[:-1])
        pairs = 0.5 * ((total**2).sum(1) - np.add.reduceat((vx**2).sum(1), starts[:-1]))
        margin = self.bias + np.add.reduceat(self.weight[i] * x, starts[:-1]) + pairs
        return margin, total, vx

    def score(self, i: np.ndarray, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(i, x, starts)[0], -30, 30)))

    def fit(self, i: np.ndarray, x: np.ndarray, starts: np.ndarray, label: np.ndarray, seed: int = 7) -> None:
        """Adaptive gradient steps over shuffled batches of documents."""
        rng, seen = np.random.default_rng(seed), np.full((len(self.weight), RANK + 1), 1e-2, np.float32)
        self.bias = float(np.log((label.mean() + 0.01) / (1.01 - label.mean())))
        self.fitted = bool(0 < label.mean() < 1)
        for _ in range(EPOCHS):
            order = rng.permutation(len(label))
            for at in range(0, len(order), 128):
                rows = order[at : at + 128]
                where = np.concatenate([np.arange(starts[r], starts[r + 1]) for r in rows])
                own = np.concatenate(([0], np.cumsum(starts[rows + 1] - starts[rows])))
                bi, bx = i[where], x[where]
                margin, total, vx = self._sums(bi, bx, own)
                error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[rows]
                each = np.repeat(np.arange(len(rows)), np.diff(own))
                ex = (error[each] * bx)[:, None]
                step = np.hstack((ex, ex * (total[each] - vx)))
                used, place = np.unique(bi, return_inverse=True)
                grad = np.stack([np.bincount(place, step[:, k], len(used)) for k in range(RANK + 1)], 1)
                grad += 1e-3 * np.hstack((self.weight[used, None], self.vectors[used]))
                seen[used] += grad**2
                move = 0.1 * grad / np.sqrt(seen[used])
                self.weight[used] -= move[:, 0]
                self.vectors[used] -= move[:, 1:]
                self.bias -= 0.05 * float(error.mean())


def fit_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit on up to FIT_ROWS labelled documents; only their features reach the driver."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                i, x, starts = features(f["text"].tolist())
                yield pd.DataFrame({"doc_id": f["doc_id"], "label": f["label"],
                                    "i": [i[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])],
                                    "x": [x[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]})

    rows = labelled_texts(docs, labels, "quality", HELD_OUT_FOLD, FIT_ROWS).mapInPandas(
        run, "doc_id long, label int, i binary, x binary").toPandas().sort_values(["doc_id", "label"])
    model = FactorisationMachine(n_features())
    if len(rows):
        i = [np.frombuffer(v, np.int32) for v in rows["i"]]
        x = np.concatenate([np.frombuffer(v, np.float32) for v in rows["x"]])
        starts = np.concatenate(([0], np.cumsum([len(v) for v in i])))
        model.fit(np.concatenate(i), x, starts, rows["label"].to_numpy(np.float64))
    return model


def quality_score(model: FactorisationMachine, docs: DataFrame) -> Column:
    """Score of the column ``text``: 0 to 1, higher is better; null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [texts.iloc[at : at + 1000].tolist() for at in range(0, len(texts), 1000)]
        return pd.Series(np.concatenate([shared.value.score(*features(p)) for p in parts]).astype(float) if parts else [])

    return score("text")


def keep_good_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """The documents that score at least GOOD, with all their columns.

    Every document stays if the model was not fitted on both good and bad ones.
    """
    if not model.fitted:
        return docs
    return docs.where(quality_score(model, docs) >= GOOD)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), quality_score(model, docs).alias("score")).select(
        "doc_id", (fold("doc_id", 4) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
