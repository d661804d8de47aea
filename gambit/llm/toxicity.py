"""Score toxicity with weakly supervised voters.

Many voters each look for one thing: an insult of a word list, or a word
beginning that labelled toxic texts use far more than others. A voter marks a
text or abstains. A generative model with two hidden classes estimates how
often each voter fires in either class, and how strongly voters depend on each
other; voters that repeat one another share their weight. Its posterior labels
then train a linear classifier on all word beginnings, which also scores texts
that no voter knows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.text_hash import WordBlock, word_blocks
from gambit.llm.training_rows import fold, labelled_texts
from gambit.sources.tables import read_table

#: Labelled documents the voters and the classifier are fitted on at most.
FIT_ROWS = 12000
#: Beginnings of this many characters are features; the last stands for whole words.
LENGTHS = (4, 5, 6, 64)
BITS, MAX_VOTERS = 20, 400
HELD_OUT_FOLD, TOXIC = 2, 0.3

#: Common insults; each is a voter of its own.
INSULTS = """arsehole asshole bastard bitch clown creep cretin dimwit disgusting dumb filth fool freak garbage idiot
imbecile jerk loser lunatic moron pathetic pig scum stupid trash twat ugly vermin vile worthless
abruti connard crétin débile imbécile ordure salaud arschloch blödmann dummkopf trottel widerlich
basura cabrón estúpido idiota imbécil inútil mierda tonto""".split()


def _marks(block: WordBlock) -> np.ndarray:
    """Feature numbers of the words of a block, one row per length."""
    return np.stack([(block.beginnings(n) >> np.uint64(64 - BITS)).astype(np.int32) for n in LENGTHS])


def text_marks(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct features of each text."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for block in word_blocks(texts, letters_only=True):
        marks = _marks(block)
        own, first = np.unique(block.owner, return_index=True)
        for i, a, b in zip(own, first, [*first[1:], len(block.owner)]):
            found[i].append(np.unique(marks[:, a:b]))
    none = np.zeros(0, np.int32)
    return [np.unique(np.concatenate(f)) if len(f) > 1 else f[0] if f else none for f in found]


def label_model(votes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Posterior of the positive class for each row of votes (true: marked, false: abstained).

    Expectation maximisation anchored in the given labels: how often a voter
    fires in either class comes half from them and half from the posterior, so
    labels that most voters contradict lose their weight. A single abstaining
    voter is no evidence, as most voters know one language only; that all of
    them abstain is, and counts as a vote of its own. A vote is divided by
    the root of the number of voters it stands for: one, plus its correlations
    with the others within the two classes.
    """
    v, p = np.column_stack((votes, ~votes.any(1))).astype(np.float64), np.clip(start.astype(np.float64), 0.02, 0.98)
    prior, given, share = np.clip(p.mean(), 0.001, 0.999), p, np.ones(v.shape[1])
    for step in range(15):
        p = (p + given) / 2
        on = (p @ v + 0.1) / (p.sum() + 1)
        off = ((1 - p) @ v + 0.01) / ((1 - p).sum() + 1)
        if step in (2, 8):
            rest = v - (p[:, None] * on + (1 - p)[:, None] * off)
            scale = np.sqrt((rest**2).sum(0)) + 1e-9
            depend = np.clip(rest.T @ rest / scale / scale[:, None], 0, 1)
            share = 1 / np.sqrt(np.where(depend > 0.3, depend, 0).sum(0).clip(1))
        p = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + v @ (np.log(on / off) * share), -30, 30)))
    return p


def over_chance(hot: np.ndarray, both: np.ndarray, rate: float) -> np.ndarray:
    """Features that occur in toxic texts mostly, and more often than chance explains."""
    return (both >= 3) & ((hot - both * rate) ** 2 > 20 * both * rate * (1 - rate)) & (hot > 0.6 * both)


class LinearClassifier:
    """Weights of a small set of features; presence counts, not frequency."""

    def __init__(self, rows: list[np.ndarray], target: np.ndarray, steps: int = 300):
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        marks, place = np.unique(np.concatenate(rows), return_inverse=True)
        both, hot = np.bincount(place).astype(float), np.bincount(place, target[owner])
        telling = over_chance(hot, both, target.mean())
        self.marks = marks[telling]
        used = telling[place]
        column, row = (np.cumsum(telling) - 1)[place[used]], owner[used]
        self.weights, self.bias = np.zeros(len(self.marks)), -3.0
        total = np.full(len(self.marks) + 1, 1e-6)
        for _ in range(steps):
            margin = self.bias + np.bincount(row, self.weights[column], len(rows))
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
            grad = np.append(np.bincount(column, error[row], len(self.marks)) + 0.05 * self.weights, error.sum())
            total += grad**2
            step = 0.3 * grad / np.sqrt(total)
            self.weights -= step[:-1]
            self.bias -= step[-1]

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        margin = np.array([self.weights[np.isin(self.marks, r, assume_unique=True)].sum() for r in rows]) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> LinearClassifier | None:
    """Fit on up to FIT_ROWS labelled documents; only their features reach the driver."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"], "label": f["label"],
                                "marks": [m.tobytes() for m in text_marks(f["text"].tolist())]})

    sample = labelled_texts(docs, labels, "toxic", HELD_OUT_FOLD, FIT_ROWS).mapInPandas(
        run, "doc_id long, label int, marks binary").toPandas().sort_values(["doc_id", "label"])
    if not len(sample):
        return None
    rows, label = [np.frombuffer(m, np.int32) for m in sample["marks"]], sample["label"].to_numpy(np.float64)
    marks, place = np.unique(np.concatenate(rows), return_inverse=True)
    both = np.bincount(place)
    hot = np.bincount(place, np.repeat(label, [len(r) for r in rows]))
    lift, telling = (hot + 0.1) / (both - hot + 0.5), over_chance(hot, both, label.mean())
    patterns = marks[telling][np.lexsort((marks[telling], -(lift * np.sqrt(hot))[telling]))][: MAX_VOTERS]
    lexicon = np.unique(_marks(next(word_blocks([" ".join(INSULTS)], letters_only=True)))[-1])
    voters = np.union1d(patterns, lexicon)
    votes = np.stack([np.isin(voters, r, assume_unique=True) for r in rows])
    return LinearClassifier(rows, label_model(votes, label))


def score_toxicity(docs: DataFrame, model: LinearClassifier | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic); texts without words get the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for at in range(0, len(f), 1000):
                part, known = f.iloc[at : at + 1000], shared.value
                score = known.score(text_marks(part["text"].tolist())) if known else np.zeros(len(part))
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": score})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 4) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
