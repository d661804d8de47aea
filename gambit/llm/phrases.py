"""Mine phrases: words that stand together more often than their parts suggest.

The counts are kept as stripes. A stripe belongs to a prefix of two words and
counts what follows it; the end of a piece of text counts as a follower too.
Stripes of many blocks of text merge element by element. A merged stripe holds
all that is needed about its prefix: its elements are the counts of the longer
phrases, their sum is the count of the prefix, and their maximum tells whether
one longer phrase takes up most of it.

Words travel as 64-bit hashes; each block sends the spelling of a word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.llm.text_hash import CharacterSums, mix
from gambit.operators.common import top_k_per_group
from gambit.session import written
from gambit.sources.tables import read_table

#: Characters of text whose stripes are counted in one go, and that make one bucket of merged stripes.
BLOCK_CHARS, BUCKET_CHARS = 1 << 20, 1 << 22
#: Characters of the sample that shows which prefixes are common, and the share of all words that makes one common.
SAMPLE_CHARS, COMMON_SHARE = 1 << 22, 0.001

_BREAKS = ".,;:!?\n\v\f\r"
_BREAK = re.compile(f"[{_BREAKS}]")
_NONE = np.uint64(0)  # stands for "no word": a piece of text ended before
_COUNTED = ("lang string, bucket int, first array<long>, second array<long>, next array<long>, n array<long>, "
            "word array<long>, word_n array<long>, spelling array<string>")
_MERGED = "lang string, first long, second long, third long, n long, longer long, spelling string"


def _prefix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first + mix(second))


def merge_stripes(first: np.ndarray, second: np.ndarray, following: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up equal elements; the result is ordered by prefix, so each stripe is one stretch of it."""
    prefix = _prefix(first, second)
    order = np.lexsort((following, prefix))
    prefix, following = prefix[order], following[order]
    new = np.flatnonzero(np.concatenate(([True], (prefix[1:] != prefix[:-1]) | (following[1:] != following[:-1])))[: len(order)])
    totals = np.add.reduceat(n[order], new) if len(new) else n
    return first[order[new]], second[order[new]], following[new], totals


def _blocks(texts: Iterable[str]) -> Iterator[str]:
    """The texts joined to blocks; longer texts are cut where a piece ends."""
    parts, size = [], 0
    for text in texts:
        at = 0
        while at < len(text):
            cut = _BREAK.search(text, at + BLOCK_CHARS) if len(text) - at > BLOCK_CHARS else None
            end = cut.start() if cut else len(text)
            parts.append(text[at:end])
            size, at = size + end - at, end
            if size >= BLOCK_CHARS:
                yield "\n".join(parts)
                parts, size = [], 0
    if parts:
        yield "\n".join(parts)


def _words(block: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and the number of the piece it stands in."""
    points = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.isin(points, [ord(c) for c in _BREAKS])
    inside = ~(breaks | (points == 32) | (points == 9))
    edge = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    lower = np.where((points >= 65) & (points <= 90), points + 32, points)
    return CharacterSums(lower).stretch(starts, ends), starts, ends, np.cumsum(breaks)[starts]


def _lower(word: str) -> str:
    return word.lower() if word.isascii() else "".join(c.lower() if "A" <= c <= "Z" else c for c in word)


def _lists(values: np.ndarray | list, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.view(np.int64) if isinstance(values, np.ndarray) and values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat, kind))


def _count(buckets: int, common: np.ndarray):
    """Stripes and words of each block and language, dealt to buckets by prefix; common prefixes by element."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    bucket = lambda place: np.searchsorted(edges, place, side="right")

    def rows(lang: str, block: str) -> pa.RecordBatch:
        words, starts, ends, piece = _words(block)
        after = np.concatenate((piece[1:] == piece[:-1], [False]))[: len(words)]
        second = np.where(after, np.roll(words, -1), _NONE)
        third = np.where(after & np.roll(after, -1), np.roll(words, -2), _NONE)
        stripes = merge_stripes(words, second, third, np.ones(len(words), np.int64))
        prefix = _prefix(*stripes[:2])
        place = bucket(np.where(np.isin(prefix, common), mix(prefix + stripes[2]), prefix))
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(buckets + 1))
        known, at, n = np.unique(words, return_index=True, return_counts=True)
        word_cuts = np.searchsorted(bucket(known), np.arange(buckets + 1))
        spelling = [_lower(block[i:j]) for i, j in zip(starts[at].tolist(), ends[at].tolist())]
        full = np.diff(cuts) + np.diff(word_cuts) > 0
        columns = [pa.array([lang] * buckets, pa.string()), pa.array(np.arange(buckets), pa.int32()),
                   *(_lists(x[order], cuts, pa.int64()) for x in stripes),
                   _lists(known, word_cuts, pa.int64()), _lists(n, word_cuts, pa.int64()), _lists(spelling, word_cuts, pa.string())]
        names = [part.split()[0] for part in _COUNTED.split(", ")]
        return pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(full))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                yield from (rows(lang, block) for block in _blocks(texts))
    return run


def _merge(least: int, common: np.ndarray):
    """Phrases of a bucket that occur ``least`` times, and its number of words as the phrase without words."""
    def flat(table: pa.Table, name: str) -> np.ndarray:
        return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

    def run(table: pa.Table) -> pa.Table:
        columns = [flat(table, c) for c in ("first", "second", "next")]
        first, second, third, n = merge_stripes(*(c.view(np.uint64) for c in columns), flat(table, "n"))
        prefix = _prefix(first, second)
        stripe = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1]))[: len(prefix)])
        totals = np.add.reduceat(n, stripe) if len(stripe) else n
        longer = np.maximum.reduceat(np.where(third != _NONE, n, 0), stripe) if len(stripe) else n
        kept = (second[stripe] != _NONE) & ((totals >= least) | np.isin(prefix[stripe], common))
        pairs, triples = stripe[kept], np.flatnonzero((third != _NONE) & (n >= least))

        words, at, back = np.unique(flat(table, "word").view(np.uint64), return_index=True, return_inverse=True)
        word_n = np.bincount(back, weights=flat(table, "word_n"), minlength=len(words)).astype(np.int64)
        often = word_n >= least
        spelling = table["spelling"].combine_chunks().flatten().take(pa.array(at[often])).to_pylist()
        none = lambda size: np.zeros(size, np.uint64)
        k, p, t = int(often.sum()), len(pairs), len(triples)
        parts = {"first": (none(1), words[often], first[pairs], first[triples]),
                 "second": (none(1 + k), second[pairs], second[triples]), "third": (none(1 + k + p), third[triples])}
        counts = {"n": ([word_n.sum()], word_n[often], totals[kept], n[triples]), "longer": (np.zeros(1 + k), longer[kept], np.zeros(t))}
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * (1 + k + p + t), pa.string()),
                         **{c: np.concatenate(v).view(np.int64) for c, v in parts.items()},
                         **{c: np.concatenate(v).astype(np.int64) for c, v in counts.items()},
                         "spelling": pa.array([None, *spelling, *[None] * (p + t)], pa.string())})
    return run


def count_phrases(texts: DataFrame, buckets: int, least: int, common: np.ndarray) -> DataFrame:
    """Phrases of up to three words that occur ``least`` times in a language.

    ``texts`` has ``lang`` and ``text`` without nulls. Returns the hashes of
    the words (0 where there is none), the count ``n``, the count of the most
    frequent phrase with one more word at the end (``longer``) and the
    ``spelling`` of single words. The phrase without words has the number of
    all words. ``common`` prefixes may be in several rows.
    """
    return (texts.select("lang", "text").mapInArrow(_count(buckets, common), _COUNTED)
            .groupBy("lang", "bucket").applyInArrow(_merge(least, common), _MERGED))


def common_prefixes(texts: DataFrame, chars: int) -> np.ndarray:
    """Prefixes that make up a good part of a sample; each would burden one bucket.

    A common prefix that the sample misses costs time, it does not change a count.
    """
    sample = count_phrases(texts.sample(min(1.0, SAMPLE_CHARS / max(chars, 1)), seed=1), 1, 100, np.zeros(0, np.uint64))
    words = Window.partitionBy(F.lit(1))
    rows = (sample.withColumn("all", F.sum(F.when(F.col("first") == 0, F.col("n"))).over(words))
            .where((F.col("second") != 0) & (F.col("third") == 0) & (F.col("n") > F.col("all") * COMMON_SHARE))
            .select("first", "second").distinct().toPandas())
    return _prefix(*(rows[c].to_numpy(np.int64).view(np.uint64) for c in ("first", "second")))


def _score(a: str, left: str, right: str, cut: int) -> Column:
    """Score of a phrase cut after ``cut`` words, exact however large the counts are."""
    wide = lambda c: f"cast({c} as decimal(15, 0))"
    score = F.expr(f"(1000000BD * {wide(a)} * {wide(a)}) div ({wide(left)} * {wide(right)})")
    return F.struct(score.cast("long").alias("score"), F.lit(cut).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, subsumed_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    A phrase that occurs a times, cut into parts that occur l and r times,
    scores floor(1000000 a a / (l r)); its lowest-scoring cut counts. Phrases
    that occur fewer than ``least`` times are left out, and so are those of
    whose occurrences ``subsumed_percent`` lie in one longer phrase. ``docs``
    needs ``lang`` and ``text``: a null language is ``und``, a null text is
    empty, and repeated rows count each time. Words end at blanks and phrases
    at punctuation; A-Z is lower-cased. Ties go to the more frequent phrase,
    then to the one that comes first in byte order.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    counted = written(count_phrases(texts, chars // BUCKET_CHARS + 1, least, common_prefixes(texts, chars)))
    phrases = counted.groupBy("lang", "first", "second", "third").agg(
        F.sum("n").alias("n"), F.max("longer").alias("longer"), F.max("spelling").alias("spelling"))
    totals = phrases.where("first = 0").select("lang", F.col("n").alias("total"))
    words = phrases.where("first <> 0 and second = 0 and spelling is not null")
    pairs = phrases.where(f"second <> 0 and third = 0 and n >= {int(least)}")
    triples = phrases.where("third <> 0").select("lang", "first", "second", "third", F.col("n").alias("a"))

    def word(column: str, n: str, spelling: str) -> DataFrame:
        return words.select("lang", F.col("first").alias(column), F.col("n").alias(n), F.col("spelling").alias(spelling))

    def pair(first: str, second: str, n: str) -> DataFrame:
        return pairs.select("lang", F.col("first").alias(first), F.col("second").alias(second), F.col("n").alias(n))

    before = triples.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(F.max("a").alias("earlier"))
    longest = F.greatest("longer", F.coalesce("earlier", F.lit(0)))
    two = (pairs.withColumnRenamed("n", "a").drop("spelling").join(before, ["lang", "first", "second"], "left")
           .where((longest < least) | (100 * longest < subsumed_percent * F.col("a")))
           .join(word("first", "n1", "w1"), ["lang", "first"]).join(word("second", "n2", "w2"), ["lang", "second"])
           .select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", _score("a", "n1", "n2", 1).alias("s")))
    three = (triples.join(pair("first", "second", "n12"), ["lang", "first", "second"]).join(pair("second", "third", "n23"), ["lang", "second", "third"])
             .join(word("first", "n1", "w1"), ["lang", "first"]).join(word("second", "n2", "w2"), ["lang", "second"])
             .join(word("third", "n3", "w3"), ["lang", "third"])
             .select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a",
                     F.least(_score("a", "n1", "n23", 1), _score("a", "n12", "n3", 2)).alias("s")))
    order = [F.desc("s.score"), F.desc("a"), F.col("phrase")]
    best = top_k_per_group(two.unionByName(three), ["lang"], order, top, "rank", salt_key="phrase")
    return (best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "s.l", "s.r", F.col("total").alias("n"), "s.score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
