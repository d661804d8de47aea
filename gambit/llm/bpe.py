"""Encode and decode byte-pair tokens with an index of pair occurrences.

The words of many texts are encoded together. An index maps every pair of
neighbouring symbols to all its positions. Ranks that occur are applied in
ascending order, each to all its positions at once; a merge changes the pairs
to its left and right, whose new ranks join the index. Each distinct word is
encoded a single time however often it occurs.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.text_hash import CharacterSums
from gambit.sources.tables import read_table

#: Characters of text split into words in one go, and whose words are encoded together.
BLOCK_CHARS, GROUP_CHARS = 1 << 20, 1 << 24


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


_SPACE, _LETTER, _DIGIT, _MARK = range(4)
#: Surrogates never occur in text, so they can stand for special tokens.
_RESERVED = 0xD800


def _kind(character: str) -> int:
    group = unicodedata.category(character)
    if character.isspace() and not "\x1c" <= character <= "\x1f":
        return _SPACE
    return _LETTER if group[0] == "L" else _DIGIT if group[0] == "N" or group == "Cs" else _MARK


class PairEncoder:
    """A byte-level vocabulary with merges and a suffix that marks word ends."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.token = [""] * (max(*ids.values(), *self.special.values()) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.token[i] = token
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + end] for c in letters], np.int64)
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
        self.left, self.right, self.merged = pairs.T
        keys = self.left * len(self.token) + self.right
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.specials = re.compile("|".join(map(re.escape, self.special)))
        self.kinds = np.array([_kind(chr(i)) for i in range(0x110000)], np.int8)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where no merge exists."""
        key = left * len(self.token) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and the bounds of each word's ids."""
        raw = [w.encode("utf-8", "replace") for w in words]
        starts = np.concatenate(([0], np.cumsum([len(b) for b in raw]))).astype(np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        n = len(data)
        if not n:
            return np.zeros(0, np.int64), starts
        symbol = self.inner[data]
        symbol[starts[1:] - 1] = self.last[data[starts[1:] - 1]]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[starts[1:] - 1] = n  # n: no neighbour
        before[starts[:-1]] = n
        symbol = np.append(symbol, -1)
        after, before = np.append(after, n), np.append(before, n)

        ranks = self._ranks(symbol[:n], symbol[after[:n]])
        order = np.argsort(ranks, kind="stable")
        bounds = np.searchsorted(ranks[order], np.arange(len(self.merged) + 1))
        later: dict[int, list[np.ndarray]] = {}
        active = np.flatnonzero(np.diff(bounds)).tolist()
        initial, fresh = set(active), np.zeros(n + 1, bool)
        while active:
            r = heapq.heappop(active)
            a, b, new = self.left[r], self.right[r], self.merged[r]
            at = np.concatenate([order[bounds[r] : bounds[r + 1]], *later.pop(r, [])])
            initial.discard(r)
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if a == b and len(at) > 1:
                at = self._apart(np.sort(at), after)
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            symbol[at], symbol[gone] = new, -1
            after[at], before[beyond] = beyond, at
            fresh[at] = True
            prior = before[at]
            prior = prior[(prior < n) & ~fresh[prior]]
            fresh[at] = False
            where = np.concatenate((prior, at))
            found = self._ranks(symbol[where], symbol[after[where]])
            known = np.flatnonzero(found >= 0)
            by_rank = known[np.argsort(found[known])]
            found, where = found[by_rank], where[by_rank]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for i, j in zip(cuts[:-1] if len(found) else (), cuts[1:]):
                rank = int(found[i])
                if rank not in later:
                    later[rank] = []
                    if rank not in initial:
                        heapq.heappush(active, rank)
                later[rank].append(where[i:j])
        alive = symbol[:n] >= 0
        return symbol[:n][alive], np.concatenate(([0], np.cumsum(alive)))[starts]

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Every second position of each run of overlapping pairs, from the left."""
        joined = np.append(False, after[at[:-1]] == at[1:])
        place = np.arange(len(at))
        first = np.maximum.accumulate(np.where(joined, 0, place))
        return at[(place - first) % 2 == 0]

    def _clean(self, text: str) -> str:
        """Composed and lower-cased text, with one reserved character for each special token."""
        if "<|" in text:
            text = self.specials.sub(lambda m: chr(_RESERVED + list(self.special).index(m[0])), text)
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _runs(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words start and end: runs of letters, single digits, runs of marks, and endings such as 's."""
        kind = self.kinds[points]
        edge = np.flatnonzero((np.diff(kind, prepend=9) != 0) | (kind == _DIGIT))
        starts, ends = edge, np.append(edge[1:], len(points))
        kind = kind[starts]
        quote = np.flatnonzero((kind[:-1] == _MARK) & (kind[1:] == _LETTER) & (ends - starts == 1)[:-1]
                               & (points[starts[:-1]] == ord("'")))
        first, long = points[ends[quote]], (ends - starts)[quote + 1] > 1
        second = np.where(long, points[np.minimum(ends[quote] + 1, len(points) - 1)], 0)
        taken = np.isin(first, [ord(c) for c in "stmd"]).astype(np.int64)
        for a, b in ("re", "ve", "ll"):
            taken[(first == ord(a)) & (second == ord(b))] = 2
        ends[quote] += taken
        starts[quote + 1] += taken
        word = (kind != _SPACE) & (starts < ends)
        return starts[word], ends[word]

    def _words(self, rows: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words of some clean texts, their hashes, each word's number, and where each text's words end."""
        joined = "\n".join(rows)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, ends = self._runs(points)
        hashes, first, number = np.unique(CharacterSums(points).stretch(starts, ends), return_index=True, return_inverse=True)
        words = [joined[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist())]
        return words, hashes, number.astype(np.int32), np.searchsorted(starts, np.cumsum([len(r) + 1 for r in rows]))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        at = 0
        while at < len(texts):
            blocks, total = [], 0
            while at < len(texts) and total < GROUP_CHARS:
                rows, size = [], 0
                while at < len(texts) and size < BLOCK_CHARS:
                    rows.append(self._clean(texts[at] or ""))
                    size, at = size + len(rows[-1]), at + 1
                blocks.append(self._words(rows))
                total += size
            _, first, number = np.unique(np.concatenate([b[1] for b in blocks]), return_index=True, return_inverse=True)
            words = [w for b in blocks for w in b[0]]
            ids, bounds = self._encode_distinct([words[i] for i in first.tolist()])
            ids, shift = ids.astype(np.int32), 0
            for own, _, word, cuts in blocks:
                word = number[shift : shift + len(own)][word]
                shift += len(own)
                lengths = bounds[word + 1] - bounds[word]
                ends = np.concatenate(([0], np.cumsum(lengths)))
                found = ids[np.arange(ends[-1]) + np.repeat(bounds[word] - ends[:-1], lengths)]
                yield from np.split(found, ends[cuts[:-1]])

    def _encode_distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        reserved = [(k, ord(w) - _RESERVED) for k, w in enumerate(words) if len(w) == 1 and 0xD800 <= ord(w) < 0xE000]
        for k, _ in reserved:
            words[k] = ""
        ids, bounds = self.encode_words(words)
        for k, i in reserved:
            ids = np.insert(ids, bounds[k], list(self.special.values())[i])
            bounds[k + 1 :] += 1
        return ids, bounds

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own spelling joined by spaces, as the vocabulary names no decoder."""
        return " ".join(map(self.token.__getitem__, ids.tolist()))


def load_encoder(path: str) -> PairEncoder:
    """The encoder of a vocabulary file in the JSON form of the tokenizers library."""
    with open(path, encoding="utf-8") as f:
        return PairEncoder(json.load(f))


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the lower-case word vocabulary in a folder, TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, encoder: PairEncoder, decode: bool = True) -> DataFrame:
    """The rows of ``docs`` with ``ids`` in place of ``text``, and their spelling in ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers. Null texts count as
    empty and have no ids. Repeated rows stay. ``decode`` leaves the spelling
    out when it is false.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    others = [c for c in docs.columns if c not in ("text", "ids", "decoded")]
    schema = docs.select(*others).schema.add("ids", "binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = shared.value.encode(batch.column("text").to_pylist()), 0
            while at < len(batch):  # a few hundred at a time, so that long texts do not pile up
                some = [i for _, i in zip(range(500), ids)]
                found = [pa.array([i.astype("<u4").tobytes() for i in some], pa.binary())]
                if decode:
                    found.append(pa.array([shared.value.decode(i) for i in some], pa.string()))
                rest = batch.slice(at, len(some)).select(others)
                yield pa.RecordBatch.from_arrays([*rest.columns, *found], names=[*others, "ids", "decoded"][: len(others) + len(found)])
                at += len(some)

    return docs.select(*others, "text").mapInArrow(run, schema.add("decoded", "string") if decode else schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, load_encoder(word_vocabulary())).select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
