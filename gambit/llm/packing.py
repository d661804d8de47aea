"""Pack documents into training sequences that keep a mixture of sources.

Each source has a queue of documents. Deficit round-robin visits the queues:
a visit adds the source's share of one window to its credit, and the queue
spends the credit on tokens. Credit that is left over, or overdrawn by a piece
that was worth keeping whole, counts in the next windows.

Documents are dealt to bins of bounded size, one task each. What a source is
ahead or behind its share after a bin follows from token counts alone, so each
bin starts with the credit its predecessors leave, and all run in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.llm.bpe import PairEncoder, encode_documents, load_encoder, word_vocabulary
from gambit.session import written
from gambit.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Tokens of a bin; a document that is longer stays in one bin all the same.
BIN_TOKENS = 4_000_000
#: A queue waits until it may spend this many tokens, unless its document ends sooner.
LEAST_PIECE = 256


def deal(lengths: list[np.ndarray], quanta: list[float], credits: list[float]) -> Iterator[tuple[int, int, int, int]]:
    """Pieces as (queue, document in it, start, length), in the order they are packed."""
    credits, at = list(credits), [[0, 0] for _ in lengths]
    active = [q for q, own in enumerate(lengths) if len(own)]
    while active:
        for q in active:
            credits[q] += quanta[q]
            budget = min(credits[q], 2 * quanta[q] + LEAST_PIECE)
            while at[q][0] < len(lengths[q]):
                doc, start = at[q]
                left = int(lengths[q][doc]) - start
                if len(active) > 1 and budget < min(left, LEAST_PIECE):
                    break
                take = left if len(active) == 1 else min(left, max(int(budget), 1))
                yield q, doc, start, take
                budget -= take
                credits[q] -= take
                at[q] = [doc + 1, 0] if take == left else [doc, start + take]
        active = [q for q in active if at[q][0] < len(lengths[q])]


def sequence_ends(total: int, size: int) -> np.ndarray:
    """Ends of the sequences over that many tokens: full ones, then powers of two, so none needs padding."""
    full, rest = divmod(total, size)
    tail = [1 << b for b in reversed(range(size.bit_length())) if rest >> b & 1]
    return np.cumsum([size] * full + tail)


def _pack(size: int):
    def run(docs: pd.DataFrame, mixture: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["queue", "doc_id"], kind="stable")
        mixture = mixture.sort_values("queue")
        groups = dict(list(docs.groupby("queue", sort=False)))
        texts = [[np.frombuffer(b, "<u4") for b in groups[q]["ids"]] for q in mixture["queue"]]
        names = [groups[q]["doc_id"].tolist() for q in mixture["queue"]]
        lengths = [np.array([len(t) for t in own]) for own in texts]
        ends = sequence_ends(sum(int(x.sum()) for x in lengths), size).tolist()
        first = int(mixture["bin"].iloc[0]) << 32 if len(mixture) else 0
        rows, at, k, begin = [], 0, 0, 0
        for q, doc, start, length in deal(lengths, (mixture["share"] * size).tolist(), mixture["credit"].tolist()):
            while length:
                take = min(length, ends[k] - at)
                rows.append((names[q][doc], start, take, len(texts[q][doc]), first + k, at - begin,
                             texts[q][doc][start : start + take].tobytes()))
                at, start, length = at + take, start + take, length - take
                if at == ends[k]:
                    k, begin = k + 1, at
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, encoder: PairEncoder, end_id: int, size: int = SEQUENCE_TOKENS,
                   mixture: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents with their place in sequences of up to ``size`` tokens.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; each text is encoded and
    closed with ``end_id``. ``mixture`` gives target weights of sources; those
    it does not name, and all without it, get their share of the corpus's
    tokens. Every token lies in exactly one piece, so a source that runs dry
    leaves its room to the others. ``size`` is a power of two, and so is every
    sequence: no padding is needed. Null texts count as empty, null sources
    are one source, and repeated rows are packed like others.
    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and the piece's ``ids`` (little-endian unsigned 32-bit integers).
    """
    end = F.lit(int(end_id).to_bytes(4, "little"))
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("queue"), F.rand(1).alias("place"))
    tokens = encode_documents(slim, encoder, decode=False)
    tokens = written(tokens.withColumn("ids", F.concat("ids", end)).withColumn("n", F.octet_length("ids") / 4))
    total = tokens.agg(F.sum("n")).first()[0] or 0
    bins = max(1, round(total / BIN_TOKENS))
    own_bin = F.floor(F.col("place") * bins).cast("long").alias("bin")

    counts = tokens.groupBy(own_bin, "queue").agg(F.sum("n").alias("n"))
    weight = F.col("n") / F.lit(max(total, 1.0))
    if mixture:
        named = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        weight = F.coalesce(F.try_element_at(named, F.col("queue")), weight)
    shares = counts.groupBy("queue").agg(F.sum("n").alias("n")).withColumn("share", weight)
    whole = shares.agg(F.sum("share")).first()[0] or 1.0
    before = lambda w: w.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("bin").agg(F.sum("n").alias("n")).select(
        "bin", F.coalesce(F.sum("n").over(before(Window)), F.lit(0)).alias("packed_before"))
    served = F.coalesce(F.sum("n").over(before(Window.partitionBy("queue"))), F.lit(0))
    plan = written(counts.withColumn("served", served).join(sizes, "bin")
                   .join(shares.select("queue", (F.col("share") / whole).alias("share")), "queue")
                   .select("bin", "queue", "share", (F.col("share") * F.col("packed_before") - F.col("served")).alias("credit")))
    return tokens.select(own_bin, "queue", "doc_id", "ids").groupBy("bin").cogroup(plan.groupBy("bin")).applyInPandas(
        _pack(size), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, load_encoder(word_vocabulary()), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
