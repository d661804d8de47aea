"""Choose the labelled documents a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Number of the fold a document belongs to, the same in every run."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: int, max_rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``max_rows`` labelled documents.

    Rows of the held-out fold (of four) never appear. The choice follows a
    hash of the id, so it is the same whatever order the rows come in. As it
    is bounded, it is broadcast, and the documents are scanned in place.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & (fold("doc_id", 4) != held_out))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
