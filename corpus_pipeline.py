"""Turn raw documents into packed training sequences.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns pieces of training sequences. Stages are
written to the shared checkpoint folder, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.bpe import load_encoder, word_vocabulary
from gambit.llm.line_chunks import remove_repeated_chunks
from gambit.llm.ngram_join import keep_one_per_group
from gambit.llm.packing import pack_documents
from gambit.llm.personal_data import fit_judge, redact
from gambit.llm.quality import fit_quality, keep_good_documents
from gambit.session import written
from gambit.sources.tables import read_table

#: Token that closes every document.
END_ID = 1


def _counted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after a stage that changes texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return _counted(remove_repeated_chunks(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _counted(redact(docs, fit_judge(docs)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences that keep the mixture of sources."""
    return pack_documents(docs, load_encoder(word_vocabulary()), END_ID)


STAGES = [
    ("quality", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the table of documents."""
    rows = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        rows = written(stage(spark, rows, tables_dir))
    return rows
