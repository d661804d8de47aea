"""Remove passages that occur in more than one place.

A passage is a run of whole lines of about 50 words together. For every line
the shortest passage that starts there is taken, and the shortest that ends
there. Where these begin and end depends on their own lines alone, so texts
that share a run of lines share every such passage in it, and these cover the
run from its first line to its last. Passages are equal if their lines have
the same SHA-256 digests; the first occurrence stays, the lines of the others
are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.session import written
from gambit.sources.tables import read_table

#: Size of a passage in characters, and for how many of them a word counts at least.
PASSAGE_CHARS, WORD_CHARS = 250, 5
#: A text shorter than a passage is compared as a whole from this size on.
LEAST_CHARS = 60


def _size(line: Column) -> Column:
    """Characters of a line with its end; short words count as WORD_CHARS each."""
    n = F.char_length(line)
    words = F.regexp_count(line, F.lit(r"\S++"))
    return (F.when(n >= PASSAGE_CHARS, n).otherwise(F.greatest(n, words * WORD_CHARS)) + 1).cast("long")


def passages(texts: DataFrame) -> DataFrame:
    """The shortest passages from and up to every line, each place once.

    ``texts`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``version`` (a
    hash of the text), the numbers of the ``first`` and ``last`` line, and ``digest``.
    """
    described = F.transform(F.split("text", "\n", -1), lambda x: F.struct(F.sha2(x, 256).alias("line_digest"), _size(x).alias("size")))
    # The row number is worked out before the lines are listed, so that they share it.
    numbered = texts.select("doc_id", F.xxhash64("text").alias("version"), F.monotonically_increasing_id().alias("row"), described.alias("lines"))
    lines = numbered.select("doc_id", "version", "row", F.posexplode("lines").alias("line", "l")).select("doc_id", "version", "row", "line", "l.*")
    lines = lines.withColumn("end", F.sum("size").over(Window.partitionBy("row").orderBy("line"))).withColumn("start", F.col("end") - F.col("size"))

    def run(order: str, low: int, high: int) -> Column:
        near = Window.partitionBy("row").orderBy(order).rangeBetween(low, high)
        return F.struct(F.min("line").over(near).alias("first"), F.max("line").over(near).alias("last"),
                        F.sum("size").over(near).alias("size"), F.collect_list("line_digest").over(near).alias("digests"))

    runs = lines.withColumn("ahead", run("start", 0, PASSAGE_CHARS - 1)).withColumn("back", run("end", 1 - PASSAGE_CHARS, 0))
    # A run from the first line that stays short is the whole text.
    ahead = (F.col("ahead.size") >= PASSAGE_CHARS) | ((F.col("line") == 0) & (F.col("ahead.size") >= LEAST_CHARS))
    # Where the last line is needed to fill the passage, it is also the shortest from its first line.
    back = F.col("back.size") - F.col("size") >= PASSAGE_CHARS
    return (runs.select("doc_id", "version", F.explode(F.array(F.when(ahead, F.col("ahead")), F.when(back, F.col("back")))).alias("p"))
            .where("p is not null")
            .select("doc_id", "version", "p.first", "p.last", F.unhex(F.sha2(F.array_join("p.digests", ""), 256)).alias("digest")))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The documents without the passages that occurred before.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay as they are. The
    occurrence in the document with the smallest doc_id stays, there the first.
    A document may end up with an empty text, but its row stays. Null and
    empty texts, and rows without doc_id, are unchanged. Rows that share a
    doc_id count as one document, which keeps its passages in all of them.
    """
    places = written(passages(docs.select("doc_id", "text").where("doc_id is not null and text is not null")))
    repeated = (places.groupBy("digest").agg(F.min(F.struct("doc_id", "version", "first")).alias("kept"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "kept"))
    # Within the document that keeps a passage, occurrences that overlap the kept one stay too.
    apart = (F.col("doc_id") != F.col("kept.doc_id")) | (
        (F.col("version") == F.col("kept.version")) & (F.col("first") > F.col("kept.first") + F.col("last") - F.col("first")))
    later = (places.join(repeated, "digest").where(apart).groupBy("doc_id", "version")
             .agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("later")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")).join(later, ["doc_id", "version"], "left")
    # The lines are bound to a name, so that the text is split once.
    kept = F.transform(F.array(F.split("row.text", "\n", -1)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "later"), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("later").isNotNull(), F.get(kept, F.lit(0))).otherwise(F.col("row.text"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents"))
