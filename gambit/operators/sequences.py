"""Ordered per-key computations that stay balanced when one key is huge.

A window partitioned by key puts all rows of a key in one task, so a player
with a third of all games would make one task do a third of the work. Here
each row first gets its exact rank within its key, computed in two levels:
rows are counted per (key, time bucket), the bucket offsets are a running
sum over that small table, and rows are ranked only within their bucket.
Ranks then cut each key into blocks of ``block`` consecutive rows; windows
run per (key, block), with the few rows before a block copied in front of it
as a halo. Running totals across blocks are again two-level sums. Every task
holds at most one block plus its halo, whatever the size of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 100_000


def ordered_rank(df: DataFrame, key: str, order: list[str], bucket: Column,
                 out: str = "rank") -> DataFrame:
    """Add the 0-based position of each row within its key under ``order``.

    ``bucket`` must not decrease along ``order`` within a key (an hour of the
    timestamp that leads the order, say). Ties in ``order`` must not occur.
    """
    d = df.withColumn("__bucket", bucket)
    per = d.groupBy(key, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    within = Window.partitionBy(key, "__bucket").orderBy(*order)
    d = d.withColumn("__r", F.row_number().over(within) - 1)
    d = d.join(per.select(key, "__bucket", "__offset"), [key, "__bucket"])
    return d.withColumn(out, (F.col("__offset") + F.col("__r")).cast("bigint")).drop(
        "__bucket", "__offset", "__r")


def with_halo(ranked: DataFrame, halo: int, block: int, rank: str = "rank") -> DataFrame:
    """Rows tagged with their block, plus copies of the last ``halo`` rows of
    each block placed at the front of the next block (``__halo`` true)."""
    b = F.floor(F.col(rank) / F.lit(block)).cast("bigint")
    own = ranked.withColumn("__block", b).withColumn("__halo", F.lit(False))
    if halo <= 0:
        return own
    copies = (ranked.where(F.col(rank) % F.lit(block) >= F.lit(block - halo))
              .withColumn("__block", b + 1).withColumn("__halo", F.lit(True)))
    return own.unionByName(copies)


def block_running_sum(rows: DataFrame, key: str, value: str, out: str,
                      rank: str = "rank") -> DataFrame:
    """Running sum of ``value`` along rank within each key, across blocks.

    ``rows`` carry ``__block`` and no halo copies. Block totals are summed
    over earlier blocks of the key (a small table), and added to the running
    sum inside each block.
    """
    totals = rows.groupBy(key, "__block").agg(F.sum(value).alias("__t"))
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__base", F.coalesce(F.sum("__t").over(before), F.lit(0)))
    inside = (Window.partitionBy(key, "__block").orderBy(rank)
              .rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("__run", F.sum(value).over(inside))
    rows = rows.join(totals.select(key, "__block", "__base"), [key, "__block"])
    return rows.withColumn(out, F.col("__base") + F.col("__run")).drop("__base", "__run")
