"""Sampling and reproducible train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions.chess import keyed_fraction_test
from gambit.session import written

#: Copies of a row that are numbered in one go.
COPIES = 10_000


def keyed_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the seed and the key alone."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32


def sample_to_size(df: DataFrame, size: int = 10_000, seed: int = 1234) -> DataFrame:
    """Sample without replacement with an expected ``size`` rows.

    Each row is kept with probability ``min(1, size / N)`` by a hash of the
    seed, its content and its number among equal rows, so the same rows come
    back however the table is split. Only row hashes and their counts are
    shuffled. However often a row is repeated, its copies are numbered in
    stretches that are dealt to all tasks, and never gathered.
    """
    n = df.count()
    if n <= size:
        return df
    kept = lambda i: F.pmod(F.xxhash64(F.lit(seed), F.col("__row"), i), F.lit(2**53)) < F.lit(int(size / n * 2**53))
    content = F.xxhash64(*df.columns)
    counts = df.groupBy(content.alias("__row")).agg(F.count("*").alias("n"))
    single = counts.where((F.col("n") == 1) & kept(F.lit(0).cast("long"))).select("__row", F.lit(1).cast("long").alias("__kept"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(COPIES).cast("long")))
    stretches = counts.where("n > 1").select("__row", "n", starts.alias("start")).repartition("__row", "start")
    numbers = F.sequence("start", F.least(F.col("start") + COPIES, F.col("n")) - 1)
    copies = (stretches.select("__row", F.size(F.filter(numbers, kept)).alias("k")).where("k > 0")
              .groupBy("__row").agg(F.sum("k").alias("__kept")))
    drawn = written(single.unionByName(copies))
    rows = df.withColumn("__row", content).join(drawn, "__row").distinct()
    return rows.select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), "__kept")).alias("__copy")).drop("__copy")


def keyed_split(df: DataFrame, key: str, train: float = 0.8, seed: int = 1234,
                out: str = "side") -> DataFrame:
    """Label rows 'train' or 'test' from a hash of ``key`` and the seed.

    The side depends only on the key, so copies of a row, re-runs and any
    repartitioning agree, and a grouping key (a game id) keeps a group on one
    side. Rows with a null key go to 'test'.
    """
    is_train = F.col(key).isNotNull() & keyed_fraction_test(key, seed, train)
    return df.withColumn(out, F.when(is_train, F.lit("train")).otherwise(F.lit("test")))


def stratified_sample(df: DataFrame, col: str, key: str, per_class: int = 1000,
                      seed: int = 1234) -> DataFrame:
    """About ``per_class`` rows of each class of ``col``, chosen by a hash of the seed and ``key``.

    Each row is kept with probability ``min(1, per_class / n_c)``; rows
    without a class are left out.
    """
    sizes = written(df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("__n")))
    return df.join(sizes, col).where(keyed_uniform(F.col(key), seed) < per_class / F.col("__n")).select(*df.columns)
