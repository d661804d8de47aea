"""Small shared helpers for joining aggregates back onto large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value equal to itself.

    Grouping keeps null as its own group (a missing game result, say), so
    joins of group statistics back onto rows must match null to null.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    pos: str = "pos", salts: int = 64, salt_key: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order),
    numbered 1..k in ``pos``.

    For ``k`` up to 1000 Spark cuts every group before the shuffle by itself
    (``spark.sql.optimizer.windowGroupLimitThreshold``). For larger ``k`` give a
    ``salt_key``: candidates are first cut to ``k`` per group and hash salt of it; only those ``k * salts`` rows per group
    meet in the final ranking. The answer is exact because every overall
    top-k row is in the top k of its salt.
    """
    from pyspark.sql import Window

    if salt_key is not None and salts > 1:
        salt = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts))
        w1 = Window.partitionBy(*group, salt).orderBy(*order)
        df = df.withColumn("__rn", F.row_number().over(w1)).where(F.col("__rn") <= k).drop("__rn")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def rank_by_value(df: DataFrame, group: list[str], value: str, out: str = "rank",
                  descending: bool = True) -> DataFrame:
    """Competition rank within each group: 1 + rows with a better ``value``.

    Ranks are computed on the distinct values of each group with their row
    counts, not on the rows, so a group with millions of members costs only
    as many ranked rows as it has distinct values.
    """
    from pyspark.sql import Window

    levels = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__cnt"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn(out, (F.coalesce(F.sum("__cnt").over(w), F.lit(0)) + 1).cast("int"))
    return join_keys(df, levels.drop("__cnt"), group + [value])


def copies_by_key(df: DataFrame, key: str, *aggs) -> DataFrame:
    """Keys that occur in more than one row: ``key, copies, identical, aggs...``.

    ``identical`` is true when all rows of the key agree in every column (null
    equal to null). Rows are counted per key with a hash aggregate; only the
    rows of repeated keys, a small share of the table, are then de-duplicated
    whole to count their distinct versions.
    """
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), *aggs).where(F.col("copies") > 1)
    repeated = df.join(per.select(key), key, "left_semi")
    versions = repeated.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("__versions"))
    return (per.join(versions, key)
            .withColumn("identical", F.col("__versions") == 1).drop("__versions"))
