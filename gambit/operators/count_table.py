"""One table of counts from which every figure can be drawn again.

For each pair of columns the table counts the rows per group and pair of
values. It is as large as the columns have different values, whatever the
number of rows, and the table of two inputs together is the sum of their
tables. So new rows only add to it, and old ones are never read again.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import finite
from gambit.operators.prepare import as_double


def count_pairs(df: DataFrame, cols: list[str], by: str, copies: Column | None = None) -> DataFrame:
    """Rows per pair of columns, group and values: ``x_column, y_column, <by>, x, y, n``.

    Null is a value like any other. Each row counts once, or ``copies`` times.
    """
    values = df.select(by, *[as_double(df, c).alias(f"v_{c}") for c in cols], (F.lit(1) if copies is None else copies).alias("copies"))
    pairs = F.array(*[F.struct(F.lit(a).alias("x_column"), F.lit(b).alias("y_column"), F.col(f"v_{a}").alias("x"), F.col(f"v_{b}").alias("y"))
                      for a, b in combinations(cols, 2)])
    return (values.select(by, "copies", F.inline(pairs)).groupBy("x_column", "y_column", by, "x", "y")
            .agg(F.sum("copies").cast("bigint").alias("n")))


def add_counts(counts: DataFrame, path: str, batch: str) -> None:
    """Add the counts of a batch of rows to the table in a folder.

    A batch that is added again under its name, after a failure say, replaces
    its own counts and no others.
    """
    counts.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch}")


def read_counts(spark: SparkSession, path: str, by: str) -> DataFrame:
    """The table in a folder, summed over its batches."""
    return (spark.read.parquet(path).groupBy("x_column", "y_column", by, "x", "y")
            .agg(F.sum("n").alias("n")))


def column_counts(table: DataFrame, cols: list[str], by: str) -> DataFrame:
    """How often each finite value of each column occurs in each group: ``<by>, column_name, x, cnt``.

    Every pair counts all rows, so each column is taken from one of its pairs.
    """
    first, last = cols[0], cols[-1]
    single = table.where(F.col("y_column") == last).select(by, "n", F.inline(F.array(
        F.struct(F.col("x_column").alias("column_name"), "x"),
        F.struct(F.when(F.col("x_column") == first, F.lit(last)).alias("column_name"), F.col("y").alias("x")))))
    return (single.where(F.col("column_name").isNotNull() & finite("x")).groupBy(by, "column_name", "x")
            .agg(F.sum("n").alias("cnt")))
