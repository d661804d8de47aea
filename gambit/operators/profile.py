"""Table profiles: summaries, missing values, correlations and class counts.

Each profile is one aggregation over the input, however many columns it covers,
and is reshaped to long form afterwards with ``inline`` on the one-row result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.chess import TARGET, encode_label, eval_number
from gambit.operators.prepare import as_double


def _long_form(wide: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Reshape a one-row aggregate with columns ``<field>__<name>`` to one row per name."""
    structs = [
        F.struct(F.lit(n).alias("column_name"),
                 *[F.col(f"`{f}__{n}`").cast(t).alias(f) for f, t in fields.items()])
        for n in names
    ]
    return wide.select(F.inline(F.array(*structs)))


def summary_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column as a double.

    Text columns count only values that are decimal numbers. Output:
    ``column_name, n, mean, stddev, min, max``.
    """
    d = df.select(*[as_double(df, c).alias(c) for c in cols])
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"stddev__{c}"), F.min(x).alias(f"min__{c}"),
                 F.max(x).alias(f"max__{c}")]
    fields = {"n": "bigint", "mean": "double", "stddev": "double", "min": "double",
              "max": "double"}
    return _long_form(d.agg(*aggs), cols, fields)


def missing_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Summary before and after filling missing values with 0.

    A value is missing when it is null or NaN (text that is not a number is
    null). Output: ``column_name, n, mean, stddev, min, max, n_missing,
    n_after_fill, mean_after_fill``.
    """
    d = df.select(*[as_double(df, c).alias(c) for c in cols])
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        x = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"stddev__{c}"), F.min(x).alias(f"min__{c}"),
                 F.max(x).alias(f"max__{c}"),
                 F.sum(F.coalesce(x, F.lit(0.0))).alias(f"sumfill__{c}")]
    wide = d.agg(*aggs)
    wide = wide.select(
        "*",
        *[(F.col("rows") - F.col(f"n__{c}")).alias(f"n_missing__{c}") for c in cols],
        *[F.col("rows").alias(f"n_after_fill__{c}") for c in cols],
        *[F.try_divide(F.col(f"sumfill__{c}"), F.col("rows")).alias(f"mean_after_fill__{c}")
          for c in cols],
    )
    fields = {"n": "bigint", "mean": "double", "stddev": "double", "min": "double",
              "max": "double", "n_missing": "bigint", "n_after_fill": "bigint",
              "mean_after_fill": "double"}
    return _long_form(wide, cols, fields)


def filled_profile(df: DataFrame, cols: list[str], features: list[str]) -> DataFrame:
    """Spread, range and correlations as models see the columns, with missing values as 0.

    Output: ``statistic, column_name, other_column, value``; only correlations
    have another column.
    """
    filled = df.select(*[F.coalesce(F.nanvl(as_double(df, c), F.lit(0.0)), F.lit(0.0)).alias(c) for c in cols])
    each = F.array(*[F.struct(F.lit(label).alias("statistic"), F.col(name).cast("double").alias("value"))
                     for label, name in (("count", "n"), ("mean", "mean"), ("stddev", "stddev"), ("min", "min"), ("max", "max"))])
    single = summary_stats(filled, cols).select("column_name", F.inline(each)).select(
        "statistic", "column_name", F.lit(None).cast("string").alias("other_column"), "value")
    return single.unionByName(pairwise_corr(filled, features).select(
        F.lit("correlation").alias("statistic"), F.col("column1").alias("column_name"),
        F.col("column2").alias("other_column"), F.col("correlation").alias("value")))


def text_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, lowest and highest text of each column, and mean and spread of what reads as a number.

    Output: ``column_name, n, min_text, max_text, n_numeric, mean, stddev``.
    """
    aggs = []
    for c in cols:
        x, number = F.col(c), eval_number(c)
        aggs += [F.count(x).alias(f"n__{c}"), F.min(x).alias(f"min_text__{c}"), F.max(x).alias(f"max_text__{c}"),
                 F.count(number).alias(f"n_numeric__{c}"), F.avg(number).alias(f"mean__{c}"),
                 F.stddev_samp(number).alias(f"stddev__{c}")]
    fields = {"n": "bigint", "min_text": "string", "max_text": "string", "n_numeric": "bigint",
              "mean": "double", "stddev": "double"}
    return _long_form(df.agg(*aggs), cols, fields)


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows whose value is null, per column: ``column_name, n_null``.
    Empty text and NaN are values, not nulls."""
    cols = df.columns if cols is None else cols
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_null__{c}") for c in cols])
    return _long_form(wide, cols, {"n_null": "bigint"})


def pairwise_corr(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of different columns, in one pass.

    Each unordered pair is aggregated once over rows where both values are
    present and not NaN, then mirrored. The coefficient is null when fewer
    than two such rows exist or either column is constant over them, and the
    job never raises. Output: ``column1, column2, correlation``.
    """
    d = df.select(*[as_double(df, c).alias(c) for c in cols])
    d = d.select(*[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) for c in cols])
    pairs = list(combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        y, x = F.col(a), F.col(b)
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    wide = d.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        raw = F.col(f"sxy{i}") / F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        # Clamped to [-1, 1] against rounding; null when undefined.
        r = F.when(
            (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0),
            F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)),
        )
        structs += [F.struct(F.lit(a).alias("column1"), F.lit(b).alias("column2"),
                             r.alias("correlation")),
                    F.struct(F.lit(b).alias("column1"), F.lit(a).alias("column2"),
                             r.alias("correlation"))]
    return wide.select(F.inline(F.array(*structs)))


def with_share(counts: DataFrame, n_col: str = "n", out: str = "share") -> DataFrame:
    """Add each row's share of the total of ``n_col``. Meant for grouped
    results, whose size is the number of groups, not the number of rows."""
    return counts.withColumn(out, F.col(n_col) / F.sum(n_col).over(Window.partitionBy()))


def class_counts(df: DataFrame, col: str = TARGET) -> DataFrame:
    """Rows per value of ``col`` (null is its own row) and their share."""
    return with_share(df.groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def distinct_labels(df: DataFrame, col: str = TARGET) -> DataFrame:
    """Each distinct raw result with its encoded label and row count."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .select(col, encode_label(col).alias("label"), "n"))


def row_count(df: DataFrame, key: str = "position_id") -> DataFrame:
    """All rows and distinct keys, in one aggregation."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct(F.col(key)).alias("n_positions"))
