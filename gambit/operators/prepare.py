"""Cleaning and feature preparation: casts, fills, labels and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gambit.functions.chess import FEATURES, TARGET, encode_label as label_expr
from gambit.functions.chess import eval_number, has_valid_result
from gambit.sources.tables import distinct_positions

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def as_double(df: DataFrame, name: str) -> Column:
    """A column as a double. Text must be a decimal number with an optional
    sign after trimming; anything else becomes null instead of failing."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return eval_number(F.col(name))
    return F.col(name).try_cast("double")


def cast_double(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast ``cols`` to double in place, in one projection."""
    return df.withColumns({c: as_double(df, c) for c in cols})


def fill_missing(df: DataFrame, value: int = 0, cols: list[str] | None = None) -> DataFrame:
    """Replace null and NaN with ``value`` in numeric columns; text, boolean and
    time columns keep their nulls."""
    numeric = numeric_columns(df)
    cols = numeric if cols is None else [c for c in cols if c in numeric]
    if not cols:
        return df
    return df.na.fill(value, subset=cols)


def encode_label(df: DataFrame, col: str = TARGET, mapping: dict | None = None,
                 out: str = "label") -> DataFrame:
    """Add a class label: each mapped value by exact equality, anything else null."""
    return df.withColumn(out, label_expr(col, mapping))


def feature_array(cols: list[str] = FEATURES) -> Column:
    """The feature columns, in order, as array<double> with missing values as 0."""
    return F.array(*[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
                     for c in cols])


def labelled_examples(raw: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows with a valid result, their class label, and double features with missing values as 0.

    Every row counts, copies too; other columns stay as they are.
    """
    df = cast_double(raw, [*features, TARGET]).where(has_valid_result(TARGET))
    return fill_missing(df, 0, features).withColumn("label", label_expr(TARGET))


def clean_positions_frame(raw: DataFrame, features: list[str] = FEATURES,
                          observation: Observation | None = None) -> DataFrame:
    """The modelling table: one row per position, double features with missing
    values as 0, and a class label; rows without a valid result are left out.

    When an ``Observation`` is given, the rows seen, the rows dropped for the
    result and the number of filled feature values are collected during the
    first action on the result, without another pass over the data.
    """
    df = distinct_positions(raw.select("position_id", "game_id", *features, TARGET))
    df = cast_double(df, features + [TARGET])
    missing = [F.col(c).isNull() | F.isnan(F.col(c)) for c in features]
    if observation is not None:
        df = df.observe(
            observation,
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(~has_valid_result(TARGET) | F.col(TARGET).isNull()).alias("dropped_result"),
            sum((F.count_if(m & has_valid_result(TARGET)) for m in missing),
                F.lit(0)).alias("filled_values"),
        )
    df = df.where(has_valid_result(TARGET))
    df = fill_missing(df, 0, features)
    return df.withColumn("label", label_expr(TARGET)).select(
        "position_id", "game_id", *features, TARGET, "label"
    )
