"""Readers for the project's tables and CSV files, and the CSV writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table by name from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "positions")


def games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "games")


def players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "players")


def tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tournaments")


def eval_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "eval_updates")


# Landed CSV lines are read with a fixed schema, never an inferred one.
CSV_LINES_SCHEMA = "file_name string, line_no bigint, line string"


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(tables_dir, "csv_lines"))


FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def distinct_positions(df: DataFrame, key: str = "position_id") -> DataFrame:
    """One row per position; see ``one_row_per_key``."""
    return one_row_per_key(df, key)


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value, for tables whose rows sharing a key are copies.

    Rows that share the key are whole-row copies, so keeping any one of
    them is exact. With only fixed-width columns besides the key this is a
    hash aggregate on the key; with text columns, keeping "any one" needs a
    string aggregation buffer, which Spark runs as a sort aggregate, so the
    projected rows are de-duplicated whole instead, which is a hash aggregate
    and gives the same rows because copies are identical. Either way copies
    combine map-side before the shuffle, so a group of copies holding a
    large share of the table sends one row per map task, not all its rows,
    to the task that merges it. As every column of the whole-row form is a
    grouping key, later filters on any column are pushed below it.
    """
    others = [f for f in df.schema.fields if f.name != key]
    if all(isinstance(f.dataType, FIXED_WIDTH) for f in others):
        return df.dropDuplicates([key])
    return df.distinct()


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """A CSV folder or file with a header. An explicit schema skips the
    inference pass; without one the types are inferred."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a DataFrame as a folder of CSV parts with a header line.

    White space inside values is kept (Spark's writer trims it by default),
    so text such as ' 12' reads back unchanged.
    """
    (df.write.mode(mode).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path
