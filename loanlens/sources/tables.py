"""Table readers. Parquet is the default; CSV with a header is accepted with an
explicit schema so that no inference pass runs over the data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.schema import FEED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", header: bool = True) -> DataFrame:
    """Read a table. CSV input needs a header.

    With a schema, CSV columns are found by their header name in any order and
    letter case, and then cast, so no inference pass runs; a column that the
    header lacks is an error, and columns outside the schema are left out.
    Quoted fields may hold separators, quotes and line breaks. Only files with
    such line breaks are parsed in one task each; others are split among many.
    """
    if fmt != "csv":
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.format(fmt).load(path)
    raw = spark.read.options(header=header, inferSchema=schema is None, multiLine=_breaks_fields(spark, path), escape='"').csv(path)
    if schema is None:
        return raw
    found = {c.strip().lower(): c for c in reversed(raw.columns)}
    if lacking := [f.name for f in schema.fields if f.name.lower() not in found]:
        raise ValueError(f"the header of {path} lacks {', '.join(lacking)}")
    return raw.select(*[raw[f"`{found[f.name.lower()]}`"].try_cast(f.dataType).alias(f.name) for f in schema.fields])


def _breaks_fields(spark: SparkSession, path: str) -> bool:
    """Whether a line may end inside a quoted field: it then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating column, leaving the rest as is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def feed_path(data_dir: str) -> tuple[str, str]:
    """Path and format of the application feed: a path ending in ``.csv`` is
    the feed itself (a file, a folder or a pattern), else a folder of tables."""
    if data_dir.rstrip("/").endswith(".csv"):
        return data_dir, "csv"
    return table_path(data_dir, "loan_applications"), "parquet"


def read_feed(spark: SparkSession, data_dir: str, nan_to_null: bool = False,
              columns: list[str] | None = None) -> DataFrame:
    """The application feed with its explicit schema, as delivered.

    A report that names its columns can read a CSV file that lacks others.
    """
    path, fmt = feed_path(data_dir)
    schema = FEED_SCHEMA if columns is None else T.StructType([FEED_SCHEMA[c] for c in columns])
    df = read_table(spark, path, schema=schema, fmt=fmt)
    return nan_as_null(df) if nan_to_null else df


def feed_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """The column names that the feed itself has, in file order."""
    path, fmt = feed_path(data_dir)
    return read_table(spark, path, fmt=fmt).columns if fmt != "csv" else \
        spark.read.options(header=True, multiLine=True, escape='"').csv(path).columns


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other table of the data folder, by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_fields(spark: SparkSession, path: str, positions: list[int],
                schema: T.StructType | None = None) -> DataFrame:
    """Pick columns by 0-based position (negative counts from the end) from
    CSV files with a header. The CSV reader honours quotes and turns an empty
    field into null, so a quoted comma never shifts the columns."""
    df = read_table(spark, path, schema=schema, fmt="csv")
    return df.select(*[df.columns[i] for i in positions])
