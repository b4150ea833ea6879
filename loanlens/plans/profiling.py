"""Profiles of the application feed: missing values, numeric summaries, text
value frequencies, document and contact flags, the feed's columns against the
data dictionary, and approximate percentiles for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.aggregates import (
    approx_quantiles, flag_rates, null_profile, numeric_columns, numeric_summary as summarize,
    text_columns, value_frequencies,
)
from loanlens.schema import CONTACT_FLAGS, DOCUMENT_FLAGS, FEED_COLUMNS, ID, LABEL, NUMERIC_FEATURES
from loanlens.plans.sqltext import missing, present
from loanlens.sources.tables import feed_columns, read_feed, read_named

_DOUBLES = {n for n, t in FEED_COLUMNS if isinstance(t, T.DoubleType)}
_NUMERIC = [n for n, t in FEED_COLUMNS
            if isinstance(t, (T.IntegerType, T.LongType, T.DoubleType)) and n != ID]
_TEXT = [n for n, t in FEED_COLUMNS if isinstance(t, T.StringType)]


def _missing_sql(c: str) -> str:
    return missing(c) if c in _DOUBLES else f"{c} IS NULL"


def _present_sql(c: str) -> str:
    return present(c) if c in _DOUBLES else c


def application_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in double columns) per feed column, with the
    column's 1-based position and the row count."""
    prof = null_profile(read_feed(spark, data_dir))
    return prof.select("column_name", F.col("position").cast("int"), "n_missing", "n_rows")


APPLICATION_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) AS n_missing, count(*) AS n_rows "
    f"FROM loan_applications"
    for i, (c, _) in enumerate(FEED_COLUMNS))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing counts, min, max, mean and population std of every
    int, bigint and double column except the id."""
    feed = read_feed(spark, data_dir)
    return summarize(feed, numeric_columns(feed, exclude=[ID]))


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({_present_sql(c)}) AS n_present, "
    f"count(*) - count({_present_sql(c)}) AS n_missing, "
    f"CAST(min({_present_sql(c)}) AS DOUBLE) AS min_value, "
    f"CAST(max({_present_sql(c)}) AS DOUBLE) AS max_value, "
    f"avg({_present_sql(c)}) AS mean_value, stddev_pop({_present_sql(c)}) AS std_value "
    f"FROM loan_applications"
    for c in _NUMERIC)


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored value (exact, null included) of every text column, and
    the value's share of all rows."""
    feed = read_feed(spark, data_dir)
    return value_frequencies(feed, text_columns(feed))


CATEGORY_FREQUENCIES_SQL = f"""
SELECT column_name, value, count(*) AS n,
       count(*) / (SELECT count(*) FROM loan_applications) AS share
FROM ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM loan_applications" for c in _TEXT)})
GROUP BY column_name, value
"""


def document_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the 20 document flags and 6 contact flags: rows setting it, rows
    where it is known, and the default rate among rows setting it."""
    feed = read_feed(spark, data_dir)
    return flag_rates(feed, DOCUMENT_FLAGS + CONTACT_FLAGS, LABEL)


DOCUMENT_FLAG_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f} = 1) AS n_set, count({f}) AS n_rows, "
    f"avg(CASE WHEN {f} = 1 THEN CAST(target AS DOUBLE) END) AS default_rate "
    f"FROM loan_applications"
    for f in DOCUMENT_FLAGS + CONTACT_FLAGS)


def validate_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed columns against the data dictionary, names compared in lower case
    without surrounding white space: 'ok', 'missing' (dictionary only) or
    'undocumented' (feed only)."""
    return compare_columns(spark, feed_columns(spark, data_dir),
                           read_named(spark, data_dir, "column_dictionary"))


def compare_columns(spark: SparkSession, feed_columns: list[str], dictionary: DataFrame) -> DataFrame:
    """Match a table's column names with a dictionary's column_name/col_no."""
    cols = spark.createDataFrame(
        [(c.strip().lower(), i + 1) for i, c in enumerate(feed_columns)],
        "column_name string, feed_position int",
    ).groupBy("column_name").agg(F.min("feed_position").alias("feed_position"))
    docs = dictionary.select(F.lower(F.regexp_replace("column_name", r"^\s+|\s+$", "")).alias("column_name"),
                             F.col("col_no").cast("int").alias("col_no")) \
        .groupBy("column_name").agg(F.min("col_no").alias("dictionary_no"))
    both = docs.join(cols, "column_name", "full")
    status = (F.when(F.col("dictionary_no").isNotNull() & F.col("feed_position").isNotNull(), "ok")
              .when(F.col("dictionary_no").isNotNull(), "missing").otherwise("undocumented"))
    return both.select("column_name", "dictionary_no", "feed_position", status.alias("status"))


def check_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail when a dictionary column is missing from the feed; else return the
    feed. Only the missing names (bounded by the dictionary) reach the driver."""
    report = validate_feed_schema(spark, data_dir)
    missing = [r.column_name for r in report.where(F.col("status") == "missing")
               .select("column_name").collect()]
    if missing:
        raise ValueError(f"feed lacks dictionary columns: {sorted(missing)}")
    return read_feed(spark, data_dir)


VALIDATE_FEED_SCHEMA_SQL = """
WITH d AS (SELECT lower(trim(column_name)) AS column_name, CAST(min(col_no) AS INTEGER) AS dictionary_no
           FROM column_dictionary GROUP BY 1),
     f AS (SELECT lower(trim(column_name)) AS column_name, CAST(min(column_index) AS INTEGER) AS feed_position
           FROM duckdb_columns() WHERE table_name = 'loan_applications' GROUP BY 1)
SELECT coalesce(d.column_name, f.column_name) AS column_name, dictionary_no, feed_position,
       CASE WHEN dictionary_no IS NOT NULL AND feed_position IS NOT NULL THEN 'ok'
            WHEN dictionary_no IS NOT NULL THEN 'missing' ELSE 'undocumented' END AS status
FROM d FULL OUTER JOIN f ON d.column_name = f.column_name
"""

PERCENTILE_ACCURACY = 10000  # relative rank error 1e-4
MEDIAN_ACCURACY = 1000  # relative rank error 1e-3


def approx_credit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles 1..99 of loan amount and income from a mergeable
    quantile sketch; null and NaN left out; never decreasing with p."""
    feed = read_feed(spark, data_dir)
    probs = [p / 100 for p in range(1, 100)]
    q = approx_quantiles(feed, ["amt_credit", "amt_income_total"], probs, PERCENTILE_ACCURACY)
    return q.select("column_name", F.posexplode("values").alias("i", "value")).select(
        "column_name", (F.col("i") + 1).cast("int").alias("percentile"), "value")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the numeric preparation features."""
    feed = read_feed(spark, data_dir)
    q = approx_quantiles(feed, NUMERIC_FEATURES, [0.5], MEDIAN_ACCURACY)
    return q.select("column_name", F.col("values")[0].alias("approx_median"), "n_present")
