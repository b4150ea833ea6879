"""Raw text lines: reading line files and parsing membership and vector lines.

A lines table has ``file``, ``line_no`` (1-based) and ``line``. Parsing never
drops a line silently: every parser returns the parsed rows and a quarantine of
the lines it could not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import NUMBER_PATTERN, number_fields

# White space stripped from the end of a membership line: spaces, tabs,
# carriage returns, line feeds, form feeds and vertical tabs.
_TRAILING_WS = r"[ \t\r\n\f\x0B]+$"
# One or more ASCII digits, a comma, then characters that are neither commas
# nor white space.
MEMBER_PATTERN = r"^[0-9]+,[^,\s]+$"


def read_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Every line of every file under ``paths`` as (file, line_no, line).

    Large files are read in byte ranges by several tasks. A first pass counts the
    lines of each range, and the sums of the ranges before it number the lines, so
    no file is ever held whole. A final newline ends the last line; an empty file
    has no lines.
    """
    lines = _lines_by_range(spark, paths)
    ranges = lines.groupBy("file", "range").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("file", "range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row a range, so the lines stay in the tasks that read them.
    return lines.join(F.broadcast(starts), ["file", "range"]).select(
        "file", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line")


def _lines_by_range(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines with the start of the byte range that holds them; ``_row`` numbers
    the lines of one range without gaps."""
    return spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))


def read_unnumbered_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Every line of every file under ``paths`` as (file, line), read in
    parallel splits whatever the size of a file."""
    return spark.read.text(paths, lineSep="\n").select(
        F.input_file_name().alias("file"), F.col("value").alias("line"))


def _strip_trailing(line: Column) -> Column:
    return F.regexp_replace(line, _TRAILING_WS, "")


def parse_member_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split membership lines into typed (index_id, ticker) rows and a
    quarantine. Trailing white space is removed first; the ticker keeps its
    case. Index ids too large for an int are quarantined."""
    clean = _strip_trailing(F.col("line"))
    shaped = clean.rlike(MEMBER_PATTERN)
    index_id = F.substring_index(clean, ",", 1).try_cast("int")
    tagged = lines.select("file", "line_no", "line",
                          F.when(shaped, index_id).alias("index_id"),
                          F.when(shaped, F.substring_index(clean, ",", -1)).alias("ticker"))
    good = tagged.where(F.col("index_id").isNotNull()).select("file", "line_no", "index_id", "ticker")
    bad = tagged.where(F.col("index_id").isNull()).select("file", "line_no", "line")
    return good, bad


def parse_vector_lines(lines: DataFrame, n_features: int = 15) -> tuple[DataFrame, DataFrame]:
    """Split prepared-vector lines into (role, features, label) rows and a
    quarantine. Fields are runs of non-white-space; a line is valid with
    exactly n_features + 1 finite numbers. role is the file's first path
    segment."""
    fields = number_fields(F.col("line"))
    all_numbers = F.forall(fields, lambda x: x.rlike(NUMBER_PATTERN))
    nums = F.transform(fields, lambda x: x.try_cast("double"))
    finite = F.forall(nums, lambda x: F.abs(x) < float("inf"))
    valid = (F.size(fields) == n_features + 1) & all_numbers & F.coalesce(finite, F.lit(False))
    # Rows that will be quarantined still get a well-formed vector: Catalyst may
    # evaluate later expressions (such as a model) before the validity filter.
    placeholder = F.array_repeat(F.lit(0.0), n_features)
    tagged = lines.select(
        "file", "line_no", "line", valid.alias("_valid"),
        F.substring_index(F.col("file"), "/", 1).alias("role"),
        F.when(valid, F.slice(nums, 1, n_features)).otherwise(placeholder).alias("features"),
        F.when(valid, F.try_element_at(nums, F.lit(-1))).otherwise(F.lit(0.0)).alias("label"))
    good = tagged.where(F.col("_valid")).select(
        "file", "line_no", "role", "features", "label")
    bad = tagged.where(~F.col("_valid")).select("file", "line_no", "line")
    return good, bad


def last_field_label(line: Column) -> Column:
    """A line's last white-space-separated field as a number; null where there
    is no such field or it is not a finite number."""
    last = F.try_element_at(number_fields(line), F.lit(-1))
    value = F.when(last.rlike(NUMBER_PATTERN), last.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def last_field_labels(lines: DataFrame) -> DataFrame:
    """last_field_label() of each line; lines without one are left out."""
    return lines.select("file", "line_no", last_field_label(F.col("line")).alias("label")).where(
        F.col("label").isNotNull())


def read_vectors(spark: SparkSession, paths: list[str] | str,
                 n_features: int = 15) -> tuple[DataFrame, DataFrame]:
    """Read white-space-separated feature files (features, then the label) as
    parsed rows and a quarantine, each with file and line number."""
    lines = read_lines(spark, paths).withColumn(
        "file", F.regexp_extract("file", r"([^/]+/[^/]+)$", 1))
    return parse_vector_lines(lines, n_features)


def read_labels(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """The last field of every line of prediction or truth files as a number,
    keyed by file and line number."""
    return last_field_labels(read_lines(spark, paths))
