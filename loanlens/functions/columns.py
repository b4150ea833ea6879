"""Column expressions built from Spark's own functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A finite number in plain decimal or exponent form, e.g. "-1", "0.5", "2e0",
# "1.400000e+00", ".5". Words such as "nan" or "inf" do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_missing(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """True where the value is null or, for floating columns, NaN."""
    c = F.col(c) if isinstance(c, str) else c
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that comparisons and aggregates skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def bin_start(x: Column | str, width: int) -> Column:
    """Start of the width-wide bin holding x, flooring downwards (-1 is in bin
    -width). Null and NaN give null, so missing values form one null bin."""
    x = nan_to_null(x)
    return (F.floor(x / F.lit(width)) * F.lit(width)).cast("bigint")


def text_of(c: Column | str) -> Column:
    """The stored value as text: integers in plain digits, strings unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def number_fields(line: Column | str) -> Column:
    """Runs of non-white-space characters of a line, in order (tabs, repeated
    spaces and leading or trailing white space are separators)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(r"([^\s]+)"), 1)


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared differences of two equal-length double arrays, summed in
    element order."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def euclidean_checked(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance of two double arrays; arrays of different lengths
    raise an error instead of being padded."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.when(F.size(a) == F.size(b), F.sqrt(squared_distance(a, b))).otherwise(
        F.raise_error(F.lit("vectors differ in length")))
