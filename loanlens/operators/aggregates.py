"""Grouped counts, histograms, shares and column profiles.

Every operator is a hash aggregate, so Spark combines rows map-side before the
shuffle: a value that holds a third of all rows costs one partial row per input
partition, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import bin_start, is_missing, nan_to_null
from loanlens.operators.ordering import rank_domain, with_running_total
from loanlens.session import materialize


def class_counts(df: DataFrame, label: str, name: str = "n") -> DataFrame:
    """Rows per label value, in label order."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(name)).orderBy(label)


def ranked_counts(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Rows per stored value of a key with a fixed domain, with its 1-based
    position by count descending, then key ascending in binary order, null last."""
    alias = alias or key
    counts = df.groupBy(F.col(key).alias(alias)).agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_domain(counts, [F.col("n").desc(), F.col(alias).asc_nulls_last()])
    return ranked.select(alias, "n", "position").orderBy("position")


def histogram(df: DataFrame, value: Column | str, width: int,
              by: Sequence[str] = ()) -> DataFrame:
    """Counts per bin [start, start + width), start = floor(x / width) * width.

    Empty bins are omitted; null and NaN values form one bin whose start and
    end are null. Ordered by the grouping columns, then start, null bin last.
    """
    start = bin_start(value, width)
    counts = df.groupBy(*by, start.alias("range_start")).agg(
        F.count(F.lit(1)).alias("record_count"))
    return counts.select(
        *by, "range_start", (F.col("range_start") + F.lit(width)).alias("range_end"),
        "record_count",
    ).orderBy(*by, F.col("range_start").asc_nulls_last())


def group_share(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per key value and their share of the rows of their ``by`` group.

    The group totals come from the already aggregated counts, whose size is the
    number of distinct (by, key) pairs, so no second pass over the input runs.
    """
    counts = df.groupBy(*by, key).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return counts.select(*by, key, "n", (F.col("n") / total).alias("share"))


def rate_by_value(df: DataFrame, columns: Sequence[str], flag: Column) -> DataFrame:
    """For every value of every listed column (as exact text, null included):
    rows, rows where ``flag`` holds, and their ratio.

    The columns are unpivoted into (column_name, value) pairs in the same scan,
    so the table is read once however many columns are profiled.
    """
    pairs = df.select(
        flag.cast("int").alias("_flag"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("_p"))
    counts = pairs.groupBy(F.col("_p.column_name").alias("column_name"),
                           F.col("_p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("_flag"), F.lit(0)).cast("bigint").alias("hits"))
    return counts.withColumn("rate", F.col("hits") / F.col("n"))


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per stored value of each listed column, null included, and the
    value's share of all rows."""
    counts = rate_by_value(df, columns, F.lit(0)).drop("hits", "rate")
    total = df.agg(F.count(F.lit(1)).alias("_total"))  # a single row
    return counts.join(F.broadcast(total)).withColumn("share", F.col("n") / F.col("_total")).drop("_total")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column: null, or NaN for floating columns. Empty
    strings are values. One aggregate pass; then one row per column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}")
        for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"m{i}").alias("n_missing"))
        for i, f in enumerate(fields)])).alias("_c"))
    return long.select("_c.column_name", "_c.position", "_c.n_missing",
                       F.col("_rows").alias("n_rows"))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Present and missing counts, min, max, mean and population std per column,
    over present (non-null, non-NaN) values, as doubles."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}"), F.avg(v).alias(f"mu{i}"),
                 F.stddev_pop(v).alias(f"sd{i}")]
    wide = df.agg(*aggs)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_present"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                 F.col(f"mu{i}").alias("mean_value"), F.col(f"sd{i}").alias("std_value"))
        for i, c in enumerate(columns)])).alias("_c"))
    return long.select(
        "_c.column_name", "_c.n_present",
        (F.col("_rows") - F.col("_c.n_present")).alias("n_missing"),
        "_c.min_value", "_c.max_value", "_c.mean_value", "_c.std_value")


def _present_values(df: DataFrame, columns: Sequence[str], as_double: bool) -> DataFrame:
    kind = "double" if as_double else "string"
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (nan_to_null(F.col(c).cast("double")) if as_double else F.col(c).cast(kind))
                 .alias("value"))
        for c in columns])).alias("_p")).select("_p.column_name", "_p.value")
    return pairs.where(F.col("value").isNotNull())


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of each text column, the smallest in binary
    order on a tie; with its count and the column's present count."""
    counts = _present_values(df, columns, as_double=False).groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("mode"),
        F.sum("n").alias("n_present"))


def column_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """Exact median of each numeric column, ignoring null and NaN; an even
    count averages the two middle values.

    A quantile sketch brackets the middle of each column. The brackets are
    fetched before use, because a sketch evaluated again may merge in another
    order and differ. One more pass counts the values below the bracket and the
    distinct values inside it - about 6 / accuracy of the rows - which a
    distributed running count then ranks. No task ever holds a whole column. A
    column whose bracket misses the middle is ranked over all distinct values.
    """
    vals = _present_values(df, columns, as_double=True)
    eps = 3.0 / accuracy
    around = [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)]
    # One sketch a column over whole rows; a row for each value would cost twice as much.
    present = [nan_to_null(F.col(c).cast("double")) for c in columns]
    sketch = df.agg(*(F.struct(F.count(v), F.percentile_approx(v, around, accuracy)) for v in present)).first()
    bounds = df.sparkSession.createDataFrame([(c, n, *ends) for c, (n, ends) in zip(columns, sketch) if n],
                                             "column_name string, n_present bigint, lo double, hi double")
    return _medians_within(vals, bounds)


def _medians_within(vals: DataFrame, bounds: DataFrame) -> DataFrame:
    """Exact medians of (column_name, value) rows, given stored brackets."""
    lower = F.floor((F.col("n_present") + 1) / 2)
    upper = F.floor(F.col("n_present") / 2) + 1
    inside = (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
    side = F.when(F.col("value") < F.col("lo"), "below").when(inside, "inside").otherwise("above")
    counted = materialize(
        vals.join(F.broadcast(bounds), "column_name")
        .groupBy("column_name", "n_present", side.alias("side"), F.when(inside, F.col("value")).alias("value"))
        .agg(F.count(F.lit(1)).alias("n")), "median-counts")
    checks = counted.groupBy("column_name", "n_present").agg(
        F.sum(F.when(F.col("side") == "below", F.col("n")).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("side") == "inside", F.col("n")).otherwise(0)).alias("n_inside"))
    ok = (F.col("below") < lower) & (F.col("below") + F.col("n_inside") >= upper)
    checks = materialize(checks.withColumn("ok", ok), "median-checks")  # one row per column
    chosen = counted.where(F.col("side") == "inside").join(
        F.broadcast(checks.where("ok").select("column_name", "below")), "column_name")
    if not checks.where("not ok").isEmpty():
        missed = checks.where("not ok").select("column_name", "n_present", F.lit(0).cast("bigint").alias("below"))
        chosen = chosen.drop("side").unionByName(
            vals.join(F.broadcast(missed), "column_name")
            .groupBy("column_name", "n_present", "value", "below").agg(F.count(F.lit(1)).alias("n")))
    ranked = with_running_total(chosen, [F.col("value")], "n", "cum", partition_by=["column_name"]) \
        .withColumn("cum", F.col("cum") + F.col("below"))
    mids = ranked.groupBy("column_name", "n_present").agg(
        F.min(F.when(F.col("cum") >= lower, F.col("value"))).alias("lo"),
        F.min(F.when(F.col("cum") >= upper, F.col("value"))).alias("hi"))
    return mids.select("column_name", ((F.col("lo") + F.col("hi")) / 2).alias("median"),
                       "n_present")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                     accuracy: int) -> DataFrame:
    """Approximate quantiles per column with Spark's mergeable quantile sketch
    (relative rank error 1 / accuracy), null and NaN left out."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.percentile_approx(v, list(probabilities), accuracy).alias(f"q{i}"),
                 F.count(v).alias(f"n{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("values"),
                 F.col(f"n{i}").alias("n_present"))
        for i, c in enumerate(columns)])).alias("_c")).select("_c.*")


def flag_rates(df: DataFrame, flags: Sequence[str], label: str) -> DataFrame:
    """For each 0/1 flag: rows where it is 1, rows where it is not null, and the
    mean label among rows where it is 1. One pass over the table."""
    aggs = []
    for i, f in enumerate(flags):
        on = F.col(f) == 1
        aggs += [F.count_if(on).alias(f"s{i}"), F.count(F.col(f)).alias(f"r{i}"),
                 F.avg(F.when(on, F.col(label).cast("double"))).alias(f"d{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f"s{i}").alias("n_set"),
                 F.col(f"r{i}").alias("n_rows"), F.col(f"d{i}").alias("default_rate"))
        for i, f in enumerate(flags)])).alias("_c")).select("_c.*")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of int, bigint and double columns, in table order."""
    kinds = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, kinds) and f.name not in exclude]


def text_columns(df: DataFrame) -> list[str]:
    """Names of string columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
