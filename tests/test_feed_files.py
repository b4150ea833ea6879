"""CSV feeds, schema checks, number formats and the default tree on built rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import aggregates
from loanlens.plans import applications, loan_reports, profiling
from loanlens.sources.lines import last_field_labels, parse_vector_lines
from loanlens.sources.tables import read_feed
from loanlens.streaming import jobs


def _csv_copy(spark, folder, scratch, drop=(), add=None):
    """The feed as CSV with upper-case names, the label last."""
    feed = read_feed(spark, folder, nan_to_null=True)
    names = [c for c in feed.columns if c not in ("target", *drop)] + ["target"]
    feed = feed.select(*[F.col(c).alias(c.upper()) for c in names])
    path = os.path.join(scratch, "feed.csv")
    (feed.withColumn(add, F.lit(1)) if add else feed).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


def test_reports_read_csv_by_column_name(spark, odd, scratch):
    path = _csv_copy(spark, odd, scratch)
    for report in (applications.default_class_counts, applications.credit_histogram,
                   applications.weekday_ranking, applications.daily_income):
        assert report(spark, path).collect() == report(spark, odd).collect()


def test_all_loan_reports_from_one_csv(spark, odd, scratch):
    path = _csv_copy(spark, odd, scratch, drop=["flag_email", "received_at"])
    rows = loan_reports.loan_reports(spark, path).toPandas()
    assert set(rows["report"]) == set(loan_reports._WRITERS)
    assert all(sorted(g) == list(range(1, len(g) + 1)) for _, g in rows.groupby("report")["position"])
    ranked = rows[rows["report"] == "daily_income"].sort_values("position")
    assert ranked["value"].is_monotonic_decreasing
    loan_reports.write_loan_reports(spark, path, f"{scratch}/reports")
    lines = spark.read.text(f"{scratch}/reports/daily_income").count()
    assert lines == len(ranked)


def test_loan_reports_refuse_a_short_header(spark, odd, scratch):
    with pytest.raises(ValueError, match="days_birth"):
        loan_reports.loan_reports(spark, _csv_copy(spark, odd, scratch, drop=["days_birth"]))


def test_schema_check_reads_the_feeds_own_columns(spark, odd, scratch):
    path = _csv_copy(spark, odd, scratch, drop=["amt_credit"], add="EXTRA")
    dictionary = spark.read.parquet(f"{odd}/column_dictionary.parquet")
    from loanlens.sources.tables import feed_columns
    report = profiling.compare_columns(spark, feed_columns(spark, path), dictionary)
    status = {r.column_name: r.status for r in report.collect()}
    assert status["amt_credit"] == "missing" and status["extra"] == "undocumented"
    with pytest.raises(ValueError, match="amt_credit"):
        read_feed(spark, path)


def test_medians_use_the_stored_brackets(spark):
    values = [float(v) for v in range(1001)]
    vals = spark.createDataFrame([("v", v) for v in values], "column_name string, value double")
    for low, high in ((400.0, 600.0), (499.0, 500.0), (0.0, 10.0)):
        bounds = spark.createDataFrame([("v", 1001, low, high)], "column_name string, n_present long, lo double, hi double")
        assert aggregates._medians_within(vals, bounds).first()["median"] == 500.0


def test_infinite_numbers_are_refused(spark):
    fields = " ".join(["1"] * 14)
    lines = spark.createDataFrame([("train/1.txt", 1, f"1e999 {fields} 0"), ("truth/1.txt", 2, "1 1e999"),
                                   ("truth/1.txt", 3, "1 -1")], "file string, line_no long, line string")
    assert parse_vector_lines(lines)[0].count() == 0
    assert [r.label for r in last_field_labels(lines.where("file = 'truth/1.txt'")).collect()] == [-1.0]


def test_merged_list_stream_publishes_changes_only(spark, scratch):
    os.makedirs(f"{scratch}/member_lines.parquet")

    def deliver(name, rows):
        spark.createDataFrame(rows, "file string, line_no long, line string").coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.startswith("part-"))
        os.link(f"{scratch}/{name}/{part}", f"{scratch}/member_lines.parquet/{name}.parquet")
        return {(r.line, r.first_file) for r in
                jobs.stream_merge_index_lists(spark, scratch, f"{scratch}/state").collect()}

    assert deliver("one", [("b", 1, "103,AB")]) == {("103,AB", "b")}
    assert deliver("two", [("c", 1, "103,AB"), ("c", 2, "104,XY")]) == {("103,AB", "b"), ("104,XY", "c")}
    assert [r.line for r in spark.read.parquet(f"{scratch}/state/out/batch=1").collect()] == ["104,XY"]
    assert deliver("three", [("a", 1, "103,AB")]) == {("103,AB", "a"), ("104,XY", "c")}
    assert os.path.exists(f"{scratch}/state/out/snapshot=1")
