"""The six loan reports in one job, from CSV files as they are delivered."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.ordering import rank_domain, with_position
from loanlens.plans import applications
from loanlens.schema import ID, LABEL
from loanlens.session import store_table
from loanlens.sources.tables import read_feed

#: Columns that the reports need; a header that lacks one is an error.
REPORT_COLUMNS = [ID, LABEL, "name_contract_type", "code_gender", "cnt_children", "amt_income_total", "amt_credit",
                  "days_birth", "weekday_appr_process_start"]

_WRITERS = {
    "default_class_counts": applications.write_default_class_counts,
    "weekday_ranking": applications.write_weekday_ranking,
    "credit_histogram": applications.write_credit_histogram,
    "credit_income_extremes": applications.write_credit_income_extremes,
    "male_children_shares": applications.write_male_children_shares,
    "daily_income": applications.write_daily_income,
}


def _parsed(spark: SparkSession, csv_path: str) -> str:
    """A folder holding the reports' columns, so that the CSV text is parsed once."""
    return store_table(read_feed(spark, csv_path, columns=REPORT_COLUMNS), "loan_applications")


def loan_reports(spark: SparkSession, csv_path: str) -> DataFrame:
    """All rows of all six reports as report, position, item and value.

    csv_path ends in ``.csv`` and names a file, a folder or a pattern; columns
    are found by header name. Position is the row's place in its report.
    """
    folder = _parsed(spark, csv_path)
    extremes = rank_domain(applications.credit_income_extremes(spark, folder).withColumnRenamed("position", "place"),
                           [F.desc("side"), "place"])
    children = with_position(applications.male_children_shares(spark, folder), [F.asc_nulls_last("cnt_children")])
    bins = with_position(applications.credit_histogram(spark, folder), [F.asc_nulls_last("range_start")])
    reports = [
        ("default_class_counts", rank_domain(applications.default_class_counts(spark, folder), [LABEL]), LABEL, "n"),
        ("weekday_ranking", applications.weekday_ranking(spark, folder), "weekday", "n"),
        ("credit_histogram", bins, "range_start", "record_count"),
        ("credit_income_extremes", extremes, ID, "gap"),
        ("male_children_shares", children, "cnt_children", "share"),
        ("daily_income", applications.daily_income(spark, folder), ID, "daily_income"),
    ]
    parts = [rows.select(F.lit(name).alias("report"), F.col("position").cast("bigint").alias("position"),
                         F.col(item).cast("string").alias("item"), F.col(value).cast("double").alias("value"))
             for name, rows, item, value in reports]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def write_loan_reports(spark: SparkSession, csv_path: str, out_dir: str) -> None:
    """Write each report as text in its own layout under out_dir and show its
    first 20 lines; fails if a report's folder exists."""
    folder = _parsed(spark, csv_path)
    for name, write in _WRITERS.items():
        target = os.path.join(out_dir, name)
        write(spark, folder, target)
        spark.read.text(target).show(20, truncate=False)
