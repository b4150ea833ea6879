"""Reports over the delivered application feed: label counts, weekday ranking,
amount histograms, credit/income extremes, child-count shares, daily income
and default rates per category.

Each report counts every delivered row, repeats included, unless it says it
works on current applications (one per id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import nan_to_null
from loanlens.operators.aggregates import (
    class_counts, group_share, histogram, rate_by_value, ranked_counts, text_columns,
)
from loanlens.operators.current import current_rows
from loanlens.operators.ordering import with_position
from loanlens.operators.relational import amount_gap, per_day_of_age
from loanlens.operators.topk import extremes
from loanlens.schema import CODED_INT_COLUMNS, ID, LABEL
from loanlens.plans.sqltext import missing, present
from loanlens.sources.sinks import (
    py_int, py_number, py_str, write_keyed, write_lines, write_single_file,
)
from loanlens.sources.tables import read_feed

BIN_WIDTH = 10000
EXTREMES_K = 10


def default_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per default label (target), every delivered row counted."""
    return class_counts(read_feed(spark, data_dir).select(LABEL), LABEL)


DEFAULT_CLASS_COUNTS_SQL = """
SELECT target, count(*) AS n FROM loan_applications GROUP BY target ORDER BY target
"""


def write_default_class_counts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Export ``target<TAB>n`` lines in label order; fails if out_dir exists."""
    write_keyed(default_class_counts(spark, data_dir), out_dir, LABEL, "n")


def weekday_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per stored weekday value (exact text, null its own row),
    ranked by count descending, then weekday ascending, null last."""
    feed = read_feed(spark, data_dir)
    return ranked_counts(feed, "weekday_appr_process_start", alias="weekday")


WEEKDAY_RANKING_SQL = """
SELECT weekday, n,
       CAST(row_number() OVER (ORDER BY n DESC, weekday ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT weekday_appr_process_start AS weekday, count(*) AS n
      FROM loan_applications GROUP BY 1)
"""


def write_weekday_ranking(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Export ``weekday<TAB>n`` lines in rank order; fails if out_dir exists."""
    write_keyed(weekday_ranking(spark, data_dir), out_dir, "weekday", "n")


def _histogram_sql(expr: str, by: str = "") -> str:
    sel = f"{by}, " if by else ""
    return f"""
SELECT {sel}CAST(floor(x / 10000) * 10000 AS BIGINT) AS range_start,
       CAST(floor(x / 10000) * 10000 AS BIGINT) + 10000 AS range_end,
       count(*) AS record_count
FROM (SELECT {sel}{present(expr)} AS x FROM loan_applications)
GROUP BY ALL
"""


def credit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan amounts in bins of width 10,000; missing amounts in a null bin."""
    return histogram(read_feed(spark, data_dir).select("amt_credit"), "amt_credit", BIN_WIDTH)


CREDIT_HISTOGRAM_SQL = _histogram_sql("amt_credit")


def _histogram_lines(hist: DataFrame) -> DataFrame:
    return hist.select(F.format_string(
        "(%s, %s), %s", py_int(F.col("range_start")), py_int(F.col("range_end")),
        F.col("record_count").cast("string")).alias("value"))


def write_credit_histogram(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Export ``(range_start, range_end), record_count`` lines in bin order."""
    write_lines(_histogram_lines(credit_histogram(spark, data_dir)), out_dir)


def credit_histogram_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit histogram counted separately per default label."""
    feed = read_feed(spark, data_dir).select(LABEL, "amt_credit")
    return histogram(feed, "amt_credit", BIN_WIDTH, by=[LABEL])


CREDIT_HISTOGRAM_BY_TARGET_SQL = _histogram_sql("amt_credit", by="target")


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated yearly income in bins of width 10,000, outliers included."""
    feed = read_feed(spark, data_dir).select("amt_income_total")
    return histogram(feed, "amt_income_total", BIN_WIDTH)


INCOME_HISTOGRAM_SQL = _histogram_sql("amt_income_total")


def _gap(df: DataFrame) -> DataFrame:
    return amount_gap(df, "amt_credit", "amt_income_total")


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit minus income in bins of width 10,000; negative gaps floor down."""
    feed = _gap(read_feed(spark, data_dir).select("amt_credit", "amt_income_total"))
    return histogram(feed, "gap", BIN_WIDTH)


GAP_HISTOGRAM_SQL = _histogram_sql("(amt_credit - amt_income_total)")


_EXTREME_COLS = ["side", "position", ID, "name_contract_type", "amt_credit",
                 "amt_income_total", "gap"]


def credit_income_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the largest and the ten with the smallest credit minus
    income, ties by id; rows without a gap are left out."""
    feed = _gap(read_feed(spark, data_dir).select(
        ID, "name_contract_type", "amt_credit", "amt_income_total"))
    feed = feed.where(F.col("gap").isNotNull())
    return extremes(feed, "gap", [ID], EXTREMES_K).select(*_EXTREME_COLS)


_EXTREMES_BASE = """
WITH g AS (
  SELECT sk_id_curr, name_contract_type, amt_credit, amt_income_total,
         amt_credit - amt_income_total AS gap
  FROM loan_applications
  WHERE NOT """ + missing("amt_credit - amt_income_total") + """)
"""

CREDIT_INCOME_EXTREMES_SQL = _EXTREMES_BASE + """
SELECT * FROM (
  SELECT 'top' AS side,
         CAST(row_number() OVER (ORDER BY gap DESC, sk_id_curr) AS INTEGER) AS position,
         sk_id_curr, name_contract_type, amt_credit, amt_income_total, gap FROM g
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY gap ASC, sk_id_curr) AS INTEGER),
         sk_id_curr, name_contract_type, amt_credit, amt_income_total, gap FROM g)
WHERE position <= 10
"""


def write_credit_income_extremes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Export top rows, a blank line, then bottom rows, each as
    ``(id, 'contract', credit, income), gap``, as one file."""
    ext = credit_income_extremes(spark, data_dir)
    lines = ext.select(
        F.when(F.col("side") == "top", 0).otherwise(2).alias("_block"), "position",
        F.format_string("(%s, %s, %s, %s), %s", py_int(F.col(ID)),
                        py_str(F.col("name_contract_type")), py_number(F.col("amt_credit")),
                        py_number(F.col("amt_income_total")),
                        py_number(F.col("gap"))).alias("value"))
    blank = spark.createDataFrame([(1, 0, "")], "_block int, position int, value string")
    write_single_file(lines.unionByName(blank), out_dir, "value", ["_block", "position"])


def gap_extremes_by_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit/income extremes report computed within each stored contract
    type (null is a group)."""
    feed = _gap(read_feed(spark, data_dir).select(
        ID, "name_contract_type", "amt_credit", "amt_income_total"))
    feed = feed.where(F.col("gap").isNotNull())
    out = extremes(feed, "gap", [ID], EXTREMES_K, group=["name_contract_type"])
    return out.select("name_contract_type", "side", "position", ID, "amt_credit",
                      "amt_income_total", "gap")


GAP_EXTREMES_BY_CONTRACT_TYPE_SQL = _EXTREMES_BASE + """
SELECT * FROM (
  SELECT name_contract_type, 'top' AS side,
         CAST(row_number() OVER (PARTITION BY name_contract_type ORDER BY gap DESC, sk_id_curr) AS INTEGER) AS position,
         sk_id_curr, amt_credit, amt_income_total, gap FROM g
  UNION ALL
  SELECT name_contract_type, 'bottom',
         CAST(row_number() OVER (PARTITION BY name_contract_type ORDER BY gap ASC, sk_id_curr) AS INTEGER),
         sk_id_curr, amt_credit, amt_income_total, gap FROM g)
WHERE position <= 10
"""


def male_children_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among rows whose gender is exactly 'M', the share with each child count."""
    men = read_feed(spark, data_dir).select("code_gender", "cnt_children") \
        .where(F.col("code_gender") == "M")
    return group_share(men, "cnt_children")


MALE_CHILDREN_SHARES_SQL = """
SELECT cnt_children, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM loan_applications WHERE code_gender = 'M' GROUP BY cnt_children
"""


def write_male_children_shares(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Export ``(children, 'share')`` lines, children ascending."""
    shares = male_children_shares(spark, data_dir).orderBy(F.col("cnt_children").asc_nulls_last())
    write_lines(shares.select(F.format_string(
        "(%s, %s)", py_int(F.col("cnt_children")),
        py_str(F.col("share").cast("string"))).alias("value")), out_dir)


def children_share_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored gender value (exact, null included), the share of its
    rows with each child count."""
    feed = read_feed(spark, data_dir).select("code_gender", "cnt_children")
    return group_share(feed, "cnt_children", by=["code_gender"])


CHILDREN_SHARE_BY_GENDER_SQL = """
SELECT code_gender, cnt_children, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY code_gender) AS share
FROM loan_applications GROUP BY code_gender, cnt_children
"""


def hour_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, defaults and default rate per stored weekday and hour."""
    feed = read_feed(spark, data_dir)
    counts = feed.groupBy(F.col("weekday_appr_process_start").alias("weekday"),
                          F.col("hour_appr_process_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("defaults"))
    return counts.withColumn("default_rate", F.col("defaults") / F.col("n"))


HOUR_WEEKDAY_COUNTS_SQL = """
SELECT weekday_appr_process_start AS weekday, hour_appr_process_start AS hour,
       count(*) AS n, count(*) FILTER (WHERE target = 1) AS defaults,
       count(*) FILTER (WHERE target = 1) / count(*) AS default_rate
FROM loan_applications GROUP BY 1, 2
"""


def daily_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per day of age, -income / days_birth, for rows where it exceeds 1,
    with the 1-based position from the highest value (ties by id)."""
    feed = read_feed(spark, data_dir).select(ID, "amt_income_total", "days_birth")
    value = per_day_of_age("amt_income_total", "days_birth")
    rows = feed.select(ID, value.alias("daily_income")).where(F.col("daily_income") > 1)
    return with_position(rows, [F.col("daily_income").desc(), F.col(ID).asc()])


DAILY_INCOME_SQL = """
SELECT sk_id_curr, daily_income,
       row_number() OVER (ORDER BY daily_income DESC, sk_id_curr) AS position
FROM (SELECT sk_id_curr, -amt_income_total / NULLIF(days_birth, 0) AS daily_income
      FROM loan_applications
      WHERE NOT """ + missing("amt_income_total") + " AND NOT " + missing("days_birth") + """)
WHERE daily_income > 1
"""


def write_daily_income(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Export ``(id, value)`` lines from the highest value down."""
    rows = daily_income(spark, data_dir).orderBy("position")
    write_lines(rows.select(F.format_string("(%s, %s)", py_int(F.col(ID)),
                                            py_number(F.col("daily_income"))).alias("value")),
                out_dir)


def non_default_cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without payment difficulties (target 0) and the feed's column count."""
    feed = read_feed(spark, data_dir)
    return feed.agg(F.count_if(F.col(LABEL) == 0).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(feed.columns)).cast("int"))


NON_DEFAULT_COHORT_SIZE_SQL = """
SELECT count(*) FILTER (WHERE target = 0) AS n_rows,
       CAST((SELECT count(*) FROM (DESCRIBE loan_applications)) AS INTEGER) AS n_columns
FROM loan_applications
"""


def current_applications(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per application id: the latest delivered version (ties by the
    greater credit amount, missing lowest, then the greater label), with all
    its columns (or those named) and n_versions, the rows delivered for the id."""
    return current_rows(read_feed(spark, data_dir), ID, "received_at", "amt_credit", LABEL, columns)


def current_default_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default counts over current applications only, one row per id."""
    # Versions equal in arrival, amount and label agree on the label, so only
    # the four ordering columns need to be carried.
    feed = read_feed(spark, data_dir).select(ID, "received_at", "amt_credit", LABEL)
    current = current_rows(feed, ID, "received_at", "amt_credit", LABEL)
    return class_counts(current.select(LABEL), LABEL)


CURRENT_DEFAULT_CLASS_COUNTS_SQL = """
SELECT target, count(*) AS n FROM (
  SELECT arg_max(target, (received_at, coalesce(""" + present("amt_credit") + """, -1e308), target)) AS target
  FROM loan_applications GROUP BY sk_id_curr)
GROUP BY target
"""


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, defaults and default rate for every stored value of every text
    column and of the coded integer columns, null included."""
    feed = read_feed(spark, data_dir)
    columns = text_columns(feed) + CODED_INT_COLUMNS
    rates = rate_by_value(feed, columns, F.col(LABEL) == 1)
    return rates.select("column_name", "value", "n", F.col("hits").alias("defaults"),
                        F.col("rate").alias("default_rate"))


def _unpivot_sql(columns: list[str], extra: str) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value{extra} FROM loan_applications"
             for c in columns]
    return "\nUNION ALL\n".join(parts)


_TEXT_COLUMNS = ["name_contract_type", "code_gender", "flag_own_car", "flag_own_realty",
                 "name_income_type", "name_education_type", "name_family_status",
                 "name_housing_type", "weekday_appr_process_start", "organization_type"]

DEFAULT_RATE_BY_CATEGORY_SQL = f"""
SELECT column_name, value, count(*) AS n, count(*) FILTER (WHERE target = 1) AS defaults,
       count(*) FILTER (WHERE target = 1) / count(*) AS default_rate
FROM ({_unpivot_sql(_TEXT_COLUMNS + CODED_INT_COLUMNS, ", target")})
GROUP BY column_name, value
"""


AGE_BAND_YEARS = 10
DAYS_PER_YEAR = 365.25
# days_employed carries this value for applicants without an employer.
NOT_EMPLOYED_DAYS = 365243


def default_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, defaults and default rate per 10-year band of age at application
    (age = floor(-days_birth / 365.25)); a missing, zero or positive days_birth
    is not an age and forms the null band."""
    feed = read_feed(spark, data_dir).select(LABEL, nan_to_null(F.col("days_birth")).alias("d"))
    age = F.when(F.col("d") < 0, F.floor(-F.col("d") / F.lit(DAYS_PER_YEAR)))
    start = (F.floor(age / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("int")
    counts = feed.groupBy(start.alias("age_band_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("defaults"))
    return counts.select("age_band_start",
                         (F.col("age_band_start") + AGE_BAND_YEARS).alias("age_band_end"),
                         "n", "defaults", (F.col("defaults") / F.col("n")).alias("default_rate"))


DEFAULT_RATE_BY_AGE_BAND_SQL = """
SELECT age_band_start, age_band_start + 10 AS age_band_end, count(*) AS n,
       count(*) FILTER (WHERE target = 1) AS defaults,
       count(*) FILTER (WHERE target = 1) / count(*) AS default_rate
FROM (SELECT target,
             CAST(floor(floor(-d / 365.25) / 10) * 10 AS INTEGER) AS age_band_start
      FROM (SELECT target, CASE WHEN """ + missing("days_birth") + """ OR days_birth >= 0 THEN NULL
                                ELSE days_birth END AS d FROM loan_applications))
GROUP BY age_band_start
"""


def employment_placeholder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored income type (null included): rows, rows whose days_employed
    is the not-employed placeholder, and the default rate with and without the
    placeholder (null where a side has no rows)."""
    feed = read_feed(spark, data_dir)
    flag = F.coalesce(F.col("days_employed") == NOT_EMPLOYED_DAYS, F.lit(False))
    y = F.col(LABEL).cast("double")
    return feed.groupBy("name_income_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(flag).alias("n_placeholder"),
        F.avg(F.when(flag, y)).alias("placeholder_default_rate"),
        F.avg(F.when(~flag, y)).alias("other_default_rate"))


EMPLOYMENT_PLACEHOLDER_REPORT_SQL = """
SELECT name_income_type, count(*) AS n,
       count(*) FILTER (WHERE coalesce(days_employed = 365243, false)) AS n_placeholder,
       avg(CASE WHEN coalesce(days_employed = 365243, false) THEN CAST(target AS DOUBLE) END)
         AS placeholder_default_rate,
       avg(CASE WHEN NOT coalesce(days_employed = 365243, false) THEN CAST(target AS DOUBLE) END)
         AS other_default_rate
FROM loan_applications GROUP BY name_income_type
"""
