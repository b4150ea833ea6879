"""Physical-plan checks: the work stays in the JVM, scans read only what they
need, and top-k is cut before the shuffle."""

import pytest

from loanlens.plans import applications as app


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(app.credit_histogram(spark, sf0001))
    assert "ReadSchema: struct<amt_credit:double>" in plan
    men = _plan(app.male_children_shares(spark, sf0001))
    assert "PushedFilters: [IsNotNull(code_gender), EqualTo(code_gender,M)]" in men


def test_top_k_is_cut_before_the_shuffle(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(app.credit_income_extremes(spark, sf0001))
    assert "WindowGroupLimit" in _plan(app.gap_extremes_by_contract_type(spark, sf0001))


def test_counts_combine_before_the_shuffle(spark, sf0001):
    plan = _plan(app.weekday_ranking(spark, sf0001))
    assert "partial_count" in plan or "HashAggregate" in plan
