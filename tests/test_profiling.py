import math

import numpy as np
import pytest

from loanlens.plans import profiling
from tests.oracle import assert_matches_sql, duck

QUERIES = [
    (profiling.application_null_profile, profiling.APPLICATION_NULL_PROFILE_SQL),
    (profiling.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.category_frequencies, profiling.CATEGORY_FREQUENCIES_SQL),
    (profiling.document_flag_counts, profiling.DOCUMENT_FLAG_COUNTS_SQL),
    (profiling.validate_feed_schema, profiling.VALIDATE_FEED_SCHEMA_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), duck(data_dir), sql, rel=1e-7)


def _present(con, col):
    vals = con.execute(
        f"SELECT {col} FROM loan_applications WHERE {col} IS NOT NULL AND NOT isnan({col})"
    ).fetchnumpy()[col]
    return np.sort(vals)


def _rank_gap(sorted_vals, v, target):
    """Distance from target to the ranks a tied value spans."""
    lo = np.searchsorted(sorted_vals, v, side="left")
    hi = np.searchsorted(sorted_vals, v, side="right")
    if lo <= target <= hi:
        return 0.0
    return min(abs(lo - target), abs(hi - target))


def test_approx_percentiles_within_rank_error(spark, odd):
    got = profiling.approx_credit_percentiles(spark, odd).toPandas()
    con = duck(odd)
    assert len(got) == 2 * 99
    for col in ("amt_credit", "amt_income_total"):
        vals = _present(con, col)
        n = len(vals)
        rows = got[got.column_name == col].sort_values("percentile")
        assert rows.value.is_monotonic_increasing
        for p, v in zip(rows.percentile, rows.value):
            assert v in set(vals)
            assert _rank_gap(vals, v, p / 100 * n) <= 0.001 * n + 1


def test_approx_medians_within_rank_error(spark, odd):
    got = profiling.approx_feature_medians(spark, odd).toPandas()
    con = duck(odd)
    assert len(got) == 8
    for row in got.itertuples():
        vals = _present(con, row.column_name)
        assert row.n_present == len(vals)
        assert _rank_gap(vals, row.approx_median, len(vals) / 2) <= 0.01 * len(vals) + 1


def test_check_feed_schema_passes_on_full_feed(spark, sf001):
    assert len(profiling.check_feed_schema(spark, sf001).columns) == 61
