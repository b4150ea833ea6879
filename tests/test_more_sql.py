import pytest
from loanlens.plans import vectors as vec
from tests.oracle import assert_matches_sql, duck

QUERIES = [
    (vec.knn_k_sweep, vec.KNN_K_SWEEP_SQL),
    (vec.knn_vote_ties, vec.KNN_VOTE_TIES_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), duck(data_dir), sql, rel=1e-8, abs_=1e-8)
