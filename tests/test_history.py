import pytest

from loanlens.plans import membership, vectors
from tests.oracle import assert_matches_sql, duck

QUERIES = [
    (membership.index_membership_changes, membership.INDEX_MEMBERSHIP_CHANGES_SQL),
    (vectors.check_held_out_files, vectors.CHECK_HELD_OUT_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), duck(data_dir), sql)
