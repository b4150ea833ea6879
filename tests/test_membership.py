import os

import pytest
from pyspark.sql import functions as F

from loanlens.plans import membership as mem
from loanlens.sources.lines import read_lines
from tests.oracle import assert_matches_sql, duck

QUERIES = [
    (mem.merge_index_lists, mem.MERGE_INDEX_LISTS_SQL),
    (mem.parse_member_lines, mem.PARSE_MEMBER_LINES_SQL),
    (mem.index_member_counts, mem.INDEX_MEMBER_COUNTS_SQL),
    (mem.multi_index_tickers, mem.MULTI_INDEX_TICKERS_SQL),
    (mem.file_overlap_counts, mem.FILE_OVERLAP_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_membership_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), duck(data_dir), sql)


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r.index_id: r.n_members for r in mem.index_member_counts(spark, sf001).collect()}
    approx = {r.index_id: r.approx_members for r in mem.approx_distinct_tickers(spark, sf001).collect()}
    assert set(exact) == set(approx)
    errs = [abs(approx[i] - exact[i]) / exact[i] for i in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_parse_edge_lines(spark):
    rows = [("a", 1, "103,ABC"), ("a", 2, "103,abc \t\r"), ("a", 3, ""), ("a", 4, "103;ABC"),
            ("a", 5, "x3,ABC"), ("a", 6, "103,A,B"), ("a", 7, "99999999999,ABC"), ("a", 8, "7,A B")]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    from loanlens.sources.lines import parse_member_lines
    good, bad = parse_member_lines(lines)
    assert sorted((r.line_no, r.index_id, r.ticker) for r in good.collect()) == [
        (1, 103, "ABC"), (2, 103, "abc")]
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5, 6, 7, 8]


def test_merge_files_round_trip(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("1,X\n1,X\n2,X\n")
    with open(os.path.join(src, "b.csv"), "w") as f:
        f.write("1,X\n1,x\n")
    out = os.path.join(scratch, "out")
    mem.merge_list_files(spark, [os.path.join(src, "a.csv"), os.path.join(src, "b.csv")], out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as f:
        assert f.read().split("\n")[:-1] == ["1,X", "1,x", "2,X"]
    # Merging the output with part of the input changes nothing.
    again = mem.merged_list(read_lines(spark, [os.path.join(out, parts[0]),
                                               os.path.join(src, "b.csv")]))
    assert [r.line for r in again.orderBy("position").collect()] == ["1,X", "1,x", "2,X"]


def test_read_lines_numbers_lines(spark, scratch):
    path = os.path.join(scratch, "c.csv")
    with open(path, "w") as f:
        f.write("l1\n\nl3")
    got = sorted((r.line_no, r.line) for r in read_lines(spark, path).collect())
    assert got == [(1, "l1"), (2, ""), (3, "l3")]
    assert read_lines(spark, path).where(F.col("file").endswith("c.csv")).count() == 3
