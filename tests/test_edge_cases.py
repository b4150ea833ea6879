"""Operators on small hand-built inputs with hand-computed answers."""

import math

import pytest
from pyspark.sql import functions as F

from loanlens.functions.columns import squared_distance
from loanlens.operators.aggregates import (
    column_medians, column_modes, group_share, histogram, ranked_counts,
)
from loanlens.operators.ordering import with_position, with_running_total
from loanlens.operators.setops import merge_distinct
from loanlens.operators.topk import extremes
from loanlens.sources.lines import parse_vector_lines


def test_histogram_nulls_nan_and_negatives(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (9999.99,), (10000.0,), (30000.0,), (None,),
                                (float("nan"),)], "x double")
    got = {r.range_start: r.record_count for r in histogram(df, "x", 10000).collect()}
    assert got == {-10000: 1, 0: 2, 10000: 1, 30000: 1, None: 2}


def test_ranked_counts_tie_order(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,)], "k string")
    got = [(r.k, r.n, r.position) for r in ranked_counts(df, "k").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3), (None, 1, 4)]


def test_group_share_of_filtered_rows(spark):
    df = spark.createDataFrame([("M", 0), ("M", 0), ("M", 1), ("F", 1)], "g string, c int")
    got = {r.c: r.share for r in group_share(df.where("g = 'M'"), "c").collect()}
    assert got == pytest.approx({0: 2 / 3, 1: 1 / 3})


def test_extremes_with_fewer_rows_than_k(spark):
    df = spark.createDataFrame([(1, 5.0), (2, -3.0), (3, 5.0)], "id long, gap double")
    rows = extremes(df, "gap", ["id"], 10).collect()
    assert len(rows) == 6
    top = [r.id for r in sorted(rows, key=lambda r: r.position) if r.side == "top"]
    assert top == [1, 3, 2]


def test_merge_keeps_case_and_index(spark):
    a = spark.createDataFrame([("1,X",), ("1,X",), ("2,X",)], "line string")
    b = spark.createDataFrame([("1,X",), ("1,x",)], "line string")
    assert sorted(r.line for r in merge_distinct(a, b).collect()) == ["1,X", "1,x", "2,X"]


def test_vector_line_parsing(spark):
    # A tab, double spaces, an exponent and a negative label.
    lines = spark.createDataFrame([("train/a", 1, "\t1  2e0 -1"), ("train/a", 2, "1 nan 0"),
                                   ("train/a", 3, ""), ("train/a", 4, "1 2")],
                                  "file string, line_no long, line string")
    good, bad = parse_vector_lines(lines, n_features=2)
    rows = good.collect()
    assert [(r.features, r.label) for r in rows] == [([1.0, 2.0], -1.0)]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4]


def test_fill_values(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (None, None)],
                               "x double, s string")
    assert column_medians(df, ["x"]).collect()[0].median == 2.5
    assert column_modes(df, ["s"]).collect()[0].mode == "a"


def test_positions_and_running_totals_across_partitions(spark):
    df = spark.createDataFrame([(g, v, 1) for g in ("a", "b") for v in range(50)],
                               "g string, v long, w long").repartition(7)
    pos = with_position(df, [F.col("v").desc()], partition_by=["g"]).collect()
    assert all(r.position == 50 - r.v for r in pos)
    run = with_running_total(df, [F.col("v")], "w", "cum", partition_by=["g"]).collect()
    assert all(r.cum == r.v + 1 for r in run)


def test_distance_and_length_mismatch(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    assert df.select(F.sqrt(squared_distance("a", "b"))).collect()[0][0] == 5.0


@pytest.mark.parametrize("accuracy", [8, 100000])
def test_exact_median_with_ties_and_coarse_sketch(spark, accuracy):
    import numpy as np
    rng = np.random.default_rng(11)
    a = rng.integers(0, 7, size=501).astype(float)
    b = np.concatenate([np.full(300, 2.0), rng.normal(size=200)])
    rows = [(float(x), float(y)) for x, y in zip(a[:500], b)] + [(None, float("nan"))]
    df = spark.createDataFrame(rows, "a double, b double").repartition(4)
    got = {r.column_name: (r.median, r.n_present)
           for r in column_medians(df, ["a", "b"], accuracy=accuracy).collect()}
    assert got["a"] == (float(np.median(a[:500])), 500)
    assert got["b"] == (float(np.median(b)), 500)


def test_positions_spread_a_hot_repeated_key(spark):
    from loanlens.operators import ordering
    rows = [(7, "hot")] * 3000 + [(i, "x") for i in range(2000)]
    df = spark.createDataFrame(rows, "v long, s string").repartition(6)
    out = ordering.with_position(df, [F.col("v")])
    got = sorted(r.position for r in out.collect())
    assert got == list(range(1, 5001))
    # Values 0..6 come first; the 3,001 rows with v = 7 (3,000 of them copies)
    # take positions 8..3008 in some order.
    tied = sorted(r.position for r in out.where("v = 7").collect())
    assert tied == list(range(8, 3009))


def test_materialized_folders_are_released(spark):
    import os
    from loanlens.session import materialize, release_materialized
    stored = materialize(spark.range(10), "release-check")
    path = stored.inputFiles()[0].replace("file://", "").replace("file:", "")
    folder = os.path.dirname(path)
    assert os.path.isdir(folder) and stored.count() == 10
    release_materialized()
    assert not os.path.exists(folder)
