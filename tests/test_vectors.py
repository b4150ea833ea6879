import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from loanlens.plans import vectors as vec
from tests.oracle import assert_matches_sql, duck

QUERIES = [
    (vec.parse_vector_lines, vec.PARSE_VECTOR_LINES_SQL),
    (vec.truth_labels, vec.TRUTH_LABELS_SQL),
    (vec.knn_neighbors, vec.KNN_NEIGHBORS_SQL),
    (vec.knn_default_prediction, vec.KNN_DEFAULT_PREDICTION_SQL),
    (vec.test_train_overlap, vec.TEST_TRAIN_OVERLAP_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_vector_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), duck(data_dir), sql, rel=1e-9)


def test_k_sweep_and_ties_shapes(spark, sf001):
    sweep = vec.knn_k_sweep(spark, sf001).orderBy("k").collect()
    assert [r.k for r in sweep] == list(range(1, 11))
    assert all(0 <= r.accuracy <= 1 for r in sweep)
    ties = vec.knn_vote_ties(spark, sf001).collect()[0]
    n_test = vec.parse_vector_lines(spark, sf001).where(F.col("role") == "test").count()
    assert ties.n_queries == n_test and 0 <= ties.n_tied_positive_truth <= ties.n_tied


def test_vector_tree_beats_majority(spark, sf001):
    preds = vec.decision_tree_default(spark, sf001)
    assert preds.where((F.col("prediction") == 1) & (F.col("probability") < 0.5)).count() == 0
    report = vec.decision_tree_report(spark, sf001).collect()[0]
    parsed = vec.parse_vector_lines(spark, sf001)
    train = parsed.where(F.col("role") == "train")
    share = train.groupBy("label").count().agg(F.max("count")).collect()[0][0] / train.count()
    assert report.accuracy >= share - 0.01


def test_approx_knn_recall_and_agreement(spark, sf001):
    approx = vec.approx_knn_prediction(spark, sf001)
    exact = vec.knn_default_prediction(spark, sf001).select(
        "file", "line_no", F.col("prediction").alias("exact"))
    j = approx.join(exact, ["file", "line_no"])
    assert j.count() == exact.count()
    row = j.agg(F.avg("recall_at_k").alias("r"),
                F.avg((F.col("prediction") == F.col("exact")).cast("double")).alias("a")).collect()[0]
    assert row.r >= 0.9 and row.a >= 0.97
