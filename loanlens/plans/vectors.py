"""Jobs over prepared feature-vector lines (train/, test/ and truth/ files of
15 features and a label): parsing with quarantine, truth labels, exact
nearest-neighbour search and voting, a leakage check, and a decision tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import euclidean_checked
from loanlens.operators.metrics import binary_summary, weighted_f1
from loanlens.operators.neighbors import (
    approx_knn_join, knn_join, majority_vote, votes_for_each_k, with_sortable_id,
)
from loanlens.operators.tree import tree_fit, tree_predict
from loanlens.sources.lines import last_field_labels
from loanlens.sources.lines import parse_vector_lines as parse_lines
from loanlens.session import materialize
from loanlens.sources.sinks import write_lines
from loanlens.sources.tables import read_named

K = 10
N_FEATURES = 15


def _vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "vector_lines")


def parse_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as (file, line_no, role, features, label)."""
    good, _ = parse_lines(_vector_lines(spark, data_dir), N_FEATURES)
    return good


def write_vector_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write lines that are not 15 features plus a label, with file, line
    number and the raw line."""
    _, bad = parse_lines(_vector_lines(spark, data_dir), N_FEATURES)
    bad.write.mode("errorifexists").parquet(out_dir)


# A finite number in plain decimal or exponent form.
_NUM_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
VECTORS_SQL = rf"""
SELECT file, line_no, split_part(file, '/', 1) AS role,
       list_transform(f[1:15], lambda x: CAST(x AS DOUBLE)) AS features,
       CAST(f[16] AS DOUBLE) AS label
FROM (SELECT file, line_no, regexp_extract_all(line, '[^\s\x0B]+') AS f FROM vector_lines)
WHERE len(f) = 16 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '{_NUM_RE}')))
"""
PARSE_VECTOR_LINES_SQL = VECTORS_SQL


def truth_labels_of(lines: DataFrame) -> DataFrame:
    """Labels of truth/ lines: the last field of the line as a number."""
    return last_field_labels(lines.where(F.col("file").startswith("truth/")))


def truth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, line_no, label) for every truth/ line whose last field is a
    finite number."""
    return truth_labels_of(_vector_lines(spark, data_dir))


TRUTH_LABELS_SQL = rf"""
SELECT file, line_no, CAST(f[-1] AS DOUBLE) AS label
FROM (SELECT file, line_no, regexp_extract_all(line, '[^\s\x0B]+') AS f FROM vector_lines
      WHERE starts_with(file, 'truth/'))
WHERE len(f) > 0 AND regexp_full_match(f[-1], '{_NUM_RE}')
"""


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Queries (valid test/ lines) and training rows (valid train/ lines),
    each with a unique id; the training id sorts like (file, line_no), which is
    the tie order of equal distances."""
    parsed = parse_vector_lines(spark, data_dir)
    order = [F.col("file"), F.col("line_no")]
    train = with_sortable_id(parsed.where(F.col("role") == "train"), order, "_tid")
    return with_sortable_id(parsed.where(F.col("role") == "test"), order, "_qid"), train


def _neighbors(spark: SparkSession, data_dir: str, k: int = K):
    queries, train = _sides(spark, data_dir)
    nb = knn_join(queries.select("_qid", "features"),
                  train.select("_tid", "features", "label"), k)
    return queries, train, nb


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid test line, its 10 nearest valid training lines by
    Euclidean distance (ties by training file and line), with rank, distance
    and the neighbour's label."""
    queries, train, nb = _neighbors(spark, data_dir)
    out = nb.join(queries.select("_qid", "file", "line_no"), "_qid").join(
        train.select("_tid", F.col("file").alias("neighbor_file"),
                     F.col("line_no").alias("neighbor_line_no")), "_tid")
    return out.select("file", "line_no", "rank", "neighbor_file", "neighbor_line_no",
                      "distance", "neighbor_label")


def _pairwise_distance_sql() -> str:
    terms = " + ".join(f"(q.features[{i}] - t.features[{i}]) * (q.features[{i}] - t.features[{i}])"
                       for i in range(1, N_FEATURES + 1))
    return f"sqrt({terms})"


KNN_NEIGHBORS_SQL = f"""
WITH v AS ({VECTORS_SQL}),
ranked AS (
  SELECT q.file, q.line_no, t.file AS neighbor_file, t.line_no AS neighbor_line_no,
         {_pairwise_distance_sql()} AS distance, t.label AS neighbor_label
  FROM v q JOIN v t ON q.role = 'test' AND t.role = 'train')
SELECT file, line_no,
       CAST(row_number() OVER (PARTITION BY file, line_no
                               ORDER BY distance, neighbor_file, neighbor_line_no) AS INTEGER) AS rank,
       neighbor_file, neighbor_line_no, distance, neighbor_label
FROM ranked QUALIFY rank <= 10
"""


def knn_default_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid test line's label predicted by majority vote of its 10
    nearest training lines (smallest label on a tie), with the share of voters
    labelled 1 as score."""
    queries, _, nb = _neighbors(spark, data_dir)
    votes = majority_vote(nb)
    return votes.join(queries.select("_qid", "file", "line_no"), "_qid").select(
        "file", "line_no", "prediction", "score")


KNN_DEFAULT_PREDICTION_SQL = f"""
WITH nb AS ({KNN_NEIGHBORS_SQL}),
c AS (SELECT file, line_no, neighbor_label, count(*) AS n FROM nb GROUP BY ALL)
SELECT file, line_no, arg_min(neighbor_label, (-n, neighbor_label)) AS prediction,
       sum(CASE WHEN neighbor_label = 1 THEN n ELSE 0 END) / sum(n) AS score
FROM c GROUP BY file, line_no
"""


def write_knn_predictions(spark: SparkSession, data_dir: str, out_dir: str,
                          slices: int = 8) -> None:
    """Write one prediction per valid test line, resumable.

    Queries are cut into ``slices`` hash slices written as
    ``out_dir/slice=<i>``; a slice whose folder is complete is skipped on the
    next run, so a restart after a stop only redoes unfinished slices.
    Invalid lines go to ``out_dir/_quarantine``.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path

    def done(p: str) -> bool:
        hp = path_cls(p + "/_SUCCESS")
        return hp.getFileSystem(conf).exists(hp)

    queries, train = _sides(spark, data_dir)
    q_slice = F.pmod(F.xxhash64("_qid"), F.lit(slices))
    for i in range(slices):
        target = f"{out_dir}/slice={i}"
        if done(target):
            continue
        part = queries.where(q_slice == i)
        nb = knn_join(part.select("_qid", "features"), train.select("_tid", "features", "label"), K)
        preds = majority_vote(nb).join(part.select("_qid", "file", "line_no"), "_qid")
        preds.select("file", "line_no", "prediction", "score").write.mode("overwrite").parquet(target)
    quarantine = f"{out_dir}/_quarantine"
    if not done(quarantine):
        _, bad = parse_lines(_vector_lines(spark, data_dir), N_FEATURES)
        bad.write.mode("overwrite").parquet(quarantine)


def _truth_for_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth labels keyed by the matching test file (test/N.txt <-> truth/N.txt)."""
    truth = truth_labels(spark, data_dir)
    return truth.select(F.concat(F.lit("test/"), F.substring_index("file", "/", -1)).alias("file"),
                        "line_no", F.col("label").alias("truth"))


def knn_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the neighbour vote for every k
    from 1 to 10, against the truth labels, from one neighbour search."""
    queries, _, nb = _neighbors(spark, data_dir, K)
    votes = votes_for_each_k(nb, K).join(queries.select("_qid", "file", "line_no"), "_qid")
    pairs = votes.join(_truth_for_tests(spark, data_dir), ["file", "line_no"])
    return binary_summary(pairs, "truth", "prediction", by=["k"]).select(
        F.col("k").cast("int").alias("k"), "n", "accuracy", "precision", "recall", "f1")


_TRUTH_FOR_TESTS_SQL = f"""
SELECT 'test/' || split_part(file, '/', -1) AS file, line_no, label AS truth FROM ({TRUTH_LABELS_SQL})
"""

KNN_K_SWEEP_SQL = f"""
WITH nb AS ({KNN_NEIGHBORS_SQL}),
votes AS (SELECT file, line_no, k, neighbor_label, count(*) AS n
          FROM nb JOIN range(1, 11) r(k) ON nb.rank <= r.k GROUP BY ALL),
pred AS (SELECT file, line_no, k, arg_min(neighbor_label, (-n, neighbor_label)) AS prediction
         FROM votes GROUP BY ALL),
p AS (SELECT pred.*, t.truth FROM pred JOIN ({_TRUTH_FOR_TESTS_SQL}) t USING (file, line_no)),
c AS (SELECT k, count(*) AS n, count(*) FILTER (WHERE prediction = truth) AS ok,
             count(*) FILTER (WHERE prediction = 1 AND truth = 1) AS tp,
             count(*) FILTER (WHERE prediction = 1 AND truth <> 1) AS fp,
             count(*) FILTER (WHERE prediction <> 1 AND truth = 1) AS fn
      FROM p GROUP BY k)
SELECT CAST(k AS INTEGER) AS k, n, ok / n AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM c
"""

KNN_VOTE_TIES_SQL = f"""
WITH nb AS ({KNN_NEIGHBORS_SQL}),
votes AS (SELECT file, line_no, neighbor_label, count(*) AS n FROM nb GROUP BY ALL),
tops AS (SELECT file, line_no, max(n) AS top FROM votes GROUP BY ALL),
tied AS (SELECT v.file, v.line_no FROM votes v JOIN tops t USING (file, line_no)
         WHERE v.n = t.top GROUP BY ALL HAVING count(*) > 1)
SELECT (SELECT count(*) FROM ({VECTORS_SQL}) WHERE role = 'test') AS n_queries,
       count(*) AS n_tied, count(*) FILTER (WHERE t.truth = 1) AS n_tied_positive_truth
FROM tied LEFT JOIN ({_TRUTH_FOR_TESTS_SQL}) t USING (file, line_no)
"""


def knn_vote_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid test lines, those whose 10 neighbours tie for the top vote, and
    tied ones whose truth label is 1."""
    queries, _, nb = _neighbors(spark, data_dir)
    votes = queries.select("_qid", "file", "line_no").join(majority_vote(nb), "_qid", "left")
    with_truth = votes.join(_truth_for_tests(spark, data_dir), ["file", "line_no"], "left")
    tied = F.coalesce(F.col("tied"), F.lit(False))
    return with_truth.agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count_if(tied).alias("n_tied"),
        F.count_if(tied & (F.col("truth") == 1)).alias("n_tied_positive_truth"))


def test_train_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid test lines whose 15 features equal those of one or more valid
    training lines, with the number of matches and of positive matches.

    Training lines are first counted per distinct feature vector, so a vector
    repeated many times joins as one row.
    """
    parsed = parse_vector_lines(spark, data_dir)
    train = parsed.where(F.col("role") == "train").groupBy("features").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count_if(F.col("label") == 1).alias("positive_matches"))
    tests = parsed.where(F.col("role") == "test").select("file", "line_no", "features")
    return tests.join(train, "features").select("file", "line_no", "n_matches", "positive_matches")


TEST_TRAIN_OVERLAP_SQL = f"""
WITH v AS ({VECTORS_SQL})
SELECT q.file, q.line_no, count(*) AS n_matches,
       count(*) FILTER (WHERE t.label = 1) AS positive_matches
FROM v q JOIN v t ON q.role = 'test' AND t.role = 'train' AND q.features = t.features
GROUP BY q.file, q.line_no
"""


def decision_tree_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 Gini tree on valid training lines and predict every valid
    truth line: prediction and probability of label 1."""
    parsed = parse_vector_lines(spark, data_dir)
    model = tree_fit(parsed.where(F.col("role") == "train"), "features", "label")
    held_out = parsed.where(F.col("role") == "truth")
    return tree_predict(model, held_out, "features", ["file", "line_no"])


def decision_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-size-weighted F1 of the vector tree on the truth
    lines, as one row."""
    parsed = parse_vector_lines(spark, data_dir)
    preds = decision_tree_default(spark, data_dir).join(
        parsed.where(F.col("role") == "truth").select("file", "line_no", "label"),
        ["file", "line_no"]).withColumn("_all", F.lit(1))
    acc = binary_summary(preds, "label", "prediction", by=["_all"]).select("_all", "accuracy")
    return acc.join(weighted_f1(preds, "label", "prediction", by=["_all"]), "_all").drop("_all")


def approx_knn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-vote predictions from an inverted-file (k-means) search
    instead of the exhaustive one, with each query's recall of its exact 10
    nearest neighbours, so the speed/recall trade is measured, not assumed."""
    queries, train = _sides(spark, data_dir)
    q = queries.select("_qid", "features")
    t = train.select("_tid", "features", "label")
    approx = approx_knn_join(q, t, K)
    exact = knn_join(q, t, K).select("_qid", "_tid", F.lit(1).alias("_hit"))
    found = approx.join(exact, ["_qid", "_tid"], "left").groupBy("_qid").agg(
        F.sum(F.coalesce("_hit", F.lit(0))).alias("_hits"))
    n_exact = exact.groupBy("_qid").agg(F.count(F.lit(1)).alias("_n"))
    recall = n_exact.join(found, "_qid", "left").select(
        "_qid", (F.coalesce("_hits", F.lit(0)) / F.col("_n")).alias("recall_at_k"))
    votes = majority_vote(approx)
    return (queries.select("_qid", "file", "line_no").join(votes, "_qid")
            .join(recall, "_qid").select("file", "line_no", "prediction", "score", "recall_at_k"))


MASKED = -1


def _held_out_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the test/ and truth/ files beside its counterpart."""
    lines = _vector_lines(spark, data_dir).where(F.col("file").startswith("test/") | F.col("file").startswith("truth/"))
    good, bad = parse_lines(lines, N_FEATURES)
    parsed = good.withColumn("valid", F.lit(True)).unionByName(
        bad.select("file", "line_no", F.lit(False).alias("valid")), allowMissingColumns=True)
    side = lambda role: F.any_value(
        F.when(F.col("file").startswith(f"{role}/"), F.struct("valid", "features", "label")), F.lit(True)).alias(role)
    return parsed.groupBy(F.regexp_replace("file", "^(test|truth)/", "").alias("name"), "line_no").agg(
        side("test"), side("truth"))


def _held_out_status(spark: SparkSession, data_dir: str) -> DataFrame:
    both = F.col("test.valid") & F.col("truth.valid")
    status = (F.when(F.col("test").isNull(), "no test").when(F.col("truth").isNull(), "no truth")
              .when(~both, "invalid").when(F.col("test.label") != MASKED, "unmasked")
              .when(F.col("truth.label") == MASKED, "masked truth")
              .when(F.col("test.features") != F.col("truth.features"), "different").otherwise("ok"))
    return _held_out_pairs(spark, data_dir).select(
        "name", "line_no", F.when(F.col("truth.valid"), F.col("truth.label")).alias("label"),
        F.when(both, euclidean_checked("test.features", "truth.features")).alias("distance"),
        status.alias("status"), F.col("truth.features").alias("features"))


def check_held_out_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each masked test line and the truth line of the same file name and
    number hold the same vector, with the true label and their distance."""
    return _held_out_status(spark, data_dir).drop("features")


def write_labelled_test_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the held-out vectors with their true labels, one line each; fails
    without writing if any test or truth line lacks a matching counterpart."""
    checked = materialize(_held_out_status(spark, data_dir), "held-out-lines")
    if wrong := checked.where("status != 'ok'").count():
        raise ValueError(f"{wrong} held-out lines do not match; see check_held_out_files")
    write_lines(checked.select(F.concat_ws(" ", F.col("features").cast("array<string>"), F.col("label").cast("string"))
                               .alias("value")), out_dir)


CHECK_HELD_OUT_FILES_SQL = f"""
WITH v AS ({VECTORS_SQL}),
     a AS (SELECT DISTINCT l.file, l.line_no, split_part(l.file, '/', 1) AS role,
                  regexp_replace(l.file, '^(test|truth)/', '') AS name, features, label
           FROM vector_lines l LEFT JOIN v ON v.file = l.file AND v.line_no = l.line_no
           WHERE starts_with(l.file, 'test/') OR starts_with(l.file, 'truth/')),
     p AS (SELECT coalesce(q.name, t.name) AS name, coalesce(q.line_no, t.line_no) AS line_no,
                  q.name AS test_name, t.name AS truth_name, q.label AS masked, t.label AS label,
                  q.features AS f, t.features AS g
           FROM (FROM a WHERE role = 'test') q FULL JOIN (FROM a WHERE role = 'truth') t
             ON q.name = t.name AND q.line_no = t.line_no)
SELECT name, line_no, label, list_distance(f, g) AS distance,
       CASE WHEN test_name IS NULL THEN 'no test' WHEN truth_name IS NULL THEN 'no truth'
            WHEN f IS NULL OR g IS NULL THEN 'invalid' WHEN masked <> -1 THEN 'unmasked'
            WHEN label = -1 THEN 'masked truth' WHEN f <> g THEN 'different' ELSE 'ok' END AS status
FROM p
"""
