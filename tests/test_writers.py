import glob
import os

import pytest

from loanlens.plans import applications as app
from loanlens.plans import membership, vectors


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            out += f.read().split("\n")[:-1]
    return out


def test_keyed_counts_and_no_overwrite(spark, sf0001, scratch):
    out = os.path.join(scratch, "counts")
    app.write_default_class_counts(spark, sf0001, out)
    lines = _lines(out)
    want = [(r.target, r.n) for r in app.default_class_counts(spark, sf0001).collect()]
    assert lines == [f"{t}\t{n}" for t, n in want]
    with pytest.raises(Exception):
        app.write_default_class_counts(spark, sf0001, out)


def test_weekday_lines_in_rank_order(spark, sf0001, scratch):
    out = os.path.join(scratch, "weekdays")
    app.write_weekday_ranking(spark, sf0001, out)
    ranked = app.weekday_ranking(spark, sf0001).orderBy("position").collect()
    assert _lines(out) == [f"{r.weekday if r.weekday is not None else ''}\t{r.n}" for r in ranked]


def test_report_layouts(spark, sf0001, scratch):
    app.write_credit_histogram(spark, sf0001, os.path.join(scratch, "h"))
    first = _lines(os.path.join(scratch, "h"))[0]
    assert first.startswith("(") and "), " in first
    app.write_credit_income_extremes(spark, sf0001, os.path.join(scratch, "e"))
    ext = _lines(os.path.join(scratch, "e"))
    assert len(ext) == 21 and ext[10] == "" and ext[0].count("'") == 2
    app.write_male_children_shares(spark, sf0001, os.path.join(scratch, "m"))
    assert all(line.startswith("(") for line in _lines(os.path.join(scratch, "m")))
    app.write_daily_income(spark, sf0001, os.path.join(scratch, "d"))
    assert len(_lines(os.path.join(scratch, "d"))) == app.daily_income(spark, sf0001).count()


def test_knn_predictions_resume(spark, sf0001, scratch):
    out = os.path.join(scratch, "knn")
    vectors.write_knn_predictions(spark, sf0001, out, slices=3)
    first = spark.read.parquet(out).count()
    stamp = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(out, "slice=*", "_SUCCESS"))}
    vectors.write_knn_predictions(spark, sf0001, out, slices=3)
    assert spark.read.parquet(out).count() == first == vectors.knn_default_prediction(
        spark, sf0001).count()
    assert stamp == {p: os.path.getmtime(p) for p in stamp}
    assert os.path.exists(os.path.join(out, "_quarantine", "_SUCCESS"))


def test_merged_list_and_quarantines(spark, sf0001, scratch):
    membership.write_member_quarantine(spark, sf0001, os.path.join(scratch, "mq"))
    vectors.write_vector_quarantine(spark, sf0001, os.path.join(scratch, "vq"))
    bad = spark.read.parquet(os.path.join(scratch, "mq")).count()
    good = membership.parse_member_lines(spark, sf0001).count()
    total = spark.read.parquet(f"{sf0001}/member_lines.parquet").count()
    assert bad + good == total


def test_schema_check_fails_on_missing_column(spark):
    from loanlens.plans.profiling import compare_columns
    dictionary = spark.createDataFrame([(1, "SK_ID_CURR"), (2, " Target "), (3, "AMT_CREDIT")],
                                       "col_no int, column_name string")
    got = {r.column_name: r.status for r in
           compare_columns(spark, ["sk_id_curr", "TARGET", "received_at"], dictionary).collect()}
    assert got == {"sk_id_curr": "ok", "target": "ok", "amt_credit": "missing",
                   "received_at": "undocumented"}
