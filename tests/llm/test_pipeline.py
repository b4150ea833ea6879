"""The whole corpus pipeline on a small table with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_work_on_what_the_last_one_kept(spark, odd, monkeypatch):
    seen = []

    def noted(name, stage):
        def run(spark, docs, folder):
            out = stage(spark, docs, folder)
            seen.append((name, docs.columns, docs.count(), out.columns))
            return out
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*stage) for stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, odd).toPandas()
    columns = spark.read.parquet(f"{odd}/documents.parquet").columns
    assert all(before == columns for _, before, _, _ in seen) and all(after == columns for *_, after in seen[:-1])
    sizes = [n for _, _, n, _ in seen]
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    ordered = packed.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length
    assert (ordered.offset == filled.cumsum() - ordered.length).all() and filled.sum().max() <= 2048


def test_equal_rows_and_odd_texts_pass_the_stages(spark, odd):
    good = "every reader of this page finds one more clean sentence about rivers and hills near the old town " * 3
    rows = [(1, good), (1, good), (2, good), (3, None), (4, ""), (5, good.upper() + "other words at the end " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")})
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, odd)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), odd).count() == 0
