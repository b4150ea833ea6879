import os

import pytest
from pyspark.sql import functions as F

from loanlens.functions.columns import euclidean_checked
from loanlens.sources.lines import read_labels, read_vectors
from loanlens.sources.tables import read_fields, read_table


def test_read_fields_handles_quotes_and_empty_last(spark, scratch):
    for name, body in (("a.csv", 'id,x,t\n1,"a,b",0\n'), ("b.csv", "id,x,t\n2,c,\n")):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(body)
    got = sorted((r[0] is None, r[0]) for r in read_fields(spark, scratch, [-1]).collect())
    assert got == [(False, 0), (True, None)]


def test_one_large_csv_file_is_read_by_many_tasks(spark, scratch):
    rows = [(str(i), f'a "quoted", text {i}') for i in range(20_000)]
    body = "id,text\n" + "".join('{},"{}"\n'.format(i, t.replace('"', '""')) for i, t in rows)
    for name, more in (("plain.csv", []), ("broken.csv", [("x", "two\nlines")])):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(body + "".join(f'{i},"{t}"\n' for i, t in more))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        for name, more in (("plain.csv", []), ("broken.csv", [("x", "two\nlines")])):
            df = read_table(spark, os.path.join(scratch, name), fmt="csv")
            tasks = df.select(F.spark_partition_id()).distinct().count()
            assert tasks == 1 if more else tasks > 4
            assert sorted((str(i), t) for i, t in df.collect()) == sorted(rows + more)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_vector_and_label_files(spark, scratch):
    os.makedirs(os.path.join(scratch, "train"))
    with open(os.path.join(scratch, "train", "00000.txt"), "w") as f:
        f.write("1 2 0\n\t3  4e0 1\nbad line\n")
    good, bad = read_vectors(spark, os.path.join(scratch, "train"), n_features=2)
    assert sorted((r.file, r.line_no, r.label) for r in good.collect()) == [
        ("train/00000.txt", 1, 0.0), ("train/00000.txt", 2, 1.0)]
    assert [r.line_no for r in bad.collect()] == [3]
    labels = read_labels(spark, os.path.join(scratch, "train")).collect()
    assert sorted(r.label for r in labels) == [0.0, 1.0]


def test_distance_rejects_unequal_lengths(spark):
    ok = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    assert ok.select(euclidean_checked("a", "b")).collect()[0][0] == 5.0
    bad = spark.createDataFrame([([0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        bad.select(euclidean_checked("a", "b")).collect()
