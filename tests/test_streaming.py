import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanlens.plans import applications as app
from loanlens.plans import membership as mem
from loanlens.streaming import jobs
from tests.oracle import assert_matches_sql, duck, rows_of


def _split_table(src_dir, name, dest_dir, parts):
    """Copy a table as several files, rows shuffled, so a stream sees batches."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = list(range(table.num_rows))
    order = order[1::2] + order[0::2]
    table = table.take(order)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"{name}-part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def _same(a, b, cols):
    ra = sorted(rows_of(a.toPandas(), cols), key=str)
    rb = sorted(rows_of(b.toPandas(), cols), key=str)
    assert ra == rb


@pytest.fixture()
def feed_dir(odd, scratch):
    folder, paths = _split_table(odd, "loan_applications", scratch, 4)
    for p in paths:
        shutil.copy(p, folder)
    return scratch


def test_stream_counts_equal_batch(spark, odd, feed_dir, scratch):
    _same(jobs.stream_default_class_counts(spark, feed_dir, f"{scratch}/s1", max_files=1),
          app.default_class_counts(spark, odd), ["target", "n"])
    _same(jobs.stream_weekday_counts(spark, feed_dir, f"{scratch}/s2", max_files=1),
          app.weekday_ranking(spark, odd), ["weekday", "n", "position"])
    hist = jobs.stream_credit_histogram(spark, feed_dir, f"{scratch}/s3", max_files=1)
    _same(hist, app.credit_histogram(spark, odd), ["range_start", "range_end", "record_count"])
    windows = jobs.stream_arrival_windows(spark, feed_dir, f"{scratch}/s4", max_files=1)
    assert_matches_sql(windows, duck(odd), """
        SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start,
               time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR AS window_end,
               target, count(*) AS n
        FROM loan_applications GROUP BY ALL""")


def test_stream_resumes_without_loss_or_double_count(spark, odd, scratch):
    folder, paths = _split_table(odd, "loan_applications", scratch, 4)
    state = f"{scratch}/state"
    for p in paths[:2]:
        shutil.copy(p, folder)
    first = jobs.stream_default_class_counts(spark, scratch, state, max_files=1)
    assert sum(r.n for r in first.collect()) == sum(pq.read_metadata(p).num_rows for p in paths[:2])
    for p in paths[2:]:
        shutil.copy(p, folder)
    again = jobs.stream_default_class_counts(spark, scratch, state, max_files=1)
    _same(again, app.default_class_counts(spark, odd), ["target", "n"])
    # A third run with nothing new changes nothing.
    _same(jobs.stream_default_class_counts(spark, scratch, state), again, ["target", "n"])


def test_stream_upsert_equals_current(spark, odd, feed_dir, scratch):
    got = jobs.stream_upsert_applications(spark, feed_dir, f"{scratch}/u", max_files=1)
    # Delivering every row once more changes nothing.
    shutil.copytree(f"{feed_dir}/loan_applications.parquet", f"{scratch}/again")
    for name in os.listdir(f"{scratch}/again"):
        shutil.copy(f"{scratch}/again/{name}", f"{feed_dir}/loan_applications.parquet/again-{name}")
    got = jobs.stream_upsert_applications(spark, feed_dir, f"{scratch}/u")
    assert spark.read.parquet(f"{scratch}/u/out/batch=4").count() == 0
    want = app.current_applications(spark, odd)
    _same(got, want.select("sk_id_curr", "received_at", "target", "amt_credit"),
          ["sk_id_curr", "received_at", "target", "amt_credit"])


def test_states_that_grow_with_the_feed_are_kept_on_disk(spark, odd, feed_dir, scratch):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    jobs.stream_upsert_applications(spark, feed_dir, f"{scratch}/u")
    with open(f"{scratch}/u/checkpoint/offsets/0") as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert spark.conf.get(setting) == before


def test_stream_merge_lists(spark, odd, scratch):
    folder, paths = _split_table(odd, "member_lines", scratch, 3)
    for p in paths:
        shutil.copy(p, folder)
    got = jobs.stream_merge_index_lists(spark, scratch, f"{scratch}/m", max_files=1)
    assert_matches_sql(got, duck(odd),
                       "SELECT line, min(file) AS first_file FROM member_lines GROUP BY line")
    assert got.count() == mem.merge_index_lists(spark, odd).count()


def test_stream_batches_publish_only_changes_and_snapshots_keep_pace(spark, scratch):
    # Made-up list lines: one large delivery, then small ones that repeat a line and add another.
    folder = os.path.join(scratch, "member_lines.parquet")
    os.makedirs(folder)

    def deliver(name, lines):
        pq.write_table(pa.table({"file": [name] * len(lines), "line_no": list(range(1, len(lines) + 1)),
                                 "line": lines}), os.path.join(folder, f"{name}.parquet"))
        return {r.line: r.first_file for r in jobs.stream_merge_index_lists(spark, scratch, f"{scratch}/m").collect()}

    def stored(kind):
        return {f: spark.read.parquet(f"{scratch}/m/out/{f}").count()
                for f in os.listdir(f"{scratch}/m/out") if f.startswith(kind)}

    want = {f"101,L{i}": "b" for i in range(5000)}
    assert deliver("b", list(want)) == want
    for name in ("c", "a"):
        want |= {"101,L7": min(name, "b"), f"102,{name}": name}
        assert deliver(name, ["101,L7", f"102,{name}"]) == want
    assert sorted(stored("batch").values()) == [1, 2, 5000]
    assert list(stored("snapshot").values()) == [5001]
    assert deliver("d", [f"103,L{i}" for i in range(9000)]).keys() == want.keys() | {f"103,L{i}" for i in range(9000)}
    assert sorted(stored("snapshot").values()) == [5001, 14002]
