"""Continuously maintained reports over arriving files.

Every job reads its input folder as a file stream, keeps running state in the
checkpoint folder, and publishes through ``foreachBatch`` into a folder per
micro-batch id, overwriting that folder if the batch is replayed. A restart
after a stop therefore resumes from the last committed batch: no row is lost
(uncommitted batches are replayed) and none is counted twice (a replayed batch
rewrites its own output).

Aggregating jobs publish the complete result of each batch, so readers take
the newest finished batch folder and no other. The upsert and merge jobs
publish only the rows that a batch changed. Their state tells which those are,
so a batch costs the same whatever the published table holds.
The whole table is written as a snapshot when the batches since the last one
have grown as large as it, so snapshots cost no more than the batches did, and
readers go over one snapshot and at most about as much in later batches.

Late rows are never dropped: no watermark is set, so the state keeps every
group. Groups here are bounded by the data's domain (labels, weekdays, bins,
arrival hours) and stay in memory; the upsert and merge states grow with distinct
ids and lines, so a RocksDB state store keeps them on disk.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import bin_start
from loanlens.operators.current import version_order
from loanlens.operators.ordering import rank_domain
from loanlens.schema import ARRIVAL, FEED_SCHEMA, ID, LABEL
from loanlens.session import scratch_path

BIN_WIDTH = 10000
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_LINES_SCHEMA = T.StructType([T.StructField("file", T.StringType()),
                              T.StructField("line_no", T.LongType()),
                              T.StructField("line", T.StringType())])


def table_source(data_dir: str, name: str) -> str:
    """Stream source matching the table file or folder ``<name>.parquet`` in
    data_dir and nothing else (the bracket makes it a pattern, which file
    streams accept for single files too)."""
    return os.path.join(data_dir, f"[{name[0]}]{name[1:]}.parquet")


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _publish(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write


def _publish_changes(out_dir: str, schema: str, newest: Callable[[DataFrame], DataFrame]):
    """Write the rows that the batch changed, and a snapshot of the table when it
    is due. A replayed batch looks at the batches before it only,
    so it writes the same again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        snapshot, later = _log_parts(spark, out_dir, before=batch_id)
        later = {**later, batch_id: _folder_size(spark, f"{out_dir}/batch={batch_id}")}
        if len(later) > 1 and sum(later.values()) >= sum(snapshot.values()):
            whole = newest(_read_log(spark, out_dir, schema, snapshot, later))
            whole.write.mode("overwrite").parquet(f"{out_dir}/snapshot={batch_id}")
    return write


def _batch_time() -> Column:
    """The running micro-batch's time, which is the same for all its rows and
    when the batch is replayed."""
    return F.unix_micros(F.current_timestamp())


def _run(stream: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str, mode: str) -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _run_with_state_on_disk(stream: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a job whose state may outgrow the executors' memory. A checkpoint that
    began with another state store keeps it."""
    conf = stream.sparkSession.conf
    usual = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _STATE_ON_DISK)
    try:
        _run(stream, publish, checkpoint, "update")
    finally:
        conf.set(_STATE_STORE, usual)


def _file_system(spark: SparkSession, pattern: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _finished(spark: SparkSession, out_dir: str, kind: str) -> list[int]:
    """Ids of the finished ``<kind>=<id>`` folders, in order."""
    files, path = _file_system(spark, f"{out_dir}/{kind}=*/_SUCCESS")
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files.globStatus(path) or [])


def _folder_size(spark: SparkSession, folder: str) -> int:
    files, path = _file_system(spark, folder)
    return files.getContentSummary(path).getLength()


def _log_parts(spark: SparkSession, out_dir: str, before: float = math.inf) -> tuple[dict[int, int], dict[int, int]]:
    """The newest snapshot and the batches after it, each id with its size in bytes."""
    snapshot = [i for i in _finished(spark, out_dir, "snapshot") if i < before][-1:]
    later = [i for i in _finished(spark, out_dir, "batch") if i < before and i > max(snapshot, default=-1)]
    return ({i: _folder_size(spark, f"{out_dir}/snapshot={i}") for i in snapshot},
            {i: _folder_size(spark, f"{out_dir}/batch={i}") for i in later})


def _read_log(spark: SparkSession, out_dir: str, schema: str, snapshot: Iterable[int],
              later: Iterable[int]) -> DataFrame:
    """The rows of a snapshot and of later batches, with the batch id of each row."""
    log = spark.createDataFrame([], f"{schema}, batch long")
    for kind, ids in (("snapshot", snapshot), ("batch", later)):
        if paths := [f"{out_dir}/{kind}={i}" for i in ids]:
            # The folder names give the ids, so any number of batches is one scan.
            part = spark.read.schema(f"{schema}, {kind} long").option("basePath", out_dir).parquet(*paths)
            log = log.unionByName(part.withColumnRenamed(kind, "batch"))
    return log


def _current(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    return _read_log(spark, out_dir, schema, *_log_parts(spark, out_dir))


def latest_complete(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest published complete result (empty before the first batch)."""
    batches = _finished(spark, out_dir, "batch")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/batch={batches[-1]}")


def _aggregate_job(spark: SparkSession, source: str, state_dir: str | None, name: str,
                   keys: list[Column], schema: str, max_files: int | None) -> DataFrame:
    state_dir = state_dir or scratch_path(spark, name)
    feed = read_stream(spark, source, FEED_SCHEMA, max_files)
    counts = feed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    _run(counts, _publish(f"{state_dir}/out"), f"{state_dir}/checkpoint", "complete")
    return latest_complete(spark, f"{state_dir}/out", schema)


def stream_default_class_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Rows per default label over everything that has arrived, republished
    after each batch."""
    return _aggregate_job(spark, table_source(data_dir, "loan_applications"), state_dir,
                          "stream-class-counts", [F.col(LABEL)], "target int, n long", max_files)


def stream_weekday_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Rows per stored weekday over everything that has arrived, ranked by
    count descending, then weekday ascending, null last."""
    counts = _aggregate_job(spark, table_source(data_dir, "loan_applications"), state_dir,
                            "stream-weekday-counts",
                            [F.col("weekday_appr_process_start").alias("weekday")],
                            "weekday string, n long", max_files)
    return rank_domain(counts, [F.col("n").desc(), F.col("weekday").asc_nulls_last()])


def stream_arrival_windows(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Rows per one-hour arrival window and label; rows arriving after later
    hours were seen still count, since no watermark drops them."""
    counts = _aggregate_job(spark, table_source(data_dir, "loan_applications"), state_dir,
                            "stream-arrival-windows",
                            [F.window(F.col(ARRIVAL), "1 hour").alias("w"), F.col(LABEL)],
                            "w struct<start: timestamp, end: timestamp>, target int, n long",
                            max_files)
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), LABEL, "n")


def stream_credit_histogram(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """The width-10,000 credit histogram over everything that has arrived."""
    counts = _aggregate_job(spark, table_source(data_dir, "loan_applications"), state_dir,
                            "stream-credit-histogram",
                            [bin_start(F.col("amt_credit"), BIN_WIDTH).alias("range_start")],
                            "range_start long, n long", max_files)
    return counts.select("range_start", (F.col("range_start") + BIN_WIDTH).alias("range_end"),
                         F.col("n").alias("record_count"))


def stream_merge_index_lists(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Distinct whole lines over all arrived list lines, each with the smallest
    file name it occurs in. A batch appends a line when it is new, or again when
    a smaller file name for it arrives; readers keep the smallest."""
    state_dir = state_dir or scratch_path(spark, "stream-merge-lists")
    lines = read_stream(spark, table_source(data_dir, "member_lines"), _LINES_SCHEMA, max_files)
    firsts = (lines.withColumn("since", _batch_time()).groupBy("line")
              .agg(F.min(F.struct(F.col("file").isNull().alias("unnamed"), "file", "since")).alias("first"))
              .where(F.col("first.since") == _batch_time()).select("line", F.col("first.file").alias("first_file")))
    schema = "line string, first_file string"
    newest = lambda log: log.groupBy("line").agg(F.min("first_file").alias("first_file"))
    _run_with_state_on_disk(firsts, _publish_changes(f"{state_dir}/out", schema, newest), f"{state_dir}/checkpoint")
    return newest(_current(spark, f"{state_dir}/out", schema))


def stream_upsert_applications(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Keep the current application per id as rows arrive: a row replaces the
    stored one when it arrived later, or at the same time with a greater credit
    amount (missing lowest), then a greater label; late rows lose.

    The state holds the current row of every id; each batch publishes the ids
    it changed with their whole current row, and the table is the newest
    published row per id."""
    state_dir = state_dir or scratch_path(spark, "stream-upsert")
    feed = read_stream(spark, table_source(data_dir, "loan_applications"), FEED_SCHEMA, max_files)
    cols = feed.columns
    # Of equal rows the one that came first stays, so a repeated row changes nothing.
    best = F.max_by(F.struct(F.struct(*cols).alias("row"), "since"),
                    F.struct(version_order(ARRIVAL, "amt_credit", LABEL, cols), -F.col("since")))
    current = (feed.withColumn("since", _batch_time()).groupBy(ID).agg(best.alias("best")).where(F.col("best.since") == _batch_time())
               .select("best.row.*"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)
    newest = lambda log: log.groupBy(ID).agg(
        F.max_by(F.struct(*[F.col(c) for c in log.columns if c != "batch"]), F.col("batch")).alias("row")).select("row.*")
    _run_with_state_on_disk(current, _publish_changes(f"{state_dir}/out", schema, newest), f"{state_dir}/checkpoint")
    return newest(_current(spark, f"{state_dir}/out", schema).select(ID, ARRIVAL, LABEL, "amt_credit", "batch"))


STREAM_ARRIVAL_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR AS window_end,
       target, count(*) AS n
FROM loan_applications GROUP BY ALL
"""

STREAM_MERGE_INDEX_LISTS_SQL = """
SELECT line, min(file) AS first_file FROM member_lines GROUP BY line
"""

STREAM_UPSERT_APPLICATIONS_SQL = """
SELECT sk_id_curr, arg_max(received_at, k) AS received_at, arg_max(target, k) AS target,
       arg_max(amt_credit, k) AS amt_credit
FROM (SELECT *, (received_at,
                 coalesce(CASE WHEN lower(CAST(amt_credit AS VARCHAR)) = 'nan' THEN NULL
                               ELSE amt_credit END, -1e308),
                 target) AS k
      FROM loan_applications)
GROUP BY sk_id_curr
"""
