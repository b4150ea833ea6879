"""Index-membership lists: merging many list files into one repeat-free list,
and per-index and per-file views of the merge.

Merging compares whole lines byte for byte (no trimming, no case folding);
per-index views parse lines into (index_id, ticker) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators.ordering import with_position
from loanlens.operators.setops import merge_distinct
from loanlens.sources.lines import parse_member_lines as parse_lines
from loanlens.sources.lines import read_unnumbered_lines
from loanlens.sources.sinks import write_single_file
from loanlens.sources.tables import read_named

APPROX_RSD = 0.01  # relative standard deviation of the distinct-count sketch


def _member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "member_lines")


def merged_list(*line_tables: DataFrame) -> DataFrame:
    """Distinct whole lines of all inputs with their 1-based position in
    ascending binary order."""
    distinct = merge_distinct(*[t.select("line") for t in line_tables])
    return with_position(distinct, [F.col("line").asc()]).select("line", "position")


def merge_index_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line of every list file, positioned in byte order."""
    return merged_list(_member_lines(spark, data_dir))


MERGE_INDEX_LISTS_SQL = """
SELECT line, row_number() OVER (ORDER BY line) AS position
FROM (SELECT DISTINCT line FROM member_lines)
"""


def merge_list_files(spark: SparkSession, paths: list[str], out_dir: str) -> None:
    """Merge any number of list files (or folders of them) into one file of
    distinct lines in byte order, without trailing tabs."""
    write_single_file(merged_list(read_unnumbered_lines(spark, paths)), out_dir, "line", ["position"])


def parse_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid membership lines as (file, line_no, index_id, ticker)."""
    good, _ = parse_lines(_member_lines(spark, data_dir))
    return good


def write_member_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the lines that are not ``digits,ticker`` with file and line number."""
    _, bad = parse_lines(_member_lines(spark, data_dir))
    bad.write.mode("errorifexists").parquet(out_dir)


_CLEAN = r"regexp_replace(line, '[ \t\r\n\f\v]+$', '')"
_PARSED_SQL = f"""
SELECT file, line_no, TRY_CAST(split_part(c, ',', 1) AS INTEGER) AS index_id,
       split_part(c, ',', 2) AS ticker
FROM (SELECT file, line_no, {_CLEAN} AS c FROM member_lines)
WHERE regexp_full_match(c, '[0-9]+,[^,\\s\\x0B]+')
  AND TRY_CAST(split_part(c, ',', 1) AS INTEGER) IS NOT NULL
"""

PARSE_MEMBER_LINES_SQL = _PARSED_SQL


def index_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers (case kept) and valid lines per index id."""
    parsed = parse_member_lines(spark, data_dir)
    return parsed.groupBy("index_id").agg(
        F.count_distinct("ticker").alias("n_members"), F.count(F.lit(1)).alias("n_lines"))


INDEX_MEMBER_COUNTS_SQL = f"""
SELECT index_id, count(DISTINCT ticker) AS n_members, count(*) AS n_lines
FROM ({_PARSED_SQL}) GROUP BY index_id
"""


def multi_index_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers listed under two or more index ids, with those ids ascending.

    Pairs are made distinct first, so a ticker's group holds one row per
    index it belongs to, however many lines repeat it.
    """
    pairs = parse_member_lines(spark, data_dir).select("ticker", "index_id").distinct()
    per = pairs.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("int").alias("n_indexes"),
        F.sort_array(F.collect_list("index_id")).alias("index_ids"))
    return per.where(F.col("n_indexes") >= 2)


MULTI_INDEX_TICKERS_SQL = f"""
SELECT ticker, CAST(count(DISTINCT index_id) AS INTEGER) AS n_indexes,
       list(DISTINCT index_id ORDER BY index_id) AS index_ids
FROM ({_PARSED_SQL}) GROUP BY ticker HAVING count(DISTINCT index_id) >= 2
"""


def file_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, distinct lines, distinct lines also found in another
    file, and repeated lines.

    A file's shared lines are its distinct lines minus the lines no other file
    has; those are found by counting files per line, so the line table is never
    joined back to itself.
    """
    lines = _member_lines(spark, data_dir).select("file", "line")
    per_file = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"),
                                         F.count_distinct("line").alias("n_distinct"))
    per_line = lines.groupBy("line").agg(F.count_distinct("file").alias("n_files"),
                                         F.min("file").alias("file"))
    own = per_line.where(F.col("n_files") == 1).groupBy("file").agg(
        F.count(F.lit(1)).alias("n_own"))
    out = per_file.join(own, "file", "left")
    return out.select("file", "n_lines", "n_distinct",
                      (F.col("n_distinct") - F.coalesce(F.col("n_own"), F.lit(0))).alias("n_shared"),
                      (F.col("n_lines") - F.col("n_distinct")).alias("n_repeated"))


FILE_OVERLAP_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT file, line FROM member_lines),
     c AS (SELECT line, count(*) AS n_files FROM d GROUP BY line)
SELECT m.file, m.n_lines, m.n_distinct, s.n_shared, m.n_lines - m.n_distinct AS n_repeated
FROM (SELECT file, count(*) AS n_lines, count(DISTINCT line) AS n_distinct FROM member_lines GROUP BY file) m
JOIN (SELECT file, count(*) FILTER (WHERE n_files > 1) AS n_shared FROM d JOIN c USING (line) GROUP BY file) s
USING (file)
"""


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers per index from a HyperLogLog++ sketch, for
    collections of snapshots too large to count exactly."""
    parsed = parse_member_lines(spark, data_dir)
    return parsed.groupBy("index_id").agg(
        F.approx_count_distinct("ticker", rsd=APPROX_RSD).alias("approx_members"))


_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def index_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers that joined or left an index between its successive snapshots.

    A file is a snapshot of every index that it lists; an index's snapshots
    follow each other by file path, and its first one gives no rows. Letter case
    of tickers does not count. Each ticker's own snapshots are walked once, so
    whole snapshots are never joined with each other.
    """
    members = parse_member_lines(spark, data_dir).select(
        "index_id", "file", F.translate("ticker", _LOWER, _UPPER).alias("ticker")).distinct()
    order = Window.partitionBy("index_id").orderBy("file")
    snapshots = members.select("index_id", "file").distinct().select(
        "index_id", "file", F.row_number().over(order).alias("number"),
        F.lag("file").over(order).alias("previous"), F.lead("file").over(order).alias("following"))
    own = Window.partitionBy("index_id", "ticker").orderBy("number")
    is_new = F.coalesce(F.lag("number").over(own) < F.col("number") - 1, F.lag("number").over(own).isNull())
    is_last = F.coalesce(F.lead("number").over(own) > F.col("number") + 1, F.lead("number").over(own).isNull())
    change = lambda later, earlier, kind: F.struct(
        F.col(later).alias("file"), F.col(earlier).alias("previous_file"), F.lit(kind).alias("change"))
    changes = F.array_compact(F.array(
        F.when(is_new & F.col("previous").isNotNull(), change("file", "previous", "joined")),
        F.when(is_last & F.col("following").isNotNull(), change("following", "file", "left"))))
    return (members.join(snapshots, ["index_id", "file"])
            .select("index_id", "ticker", changes.alias("changes"))
            .select("index_id", "ticker", F.inline("changes"))
            .select("index_id", "file", "previous_file", "ticker", "change"))


INDEX_MEMBERSHIP_CHANGES_SQL = f"""
WITH m AS (SELECT DISTINCT index_id, file, translate(ticker, '{_LOWER}', '{_UPPER}') AS ticker FROM ({_PARSED_SQL})),
     s AS (SELECT index_id, file, lag(file) OVER (PARTITION BY index_id ORDER BY file) AS previous_file
           FROM (SELECT DISTINCT index_id, file FROM m)),
     later AS (SELECT s.*, ticker FROM s JOIN m USING (index_id, file) WHERE previous_file IS NOT NULL),
     earlier AS (SELECT s.*, ticker FROM s JOIN m ON m.index_id = s.index_id AND m.file = s.previous_file)
SELECT *, 'joined' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'left' FROM (FROM earlier EXCEPT FROM later)
"""
