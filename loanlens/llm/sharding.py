"""Cut a corpus into contiguous shards of nearly equal size in bytes.

All documents get one global order. Each partition of that order reports its
total, so every document's place on the corpus's line of bytes is known without
gathering rows. The line is then cut at equal distances. Equal texts follow each
other in the order, so copies share a shard unless a cut has to part them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loanlens.operators.ordering import with_running_total
from loanlens.session import materialize

#: Bytes that storing a document takes besides its text.
OVERHEAD = 8
#: Copies stay together while all of them take less than this part of a shard.
WHOLE_SHARE = 0.01


def stored_size(text: Column | str) -> Column:
    """UTF-8 bytes of a text, null having none, and the overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard from 0 and a gapless ``slot`` from 0 in it.

    Returns one row per input row: the id, ``size``, ``text_crc32`` (unsigned),
    ``shard`` and ``slot``. A shard's size misses its equal part of the corpus by
    at most a document or a small group of copies at either end; a document larger than a
    shard can leave its neighbours empty. Null texts count as empty. The result
    depends on ids and texts alone; rows alike in both are interchangeable. An
    empty table gives no rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), stored_size(text_col).alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("copies"), F.lit(1).alias("one"))
    line = with_running_total(rows, ["copies", "id"], ["size", "one"], ["end", "position"])
    line = materialize(line.withColumn("start", F.col("end") - F.col("size")).drop("one"), "byte-line")
    cuts = F.lit(_cuts(line, shards)).cast("array<long>")
    placed = line.withColumn("shard", F.size(F.filter(cuts, lambda cut: cut <= F.col("start"))))
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row a shard
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))


def _cuts(line: DataFrame, shards: int) -> list[int]:
    """Where each shard but the first starts: the edge nearest to its equal target."""
    total = line.agg(F.max("end")).first()[0]
    if not total:
        return []
    part = lambda at: F.expr(f"{at} * {shards} div {total}")
    met = (line.withColumn("cut", F.explode(F.when(part("start") < part("end"), F.sequence(part("start") + 1, part("end")))))
           .where(F.col("cut") < shards).select("cut", "copies", "start", "end"))
    met = materialize(met, "cuts")  # at most one row a cut
    groups = (line.join(F.broadcast(met.select("copies").distinct()), "copies", "left_semi")
              .groupBy("copies").agg(F.min("start").alias("low"), F.max("end").alias("high")))
    found = []
    for row in met.join(groups, "copies").collect():
        target = row.cut * total / shards
        whole = row.high - row.low <= WHOLE_SHARE * total / shards
        found.append(min((row.low, row.high) if whole else (row.start, row.end), key=lambda edge: abs(edge - target)))
    return sorted(found)


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents as Parquet, one folder a shard, in slot order.

    assigned is the result of assign_shards(); ids must be unique. Large shards
    are written by several tasks.
    """
    place = assigned.select(F.col(id_col).alias("__id"), F.struct("shard", "slot").alias("__place"))
    rows = docs.join(place, F.col(id_col) == F.col("__id")).drop("__id")
    ordered = rows.repartitionByRange(F.col("__place")).sortWithinPartitions("__place")
    ordered.withColumn("shard", F.col("__place.shard")).drop("__place").write.partitionBy("shard").parquet(path)
