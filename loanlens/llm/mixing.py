"""Mix sources to target weights without repeating any source too often.

Targets start proportional to the weights. A source whose target exceeds its
allowed number of epochs is clamped there, and the excess goes to the others by
weight until no source is above its cap. Documents are then taken as often as
the source's rate says: the whole part for every document, and one more copy
for a seeded choice of documents that makes up the fractional part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from loanlens.session import materialize

#: The seeded order of a source's documents is cut into BINS bins of BINS bins.
BINS = 4096
#: Each pass fills what the last left open with smaller documents.
PASSES = 3
_PICKS = "array<struct<most: double, before: bigint>>"


def word_count(text: Column | str) -> Column:
    """Number of runs without spaces and tab-to-return controls; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, epochs: float = 3.0) -> DataFrame:
    """Add each source's ``target`` to a table of source, source_size and weight.

    The targets add up to the total size, or to all caps where that is less.
    Weights must be positive; a null or non-positive weight gets nothing unless
    every source is capped. Only two sums a round reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(epochs))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0).cast("double")
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, n_capped = 0.0, -1
    while True:
        capped = (cap <= weight * level) & (weight > 0)
        row = sources.agg(F.count_if(capped), F.sum(F.when(capped, cap)),
                          F.sum(F.when(~capped, weight))).first()
        if row[0] == n_capped or not row[2]:
            break
        n_capped, level = row[0], (total - (row[1] or 0.0)) / row[2]
    return sources.withColumn("target", F.when(capped, cap).otherwise(F.least(cap, weight * level)))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 17, epochs: float = 3.0,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Decide how often each document enters the mix.

    weights has one row a source (null is a source too) and its ``weight``;
    documents of a source without a weight are not taken. Adds ``size`` (words,
    none for a null text), ``source_size``, ``target`` and ``copies`` to the
    columns of docs, in place of columns that have these names already. No
    document is taken more than epochs times, rounded up. The choice depends only
    on the seed, the id and the size, so reruns agree; rows alike in both are
    taken alike. An empty table gives an empty result.
    """
    mixed = _with_mix(docs, weights, seed, epochs, id_col, source_col, text_col)
    other = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    return mixed.select(*other, "__mix.*")


def _with_mix(docs: DataFrame, weights: DataFrame, seed: int = 17, epochs: float = 3.0,
              id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Add ``__mix``, one column so that no name of docs is taken."""
    size = word_count(text_col)
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), size), F.lit(BINS * BINS))
    rows = materialize(docs.select(F.col(source_col).alias("source"), size.alias("size"), place.alias("place")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col(source_col).alias("given"), "weight")
    sources = materialize(sources.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given"), "sources")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = materialize(
        fill_targets(sources, epochs).withColumn("whole", F.floor(rate))
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("picks", F.array().cast(_PICKS)), "rates")
    for _ in range(PASSES):
        rates = materialize(_pick_more(rows, rates), "rates")
    rates = rates.select(F.col("source").alias("__source"), F.struct("source_size", "target", "whole", "picks").alias("__rate"))
    once_more = _picked("__rate.picks", "__size", "__place").cast("int")
    mix = F.struct(F.col("__size").alias("size"), "__rate.source_size", "__rate.target",
                   (F.col("__rate.whole") + once_more).cast("int").alias("copies"))
    return (docs.withColumn("__size", size).withColumn("__place", place)
            .join(rates, F.col(source_col).eqNullSafe(F.col("__source")), "left").withColumn("__mix", mix))


def _picked(picks: str, size: str, place: str) -> Column:
    return F.exists(picks, lambda p: (F.col(size) <= p["most"]) & (F.col(place) < p["before"]))


def _pick_more(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Pick further documents, in seeded order, that fit in what a source still wants.

    The point up to which they fit is found from sums over bins, then over the
    places inside one bin, so no source's documents are sorted in one task.
    """
    open_ = rates.select(F.col("source").alias("__source"), "wanted", "picks")
    free = (rows.where("size > 0").join(open_, F.col("source").eqNullSafe(F.col("__source")))
            .where((F.col("size") <= F.col("wanted")) & ~_picked("picks", "size", "place"))
            .withColumn("bin", F.floor(F.col("place") / BINS)))
    upto = W.partitionBy("source").orderBy("bin")
    by_bin = (free.groupBy("source", "bin").agg(F.sum("size").alias("s"), F.first("wanted").alias("wanted"))
              .withColumn("upto", F.sum("s").over(upto)).where("upto > wanted"))
    edge = materialize(by_bin.groupBy("source").agg(
        F.min("bin").alias("edge_bin"), F.min_by(F.col("upto") - F.col("s"), "bin").alias("sum_before")), "edges")
    edge = edge.withColumnRenamed("source", "edge_source")
    along = W.partitionBy("source").orderBy("place")
    in_edge = (free.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("bin") == F.col("edge_bin")))
               .groupBy("source", "place")
               .agg(F.sum("size").alias("s"), F.first("wanted").alias("wanted"), F.first("sum_before").alias("sum_before"))
               .withColumn("upto", F.col("sum_before") + F.sum("s").over(along)).where("upto > wanted")
               .groupBy(F.col("source").alias("cut_source"))
               .agg(F.min("place").alias("before"), F.min_by(F.col("upto") - F.col("s"), "place").alias("got")))
    everything = free.groupBy(F.col("source").alias("all_source")).agg(F.sum("size").alias("all_size"))
    got = F.coalesce("got", "all_size", F.lit(0))
    pick = F.struct(F.col("wanted").alias("most"), F.coalesce("before", F.lit(BINS * BINS)).cast("long").alias("before"))
    return (rates.join(in_edge, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .join(everything, F.col("source").eqNullSafe(F.col("all_source")), "left")
            .withColumn("picks", F.concat("picks", F.array(pick)))
            .withColumn("wanted", F.col("wanted") - got).select(*rates.columns))


def cycling_weights(docs: DataFrame, source_col: str = "source", weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn."""
    order = W.orderBy(F.col(source_col).asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return (docs.select(source_col).distinct()
            .select(source_col, F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight")))


def repeat_rows(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: every row as many times as mix_sources() takes it."""
    mixed = _with_mix(docs, weights, **options).where("__mix.copies > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__mix.copies"))).select(*docs.columns)
