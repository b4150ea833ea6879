"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loanlens.session import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    links has one undirected link a row; rows with a null end and links from a
    node to itself are ignored, repeats are harmless. Returns ``node`` and
    ``component``; a node without links is absent, and an empty table gives an
    empty result.

    Every pass hangs each node's neighbours on the smallest of them: first the
    larger neighbours, then the smaller ones. The links turn into one star a
    component within a number of passes logarithmic in the component's size.
    Only grouped minima and equi-joins run, so no component meets in one task's
    memory, and each pass is stored in the shared checkpoint folder.
    """
    stars = materialize(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v")))
        .distinct(), "links")
    before = _fingerprint(stars)
    while before[0]:
        stars = materialize(_hang_smaller(_hang_larger(stars)), "links")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(stars.select("v", "v").distinct()))


def _fingerprint(stars: DataFrame) -> tuple[int, int]:
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _hang_larger(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of it and its neighbours."""
    both = stars.union(stars.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return (both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _hang_smaller(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those."""
    lowest = stars.groupBy("u").agg(F.min("v").alias("low"))
    moved = stars.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest).distinct()
