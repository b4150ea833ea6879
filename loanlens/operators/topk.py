"""Top-k selections. Both forms cut to k rows per input partition before the
shuffle (TakeOrderedAndProject globally, WindowGroupLimit per group), so a hot
group never ships more than k rows per partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_name: str = "position") -> DataFrame:
    """Keep the first k rows of every group in the given order, numbered 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def extremes(df: DataFrame, value: str, tie: Sequence[str], k: int = 10,
             group: Sequence[str] = ()) -> DataFrame:
    """The k largest values ('top', descending) and the k smallest ('bottom',
    ascending), ties by the ``tie`` columns ascending, with 1-based positions.

    Without groups each side is a global top-k; with groups it is a per-group
    top-k. With fewer than 2k rows a row can appear on both sides.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sides = []
    for side, order in (("top", F.col(value).desc()), ("bottom", F.col(value).asc())):
        keys = [order] + [F.col(t).asc() for t in tie]
        if group:
            picked = top_k_per_group(df, group, keys, k)
        else:
            picked = df.orderBy(*keys).limit(k).withColumn(
                "position", F.row_number().over(Window.orderBy(*keys)))
        sides.append(picked.withColumn("side", F.lit(side)))
    out = sides[0].unionByName(sides[1])
    return out.withColumn("position", F.col("position").cast("int"))
