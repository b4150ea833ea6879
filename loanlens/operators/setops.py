"""Set operations over whole rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def merge_distinct(*frames: DataFrame) -> DataFrame:
    """Union any number of inputs by column name and drop repeated rows.

    Spark plans the distinct as a hash aggregate on the whole row, with a
    partial aggregate before the shuffle, so a line repeated across thousands
    of files is shuffled once per input partition at most.
    """
    if not frames:
        raise ValueError("merge_distinct needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()
