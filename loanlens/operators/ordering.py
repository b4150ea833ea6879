"""Global positions and running totals without a single-task window.

A window with no PARTITION BY sends every row to one task. Here the input is
range-partitioned by the sort keys instead (Spark samples the keys, so a hot
value is spread by the tie-breaking keys), each row gets its in-partition
index, the sorted rows are stored once (with that index) so both uses below
see the same rows, and a table of per-partition sizes - one row per partition, so its
size is bounded by the partition count - supplies the offsets. Inputs of every
size take this path; only ``rank_domain`` uses a plain window, for tables with
one row per value of a fixed domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import materialize

_ROW = "_row_id"
_PART = "_part"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sorted_checkpoint(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    # Rows equal in every key are interchangeable; a random last key lets the
    # range partitioner spread a heavily repeated key over many partitions.
    spread = F.rand(seed=17)
    ordered = df.orderBy(*keys, spread).withColumn(_ROW, F.monotonically_increasing_id())
    return materialize(ordered, "ordered").withColumn(
        _PART, F.shiftright(F.col(_ROW), _LOCAL_BITS))


def _offsets(sorted_df: DataFrame, size: Column) -> DataFrame:
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sorted_df.groupBy(_PART).agg(size.alias("_size"))
    return sizes.select(
        _PART, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def _restart_per_group(df: DataFrame, steps: dict[str, Column], groups: Sequence[str]) -> DataFrame:
    """Turn global running totals, given with each row's own part, into totals
    that restart for every group. All of them share one join."""
    keys = [f"_g{i}" for i in range(len(groups))]
    bases = df.groupBy(*[F.col(g).alias(k) for g, k in zip(groups, keys)]).agg(
        *[F.min(F.col(total) - step).alias(f"_base{i}") for i, (total, step) in enumerate(steps.items())])
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    restarted = {total: F.col(total) - F.col(f"_base{i}") for i, total in enumerate(steps)}
    return df.join(bases, cond, "inner").withColumns(restarted).drop(*keys, *[f"_base{i}" for i in range(len(steps))])


def rank_domain(df: DataFrame, order_by: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add a 1-based position to a table with one row per value of a fixed
    domain, such as weekdays, by a plain window in one task."""
    w = Window.orderBy(*[_as_col(c) for c in order_by])
    return df.withColumn(name, F.row_number().over(w))


def with_position(df: DataFrame, order_by: Sequence[Column | str],
                  name: str = "position",
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based position in the order partition_by, then order_by.

    With partition_by the position restarts at 1 for every group. Rows equal in
    all keys get distinct positions in an arbitrary order.
    """
    keys = [F.col(g).asc_nulls_last() for g in partition_by] + [_as_col(c) for c in order_by]
    s = _sorted_checkpoint(df, keys)
    offsets = _offsets(s, F.count(F.lit(1)))
    local = F.col(_ROW).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = s.join(F.broadcast(offsets), _PART).withColumn(
        name, F.col("_offset") + local + F.lit(1)).drop(_ROW, _PART, "_offset")
    if partition_by:
        out = _restart_per_group(out, {name: F.lit(1)}, partition_by)
    return out


def with_running_total(df: DataFrame, order_by: Sequence[Column | str],
                       weight: str | Sequence[str], name: str | Sequence[str],
                       partition_by: Sequence[str] = ()) -> DataFrame:
    """Add running sums of the weight column(s) up to and including each row,
    in the order partition_by, then order_by, restarting for every
    partition_by group. Several weights share one sort."""
    weights = [weight] if isinstance(weight, str) else list(weight)
    names = [name] if isinstance(name, str) else list(name)
    keys = [F.col(g).asc_nulls_last() for g in partition_by] + [_as_col(c) for c in order_by]
    s = _sorted_checkpoint(df, keys)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = s.groupBy(_PART).agg(*[F.sum(w).alias(f"_size{i}") for i, w in enumerate(weights)])
    offsets = sizes.select(_PART, *[
        F.coalesce(F.sum(f"_size{i}").over(before), F.lit(0)).alias(f"_offset{i}")
        for i in range(len(weights))])
    within = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = s.join(F.broadcast(offsets), _PART)
    out = out.withColumns({n: F.col(f"_offset{i}") + F.sum(w).over(within) for i, (w, n) in enumerate(zip(weights, names))})
    out = out.drop(_ROW, _PART, *[f"_offset{i}" for i in range(len(weights))])
    if partition_by:
        out = _restart_per_group(out, {n: F.col(w) for w, n in zip(weights, names)}, partition_by)
    return out


def flag_smallest(df: DataFrame, n_take: int, proxy: Column, order_by: Sequence[Column],
                  name: str, accuracy: int = 1000, n_rows: int | None = None) -> DataFrame:
    """Flag exactly the n_take rows that come first in ``order_by``.

    ``proxy`` is a number that never decreases along ``order_by`` (for example a
    hash prefix). A quantile sketch of the proxy brackets the cut; rows below
    the bracket are taken and rows above it are not, and only the rows inside
    it - about 6 / accuracy of the input - are ranked exactly. If the bracket
    misses the cut (the sketch is approximate), every row is ranked instead.
    Rows equal in every ordering key are interchangeable.
    """
    keyed = df.withColumn("_proxy", proxy)
    n = keyed.count() if n_rows is None else n_rows
    if n_take <= 0 or n_take >= n:
        return keyed.drop("_proxy").withColumn(name, F.lit(n_take >= n and n > 0))
    p = n_take / n
    eps = 3.0 / accuracy
    lo_p, hi_p = max(0.0, p - eps), min(1.0, p + eps)
    lo, hi = keyed.agg(F.percentile_approx("_proxy", [lo_p, hi_p], accuracy)).collect()[0][0]
    in_bracket = (F.col("_proxy") >= lo) & (F.col("_proxy") <= hi)
    below, n_inside = keyed.agg(F.count_if(F.col("_proxy") < lo),
                                F.count_if(in_bracket)).collect()[0]
    inside = keyed.where(in_bracket)
    if not (below < n_take <= below + n_inside):
        ranked = with_position(keyed, order_by, name="_pos")
        return ranked.withColumn(name, F.col("_pos") <= n_take).drop("_pos", "_proxy")
    ranked = with_position(inside, order_by, name="_pos").withColumn(
        name, F.col("_pos") + F.lit(below) <= n_take).drop("_pos")
    rest = keyed.where((F.col("_proxy") < lo) | (F.col("_proxy") > hi)).withColumn(
        name, F.col("_proxy") < lo)
    return rest.unionByName(ranked).drop("_proxy")
