"""Row-level derivations and joins used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import nan_to_null


def amount_gap(df: DataFrame, left: str, right: str, name: str = "gap") -> DataFrame:
    """Add left - right; null when either side is null or NaN."""
    return df.withColumn(name, nan_to_null(F.col(left) - F.col(right)))


def per_day_of_age(amount: str, days: str) -> Column:
    """-amount / days for days stored negative (days before an event); null
    when either is missing or days is 0."""
    return F.try_divide(-nan_to_null(F.col(amount)), nan_to_null(F.col(days)))


def attach_labels(features: DataFrame, labels: DataFrame, key: Sequence[str] | str,
                  how: str = "full") -> DataFrame:
    """Join labels to feature rows one-to-one on the key (a full join keeps
    rows missing on either side visible)."""
    return features.join(labels, key if isinstance(key, str) else list(key), how)


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first n rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def project(df: DataFrame, keep: Sequence[str | int] | None = None,
            drop: Sequence[str | int] = (), rename: dict[str, str] | None = None) -> DataFrame:
    """Keep, drop and rename columns, naming them or giving 0-based positions
    (negative positions count from the end)."""
    names = df.columns

    def resolve(c: str | int) -> str:
        return names[c] if isinstance(c, int) else c

    cols = [resolve(c) for c in keep] if keep is not None else list(names)
    dropped = {resolve(c) for c in drop}
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in cols if c not in dropped])


def mask_labels(df: DataFrame, label: str, value: int = -1) -> DataFrame:
    """A copy whose label is replaced by ``value``, for scoring without the
    truth; the id columns stay so predictions can be joined back."""
    return df.withColumn(label, F.lit(value).cast(df.schema[label].dataType))
