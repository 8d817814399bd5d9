"""Versioned rows: latest version per identity, and validity intervals.

A delivery re-sends an identity to correct it, so the current row of an
identity is its version from the latest delivery.  Rows that agree on the
identity and the delivery date are identical, so any one of them may stand
for the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str], order: str = "file_date",
                    upto: str | None = None, few_versions: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``.

    ``upto`` limits the input to deliveries on or before that date, giving
    the table as it stood after that delivery.  Implemented as
    ``row_number() = 1`` over the key, which Spark plans with a partial
    per-partition group limit before the shuffle, so repeated rows are
    dropped map-side.  That sorts the input once more, which doesn't pay
    where most keys have a single row: with ``few_versions`` the first row is
    the one without a predecessor, and all rows are shuffled as they come.
    """
    if upto is not None:
        df = df.where(F.col(order) <= F.lit(upto))
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    if few_versions:
        return df.withColumn("_later", F.lag(F.lit(True)).over(w)).where(F.col("_later").isNull()).drop("_later")
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def version_intervals(df: DataFrame, keys: Sequence[str], order: str = "file_date") -> DataFrame:
    """Distinct versions of each identity with ``valid_from`` / ``valid_to``.

    ``valid_from`` is the version's delivery date and ``valid_to`` the next
    delivery date of the same identity (NULL for the latest).  Joining on the
    key plus ``valid_from <= d < valid_to`` gives the version current at
    delivery ``d``; each identity has at most one version per delivery, so
    the join fans out by a bounded factor.
    """
    one_per_delivery = latest_versions(df, list(keys) + [order], order)
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return (one_per_delivery
            .withColumn("valid_from", F.col(order))
            .withColumn("valid_to", F.lead(F.col(order)).over(w)))


def current_at(versions: DataFrame, when: str) -> "F.Column":
    """Predicate: the version in ``versions`` was current at column ``when``."""
    return ((F.col("valid_from") <= F.col(when))
            & (F.col("valid_to").isNull() | (F.col(when) < F.col("valid_to"))))
