"""Join operators: NULL-safe keyed joins, latest-match joins, orphans and count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL keys match each other; keeps one copy of the key columns."""
    r = right
    renamed = {c: f"__r_{c}" for c in on}
    for c, n in renamed.items():
        r = r.withColumnRenamed(c, n)
    cond = None
    for c, n in renamed.items():
        part = left[c].eqNullSafe(r[n])
        cond = part if cond is None else cond & part
    joined = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter"):
        for c, n in renamed.items():
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(n)))
    elif how in ("right", "right_outer"):
        for c, n in renamed.items():
            joined = joined.withColumn(c, F.col(n))
    return joined.drop(*renamed.values())


def join_latest(left: DataFrame, right: DataFrame, left_on: Sequence[Column], right_on: Sequence[str],
                order_by: str, cols: dict[str, str]) -> DataFrame:
    """Left join to the newest ``right`` row with the same key (not an as-of join).

    The newest row per key is picked first with a map-side-combinable ``max(struct)``, so the
    join sees at most one right row per key. ``cols`` maps right columns to output names.
    """
    packed = F.max(F.struct(F.col(order_by).alias("__o"), *[F.col(c).alias(c) for c in cols])).alias("__best")
    newest = right.groupBy(*right_on).agg(packed)
    newest = newest.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(right_on)],
                           *[F.col(f"__best.{c}").alias(out) for c, out in cols.items()])
    cond = None
    for i, lk in enumerate(left_on):
        part = lk == F.col(f"__k{i}")
        cond = part if cond is None else cond & part
    return left.join(newest, cond, "left").drop(*[f"__k{i}" for i in range(len(right_on))])


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows (duplicates kept) whose non-NULL key matches no parent key."""
    keys = parent.select(F.col(parent_col).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return child.where(F.col(child_col).isNotNull()).join(keys, F.col(child_col) == F.col("__parent_key"), "left_anti")


def reconcile_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Full outer join of per-group row counts (``count_a``, ``count_b``; NULL where a side lacks the group).

    By default a NULL group key never matches the other side, so each side keeps its own NULL group.
    """
    ca = a.groupBy(*group_by).agg(F.count(F.lit(1)).alias("count_a"))
    cb = b.groupBy(*group_by).agg(F.count(F.lit(1)).alias("count_b"))
    if null_safe:
        return join_null_safe(ca, cb, group_by, "full")
    renamed = cb.select(*[F.col(g).alias(f"__b_{g}") for g in group_by], "count_b")
    cond = None
    for g in group_by:
        part = F.col(g) == F.col(f"__b_{g}")
        cond = part if cond is None else cond & part
    joined = ca.join(renamed, cond, "full")
    return joined.select(*[F.coalesce(F.col(g), F.col(f"__b_{g}")).alias(g) for g in group_by], "count_a", "count_b")
