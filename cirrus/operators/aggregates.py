"""Aggregation operators: grouped statistics, distinct lists, value frequencies and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.operators.windows import global_row_number


def exact_mean(col: str) -> Column:
    """Mean as the exact sum, converted once to double, over the non-NULL count (NULL over none)."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def distinct_list(col: str, sep: str = ", ") -> Column:
    """Distinct non-NULL texts sorted by code point and joined; '' when there are none."""
    return F.array_join(F.array_sort(F.collect_set(col)), sep)


def column_values(df: DataFrame, column: str, max_records: int | None = None, default: object = None,
                  where: str | None = None) -> DataFrame:
    """Distinct values with their row counts (``value``, ``n``, ``rank``), most frequent first.

    NULL is one value. Ties rank by value (code point order, NULL last). An input without rows
    yields ``default`` with n 0 when a default is given. Ranking is distributed (no single-task
    window); ``max_records`` keeps the top of the ranking.
    """
    d = df.where(F.expr(where)) if where else df
    counts = d.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_row_number(counts, [F.col("n").desc(), F.col("value").asc_nulls_last()], "rank")
    if max_records is not None:
        ranked = ranked.where(F.col("rank") <= max_records)
    if default is None:
        return ranked
    fallback = d.agg(F.count(F.lit(1)).alias("__rows")).where("__rows = 0").select(
        F.lit(default).cast(counts.schema["value"].dataType).alias("value"), F.lit(0).cast("long").alias("n"),
        F.lit(1).alias("rank"))
    return ranked.unionByName(fallback)


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``n_rows``, ``n_non_null`` and exact ``n_distinct`` (non-NULL values).

    All columns are profiled in one aggregation.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"__nn{i}"), F.count_distinct(c).alias(f"__nd{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col("__rows").alias("n_rows"),
                              F.col(f"__nn{i}").alias("n_non_null"), F.col(f"__nd{i}").alias("n_distinct"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def column_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n_rows``, ``n_non_null`` and exact ``n_distinct`` non-NULL values of ``col``."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.count(col).alias("n_non_null"),
                               F.count_distinct(col).alias("n_distinct"))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order_by`` (each task keeps its own top k; no full sort)."""
    return df.orderBy(*order_by).limit(k)
