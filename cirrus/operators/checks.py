"""Data-quality checks. Each takes a DataFrame and returns its violations as a DataFrame.

A check passes when its violations are empty (or, for the count-reconciling checks, when the
failure column sums to 0). Every check accepts an optional ``where`` pre-filter. Checks are
lazy: ``quality_report`` reduces many of them in as few actions as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.operators.joins import orphans, reconcile_counts
from cirrus.operators.sets import symmetric_diff
from cirrus.operators.windows import nearest_non_null


def _pre(df: DataFrame, where: str | Column | None) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def null_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str], where=None) -> DataFrame:
    """One row per (row, column) for every listed column that is NULL in that row, in one scan.

    Output: the ``keep`` columns and ``column``, naming the NULL column.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    flagged = _pre(df, where).select(*keep, F.filter(names, lambda x: x.isNotNull()).alias("__nulls"))
    return flagged.where(F.size("__nulls") > 0).select(*keep, F.explode("__nulls").alias("column"))


def unique(df: DataFrame, col: str, where=None) -> DataFrame:
    """Non-NULL values seen more than once, with ``n_records``."""
    d = _pre(df, where).where(F.col(col).isNotNull())
    return d.groupBy(col).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def unique_combination(df: DataFrame, cols: Sequence[str], where=None) -> DataFrame:
    """Tuples of ``cols`` occurring more than once (NULLs group together), with ``n_records``."""
    return (_pre(df, where).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def accepted_values(df: DataFrame, col: str, values: Sequence, where=None) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (``value_field``) with their row counts."""
    d = _pre(df, where).where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    return d.groupBy(F.col(col).alias("value_field")).agg(F.count(F.lit(1)).alias("n_records"))


def not_accepted_values(df: DataFrame, col: str, values: Sequence, where=None) -> DataFrame:
    """Distinct values found in the forbidden ``values`` (NULL never matches)."""
    return _pre(df, where).where(F.col(col).isin(list(values))).select(F.col(col).alias("value_field")).distinct()


def accepted_range(df: DataFrame, col: str, min_value=None, max_value=None, inclusive: bool = True,
                   where=None) -> DataFrame:
    """Rows outside either optional bound; bounds may be SQL expressions. NULL passes."""
    c = F.col(col)
    cond = F.lit(False)
    if min_value is not None:
        lo = F.expr(min_value) if isinstance(min_value, str) else F.lit(min_value)
        cond = cond | ((c < lo) if inclusive else (c <= lo))
    if max_value is not None:
        hi = F.expr(max_value) if isinstance(max_value, str) else F.lit(max_value)
        cond = cond | ((c > hi) if inclusive else (c >= hi))
    return _pre(df, where).where(F.coalesce(cond, F.lit(False)))


def not_empty_string(df: DataFrame, col: str, trim_whitespace: bool = True, where=None) -> DataFrame:
    """Rows whose value is ``''`` (after trimming spaces, by default). NULL passes."""
    v = F.trim(F.col(col)) if trim_whitespace else F.col(col)
    return _pre(df, where).where(v == F.lit(""))


def expression_is_true(df: DataFrame, expression: str, col: str | None = None, where=None) -> DataFrame:
    """Rows where the expression is false; NULL (unknown) passes.

    With ``col``, the expression is a suffix applied to that column, such as ``'> 0'``.
    """
    e = F.expr(f"`{col}` {expression}" if col else expression)
    return _pre(df, where).where(e == F.lit(False))


def at_least_one(df: DataFrame, col: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups with no non-NULL value of ``col`` (every group is checked), with ``n_rows``.

    An input with no rows yields one row with NULL group columns and ``n_rows`` 0.
    """
    d = _pre(df, where)
    if not group_by:
        return d.agg(F.count(col).alias("__n"), F.count(F.lit(1)).alias("n_rows")).where("__n = 0").drop("__n")
    groups = (d.groupBy(*group_by).agg(F.count(col).alias("__n"), F.count(F.lit(1)).alias("n_rows"))
              .where("__n = 0").drop("__n"))
    empty = d.agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows = 0")
    empty = empty.select(*[F.lit(None).cast(d.schema[g].dataType).alias(g) for g in group_by], "n_rows")
    return groups.unionByName(empty)


def not_constant(df: DataFrame, col: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups whose non-NULL values are exactly one distinct value, with that value. All-NULL passes."""
    agg = _pre(df, where).groupBy(*group_by).agg(F.count_distinct(col).alias("__n"), F.min(col).alias(col))
    return agg.where("__n = 1").drop("__n")


def not_null_proportion(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                        group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups whose share of non-NULL values lies outside the closed range, with ``proportion``."""
    agg = _pre(df, where).groupBy(*group_by).agg(
        F.try_divide(F.count(col).cast("double"), F.count(F.lit(1)).cast("double")).alias("proportion"))
    return agg.where((F.col("proportion") < F.lit(at_least)) | (F.col("proportion") > F.lit(at_most)))


def recency(df: DataFrame, field: str, datepart: str, interval: int, now: Column,
            group_by: Sequence[str] = (), ignore_time_component: bool = False, where=None) -> DataFrame:
    """Groups whose newest ``field`` is older than ``now`` minus the interval. Empty input passes."""
    newest = F.max(field)
    if ignore_time_component:
        newest = F.to_date(newest)
        now = F.to_date(now)
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), now)
    agg = _pre(df, where).groupBy(*group_by).agg(newest.alias("most_recent"))
    return agg.where(F.col("most_recent") < threshold)


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str], strict: bool = False) -> DataFrame:
    """Row counts per group of both sides and their absolute ``difference``.

    A group missing on one side has a NULL count and a NULL difference (it scores no failure);
    a NULL group key never matches. With ``strict``, NULL keys match each other and a missing
    side counts as 0 rows, so every difference scores. The failure count is the sum of
    ``difference``.
    """
    counts = reconcile_counts(a, b, group_by, null_safe=strict)
    if strict:
        counts = counts.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("count_a", "count_b")})
    return counts.withColumn("difference", F.abs(F.col("count_a") - F.col("count_b")))


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str], strict: bool = False) -> DataFrame:
    """Per group present on both sides: ``failures`` = a's excess, 1 when equal, 0 when fewer.

    With ``strict``, NULL keys match each other and a group on one side only counts the other
    side as 0 rows.
    """
    counts = reconcile_counts(a, b, group_by, null_safe=strict)
    if strict:
        counts = counts.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("count_a", "count_b")})
    counts = counts.where(F.col("count_a").isNotNull() & F.col("count_b").isNotNull())
    diff = F.col("count_a") - F.col("count_b")
    return counts.withColumn("failures", F.when(diff > 0, diff).when(diff == 0, F.lit(1)).otherwise(F.lit(0)).cast("long"))


def equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows found on one side only, tagged ``side`` 'a' or 'b' (duplicates ignored)."""
    cols = list(compare_columns) if compare_columns else a.columns
    return symmetric_diff(a.select(*cols), b.select(*cols))


def cardinality_equality(a: DataFrame, col: str, b: DataFrame, field: str) -> DataFrame:
    """``(value, n)`` pairs of per-value row counts found on one side only, tagged by side."""
    ca = a.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    cb = b.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return symmetric_diff(ca, cb)


def sequential_values(df: DataFrame, col: str, interval: int = 1, datepart: str | None = None,
                      group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Rows that are not the previous row's value plus ``interval``, with ``previous_<col>``.

    Values are numbers, or dates and times stepped by ``datepart``. Rows of a group are ordered
    by the value with NULL last; each group's first row passes and a NULL after it violates.
    """
    w = Window.partitionBy(*group_by).orderBy(F.col(col).asc_nulls_last())
    prev = F.col(f"previous_{col}")
    if datepart is None:
        expected = prev + F.lit(interval)
    elif df.schema[col].dataType.simpleString() == "date" and datepart.lower() == "day":
        expected = F.date_add(prev, interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev)
    d = _pre(df, where).withColumn(f"previous_{col}", F.lag(col).over(w)).withColumn("__rn", F.row_number().over(w))
    return d.where((F.col("__rn") > 1) & ~F.coalesce(F.col(col) == expected, F.lit(False))).drop("__rn")


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str] = (),
                              gaps: str = "allowed", zero_length_range_allowed: bool = False,
                              order_by: Sequence[str] = (), segment: str | None = None) -> DataFrame:
    """Ranges that are empty, inverted, or collide with the next range of the same partition.

    Rows are sorted by (lower, upper, ``order_by``...). A row violates with reason
    ``'not_increasing'`` if lower >= upper (> when zero-length ranges are allowed), else with
    ``'overlap'`` / ``'gap'`` when its upper bound and the next row's lower bound break the
    ``gaps`` rule: 'allowed' needs upper <= next lower, 'not_allowed' upper = next lower,
    'required' upper < next lower. The last row skips that test. Adds ``next_<lower>``.

    ``segment`` optionally names a column that is monotone in the sort order (such as the day
    of the lower bound); the next row is then found per (partition, segment) with each
    segment's first row carried across, so one large partition does not land in one task.
    """
    order = [lower, upper, *order_by]
    nxt = f"next_{lower}"
    if segment is None:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        d = df.withColumn(nxt, F.lead(lower).over(w))
    else:
        d = nearest_non_null(df, [lower], partition_by, segment, order, before=False).withColumnRenamed(f"next_{lower}", nxt)
    lo, hi, nlo = F.col(lower), F.col(upper), F.col(nxt)
    bad_range = (lo > hi) if zero_length_range_allowed else (lo >= hi)
    if gaps == "allowed":
        bad_next = hi > nlo
    elif gaps == "not_allowed":
        bad_next = hi != nlo
    elif gaps == "required":
        bad_next = hi >= nlo
    else:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    reason = (F.when(lo.isNull() | hi.isNull() | bad_range, F.lit("not_increasing"))
              .when(nlo.isNotNull() & bad_next, F.lit("overlap" if gaps != "required" else "gap")))
    if gaps == "not_allowed":
        reason = (F.when(lo.isNull() | hi.isNull() | bad_range, F.lit("not_increasing"))
                  .when(nlo.isNotNull() & (hi > nlo), F.lit("overlap"))
                  .when(nlo.isNotNull() & (hi < nlo), F.lit("gap")))
    return d.withColumn("reason", reason).where(F.col("reason").isNotNull())


def relationships_where(child: DataFrame, col: str, parent: DataFrame, field: str,
                        from_condition=None, to_condition=None) -> DataFrame:
    """Child rows (duplicates kept) with a non-NULL key that no filtered parent row has."""
    return orphans(_pre(child, from_condition), _pre(parent, to_condition), col, field)


def quality_report(df: DataFrame, row_checks: dict[str, Column], extra: Sequence[DataFrame] = (),
                   warn_above: float = 0.0, error_above: float = 0.01) -> DataFrame:
    """One row per check with its failure count and status.

    ``row_checks`` maps a check name to a condition that is true on failing rows; they are all
    counted in a single aggregation together with the row total. ``extra`` holds one-row
    DataFrames of (check, failures) for checks that need their own grouping. A check's status
    is 'error' when failures exceed ``error_above`` of all rows, 'warn' when they exceed
    ``warn_above``, else 'pass'. Only the counts reach the driver.
    """
    spark = df.sparkSession
    names = list(row_checks)
    totals = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.coalesce(row_checks[n], F.lit(False))).alias(f"c{i}") for i, n in enumerate(names)]).first()
    rows = int(totals["__rows"])
    counts = [(n, int(totals[f"c{i}"])) for i, n in enumerate(names)]
    for e in extra:
        for r in e.collect():
            counts.append((r["check"], int(r["failures"] or 0)))

    def status(n: int) -> str:
        if n > error_above * rows:
            return "error"
        return "warn" if n > warn_above * rows else "pass"

    return spark.createDataFrame([(n, f, status(f)) for n, f in counts], "check string, failures bigint, status string")
