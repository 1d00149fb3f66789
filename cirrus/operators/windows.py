"""Window operators over keyed series.

A series is identified by ``keys`` (for example a station code); ``keys=[]`` is one series.
Operators that would need one window over a whole series (nearest non-NULL neighbour) are
computed in two levels, so a station holding a large share of all rows never lands in one
task: rows are windowed inside (keys, segment) - a day, say - and each segment's boundary
values are carried across segments by a window over one summary row per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.session import stage_table

_PFX = "__nb_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _placeholder(dtype: str) -> Column:
    """Any fixed value of the type; it only has to be non-NULL."""
    if dtype == "string":
        return F.lit("")
    if dtype == "boolean":
        return F.lit(False)
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return F.lit("1970-01-01").cast(dtype)
    return F.lit(0).cast(dtype)


def _null_safe_parts(df: DataFrame, cols: Sequence[str], tag: str) -> tuple[DataFrame, list[str]]:
    """Adds non-NULL stand-ins for ``cols`` so they can be plain equi-join and partition keys.

    Each column becomes (is NULL flag, value with NULL replaced); equality on both parts is
    NULL-safe equality on the column, and plain columns let a join reuse a window's partitioning.
    """
    names = []
    for i, c in enumerate(cols):
        fill = _placeholder(df.schema[c].dataType.simpleString())
        n_flag, n_val = f"{_PFX}{tag}{i}n", f"{_PFX}{tag}{i}v"
        df = df.withColumn(n_flag, F.col(c).isNull()).withColumn(n_val, F.coalesce(F.col(c), fill))
        names += [n_flag, n_val]
    return df, names


def nearest_non_null(
    df: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str],
    segment: str,
    order_by: Sequence[str],
    before: bool | Sequence[str] = True,
    after: bool | Sequence[str] = True,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Adds ``prev_<c>`` and/or ``next_<c>``: nearest non-NULL value of ``c`` before / after each row.

    Rows of one series are ordered by ``segment`` (ascending, NULL first), then ``order_by``.
    The row itself is excluded. ``before`` and ``after`` are True, False or the columns that
    need that side. Computed in two levels (see module docstring): one window over
    (keys, segment) gives each row its in-segment neighbours and each segment its first and last
    non-NULL values; one row per segment then feeds a window over the segments of a series.
    Both branches read the same shuffle, so the input is scanned once.

    With ``carried`` (see :func:`carry_edges`) ``df`` may hold only some segments, each whole: the values of the others are taken from there.
    """
    need_prev = [c for c in value_cols if (before is True or (before and c in before))]
    need_next = [c for c in value_cols if (after is True or (after and c in after))]
    df, key_parts = _null_safe_parts(df, list(keys), "k")
    df, seg_parts = _null_safe_parts(df, [segment], "s")
    local = Window.partitionBy(*key_parts, *seg_parts).orderBy(*[_col(c) for c in order_by])
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = df.withColumn(f"{_PFX}rn", F.row_number().over(local))
    for c in need_prev:
        out = out.withColumn(f"{_PFX}lp_{c}", F.expr(f"lag(`{c}`) IGNORE NULLS").over(local))
        if carried is None:
            out = out.withColumn(f"{_PFX}last_{c}", F.last(c, ignorenulls=True).over(whole))
    for c in need_next:
        out = out.withColumn(f"{_PFX}ln_{c}", F.expr(f"lead(`{c}`) IGNORE NULLS").over(local))
        if carried is None:
            out = out.withColumn(f"{_PFX}first_{c}", F.first(c, ignorenulls=True).over(whole))

    if carried is None:
        # One row per segment carries its boundary values across the segments of the series.
        seg_order = [F.col(f"{_PFX}s0n").desc(), F.col(f"{_PFX}s0v")]  # NULL segment first, then ascending
        across = Window.partitionBy(*key_parts).orderBy(*seg_order)
        summary = out.where(F.col(f"{_PFX}rn") == 1)
        for c in need_prev:
            summary = summary.withColumn(f"{_PFX}cp_{c}", F.expr(f"lag(`{_PFX}last_{c}`) IGNORE NULLS").over(across))
        for c in need_next:
            summary = summary.withColumn(f"{_PFX}cn_{c}", F.expr(f"lead(`{_PFX}first_{c}`) IGNORE NULLS").over(across))
    else:
        summary = _null_safe_parts(_null_safe_parts(carried, list(keys), "k")[0], [segment], "s")[0].withColumnsRenamed(
            {f"before_{c}": f"{_PFX}cp_{c}" for c in need_prev} | {f"after_{c}": f"{_PFX}cn_{c}" for c in need_next})
    summary = summary.select(*key_parts, *seg_parts, *[f"{_PFX}cp_{c}" for c in need_prev], *[f"{_PFX}cn_{c}" for c in need_next])

    out = out.join(summary, on=[*key_parts, *seg_parts], how="left")
    for c in need_prev:
        out = out.withColumn(f"prev_{c}", F.coalesce(F.col(f"{_PFX}lp_{c}"), F.col(f"{_PFX}cp_{c}")))
    for c in need_next:
        out = out.withColumn(f"next_{c}", F.coalesce(F.col(f"{_PFX}ln_{c}"), F.col(f"{_PFX}cn_{c}")))
    return out.drop(*[c for c in out.columns if c.startswith(_PFX)])


def segment_edges(rows: DataFrame, value_cols: Sequence[str], keys: Sequence[str], segment: str, order_by: Sequence[str]) -> DataFrame:
    """One row per series and segment: for each column its first and last known value with their place in the order, and whether any value is missing (``gaps``).

    Edges of different rows of a segment can be merged with :func:`merge_edges`, so they can be stored and kept up to date without reading earlier rows.
    """
    def known(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(*order_by, F.col(c).alias("value")))

    missing = F.array_contains(F.array(*[F.col(c).isNull() for c in value_cols]), True)
    return rows.groupBy(*keys, segment).agg(*[F.min(known(c)).alias(f"first_{c}") for c in value_cols],
                                            *[F.max(known(c)).alias(f"last_{c}") for c in value_cols], F.bool_or(missing).alias("gaps"))


def merge_edges(edges: DataFrame, value_cols: Sequence[str], keys: Sequence[str], segment: str) -> DataFrame:
    """One row per series and segment from several rows of :func:`segment_edges`. Merging the same rows again changes nothing."""
    return edges.groupBy(*keys, segment).agg(*[F.min(f"first_{c}").alias(f"first_{c}") for c in value_cols],
                                             *[F.max(f"last_{c}").alias(f"last_{c}") for c in value_cols], F.bool_or("gaps").alias("gaps"))


def carry_edges(edges: DataFrame, value_cols: Sequence[str], keys: Sequence[str], segment: str) -> DataFrame:
    """Adds to each segment the nearest known values of the segments before and after it (``before_<c>``, ``after_<c>``)."""
    across = Window.partitionBy(*keys).orderBy(F.col(segment).asc_nulls_first())
    values = edges.select("*", *[F.col(f"{end}_{c}.value").alias(f"{_PFX}{end}_{c}") for c in value_cols for end in ("first", "last")])
    return values.select(*edges.columns, *[F.expr(f"lag(`{_PFX}last_{c}`) IGNORE NULLS").over(across).alias(f"before_{c}") for c in value_cols],
                         *[F.expr(f"lead(`{_PFX}first_{c}`) IGNORE NULLS").over(across).alias(f"after_{c}") for c in value_cols])


def fill_gaps(df: DataFrame, mean_cols: dict[str, str], forward_cols: Sequence[str], keys: Sequence[str],
              segment: str, order_by: Sequence[str], default: object = 0, carried: DataFrame | None = None) -> DataFrame:
    """Neighbour-mean fill for ``mean_cols`` and forward fill for ``forward_cols`` in one pass.

    See ``fill_neighbor_mean`` and ``fill_forward`` for the rules, and ``nearest_non_null`` for ``carried``.
    """
    cols = list(mean_cols) + [c for c in forward_cols if c not in mean_cols]
    out = nearest_non_null(df, cols, keys, segment, order_by, before=True, after=list(mean_cols), carried=carried)
    for c, dtype in mean_cols.items():
        mean = (F.col(f"prev_{c}") + F.col(f"next_{c}")) / F.lit(2)
        out = out.withColumn(c, F.coalesce(F.col(c).cast(dtype), mean.cast(dtype), F.lit(default).cast(dtype)))
    for c in forward_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"prev_{c}")))
    return out.drop(*[f"prev_{c}" for c in cols], *[f"next_{c}" for c in mean_cols])


def fill_neighbor_mean(df: DataFrame, cols: dict[str, str], keys: Sequence[str], segment: str,
                       order_by: Sequence[str], default: object = 0) -> DataFrame:
    """Fills NULLs with the plain mean of the nearest non-NULL value before and after.

    ``cols`` maps each column to its output type. When either neighbour is missing the value is
    ``default``: ``5, NULL, NULL, 10`` gives ``5, 7.5, 7.5, 10`` and a leading NULL gives 0.
    """
    out = nearest_non_null(df, list(cols), keys, segment, order_by)
    for c, dtype in cols.items():
        mean = (F.col(f"prev_{c}") + F.col(f"next_{c}")) / F.lit(2)
        out = out.withColumn(c, F.coalesce(F.col(c).cast(dtype), mean.cast(dtype), F.lit(default).cast(dtype)))
    return out.drop(*[f"{p}_{c}" for c in cols for p in ("prev", "next")])


def fill_forward(df: DataFrame, cols: Sequence[str], keys: Sequence[str], segment: str,
                 order_by: Sequence[str]) -> DataFrame:
    """Carries the last non-NULL value forward; leading NULLs stay NULL."""
    out = nearest_non_null(df, list(cols), keys, segment, order_by, before=True, after=False)
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"prev_{c}")))
    return out.drop(*[f"prev_{c}" for c in cols])


def lag_delta(df: DataFrame, cols: dict[str, str], keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Adds the previous row's value (``prev_*``) and the change from it (``delta name``).

    ``cols`` maps each column to the name of its delta column. The previous row is the previous
    row of the series, not the previous calendar step; NULL on a series' first row.
    """
    w = Window.partitionBy(*keys).orderBy(*[_col(c) for c in order_by])
    out = df
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    for c, delta in cols.items():
        out = out.withColumn(delta, F.col(c) - F.col(f"prev_{c}"))
    return out


def multi_rank(df: DataFrame, orderings: dict[str, Sequence[Column]], keys: Sequence[str]) -> DataFrame:
    """One independent ``row_number`` per named ordering, all over the same series partitioning."""
    out = df
    for name, order in orderings.items():
        out = out.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return out


def top_by_any(df: DataFrame, orderings: dict[str, Sequence[Column]], keys: Sequence[str]) -> DataFrame:
    """Rows ranked first under at least one ordering, each once, with every rank attached."""
    ranked = multi_rank(df, orderings, keys)
    first_anywhere = None
    for name in orderings:
        cond = F.col(name) == 1
        first_anywhere = cond if first_anywhere is None else first_anywhere | cond
    return ranked.filter(first_anywhere)


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first whole row of each partition under ``order_by`` (row number 1).

    Catalyst turns the ``row_number() = 1`` filter into a per-partition group limit, so only one
    row per partition survives the sort of each task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def pick_max(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``order_by`` tuple.

    Written as ``max(struct(order..., values...))``, which is combined map-side before the
    shuffle, so a key with many rows costs one partial aggregate per task rather than a sort.
    The order tuple compares NULL lowest; ties resolve to the greatest values.
    """
    packed = F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                            *[F.col(c).alias(c) for c in value_cols])).alias("__best")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in value_cols])


def drop_superseded(table: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One whole row for each combination of ``keys``: the one with the greatest ``order_by`` tuple, and any one of equal copies.

    ``table`` must be read from Parquet files, whose rows are known by file and position. The choice is made on the keys and the order alone. Then the rows to drop
    are taken out by their positions, so that wide rows are neither sorted nor, where few are dropped, moved between tasks.
    """
    place = ["__file", "__row"]
    placed = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by], *place)
    superseded = placed.select(*keys, *order_by, *place).withColumn("__rn", F.row_number().over(first)).where("__rn > 1").select(*place)
    return placed.join(stage_table(superseded, "superseded"), place, "left_anti").drop(*place)


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Adds a 1-based position under a total order without moving all rows into one task.

    The distributed sort is written once as a table. Each sorted partition numbers its rows locally, and the row counts of
    the partitions (one small row each) give every partition its offset. Both read the same stored partition numbers.
    """
    stored = stage_table(df.orderBy(*order_by).withColumn("__part", F.spark_partition_id()), "ranked")
    local = stored.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order_by)))
    sizes = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select("__part", F.coalesce(
        F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    return local.join(offsets, "__part").withColumn(name, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__part", "__local", "__offset")


def latest_per_day(df: DataFrame, time_col: str, order_by: str, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Per series and calendar date of ``time_col``: the values of the row with the greatest
    ``order_by`` (column ``day`` holds the date)."""
    return pick_max(df.withColumn("day", F.to_date(time_col)), [*keys, "day"], [order_by], list(value_cols))
