"""Keyed incremental tables on plain Parquet.

* ``newer_than_cursor`` admits rows strictly above the highest cursor value each series
  already holds. It accepts several load batches at once and gives exactly the result of
  applying them one after another: a batch's cursor is the stored cursor raised by the
  highest value of every earlier batch (a row of a batch is admitted only if it is above all
  of those, and the highest row of a batch always raises the cursor to its own value).
* ``upsert`` replaces rows with matching keys and inserts the rest. The table consists of slices by a function of its key, so only
  touched slices are written again, and all of them change in one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.operators.commits import read_loads, visible_loads, write_loads
from cirrus.operators.joins import join_null_safe


def stored_cursor(target: DataFrame | None, keys: Sequence[str], cursor: str) -> DataFrame | None:
    """Highest cursor value per series held by a table (None for an absent table)."""
    if target is None:
        return None
    return target.groupBy(*keys).agg(F.max(cursor).alias("__stored"))


def newer_than_cursor(rows: DataFrame, keys: Sequence[str], cursor: str, stored: DataFrame | None = None,
                      batch: str | None = None) -> DataFrame:
    """Rows whose ``cursor`` is strictly above what their series has seen before their batch.

    ``stored`` holds the target's highest cursor per series (column ``__stored``); a series
    without one admits every row, so an empty or new target loads everything. ``batch`` names a
    column ordering several load batches; without it all rows form one batch.
    """
    if batch is None:
        seen = stored
        seen_col = "__stored"
        on = list(keys)
    else:
        per_batch = rows.groupBy(*keys, batch).agg(F.max(cursor).alias("__bmax"))
        earlier = Window.partitionBy(*keys).orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
        per_batch = per_batch.withColumn("__seen", F.max("__bmax").over(earlier))
        if stored is not None:
            per_batch = join_null_safe(per_batch, stored, keys, "left")
            per_batch = per_batch.withColumn("__seen", F.greatest("__seen", "__stored"))
        seen = per_batch.select(*keys, batch, "__seen")
        seen_col = "__seen"
        on = [*keys, batch]
    if seen is None:
        return rows
    joined = join_null_safe(rows, seen, on, "left")
    return joined.filter(F.col(seen_col).isNull() | (F.col(cursor) > F.col(seen_col))).drop(seen_col)


def replace_rows(rows: DataFrame, touched: DataFrame, target_path: str, keys: Sequence[str], slice_by: str, order_by: Sequence[str] = (),
                 commit: bool = True, slices: dict[str, str | None] | None = None) -> dict[str, str | None]:
    """Replaces every stored row of the ``touched`` keys by ``rows``, all at once (NULL keys are equal).

    ``slice_by`` is a column of both that is a function of the keys. Only the slices in which a key was touched are read and written again, and their new
    versions become visible together, so a crash at any point leaves all rows as they were. Read the table with :func:`cirrus.operators.commits.read_loads`.
    A caller that knows the touched slices and their present folders (see :func:`cirrus.operators.commits.visible_loads`) can give them as ``slices``, which saves looking them up.
    Returns the folders written, which ``commit=False`` leaves to be committed, see :func:`cirrus.operators.commits.write_loads`.
    """
    if slices is None:
        visible = visible_loads(rows.sparkSession, target_path)
        slices = {str(r[0]): visible.get(str(r[0])) for r in touched.select(slice_by).distinct().collect()}
    stored = read_loads(rows.sparkSession, target_path, rows.schema, folders=slices)
    if stored is not None:
        rows = join_null_safe(stored, touched.select(*keys), keys, "left_anti").select(*rows.columns).unionByName(rows)
    return write_loads(rows, target_path, slice_by, order_by=order_by, replaces=slices, commit=commit)


def upsert(batch: DataFrame, target_path: str, keys: Sequence[str], slice_by: str, commit: bool = True) -> None:
    """Puts the rows of ``batch``, one for each key, in the place of the stored rows with their keys, or adds them. See :func:`replace_rows`."""
    replace_rows(batch, batch, target_path, keys, slice_by, commit=commit)


def full_refresh(df: DataFrame, target_path: str, partition_col: str | None = None) -> None:
    """First or forced build of a table: replaces whatever the target holds (no cursor)."""
    writer = df.write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(target_path)
