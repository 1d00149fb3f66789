"""Replaying the insert-only daily summary over many load batches in one job.

The summary target is fed once per load batch: after each batch the summary over every row
landed so far is computed (gap fills included), and only dates later than the station's newest
stored date are inserted; stored days are never revised.

Applying hundreds of batches one by one costs one job each. The same table follows in one pass
from two facts. A date is inserted in the batch where it first exceeds the newest date landed
before, so every row of that date visible at insertion landed in that very batch, and so did
every row of a later date. Hence, for a row of an inserted date, the nearest known value after
it lies within its own batch, and the nearest known value before it is either within its batch
or the last known value of all earlier batches. Both come from windows over (station, batch)
and over one summary row per (station, batch) - never from a window over a whole station.

What earlier batches contribute is one small row per station: its newest date and its last known values. Stored between
runs, it lets the next run continue without reading anything that was loaded before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.values import iso_date
from cirrus.operators.joins import join_null_safe
from cirrus.plans import marts, staging
from cirrus.session import stage_table

_ORDER = ["forecast_date", "extracted_at", "position", "_raw_id"]
_FILLED = {"precipitation_probability": "mean", "uv_index": "mean", "sky_condition": "forward"}


def _tagged(days: DataFrame) -> DataFrame:
    """Forecast rows with their date and, for each filled column, its value together with its place in the station's order."""
    order = F.struct(*[F.col(c) for c in _ORDER])
    rows = days.withColumn("date", iso_date("forecast_date"))
    for c in _FILLED:
        rows = rows.withColumn(f"__t_{c}", F.when(F.col(c).isNotNull(), F.struct(order.alias("o"), F.col(c).alias("v"))))
    return rows


def batch_ends(days: DataFrame, batch: str) -> DataFrame:
    """What each batch leaves behind of a station: its newest date (``newest_date``) and last known values (``last_*``)."""
    return _tagged(days).groupBy("station_code", batch).agg(
        F.max("date").alias("newest_date"), *[F.max(f"__t_{c}").alias(f"last_{c}") for c in _FILLED])


def added_days(days: DataFrame, batch: str, stored: DataFrame | None = None) -> DataFrame:
    """The summary rows that each batch of unfilled forecast rows adds, with the batch.

    ``days`` must be a stored table, as it is read twice. ``stored`` holds what all batches before these left behind of each station, in the columns of
    :func:`batch_ends`.
    """
    ends = ["newest_date", *[f"last_{c}" for c in _FILLED]]
    earlier = Window.partitionBy("station_code").orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    before = batch_ends(days, batch).select("station_code", batch, *[F.max(c).over(earlier).alias(c) for c in ends])
    if stored is not None:
        old = stored.select("station_code", *[F.col(c).alias(f"old_{c}") for c in ends])
        before = join_null_safe(before, old, ["station_code"], "left").select(
            "station_code", batch, *[F.greatest(c, f"old_{c}").alias(c) for c in ends])

    within = Window.partitionBy("station_code", batch).orderBy(*[F.col(c) for c in _ORDER])
    rows = _tagged(days)
    for c in _FILLED:
        rows = rows.withColumn(f"__pi_{c}", F.expr(f"lag(`__t_{c}`) IGNORE NULLS").over(within))
        rows = rows.withColumn(f"__ni_{c}", F.expr(f"lead(`__t_{c}`) IGNORE NULLS").over(within))
    rows = join_null_safe(rows, before, ["station_code", batch], "left")
    rows = rows.where(F.col("date").isNotNull() & (F.col("newest_date").isNull() | (F.col("date") > F.col("newest_date"))))

    for c, how in _FILLED.items():
        prev = F.greatest(F.col(f"__pi_{c}"), F.col(f"last_{c}")).getField("v")
        if how == "mean":
            mean = (prev + F.col(f"__ni_{c}").getField("v")) / F.lit(2)
            rows = rows.withColumn(c, F.coalesce(F.col(c).cast("decimal(19,1)"), mean.cast("decimal(19,1)"),
                                                 F.lit(0).cast("decimal(19,1)")))
        else:
            rows = rows.withColumn(c, F.coalesce(F.col(c), prev))
    return marts.daily_summary(rows.select(*staging.DAILY_COLUMNS, batch), carry=[batch])


def replay_append_new_summary(raw: DataFrame, batch: str, scalar_as_array: bool = False) -> DataFrame:
    """The insert-only summary target after applying every load batch of ``raw`` in order.

    ``batch`` names a column of ``raw`` whose order is the load order (for example the UTC load
    day). Returns rows with the daily summary's columns.
    """
    days = stage_table(staging.forecast_days(raw, scalar_as_array, carry=(batch,)), "forecast_days")
    return added_days(days, batch).select(*marts.SUMMARY_COLUMNS)
