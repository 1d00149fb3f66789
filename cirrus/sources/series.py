"""Generated sequences: number series and date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR", "hour": "HOUR",
          "minute": "MINUTE", "second": "SECOND"}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` = 1 .. upper_bound, generated in parallel; n <= 0 is an error."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, datepart: str, start: dt.date | dt.datetime, end: dt.date | dt.datetime) -> DataFrame:
    """Column ``date_<datepart>`` = start + i units for every i with start + i units < end (end excluded)."""
    unit = _UNITS[datepart.lower()]
    if isinstance(start, dt.datetime) or unit in ("HOUR", "MINUTE", "SECOND"):
        start_c, end_c = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    else:
        start_c, end_c = F.lit(start), F.lit(end)
    n = F.expr(f"timestampdiff({unit}, start_c, end_c)")
    bounds = spark.range(1).select(start_c.alias("start_c"), end_c.alias("end_c"))
    count = bounds.select(n.alias("n")).first()["n"]
    steps = spark.range(0, max(int(count) + 1, 0)).select(
        F.timestamp_add(unit, F.col("id"), start_c).alias("v"))
    out = steps.where(F.col("v") < end_c)
    if isinstance(start, dt.date) and not isinstance(start, dt.datetime) and unit not in ("HOUR", "MINUTE", "SECOND"):
        out = out.select(F.to_date("v").alias("v"))
    return out.select(F.col("v").alias(f"date_{datepart.lower()}"))
