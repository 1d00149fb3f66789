"""Jobs that run the weather models over a data folder.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the feed's Parquet tables, and
returns a DataFrame. Jobs whose model is a stored table write it below the session's shared
folder (``spark.checkpoint.dir``) and return the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.values import utc_date
from cirrus.plans import marts, staging
from cirrus.session import new_work_path
from cirrus.sources.tables import read_table, scan_raw


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes a model to SQL users as a temporary view and returns it."""
    df.createOrReplaceTempView(name)
    return df


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Writes a daily mart as a Parquet table (a fresh folder unless ``path`` is given) and reads it back.

    Files are sorted by station and date, so a lookup skips most of each file.
    """
    path = path or new_work_path(spark, name)
    df.sortWithinPartitions("station_code", "date").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_observations(spark: SparkSession, data_dir: str, lineage: bool = True) -> DataFrame:
    """Typed observations of every landed extract, with lineage and the UTC load day."""
    obs = staging.current_observations(scan_raw(spark, data_dir), lineage=lineage)
    return obs.withColumn("load_day", utc_date("_loaded_at")) if lineage else obs


# ---------------------------------------------------------------- staging

def current_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current observation of every extract, published as view ``current_observations``."""
    return publish_view(staging.current_observations(scan_raw(spark, data_dir)), "current_observations")


def daily_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened, gap-filled daily forecast, published as view ``daily_forecast``."""
    return publish_view(staging.daily_forecast(scan_raw(spark, data_dir)), "daily_forecast")


def daily_forecast_scalar_as_array_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast that also reads days whose rain and sky arrive as scalars."""
    return staging.daily_forecast(scan_raw(spark, data_dir), scalar_as_array=True)


def hourly_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's hourly block, one row per hour position."""
    return publish_view(staging.hourly_forecast(scan_raw(spark, data_dir)), "hourly_forecast")


def hourly_forecast_clock_aligned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's hourly block labelled by clock hour."""
    return staging.hourly_forecast(scan_raw(spark, data_dir), align="clock")


def hourly_forecast_tomorrow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's hourly block, one row per hour position."""
    return staging.hourly_forecast(scan_raw(spark, data_dir), block="manana")


def legacy_observation_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations from both landing formats, tagged with their source."""
    current = staging.current_observations(scan_raw(spark, data_dir))
    legacy = staging.legacy_current_observations(read_table(spark, data_dir, "weather_extracts_v1"))
    cols = ["station_code", "date_time", "temperature", "humidity", "wind_speed", "sky_condition", "extracted_at"]
    return (current.select(F.lit("current").alias("source"), *cols)
            .unionByName(legacy.select(F.lit("v1").alias("source"), *cols)))


# ---------------------------------------------------------------- marts

def observation_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays every load day, in order, into a new history table and returns the table.

    The load days are applied in one job with the per-batch cursor rule, which gives the same
    table as one job per day.
    """
    target = new_work_path(spark, "observation_history")
    marts.load_observation_history(spark, raw_observations(spark, data_dir), target, batch="load_day")
    return marts.read_history(spark, target)


def history_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation history after replaying every load day, without writing it."""
    return marts.replayed_history(raw_observations(spark, data_dir), "load_day")


def build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_summary(staging.daily_forecast(scan_raw(spark, data_dir)))


def daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary per station and date, written as a table."""
    return write_table(spark, build_summary(spark, data_dir), "daily_summary")


def daily_trends_job(spark: SparkSession, data_dir: str, summary: DataFrame | None = None) -> DataFrame:
    """Day-to-day trends per station, written as a table; from a stored ``summary`` if given, without reading extracts."""
    return write_table(spark, marts.daily_trends(build_summary(spark, data_dir) if summary is None else summary), "daily_trends")


def extreme_days_job(spark: SparkSession, data_dir: str, summary: DataFrame | None = None) -> DataFrame:
    """Extreme days per station, written as a table; from a stored ``summary`` if given, without reading extracts."""
    return write_table(spark, marts.extreme_days(build_summary(spark, data_dir) if summary is None else summary), "extreme_days")


def daily_snapshot_job(spark: SparkSession, data_dir: str, summary: DataFrame | None = None, history: DataFrame | None = None) -> DataFrame:
    """Summary joined to the day's last observation from the history, written as a table; from a stored ``summary`` and ``history`` where given."""
    summary = build_summary(spark, data_dir) if summary is None else summary
    return write_table(spark, marts.daily_snapshot(summary, history_of(spark, data_dir) if history is None else history), "daily_snapshot")


def observation_history_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the history in three runs with stops in between, resuming from the stored table alone.

    The first run commits the load days up to one third of the span; the second computes and
    stages the next third but stops before its commit; the restart re-applies the last
    committed day (a no-op, its rows are not newer than the cursor) and then loads the rest in
    two runs. The result equals one uninterrupted run.
    """
    obs = raw_observations(spark, data_dir)
    first, last = obs.agg(F.min("load_day"), F.max("load_day")).first()
    target = new_work_path(spark, "observation_history")
    if first is None:
        marts.load_observation_history(spark, obs, target, batch="load_day")
        return marts.read_history(spark, target)
    span = (last - first).days
    stop1 = first + dt.timedelta(days=span // 3)
    stop2 = first + dt.timedelta(days=2 * span // 3)
    day = F.col("load_day")
    marts.load_observation_history(spark, obs.where(day <= stop1), target, batch="load_day")
    marts.load_observation_history(spark, obs.where((day > stop1) & (day <= stop2)), target, batch="load_day",
                                   commit=False)
    marts.load_observation_history(spark, obs.where(day == stop1), target, batch="load_day")
    marts.load_observation_history(spark, obs.where((day > stop1) & (day <= stop2)), target, batch="load_day")
    marts.load_observation_history(spark, obs.where(day > stop2), target, batch="load_day")
    return marts.read_history(spark, target)


def daily_summary_append_new_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary as an insert-only table fed once per UTC load day, replayed in one job."""
    from cirrus.plans.append_new import replay_append_new_summary

    target = new_work_path(spark, "daily_summary_append_new")
    raw = scan_raw(spark, data_dir).withColumn("load_day", utc_date("_loaded_at"))
    replay_append_new_summary(raw, "load_day").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
