"""Data-quality checks on the feed's tables and models, as jobs over a data folder.

Each job takes ``(spark, data_dir)`` and returns the check's violations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.values import iso_date
from cirrus.operators import checks
from cirrus.plans import marts, staging
from cirrus.plans.model_jobs import history_of
from cirrus.sources.tables import read_table, scan_raw

# Sync-run statuses the service is expected to report.
ACCEPTED_SYNC_STATUSES = ["succeeded", "failed", "cancelled", "running"]
# HTTP statuses that must not appear in the request log.
FORBIDDEN_HTTP_STATUSES = [404, 500]
# Moment the recency check is evaluated at, for repeatable results.
RECENCY_NOW = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
REQUIRED_OBSERVATION_COLUMNS = ["date_time", "temperature", "humidity", "wind_speed", "sky_condition", "extracted_at"]


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.current_observations(scan_raw(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.daily_forecast(scan_raw(spark, data_dir))


def _unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows for checks of columns that no gap fill changes."""
    return staging.forecast_days(scan_raw(spark, data_dir))


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observation and required column that is NULL in it."""
    return checks.null_columns(_observations(spark, data_dir), REQUIRED_OBSERVATION_COLUMNS,
                               keep=["station_code", "extracted_at"])


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch ids logged more than once."""
    return checks.unique(read_table(spark, data_dir, "fetch_log"), "fetch_id")


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync-run statuses outside the accepted list, with their row counts."""
    return checks.accepted_values(read_table(spark, data_dir, "sync_jobs"), "status", ACCEPTED_SYNC_STATUSES)


def accepted_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with humidity outside 0..100 or temperature outside -40..50 (bounds pass)."""
    obs = _observations(spark, data_dir)
    h, t = F.col("humidity"), F.col("temperature")
    bad = (h < 0) | (h > 100) | (t < -40) | (t > 50)
    return obs.where(F.coalesce(bad, F.lit(False))).select("station_code", "extracted_at", "temperature", "humidity")


def not_accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forbidden HTTP statuses present in the request log."""
    return checks.not_accepted_values(read_table(spark, data_dir, "fetch_log"), "http_status", FORBIDDEN_HTTP_STATUSES)


def not_empty_string_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast rows whose sky is blank after trimming spaces."""
    return checks.not_empty_string(_daily(spark, data_dir), "sky_condition").select(
        "station_code", "extracted_at", "forecast_date", "sky_condition")


def expression_is_true_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast rows whose minimum temperature or humidity exceeds the maximum."""
    return checks.expression_is_true(
        _unfilled(spark, data_dir).select(*staging.DAILY_COLUMNS), "min_temp <= max_temp AND min_humidity <= max_humidity",
    ).select("station_code", "extracted_at", "forecast_date", "max_temp", "min_temp", "max_humidity", "min_humidity")


def at_least_one_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations without a single non-NULL current temperature."""
    return checks.at_least_one(_observations(spark, data_dir), "temperature", ["station_code"])


def not_constant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose known current temperatures are all the same value."""
    return checks.not_constant(_observations(spark, data_dir), "temperature", ["station_code"])


def unique_combination_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (station, observation date, extraction time) tuples among typed observations."""
    return checks.unique_combination(_observations(spark, data_dir), ["station_code", "date_time", "extracted_at"])


def not_null_proportion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations where fewer than 95% of observations carry a humidity value."""
    return checks.not_null_proportion(_observations(spark, data_dir), "humidity", 0.95, 1.0, ["station_code"])


def recency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose newest extract is more than two days older than the evaluation moment."""
    raw = scan_raw(spark, data_dir).select(staging.station_code().alias("station_code"), "_extracted_at")
    return checks.recency(raw.where(F.col("station_code").isNotNull()), "_extracted_at", "day", 2,
                          F.lit(RECENCY_NOW), ["station_code"])


def equal_rowcount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station row counts of the typed observations against the observation history."""
    return checks.equal_rowcount(_observations(spark, data_dir), history_of(spark, data_dir),
                                 ["station_code"])


def fewer_rows_than_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the daily summary must have fewer rows than the forecast it summarises."""
    daily = _unfilled(spark, data_dir)
    return checks.fewer_rows_than(marts.daily_summary(daily), daily, ["station_code"])


def equality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows against the open ranges of the station history, rows on one side only."""
    cols = ["station_id", "name", "population", "altitude_m"]
    a = read_table(spark, data_dir, "stations")
    b = read_table(spark, data_dir, "station_history").where(F.col("valid_to").isNull())
    return checks.equality(a, b, cols)


def cardinality_equality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station id, row count) pairs of the request log and of the registry found on one side only."""
    return checks.cardinality_equality(read_table(spark, data_dir, "fetch_log"), "station_id",
                                       read_table(spark, data_dir, "stations"), "station_id")


def sequential_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast days that do not follow the extract's previous forecast day by one day."""
    daily = _unfilled(spark, data_dir).select("station_code", "extracted_at", iso_date("forecast_date").alias("forecast_date"))
    out = checks.sequential_values(daily, "forecast_date", 1, "day", ["station_code", "extracted_at"])
    return out.select("station_code", "extracted_at", "forecast_date", F.col("previous_forecast_date").alias("previous_date"))


def station_history_ranges_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute ranges that are empty or overlap the next range of the same station."""
    hist = read_table(spark, data_dir, "station_history").withColumn(
        "__upper", F.coalesce(F.col("valid_to"), F.lit(dt.date(9999, 12, 31))))
    out = checks.mutually_exclusive_ranges(hist, "valid_from", "__upper", ["station_id"], gaps="allowed")
    return out.select("station_id", "valid_from", "valid_to", F.col("next_valid_from"), "reason")


def sync_run_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of a connection that lack a bound, are inverted, or overlap the next run.

    The busiest connection is split by the day each run starts, so it does not load one task.
    """
    jobs = read_table(spark, data_dir, "sync_jobs")
    cols = ["job_id", "connection_id", "started_at", "ended_at"]
    unbounded = jobs.where(F.col("started_at").isNull() | F.col("ended_at").isNull()).select(
        *cols, F.lit("null_bound").alias("reason"))
    bounded = jobs.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()).withColumn(
        "__day", F.to_date("started_at"))
    ranged = checks.mutually_exclusive_ranges(bounded, "started_at", "ended_at", ["connection_id"], gaps="allowed",
                                              order_by=["job_id"], segment="__day")
    return ranged.select(*cols, "reason").unionByName(unbounded)


def relationships_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches whose station is not an active registry station (duplicates kept)."""
    fetches = read_table(spark, data_dir, "fetch_log")
    stations = read_table(spark, data_dir, "stations")
    out = checks.relationships_where(fetches, "station_id", stations, "station_id",
                                     from_condition=F.col("http_status") == 200, to_condition=F.col("active"))
    return out.select("fetch_id", "station_id")
