"""Reports and table utilities over the feed, as jobs taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.functions.arithmetic import safe_add, safe_divide, safe_subtract, width_bucket
from cirrus.functions.text import surrogate_key, url_host, url_parameter, url_path
from cirrus.functions.values import seconds_between, utc_date, utc_text
from cirrus.operators.aggregates import column_profile, column_values
from cirrus.operators.reshape import nullcheck_table, pivot, star, unpivot
from cirrus.operators.windows import drop_superseded, pick_max
from cirrus.plans import marts, staging
from cirrus.plans.model_jobs import history_of
from cirrus.sources.tables import RAW_EXTRACTS, read_table, scan_raw

# Sky categories of the sky-code lookup, one output column each.
SKY_CATEGORIES = ["clear", "cloud", "rain", "snow", "storm", "fog"]
# Page-text columns left out of the raw table when they are not needed.
PAGE_TEXT_COLUMNS = ["TITLE", "Keywords", "metadescripcion", "BREADCRUMB"]


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.current_observations(scan_raw(spark, data_dir))


# ---------------------------------------------------------------- raw-table utilities

def nullcheck_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract table with every empty string turned into NULL."""
    return nullcheck_table(scan_raw(spark, data_dir))


def star_except_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw extract columns except the page-text ones, in table order."""
    return star(scan_raw(spark, data_dir), exclude=PAGE_TEXT_COLUMNS)


def surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw extract keyed by a hash of station, extraction time (UTC text) and generation."""
    raw = scan_raw(spark, data_dir).select("_raw_id", staging.station_code().alias("station_code"),
                                           "_extracted_at", "_generation_id")
    key = surrogate_key([F.col("station_code"), utc_text("_extracted_at"), F.col("_generation_id")])
    return raw.select(key.alias("extract_key"), "_raw_id", "station_code", "_extracted_at", "_generation_id")


def dedupe_extracts(raw: DataFrame) -> DataFrame:
    """One raw row per (station, extraction time): the highest generation, then the latest load,
    then the greatest raw id. Rows without a station code are dropped. Idempotent. ``raw`` must be a stored table."""
    coded = raw.withColumn("station_code", staging.station_code()).where("station_code IS NOT NULL")
    newest = drop_superseded(coded, ["station_code", "_extracted_at"], ["_generation_id", "_loaded_at", "_raw_id"])
    return newest.select("station_code", *RAW_EXTRACTS.fieldNames())


def dedupe_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extracts without replays and re-synced copies."""
    return dedupe_extracts(scan_raw(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: rows, rows landed over a day late, replays and the longest delay."""
    raw = scan_raw(spark, data_dir)
    delay = seconds_between("_loaded_at", "_extracted_at")
    return raw.groupBy(utc_date("_loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(86_400.0)).alias("n_late"),
        (F.count(F.lit(1)) - F.count_distinct("_raw_id")).alias("n_replays"),
        F.max(delay).cast("long").alias("max_delay_s"),  # truncated toward zero
    )


def sync_run_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run counts, success rate, records moved and mean run time per sync connection."""
    jobs = read_table(spark, data_dir, "sync_jobs")
    duration = F.when(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull(),
                      seconds_between("ended_at", "started_at"))
    out = jobs.groupBy("connection_id", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "succeeded").alias("n_succeeded"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.sum(F.coalesce(F.col("records_emitted"), F.lit(0))).cast("long").alias("records"),
        F.avg(duration).alias("mean_duration_s"),
    )
    return out.select("connection_id", "day", "n_runs", "n_succeeded", "n_failed",
                      (F.col("n_succeeded") / F.col("n_runs")).alias("success_rate"), "records", "mean_duration_s")


# ---------------------------------------------------------------- observation utilities

def unpivot_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations from wide to long: one row per observation and measure, value as text."""
    return unpivot(_observations(spark, data_dir), exclude=["station_code", "extracted_at"],
                   remove=["date_time", "sky_condition"], field_name="field_name", value_name="value")


def pivot_sky_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the number of observations in each sky category of the lookup."""
    obs = _observations(spark, data_dir)
    lookup = read_table(spark, data_dir, "sky_codes").select(
        F.col("description").alias("sky_condition"), "category").distinct()
    tagged = obs.join(lookup, "sky_condition", "left")
    out = pivot(tagged, ["station_code"], "category", SKY_CATEGORIES, agg="sum", then_value=1, else_value=0)
    return out.select("station_code", *[F.col(c).cast("long").alias(c) for c in SKY_CATEGORIES])


def column_values_sky_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current sky conditions by frequency, with 'unknown' for an empty input."""
    return column_values(_observations(spark, data_dir), "sky_condition", default="unknown")


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-NULL values and exact distinct values of each typed observation column."""
    return column_profile(_observations(spark, data_dir), staging.OBSERVATION_COLUMNS)


def temperature_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current temperatures in ten 5-degree buckets over -10..40 with under- and overflow."""
    obs = _observations(spark, data_dir)
    bucket = width_bucket("temperature", -10.0, 40.0, 10).cast("long")
    return obs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def latest_observation_per_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's most recently extracted history row (ties: the latest observation date)."""
    history = history_of(spark, data_dir)
    rest = ["date_time", "extracted_at", "temperature", "humidity", "wind_speed", "sky_condition"]
    return pick_max(history, ["station_code"], ["extracted_at", "date_time"], rest)


def top_hottest_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten station-days with the highest mean forecast maximum (a distributed top-k)."""
    summary = marts.daily_summary(staging.forecast_days(scan_raw(spark, data_dir))).where(F.col("avg_max_temp").isNotNull())
    top = summary.orderBy(F.col("avg_max_temp").desc(), "station_code", "date").limit(10)
    w = Window.orderBy(F.col("avg_max_temp").desc(), "station_code", "date")
    return top.select(F.row_number().over(w).alias("rank"), "station_code", "date", "avg_max_temp")


def safe_arithmetic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast row: temperature range and humidity total with NULL as 0, rain per UV unit."""
    daily = staging.daily_forecast(scan_raw(spark, data_dir))
    return daily.select(
        "station_code", "extracted_at", "forecast_date",
        safe_subtract(["max_temp", "min_temp"]).cast("decimal(5,1)").alias("temp_range"),
        safe_add(["max_humidity", "min_humidity"]).cast("decimal(5,1)").alias("humidity_total"),
        safe_divide(F.col("precipitation_probability").cast("double"), F.col("uv_index").cast("double")).alias("rain_per_uv"),
    )


def url_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request-log URL with host, path and the ``id`` and ``lang`` parameters."""
    log = read_table(spark, data_dir, "fetch_log")
    return log.select("fetch_id", "url", url_host("url").alias("host"), url_path("url").alias("path"),
                      url_parameter("url", "id").alias("param_id"), url_parameter("url", "lang").alias("param_lang"))


# ---------------------------------------------------------------- unions across landing formats

def union_extract_formats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current and the older landing format as one table by column name, with its source."""
    from cirrus.operators.sets import union_relations

    return union_relations([("weather_extracts", scan_raw(spark, data_dir)),
                            ("weather_extracts_v1", read_table(spark, data_dir, "weather_extracts_v1"))],
                           source_column_name="source_relation")


def union_tables_by_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the feed's tables as a catalog schema and unions those named ``weather_extracts*``."""
    import hashlib

    from cirrus.sources.catalog import register_tables, union_by_prefix

    database = "weather_feed_" + hashlib.md5(data_dir.encode()).hexdigest()[:10]
    register_tables(spark, data_dir, database)
    return union_by_prefix(spark, database, "WEATHER_EXTRACTS")


def sync_generation_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync runs whose generation id is higher than the connection's previous run (a reset),
    with the previous generation and the records the run moved.

    Runs of a connection are ordered by creation time, then job id. The previous run is found
    per (connection, creation day) with each day's last run carried across days, so the
    connection that runs all day is not windowed in one task.
    """
    from cirrus.operators.windows import nearest_non_null

    jobs = read_table(spark, data_dir, "sync_jobs").withColumn("__day", utc_date("created_at"))
    prev = nearest_non_null(jobs, ["generation_id"], ["connection_id"], "__day", ["created_at", "job_id"], after=False)
    rises = prev.where(F.col("generation_id") > F.col("prev_generation_id"))
    return rises.select("job_id", "connection_id", "created_at", F.col("prev_generation_id").alias("previous_generation"),
                        "generation_id", "records_emitted")
