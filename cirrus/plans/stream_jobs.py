"""Streaming jobs over a data folder: each consumes the whole table as a stream, then returns its
target table. Checkpoints and targets live below the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators.sets import symmetric_diff
from cirrus.plans import marts
from cirrus.plans.model_jobs import history_of
from cirrus.session import new_work_path, table_path
from cirrus.sources.tables import RAW_EXTRACTS
from cirrus.streaming import alerts, observations, requests


def _stream_path(data_dir: str, name: str) -> str:
    """A table's path as a pattern that only it matches.

    A file stream reads the files of a folder; given as a pattern, the path may be a single file as well as a folder of part files.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams every landed extract into a new history table and returns the table."""
    target, checkpoint = new_work_path(spark, "stream_history"), new_work_path(spark, "stream_history-ckpt")
    stream = observations.read_landed_stream(spark, _stream_path(data_dir, "weather_extracts"))
    observations.stream_observations(spark, stream, target, checkpoint).awaitTermination()
    return marts.read_merged_history(spark, target)


def stream_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams every landed extract through the marts and returns the daily snapshot."""
    base = new_work_path(spark, "stream_marts")
    targets = {name: f"{base}/{name}" for name in
               ("landed", "history", "daily_summary", "daily_snapshot", "daily_trends", "extreme_days")}
    stream = observations.read_landed_stream(spark, _stream_path(data_dir, "weather_extracts"))
    observations.stream_marts(spark, stream, targets, f"{base}/_checkpoint").awaitTermination()
    return observations.read_mart(spark, targets["daily_snapshot"], marts.SNAPSHOT_COLUMNS)


def stream_dedup_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the landed extracts through record-id deduplication and returns the sink."""
    sink, checkpoint = new_work_path(spark, "dedup_sink"), new_work_path(spark, "dedup-ckpt")
    stream = observations.read_landed_stream(spark, _stream_path(data_dir, "weather_extracts"))
    requests.dedup_by_record_id(stream, sink, checkpoint).awaitTermination()
    return spark.read.schema(RAW_EXTRACTS).parquet(sink)


def stream_fetch_status_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the request log into hourly counts per status class and returns them."""
    target, checkpoint = new_work_path(spark, "fetch_windows"), new_work_path(spark, "fetch_windows-ckpt")
    stream = requests.read_request_stream(spark, _stream_path(data_dir, "fetch_log"))
    requests.hourly_status_counts(stream, target, checkpoint).awaitTermination()
    return requests.read_status_counts(spark, target)


def stream_weather_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams every landed extract through the heat and frost alerts and returns their last state."""
    target, checkpoint = new_work_path(spark, "weather_alerts"), new_work_path(spark, "weather_alerts-ckpt")
    stream = observations.read_landed_stream(spark, _stream_path(data_dir, "weather_extracts"))
    alerts.stream_alerts(spark, stream, target, checkpoint).awaitTermination()
    return alerts.read_alerts(spark, target)


def history_symmetric_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found in only one of the cursor-loaded history and the stream-fed history."""
    return symmetric_diff(history_of(spark, data_dir).select(*_DIFF_COLUMNS),
                          stream_observations_job(spark, data_dir).select(*_DIFF_COLUMNS))


_DIFF_COLUMNS = ["station_code", "date_time", "extracted_at", "temperature", "humidity", "wind_speed", "sky_condition"]
