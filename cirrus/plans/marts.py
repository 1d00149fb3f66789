"""Marts built on the staging models, per station.

* ``observation_history`` - typed observations accumulated into a keyed table with a per-station
  cursor on extraction time.
* ``daily_summary``  - one row per station and forecast date over all extracts.
* ``daily_snapshot`` - each summary row with that date's last-extracted observation.
* ``daily_trends``   - previous summary day's values and day-to-day changes.
* ``extreme_days``   - days ranked first as hottest, coldest, wettest or highest UV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.values import iso_date, utc_date
from cirrus.operators.aggregates import distinct_list, exact_mean
from cirrus.operators.commits import ATTEMPT, read_loads, visible_loads, write_load, write_loads
from cirrus.operators.incremental import newer_than_cursor, stored_cursor
from cirrus.operators.joins import join_latest
from cirrus.operators.windows import lag_delta, pick_max, top_by_any
from cirrus.session import stage_table

HISTORY_KEY = ["station_code", "date_time", "extracted_at"]
HISTORY_COLUMNS = ["station_code", "date_time", "extracted_at", "temperature", "humidity", "wind_speed", "sky_condition"]
HISTORY_VERSION = ["_generation_id", "_loaded_at", "_raw_id"]
HISTORY_MONTH = "extracted_month"  # partition of the stored history
HISTORY_SCHEMA = (
    "station_code string, date_time timestamp_ntz, extracted_at timestamp, temperature decimal(4,1), humidity decimal(4,1), "
    "wind_speed decimal(4,1), sky_condition string, _generation_id long, _loaded_at timestamp, _raw_id string, extracted_month date")

SUMMARY_COLUMNS = [
    "station_code", "date", "last_updated", "avg_max_temp", "avg_min_temp", "highest_temp", "lowest_temp",
    "avg_precipitation_prob", "max_precipitation_prob", "max_uv_index", "weather_conditions",
]
SNAPSHOT_COLUMNS = SUMMARY_COLUMNS + [
    "current_temperature", "current_humidity", "current_wind_speed", "current_sky_condition", "current_extracted_at",
]
TREND_COLUMNS = [
    "station_code", "date", "avg_max_temp", "avg_min_temp", "avg_precipitation_prob", "max_uv_index", "weather_conditions",
    "prev_avg_max_temp", "prev_avg_min_temp", "prev_avg_precipitation_prob", "prev_max_uv_index",
    "delta_max_temp", "delta_min_temp", "delta_precipitation_prob", "delta_uv_index",
]
EXTREME_COLUMNS = [
    "station_code", "date", "avg_max_temp", "avg_min_temp", "avg_precipitation_prob", "max_uv_index", "weather_conditions",
    "hottest_day", "coldest_day", "wettest_day", "highest_uv_day",
]


# ---------------------------------------------------------------- observation history

def history_rows(observations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed observations (with lineage) shaped as history rows, one per key.

    Rows sharing a key resolve to the copy with the highest generation, then latest load, then
    greatest raw id. The UTC extraction month is added as the partition column. ``carry`` names further columns to keep.
    """
    rest = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY] + [*HISTORY_VERSION, *carry]
    best = pick_max(observations, HISTORY_KEY, HISTORY_VERSION, rest)
    return best.withColumn(HISTORY_MONTH, F.trunc(utc_date("extracted_at"), "month"))


def load_observation_history(spark: SparkSession, observations: DataFrame, target_path: str,
                             batch: str | None = None, commit: bool = True) -> None:
    """Applies load batches to the history table at ``target_path``.

    Per station, only observations extracted strictly after the newest one the table holds
    are admitted (late rows are dropped). ``batch`` names a column ordering several load batches, applied in one job
    with the same result as one job per batch. An absent or empty table loads everything.

    An admitted row is newer than every stored row of its station, so its key can never be
    stored yet and loads only ever add rows. They become visible together: after a stop at any point the load can simply be
    run again, and rerunning a committed load admits nothing. ``commit=False`` stops just before the commit.
    """
    cursor = stored_cursor(read_loads(spark, target_path, HISTORY_SCHEMA), ["station_code"], "extracted_at")
    admitted = newer_than_cursor(observations, ["station_code"], "extracted_at", cursor, batch)
    write_load(history_rows(admitted), target_path, partition_by=[HISTORY_MONTH], commit=commit)


def replayed_history(observations: DataFrame, batch: str) -> DataFrame:
    """The history an empty table holds after every load batch of ``observations`` is applied,
    as a DataFrame (the same rows ``load_observation_history`` writes), for readers that only
    need the result."""
    admitted = newer_than_cursor(observations, ["station_code"], "extracted_at", None, batch)
    return history_rows(admitted).select(*HISTORY_COLUMNS)


def read_history(spark: SparkSession, target_path: str) -> DataFrame:
    """The public columns of a history filled by :func:`load_observation_history`."""
    return read_loads(spark, target_path, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def add_observations(observations: DataFrame, target_path: str, load: str | None = None) -> None:
    """Adds typed observations (with lineage) to a history with no cursor; late and repeated rows are accepted.

    Each call adds one load, which :func:`compact_history` later merges with others.
    """
    write_load(history_rows(observations), target_path, load, partition_by=[HISTORY_MONTH])


def compact_history(spark: SparkSession, target_path: str) -> DataFrame:
    """Merges the loads of a history filled by :func:`add_observations` into one per UTC month of landing.

    Of rows that share a key only the one that readers see is kept. All months change in one step, so readers find the same rows before, during and after the merge, and a
    stop at any point changes nothing. A month that is merged already is not written again. Returns, for each month, the loads and rows before and after.
    """
    stored = read_loads(spark, target_path, HISTORY_SCHEMA, with_folder=True)
    report = "month date, loads_before long, rows_before long, loads_after long, rows_after long"
    if stored is None:
        return spark.createDataFrame([], report)
    stored = stored.withColumn("month", F.trunc(utc_date("_loaded_at"), "month"))
    kept = stage_table(history_rows(stored, carry=["month"]), "merged-history")
    before = stored.groupBy("month").agg(F.count_distinct(ATTEMPT).alias("loads_before"), F.count("*").alias("rows_before"), F.collect_set(ATTEMPT).alias("folders"))
    months = before.join(kept.groupBy("month").agg(F.count("*").alias("rows_after")), "month", "left").collect()
    names = {folder: load for load, folder in visible_loads(spark, target_path).items()}
    changed = [m for m in months if [names[f] for f in m["folders"]] != [str(m["month"])] or m["rows_before"] != m["rows_after"]]
    if changed:
        write_loads(kept.where(F.col("month").isin([m["month"] for m in changed])), target_path, "month", [HISTORY_MONTH],
                    replaces={names[f] for m in changed for f in m["folders"]})
    return spark.createDataFrame([(m["month"], m["loads_before"], m["rows_before"], int(bool(m["rows_after"])), m["rows_after"] or 0) for m in months], report)


def read_merged_history(spark: SparkSession, target_path: str) -> DataFrame:
    """The public columns of a history filled by :func:`add_observations`, one row per key.

    The copy with the highest generation, latest load and greatest raw id wins, so any batching, order or replay gives the same rows.
    """
    return history_rows(read_loads(spark, target_path, HISTORY_SCHEMA)).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- daily marts

def daily_summary(daily: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per station and forecast date, statistics over every forecast row of that date.

    Rows whose forecast date is not a valid date are dropped. Aggregates ignore NULLs;
    repeated rows count each time. Columns named in ``carry`` keep their smallest value.
    """
    d = daily.withColumn("date", iso_date("forecast_date")).where(F.col("date").isNotNull())
    return d.groupBy("station_code", "date").agg(
        F.max("extracted_at").alias("last_updated"),
        exact_mean("max_temp").alias("avg_max_temp"),
        exact_mean("min_temp").alias("avg_min_temp"),
        F.max("max_temp").alias("highest_temp"),
        F.min("min_temp").alias("lowest_temp"),
        exact_mean("precipitation_probability").alias("avg_precipitation_prob"),
        F.max("precipitation_probability").alias("max_precipitation_prob"),
        F.max("uv_index").alias("max_uv_index"),
        distinct_list("sky_condition").alias("weather_conditions"),
        *[F.min(c).alias(c) for c in carry],
    ).select(*SUMMARY_COLUMNS, *carry)


def daily_snapshot(summary: DataFrame, history: DataFrame) -> DataFrame:
    """Each summary row with the station's last-extracted observation of that calendar date.

    Only the same date matches (this is not an as-of join); the ``current_*`` columns are NULL
    when the station has no observation on that date.
    """
    obs = history.withColumn("obs_date", F.to_date("date_time"))
    joined = join_latest(
        summary, obs, left_on=[F.col("station_code"), F.col("date")], right_on=["station_code", "obs_date"],
        order_by="extracted_at",
        cols={"temperature": "current_temperature", "humidity": "current_humidity", "wind_speed": "current_wind_speed",
              "sky_condition": "current_sky_condition", "extracted_at": "current_extracted_at"},
    )
    return joined.select(*SNAPSHOT_COLUMNS)


def daily_trends(summary: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Each summary day with the previous stored day's four metrics and the change from them.

    The previous day must agree in the columns named in ``within``.
    """
    out = lag_delta(
        summary,
        {"avg_max_temp": "delta_max_temp", "avg_min_temp": "delta_min_temp",
         "avg_precipitation_prob": "delta_precipitation_prob", "max_uv_index": "delta_uv_index"},
        keys=["station_code", *within], order_by=["date"],
    )
    return out.select(*TREND_COLUMNS)


def extreme_days(summary: DataFrame) -> DataFrame:
    """Days ranked first by at least one of four orderings, with all four ranks.

    NULL counts as the highest value; ties go to the earlier date.
    """
    orderings = {
        "hottest_day": [F.col("avg_max_temp").desc_nulls_first(), F.col("date")],
        "coldest_day": [F.col("avg_min_temp").asc_nulls_last(), F.col("date")],
        "wettest_day": [F.col("avg_precipitation_prob").desc_nulls_first(), F.col("date")],
        "highest_uv_day": [F.col("max_uv_index").desc_nulls_first(), F.col("date")],
    }
    return top_by_any(summary, orderings, keys=["station_code"]).select(*EXTREME_COLUMNS)

