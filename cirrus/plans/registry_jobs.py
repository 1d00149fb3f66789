"""Jobs on places: keeping the station registry up to date from the feed, and monthly temperatures by province."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cirrus.functions.values import DECIMAL_NUMERAL, json_text
from cirrus.operators.aggregates import exact_mean
from cirrus.operators.joins import join_null_safe
from cirrus.operators.windows import pick_max
from cirrus.plans import staging
from cirrus.plans.report_jobs import dedupe_extracts
from cirrus.session import new_work_path, stage_table
from cirrus.sources.tables import STATIONS, read_table, scan_raw

# Registry columns that the feed also has, and the field of the place document that holds each.
PLACE_FIELDS = {"name": "nombre", "province": "provincia", "latitude": "latitud", "longitude": "longitud", "altitude_m": "altitud", "population": "poblacion"}
WHOLE_NUMERAL = r"^[+-]?[0-9]+$"


def _usable(column: str, text: Column) -> Column:
    """The feed's text for a registry column in that column's type, or NULL if it is no usable value."""
    kind = STATIONS[column].dataType.simpleString()
    if kind == "string":
        return F.when(text.rlike(r"(?U)\S"), text)
    numeral = F.trim(text)
    return F.when(numeral.rlike(DECIMAL_NUMERAL if kind == "double" else WHOLE_NUMERAL), numeral.try_cast(kind))


def newest_places(raw: DataFrame) -> DataFrame:
    """What the newest extract of every station says about its place: ``station_code`` and the usable values of the registry's columns."""
    coded = raw.select(staging.station_code().alias("station_code"), "_extracted_at", "_generation_id", "_loaded_at", "_raw_id", "municipio").where(
        "station_code IS NOT NULL")
    newest = pick_max(coded, ["station_code"], ["_extracted_at", "_generation_id", "_loaded_at", "_raw_id"], ["municipio"])
    return newest.select("station_code", *[_usable(c, json_text("municipio", f"$.{f}")).alias(c) for c, f in PLACE_FIELDS.items()])


def refresh_registry(stations: DataFrame, places: DataFrame) -> DataFrame:
    """The registry with each place's newest values, column by column, and what happened to each row (``status``).

    A value that the feed lacks or that is unusable keeps the registry's. ``status`` is 'new' for a place the registry did not have, 'unseen' for a station without a place in the
    feed, 'changed' if any value differs from the registry's, and else 'unchanged'. Refreshing the result from the same places changes no value.
    """
    feed = F.struct(*PLACE_FIELDS).alias("feed")
    known = F.struct("station_id", "ine_code", *PLACE_FIELDS).alias("known")
    both = stations.select(known).join(places.select("station_code", feed), F.col("known.ine_code") == F.col("station_code"), "full")
    merged = both.select("*", *[F.coalesce(f"feed.{c}", f"known.{c}").alias(c) for c in PLACE_FIELDS])
    same = F.struct(*PLACE_FIELDS).eqNullSafe(F.struct(*[f"known.{c}" for c in PLACE_FIELDS]))
    status = F.when(F.col("known").isNull(), "new").when(F.col("feed").isNull(), "unseen").when(same, "unchanged").otherwise("changed")
    return merged.select("known.station_id", F.coalesce("known.ine_code", "station_code").alias("ine_code"), *PLACE_FIELDS, status.alias("status"))


def station_registry_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station registry brought up to date from the newest extracts, written as a table."""
    refreshed = refresh_registry(read_table(spark, data_dir, "stations"), newest_places(scan_raw(spark, data_dir)))
    path = new_work_path(spark, "station_registry")
    refreshed.write.parquet(path)
    return spark.read.parquet(path)


@F.pandas_udf(StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    return names.map(lambda n: unicodedata.normalize("NFC", n).strip().lower(), na_action="ignore")


def province_months(observations: DataFrame) -> DataFrame:
    """Temperatures per province and month, per province and for all observations, in one aggregation over three grouping levels.

    ``observations`` has ``station_code``, ``province`` (as the feed writes it), ``date_time`` and ``temperature``; those without a date or a temperature are left
    out. Provinces that differ only in case, outer white space or Unicode form are one; a missing province is ''.
    """
    known = observations.where("date_time IS NOT NULL AND temperature IS NOT NULL")
    names = stage_table(known.select("province").distinct(), "province-names")  # a few texts; only these are normalised
    plain = names.select("province", F.coalesce(_plain_name("province"), F.lit("")).alias("plain"))
    rows = join_null_safe(known, plain, ["province"]).select(
        F.col("plain").alias("province"), F.trunc(F.col("date_time").cast("date"), "month").alias("month"), "station_code", "temperature")
    # Of the hottest observations the station that comes first; a missing code comes last.
    hottest = F.min(F.struct((-F.col("temperature")).alias("t"), F.col("station_code").isNull().alias("none"), "station_code"))
    grouped = rows.groupingSets([["province", "month"], ["province"], []], "province", "month").agg(
        F.grouping_id().alias("level"), F.count_distinct("station_code").alias("n_stations"), F.count("*").alias("n_observations"),
        exact_mean("temperature").alias("mean_temp"), F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
        hottest.alias("hottest"))
    level = F.when(F.col("level") == 0, "month").when(F.col("level") == 1, "province").otherwise("all")
    return grouped.select(level.alias("level"), "province", "month", "n_stations", "n_observations", "mean_temp", "min_temp", "max_temp",
                          F.col("hottest.station_code").alias("hottest_station"))


def province_month_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperatures by province with totals, from the extracts without replays and re-synced copies."""
    raw = dedupe_extracts(scan_raw(spark, data_dir)).drop("station_code")
    province = json_text("municipio", "$.provincia").alias("province")
    return province_months(staging.current_observations(raw.select("*", province), carry=("province",)))
