"""The weather models against their plain DuckDB reference queries, on generated and odd data."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cirrus.plans import marts, staging
from cirrus.sources.tables import RAW_EXTRACTS

MODELS = [
    "current_observations",
    "daily_forecast",
    "daily_forecast_scalar_as_array",
    "hourly_forecast",
    "hourly_forecast_clock_aligned",
    "hourly_forecast_tomorrow",
    "daily_summary",
    "daily_trends",
    "observation_history",
]


def _extract(station, extracted_at, current=("17", "91", "6"), sky="Nubes altas", days=(), hours=None):
    """A landed extract, made up for the test; texts as the feed writes them."""
    return {"_raw_id": f"{station}/{extracted_at}", "_extracted_at": dt.datetime.fromisoformat(extracted_at), "fecha": extracted_at[:10],
            "municipio": json.dumps({"codigoine": station}), "statesky": json.dumps({"description": sky, "id": "17"}),
            "temperatura_actual": current[0], "humedad": current[1], "viento": current[2],
            "proximos_dias": json.dumps(list(days)), "pronostico": json.dumps({"hoy": hours} if hours else {})}


def _day(date, temps, humidity, rain, sky, uv=None):
    day = {"@attributes": {"fecha": date}, "temperatura": dict(zip(("maxima", "minima"), temps)),
           "humedad_relativa": dict(zip(("maxima", "minima"), humidity)), "prob_precipitacion": rain, "estado_cielo_descripcion": sky}
    return day if uv is None else day | {"uv_max": uv}


DAYS = [
    _day("2025-05-10", ("24", "14"), ("100", "55"), ["65", "10"], ["drizzle", "x"], "7"),
    _day("2025-05-11", ("23", "14"), ("100", "55"), ["95"], ["showers"], "7"),
    _day("2025-05-12", ("24", "16"), ("100", "50"), ["75"], ["drizzle"], "8"),
    _day("2025-05-13", ("24", "15"), ("100", "55"), "75", "drizzle", "8"),
    _day("2025-05-14", ("23", "15"), ("90", "60"), "95", "rain"),
    _day("2025-05-15", ("23", "15"), ("100", "50"), "100", "rain"),
]
HOURS = {
    "@attributes": {"fecha": "2025-05-09"}, "temperatura": ["19", "18", "17"], "humedad_relativa": ["76", "84", "91"],
    "estado_cielo_descripcion": ["clear", "clear", "high clouds", "high clouds"],
    "viento": [{"@attributes": {"periodo": p}, "direccion": d, "velocidad": v} for p, d, v in (("21", "S", "8"), ("22", "S", "8"), ("23", "SE", "6"))],
}


def _raw(spark, *extracts):
    return spark.createDataFrame([[e.get(f.name) for f in RAW_EXTRACTS] for e in extracts], RAW_EXTRACTS)


def test_current_observation_of_a_known_extract(spark):
    raw = _raw(spark, _extract("a", "2025-05-09 21:22:33.100"), _extract("b", "2025-05-09 08:00:00", ("", None, " 6.25 "), " CLEAR"))
    found = {r["station_code"]: r for r in staging.current_observations(raw).collect()}
    a, b = found["a"], found["b"]
    assert (a["date_time"], a["temperature"], a["humidity"], a["wind_speed"], a["sky_condition"]) == (dt.datetime(2025, 5, 9), 17, 91, 6, "Nubes altas")
    assert (b["temperature"], b["humidity"], b["wind_speed"], b["sky_condition"]) == (None, None, Decimal("6.3"), " CLEAR")


def test_daily_forecast_and_summary_of_a_known_extract(spark):
    raw = _raw(spark, _extract("a", "2025-05-09 21:22:33.100", days=DAYS))
    rows = {r["forecast_date"][-2:]: r for r in staging.daily_forecast(raw).collect()}
    assert {d: (r["max_temp"], r["min_temp"], r["max_humidity"], r["min_humidity"]) for d, r in rows.items()} == {
        "10": (24, 14, 100, 55), "11": (23, 14, 100, 55), "12": (24, 16, 100, 50), "13": (24, 15, 100, 55), "14": (23, 15, 90, 60), "15": (23, 15, 100, 50)}
    # From the 13th on, nothing is known after the gap: numbers become 0, the sky stays as it last was.
    filled = {"10": (65, "drizzle", 7), "11": (95, "showers", 7), "12": (75, "drizzle", 8), "13": (0, "drizzle", 8), "14": (0, "drizzle", 0), "15": (0, "drizzle", 0)}
    assert {d: (r["precipitation_probability"], r["sky_condition"], r["uv_index"]) for d, r in rows.items()} == filled
    scalars = {r["forecast_date"][-2:]: (r["precipitation_probability"], r["sky_condition"]) for r in staging.daily_forecast(raw, scalar_as_array=True).collect()}
    assert scalars == {"10": (65, "drizzle"), "11": (95, "showers"), "12": (75, "drizzle"), "13": (75, "drizzle"), "14": (95, "rain"), "15": (100, "rain")}
    summary = {f"{r['date'].day}": r for r in marts.daily_summary(staging.daily_forecast(raw)).collect()}
    assert {d: (r["max_precipitation_prob"], r["weather_conditions"], r["max_uv_index"]) for d, r in summary.items()} == filled
    assert {d: (r["avg_max_temp"], r["lowest_temp"]) for d, r in summary.items()} == {d: (r["max_temp"], r["min_temp"]) for d, r in rows.items()}


def test_forecast_gaps_take_the_mean_of_their_own_station(spark):
    gap = [_day("2025-05-10", ("1", "1"), ("1", "1"), ["10.5"], [None], "2"), _day("2025-05-11", ("1", "{}"), ("", "1"), "50", "x"),
           _day("2025-05-12", ("1", "1"), ("1", "1"), ["20"], ["fog"], "5")]
    other = [_day("2025-05-11", ("9", "9"), ("9", "9"), ["90"], ["snow"], "9")]
    rows = staging.daily_forecast(_raw(spark, _extract("a", "2025-05-09 08:00:00", days=gap), _extract("b", "2025-05-09 08:00:00", days=other))).collect()
    found = {(r["station_code"], r["forecast_date"][-2:]): (float(r["precipitation_probability"]), r["sky_condition"], float(r["uv_index"])) for r in rows}
    # Fractions are kept; the mean of 10.5 and 20 is rounded to one decimal.
    assert found == {("a", "10"): (10.5, None, 2), ("a", "11"): (15.3, None, 3.5), ("a", "12"): (20, "fog", 5), ("b", "11"): (90, "snow", 9)}


def test_hourly_forecast_of_a_known_extract(spark):
    raw = _raw(spark, _extract("a", "2025-05-09 21:22:33.100", hours=HOURS))
    columns = ["hour_index", "time_of_day", "temperature", "humidity", "sky_condition", "wind_direction", "wind_speed"]
    assert [tuple(r) for r in staging.hourly_forecast(raw).select(columns).orderBy("hour_index").collect()] == [
        (0, "00:00", 19, 76, "clear", "unknown", 0), (1, "1:00", 18, 84, "clear", "unknown", 0), (2, "2:00", 17, 91, "high clouds", "unknown", 0)]
    clock = staging.hourly_forecast(raw, align="clock").select("hour_index", "sky_condition", "wind_direction", "wind_speed").orderBy("hour_index").collect()
    assert [tuple(r) for r in clock] == [(21, "clear", "S", 8), (22, "high clouds", "S", 8), (23, "high clouds", "SE", 6)]


def _summary(spark, rows):
    """Summary rows (station, date, mean highest, mean lowest, mean rain, highest UV) with the other columns NULL."""
    from cirrus.plans.marts import SUMMARY_COLUMNS

    table = spark.createDataFrame(rows, "station_code string, day string, avg_max_temp double, avg_min_temp double, "
                                        "avg_precipitation_prob double, max_uv_index double")
    given = {"date": F.to_date("day"), "max_uv_index": F.col("max_uv_index").cast("decimal(19,1)")}
    return table.select(*[given.get(c, F.col(c) if c in table.columns else F.lit(None).cast("string")).alias(c) for c in SUMMARY_COLUMNS])


def test_extreme_days_rank_each_station_alone(spark):
    from cirrus.plans.marts import extreme_days

    rows = [("a", "2025-05-10", 24.0, 14.0, 65.0, 7.0), ("a", "2025-05-11", 23.0, 14.0, 95.0, 7.0), ("a", "2025-05-12", 24.0, 16.0, 75.0, 8.0),
            ("a", "2025-05-13", 24.0, 15.0, 0.0, 8.0), ("a", "2025-05-14", 23.0, 15.0, 0.0, 0.0), ("a", "2025-05-15", 23.0, 15.0, 0.0, 0.0),
            ("b", "2025-05-10", 9.0, 1.0, 5.0, 1.0), ("b", "2025-05-11", None, None, None, None)]
    ranks = {(r["station_code"], r["date"].day): (r["hottest_day"], r["coldest_day"], r["wettest_day"], r["highest_uv_day"])
             for r in extreme_days(_summary(spark, rows)).collect()}
    # Ties go to the earlier day; a missing value ranks as the highest.
    assert ranks == {("a", 10): (1, 1, 3, 3), ("a", 11): (4, 2, 1, 4), ("a", 12): (2, 6, 2, 1), ("b", 10): (2, 1, 2, 2), ("b", 11): (1, 2, 1, 1)}


def test_trends_compare_with_the_previous_day_of_the_station(spark):
    from cirrus.plans.marts import daily_trends

    rows = [("a", "2025-05-10", 24.0, 14.0, 65.0, 7.0), ("a", "2025-05-11", 23.0, 14.0, 95.0, 7.0), ("a", "2025-05-13", 24.0, 16.0, None, 8.0),
            ("b", "2025-05-11", 9.0, 1.0, 5.0, 1.0)]
    found = {(r["station_code"], r["date"].day): (r["delta_max_temp"], r["delta_min_temp"], r["delta_precipitation_prob"])
             for r in daily_trends(_summary(spark, rows)).collect()}
    assert found == {("a", 10): (None,) * 3, ("a", 11): (-1, 0, 30), ("a", 13): (1, 2, None), ("b", 11): (None,) * 3}


def test_snapshot_takes_the_last_extracted_observation_of_the_same_date(spark):
    from cirrus.plans.marts import daily_snapshot

    history = spark.createDataFrame(
        [("a", "2025-05-10 00:00", "2025-05-10 08:00", 11.0), ("a", "2025-05-10 00:00", "2025-05-10 20:00", 17.0),
         ("a", "2025-05-09 00:00", "2025-05-11 09:00", 5.0), ("b", "2025-05-11 00:00", "2025-05-11 09:00", 3.0)],
        "station_code string, t string, x string, temperature double").select(
        "station_code", F.col("t").cast("timestamp_ntz").alias("date_time"), F.col("x").cast("timestamp").alias("extracted_at"), "temperature",
        F.lit(1.0).alias("humidity"), F.lit(1.0).alias("wind_speed"), F.lit("x").alias("sky_condition"))
    summary = _summary(spark, [("a", "2025-05-10", 1.0, 1.0, 1.0, 1.0), ("a", "2025-05-11", 1.0, 1.0, 1.0, 1.0), ("b", "2025-05-11", 1.0, 1.0, 1.0, 1.0)])
    found = {(r["station_code"], r["date"].day): r["current_temperature"] for r in daily_snapshot(summary, history).collect()}
    assert found == {("a", 10): 17.0, ("a", 11): None, ("b", 11): 3.0}
