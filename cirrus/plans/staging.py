"""Staging models: typed rows out of the raw nested extracts.

* ``current_observations`` - one typed row per extract (no filter, no deduplication).
* ``daily_forecast``       - one row per extract and forecast day, with gaps in rain, UV and
  sky filled from neighbouring rows of the same station.
* ``hourly_forecast``      - one row per hourly temperature element of a day block, with
  humidity, sky and wind attached from sibling arrays of the same document.

Each document is parsed once per row into a variant and flattened with a generator; nothing
here shuffles except the neighbour fill of the daily forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.values import (
    double_decimal,
    hour_label,
    first_or_scalar_text,
    json_text,
    leaf_decimal,
    midnight_ntz,
    variant_text,
)
from cirrus.operators.windows import carry_edges, fill_gaps, merge_edges, segment_edges
from cirrus.session import stage_table

OBSERVATION_COLUMNS = ["station_code", "date_time", "temperature", "humidity", "wind_speed", "sky_condition", "extracted_at"]
LINEAGE_COLUMNS = ["_raw_id", "_generation_id", "_loaded_at"]
DAILY_COLUMNS = [
    "station_code", "extracted_at", "forecast_date", "max_temp", "min_temp", "max_humidity", "min_humidity",
    "precipitation_probability", "sky_condition", "uv_index",
]
FILLED_COLUMNS = ["precipitation_probability", "uv_index", "sky_condition"]
FORECAST_ORDER = ["extracted_at", "position", "_raw_id"]  # of the rows of one station and forecast date
HOURLY_COLUMNS = [
    "station_code", "extracted_at", "forecast_date", "hour_index", "time_of_day", "temperature", "humidity",
    "sky_condition", "wind_direction", "wind_speed",
]


def station_code(municipio: str = "municipio"):
    """The station key: the place code inside the ``municipio`` document, as given."""
    return json_text(municipio, "$.codigoine")


def current_observations(raw: DataFrame, lineage: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Types the current observation of every extract.

    ``date_time`` is the bare observation date at midnight, the three measures are
    ``decimal(4,1)`` read from text leaves, ``sky_condition`` is the sky description.
    With ``lineage`` the raw id, generation and load time are kept for keyed loads. ``carry`` names further columns to keep.
    """
    cols = [
        station_code().alias("station_code"),
        midnight_ntz("fecha").alias("date_time"),
        leaf_decimal("temperatura_actual").alias("temperature"),
        leaf_decimal("humedad").alias("humidity"),
        leaf_decimal("viento").alias("wind_speed"),
        json_text("statesky", "$.description").alias("sky_condition"),
        F.col("_extracted_at").alias("extracted_at"),
    ]
    if lineage:
        cols += [F.col(c) for c in LINEAGE_COLUMNS]
    return raw.select(*cols, *carry)


def legacy_current_observations(raw_v1: DataFrame) -> DataFrame:
    """Types the older landing format like ``current_observations``.

    There, temperature and humidity already arrive as doubles; they are rounded half up to one
    decimal, the rest is read as in the current format.
    """
    return raw_v1.select(
        station_code().alias("station_code"),
        midnight_ntz("fecha").alias("date_time"),
        double_decimal("temperatura_actual").alias("temperature"),
        double_decimal("humedad").alias("humidity"),
        leaf_decimal("viento").alias("wind_speed"),
        json_text("statesky", "$.description").alias("sky_condition"),
        F.col("_emitted_at").alias("extracted_at"),
    )


def forecast_days(raw: DataFrame, scalar_as_array: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the six-day forecast array, unfilled.

    Rain probability and sky are element 0 of their arrays; forecast days that carry a scalar
    there give NULL, unless ``scalar_as_array`` reads the scalar itself. ``position`` is the
    element's 0-based index; rows of malformed, NULL or non-array documents do not exist.
    ``carry`` names raw columns to keep on every row.
    """
    docs = raw.select(
        station_code().alias("station_code"), F.col("_extracted_at").alias("extracted_at"), "_raw_id", *carry,
        "proximos_dias")
    days = docs.select(
        "station_code", "extracted_at", "_raw_id", *carry,
        F.posexplode(F.try_variant_get(F.try_parse_json("proximos_dias"), "$", "array<variant>")).alias("position", "day"),
    )
    if scalar_as_array:
        rain_text, sky_text = first_or_scalar_text("day", "prob_precipitacion"), first_or_scalar_text("day", "estado_cielo_descripcion")
    else:
        rain_text, sky_text = variant_text("day", "$.prob_precipitacion[0]"), variant_text("day", "$.estado_cielo_descripcion[0]")
    return days.select(
        "station_code", "extracted_at", "_raw_id", "position", *carry,
        variant_text("day", '$["@attributes"].fecha').alias("forecast_date"),
        leaf_decimal(variant_text("day", "$.temperatura.maxima")).alias("max_temp"),
        leaf_decimal(variant_text("day", "$.temperatura.minima")).alias("min_temp"),
        leaf_decimal(variant_text("day", "$.humedad_relativa.maxima")).alias("max_humidity"),
        leaf_decimal(variant_text("day", "$.humedad_relativa.minima")).alias("min_humidity"),
        leaf_decimal(rain_text, 19, 1).alias("precipitation_probability"),
        sky_text.alias("sky_condition"),
        leaf_decimal(variant_text("day", "$.uv_max"), 19, 1).alias("uv_index"),
    )


def daily_forecast(raw: DataFrame, scalar_as_array: bool = False, with_position: bool = False) -> DataFrame:
    """Flattened daily forecast with gaps filled per station.

    Rows of a station are ordered by forecast date, extraction time and position. A missing
    rain probability or UV index takes the mean of the nearest known values before and after,
    or 0 when either is missing; a missing sky takes the nearest known sky before.

    The fill reads the flattened rows twice, so building the model parses the documents once into a table in the
    shared folder. Readers that need no filled column should use :func:`forecast_days`.
    """
    return fill_forecast_days(stage_table(forecast_days(raw, scalar_as_array), "forecast_days"), with_position)


def fill_forecast_days(days: DataFrame, with_position: bool = False, known: DataFrame | None = None) -> DataFrame:
    """The gap fills of ``daily_forecast`` over rows shaped like ``forecast_days``' output.

    With ``known`` (see :func:`known_values`), ``days`` may hold all rows of some forecast dates only; they are filled as if the others were there.
    """
    filled = fill_gaps(
        days, {"precipitation_probability": "decimal(19,1)", "uv_index": "decimal(19,1)"}, ["sky_condition"],
        keys=["station_code"], segment="forecast_date", order_by=FORECAST_ORDER, carried=known,
    )
    cols = DAILY_COLUMNS + (["position"] if with_position else [])
    return filled.select(*cols)


def known_values(days: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per station and forecast date with what the gaps of other dates are filled from, and what its own are.

    ``stored`` is an earlier result, to which the values of the new ``days`` are added without reading older ones.
    """
    edges = segment_edges(days, FILLED_COLUMNS, ["station_code"], "forecast_date", FORECAST_ORDER)
    if stored is not None:
        edges = merge_edges(edges.unionByName(stored.select(*edges.columns)), FILLED_COLUMNS, ["station_code"], "forecast_date")
    return carry_edges(edges, FILLED_COLUMNS, ["station_code"], "forecast_date")


def _hourly_block_schema(block: str) -> str:
    """Only the parts of the hourly document the model reads; the parser skips everything else."""
    return (f"struct<`{block}`: struct<`@attributes`: struct<fecha: string>, temperatura: array<string>, "
            "humedad_relativa: array<string>, estado_cielo_descripcion: array<string>, "
            "viento: array<struct<`@attributes`: struct<periodo: string>, direccion: string, velocidad: string>>>>")


def hourly_forecast(raw: DataFrame, block: str = "hoy", align: str = "position") -> DataFrame:
    """One row per element of a day block's temperature array.

    ``block`` is ``hoy`` (today, the default) or ``manana`` (tomorrow). With ``align='position'``
    the hour index is the array position and humidity and sky attach by position; with
    ``align='clock'`` a block of n elements covers clock hours 24 - n .. 23 and the sky array,
    which may start earlier, is read from its end. Wind always attaches by its period label.
    Missing numbers become 0 and missing texts 'unknown'. Everything stays inside one document.

    The document is parsed once with a schema holding only the needed fields (a field of an
    unexpected shape reads as NULL); the sibling arrays are aligned to the temperature array per
    document and zipped, so each generated row carries only its own values.
    """
    if align not in ("position", "clock"):
        raise ValueError("align must be 'position' or 'clock'")
    doc = raw.select(
        station_code().alias("station_code"), F.col("_extracted_at").alias("extracted_at"), "pronostico")
    doc = doc.select(
        "station_code", "extracted_at",
        F.from_json("pronostico", _hourly_block_schema(block)).getField(block).alias("blk"),
    )
    doc = doc.select(
        "station_code", "extracted_at",
        F.col("blk.@attributes.fecha").alias("forecast_date"),
        F.col("blk.temperatura").alias("temps"), F.col("blk.humedad_relativa").alias("hums"),
        F.col("blk.estado_cielo_descripcion").alias("skies"), F.col("blk.viento").alias("winds"),
    )
    n = F.size("temps")
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1))
    hours = positions if align == "position" else F.transform(positions, lambda i: F.lit(24) - n + i)
    sky_at = (lambda i: i) if align == "position" else (lambda i: F.size("skies") - n + i)
    periods = F.transform("winds", lambda w: w.getField("@attributes").getField("periodo").try_cast("decimal(38,10)"))
    wind_at = F.transform(hours, lambda h: F.get("winds", F.array_position(periods, h.cast("decimal(38,10)")).cast("int") - 1))
    zipped = F.arrays_zip(
        hours.alias("hour_index"), F.col("temps").alias("temp_text"),
        F.transform(positions, lambda i: F.get("hums", i)).alias("hum_text"),
        F.transform(positions, lambda i: F.get("skies", sky_at(i))).alias("sky"),
        wind_at.alias("wind"),
    )
    rows = doc.select("station_code", "extracted_at", "forecast_date", F.inline(zipped))
    hour = F.col("hour_index").cast("int")
    return rows.select(
        "station_code", "extracted_at", "forecast_date", hour.alias("hour_index"),
        hour_label(hour).alias("time_of_day"),
        F.coalesce(leaf_decimal("temp_text"), F.lit(0).cast("decimal(4,1)")).alias("temperature"),
        F.coalesce(leaf_decimal("hum_text"), F.lit(0).cast("decimal(4,1)")).alias("humidity"),
        F.coalesce(F.col("sky"), F.lit("unknown")).alias("sky_condition"),
        F.coalesce(F.col("wind.direccion"), F.lit("unknown")).alias("wind_direction"),
        F.coalesce(leaf_decimal("wind.velocidad", 18, 0), F.lit(0).cast("decimal(18,0)")).alias("wind_speed"),
    )
