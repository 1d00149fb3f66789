"""Declared schemas of the feed's tables and a reader that never infers them.

Every table is read with its declared schema, so a file with a drifted type fails loudly
instead of changing the types of every model downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cirrus.session import table_path


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, TS, L, I, D, B, DT = StringType(), TimestampType(), LongType(), IntegerType(), DoubleType(), BooleanType(), DateType()

# Payload columns of a landed extract, in table order (after the four load-metadata columns).
PAYLOAD_COLUMNS = [
    "fecha", "temperatura_actual", "humedad", "viento", "statesky", "proximos_dias", "pronostico",
    "municipio", "temperaturas", "precipitacion", "lluvia", "elaborado", "title", "keywords",
    "metadescripcion", "origin", "breadcrumb",
]

RAW_EXTRACTS = _schema(
    ("_raw_id", S), ("_extracted_at", TS), ("_loaded_at", TS), ("_meta", S), ("_generation_id", L),
    *[(c, S) for c in PAYLOAD_COLUMNS],
)

RAW_EXTRACTS_V1 = _schema(
    ("_ab_id", S), ("_emitted_at", TS), ("fecha", S), ("temperatura_actual", D), ("humedad", D),
    ("viento", S), ("statesky", S), ("proximos_dias", S), ("municipio", S), ("title", S),
)

STATIONS = _schema(
    ("station_id", L), ("ine_code", S), ("name", S), ("province", S), ("latitude", D), ("longitude", D),
    ("altitude_m", I), ("population", L), ("timezone", S), ("active", B), ("created_at", TS),
)

STATION_HISTORY = _schema(
    ("station_id", L), ("valid_from", DT), ("valid_to", DT), ("name", S), ("population", L),
    ("altitude_m", I), ("source", S),
)

SYNC_JOBS = _schema(
    ("job_id", L), ("connection_id", S), ("job_type", S), ("status", S), ("created_at", TS),
    ("started_at", TS), ("ended_at", TS), ("attempts", I), ("records_emitted", L),
    ("bytes_emitted", L), ("generation_id", L),
)

FETCH_LOG = _schema(
    ("fetch_id", L), ("station_id", L), ("job_id", L), ("requested_at", TS), ("url", S),
    ("http_status", I), ("latency_ms", I), ("response_bytes", L),
)

SKY_CODES = _schema(("code", S), ("description", S), ("category", S), ("is_night", B))

SCHEMAS: dict[str, StructType] = {
    "weather_extracts": RAW_EXTRACTS,
    "weather_extracts_v1": RAW_EXTRACTS_V1,
    "stations": STATIONS,
    "station_history": STATION_HISTORY,
    "sync_jobs": SYNC_JOBS,
    "fetch_log": FETCH_LOG,
    "sky_codes": SKY_CODES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one of the feed's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed extracts (one row per extract, replays and re-synced copies included).

    A Parquet file with one row group is read by one task. Where the feed lies in a few such files, the session setting
    ``spark.cirrus.scanPartitions`` spreads the rows over that many tasks before their documents are parsed.
    """
    raw = read_table(spark, data_dir, "weather_extracts")
    spread = spark.conf.get("spark.cirrus.scanPartitions", None)
    return raw.repartition(int(spread)) if spread else raw
