"""Validation, quality reports and the dependency-ordered build of the models and marts.

* ``validate_extracts`` tags each landed extract with the first reason it is unusable and
  splits the table into a clean and a quarantine part.
* ``extract_quality_report`` scores the raw table against several row checks in one pass.
* ``model_checks_report`` runs the models' declared checks, one aggregation per model.
* ``build_weather_marts`` builds the models in dependency order, runs the checks and skips
  models downstream of a failed check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cirrus.functions.values import DECIMAL_NUMERAL, iso_date
from cirrus.operators.checks import quality_report
from cirrus.operators.documents import document_shapes
from cirrus.plans import marts, staging
from cirrus.plans.model_jobs import raw_observations, write_table
from cirrus.session import new_work_path, stage_table
from cirrus.sources.tables import scan_raw

CURRENT_TEXT_COLUMNS = ["temperatura_actual", "humedad", "viento"]


def _kind(v) -> F.Column:
    return F.schema_of_variant(v)


def validation_reason(raw: DataFrame) -> F.Column:
    """The first failing test of a raw row, or NULL when the row is usable.

    In order: 'missing_station', 'bad_date', 'bad_current', 'bad_forecast', 'bad_hourly'.
    """
    municipio = F.try_parse_json("municipio")
    code = F.try_variant_get(municipio, "$.codigoine", "string")
    is_object = _kind(municipio).startswith("OBJECT")
    missing_station = ~F.coalesce(is_object & code.isNotNull() & (code != ""), F.lit(False))
    bad_date = iso_date("fecha").isNull()
    bad_current = F.lit(False)
    for c in CURRENT_TEXT_COLUMNS:
        bad_current = bad_current | (F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike(DECIMAL_NUMERAL))
    days = F.try_parse_json("proximos_dias")
    bad_forecast = ~F.coalesce(_kind(days).startswith("ARRAY"), F.lit(False))
    hoy = F.try_variant_get(F.try_parse_json("pronostico"), "$.hoy", "variant")
    bad_hourly = ~F.coalesce(_kind(hoy).startswith("OBJECT"), F.lit(False))
    return (F.when(missing_station, "missing_station").when(bad_date, "bad_date").when(bad_current, "bad_current")
            .when(bad_forecast, "bad_forecast").when(bad_hourly, "bad_hourly"))


def validate_extracts(spark: SparkSession, raw: DataFrame, target_dir: str) -> DataFrame:
    """Tags every raw row and writes ``clean`` (valid rows) and ``quarantine`` (rows with reason).

    Both parts come from one pass over the raw table, written as two partitions of the table ``extracts`` below
    ``target_dir``; the table ``reason_counts`` beside it reports the rows per reason (NULL for clean rows).
    Returns per-row verdicts: _raw_id, station_code, _extracted_at, valid, reason.
    """
    tagged = raw.withColumn("reason", validation_reason(raw)).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    tagged.write.mode("overwrite").partitionBy("status").parquet(f"{target_dir}/extracts")
    stored = spark.read.schema(tagged.schema).parquet(f"{target_dir}/extracts")
    stored.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).coalesce(1).write.mode("overwrite").parquet(f"{target_dir}/reason_counts")
    return stored.select("_raw_id", staging.station_code().alias("station_code"), "_extracted_at",
                         F.col("reason").isNull().alias("valid"), "reason")


def validate_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the landed extracts into clean and quarantine tables and returns the verdicts."""
    return validate_extracts(spark, scan_raw(spark, data_dir), new_work_path(spark, "validated_extracts"))


def payload_shape_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths and kinds of values in all landed documents, with the time each was first and last seen."""
    documents = ["_meta", "statesky", "proximos_dias", "pronostico", "municipio", "temperaturas", "origin", "breadcrumb"]
    return document_shapes(scan_raw(spark, data_dir), documents, "_extracted_at")


def extract_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts and pass / warn / error status of row checks over the raw table.

    'error' above 1% failing rows, 'warn' above none.
    """
    raw = scan_raw(spark, data_dir)
    days = F.try_variant_get(F.try_parse_json("proximos_dias"), "$", "array<variant>")
    row_checks = {
        "fecha_not_null": F.col("fecha").isNull(),
        "current_not_empty": F.lit(False),
        "forecast_parses": F.coalesce(F.size(days) != 6, F.lit(True)),
        "hourly_present": F.col("pronostico").isNull(),
    }
    for c in CURRENT_TEXT_COLUMNS:
        row_checks["current_not_empty"] = row_checks["current_not_empty"] | F.coalesce(F.trim(F.col(c)) == "", F.lit(False))
    repeated_ids = raw.groupBy("_raw_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(
        F.lit("raw_id_unique").alias("check"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))
    return quality_report(raw, row_checks, extra=[repeated_ids], warn_above=0.0, error_above=0.01)


# ---------------------------------------------------------------- declared model checks

@dataclass(frozen=True)
class DeclaredCheck:
    test: str
    model: str
    column: str | None
    key: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.test}_{self.model}" + (f"_{self.column}" if self.column else "")


def declared_checks() -> list[DeclaredCheck]:
    """The models' declared checks: 41 not-null, one unique and one unique-combination."""
    not_null = {
        "current_observations": ["date_time", "temperature", "humidity", "wind_speed", "sky_condition", "extracted_at"],
        "daily_forecast": [c for c in staging.DAILY_COLUMNS if c != "station_code"],
        "hourly_forecast": [c for c in staging.HOURLY_COLUMNS if c != "station_code"],
        "observation_history": ["date_time", "extracted_at", "temperature", "humidity", "wind_speed", "sky_condition"],
        "daily_summary": [c for c in marts.SUMMARY_COLUMNS if c != "station_code"],
        "extreme_days": ["highest_uv_day"],
    }
    out = [DeclaredCheck("not_null", m, c) for m, cols in not_null.items() for c in cols]
    out.append(DeclaredCheck("unique_combination", "observation_history", None, ("station_code", "date_time", "extracted_at")))
    out.append(DeclaredCheck("unique", "daily_summary", "date", ("station_code", "date")))
    return out


REPORT_SCHEMA = StructType([
    StructField("check", StringType()), StructField("model", StringType()), StructField("column", StringType()),
    StructField("failures", LongType()),
])


def check_failures(model_name: str, df: DataFrame, checks: list[DeclaredCheck]) -> DataFrame:
    """Failure counts of one model's checks: all not-null counts in one aggregation, plus one
    aggregation per key check. Rows: check, model, column, failures."""
    spark = df.sparkSession
    mine = [c for c in checks if c.model == model_name]
    parts = []
    nn = [c for c in mine if c.test == "not_null"]
    if nn:
        counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"c{i}") for i, c in enumerate(nn)])
        rows = F.array(*[F.struct(F.lit(c.name).alias("check"), F.lit(c.model).alias("model"),
                                  F.lit(c.column).alias("column"), F.col(f"c{i}").cast("long").alias("failures"))
                         for i, c in enumerate(nn)])
        parts.append(counts.select(F.inline(rows)))
    for c in mine:
        if c.test in ("unique", "unique_combination"):
            dup = df.groupBy(*c.key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(
                F.count(F.lit(1)).cast("long").alias("failures"))
            parts.append(dup.select(F.lit(c.name).alias("check"), F.lit(c.model).alias("model"),
                                    F.lit(c.column).cast("string").alias("column"), "failures"))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _models(spark: SparkSession, data_dir: str, history_path: str) -> dict[str, DataFrame]:
    raw = scan_raw(spark, data_dir)
    marts.load_observation_history(spark, raw_observations(spark, data_dir), history_path, batch="load_day")
    # The forecast and its summary each feed several checks and models: computed once.
    daily = stage_table(staging.daily_forecast(raw), "daily_forecast")
    summary = stage_table(marts.daily_summary(daily), "daily_summary")
    return {
        "current_observations": staging.current_observations(raw),
        "daily_forecast": daily,
        "hourly_forecast": staging.hourly_forecast(raw),
        "observation_history": marts.read_history(spark, history_path),
        "daily_summary": summary,
        "extreme_days": marts.extreme_days(summary),
    }


def model_checks_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of every declared check, with status 'pass' at 0 failures and 'fail' otherwise."""
    history_path = new_work_path(spark, "observation_history")
    models = _models(spark, data_dir, history_path)
    checks = declared_checks()
    parts = [check_failures(name, df, checks) for name, df in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


# ---------------------------------------------------------------- dependency-ordered build

MODEL_ORDER = ["current_observations", "daily_forecast", "hourly_forecast", "observation_history", "daily_summary",
               "daily_snapshot", "daily_trends", "extreme_days"]
UPSTREAM = {
    "observation_history": ["current_observations"],
    "daily_summary": ["daily_forecast"],
    "daily_snapshot": ["daily_summary", "observation_history"],
    "daily_trends": ["daily_summary"],
    "extreme_days": ["daily_summary"],
}
MARTS = {"observation_history", "daily_summary", "daily_snapshot", "daily_trends", "extreme_days"}
RUN_SCHEMA = StructType([StructField("node", StringType()), StructField("kind", StringType()),
                         StructField("status", StringType()), StructField("failures", LongType())])


def _ancestors(model: str) -> set[str]:
    out: set[str] = set()
    for up in UPSTREAM.get(model, []):
        out |= {up} | _ancestors(up)
    return out


def build_weather_marts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Builds every model in dependency order, checks it, and writes the marts under ``out_dir``.

    A model is skipped when a check on any model upstream of it failed or was skipped; a
    skipped mart is not written. Each model's checks run as one aggregation, and only their
    failure counts reach the driver. The run results are written to ``out_dir/run_results``
    and returned: one row per model and check with kind, status and failures.
    """
    raw = scan_raw(spark, data_dir)
    checks = declared_checks()
    results: list[tuple[str, str, str, int | None]] = []
    failed_models: set[str] = set()
    built: dict[str, DataFrame] = {}

    def build(name: str) -> DataFrame:
        if name == "current_observations":
            return staging.current_observations(raw)
        if name == "daily_forecast":
            # Read by its checks and by the summary: computed once.
            return stage_table(staging.daily_forecast(raw), "daily_forecast")
        if name == "hourly_forecast":
            return staging.hourly_forecast(raw)
        if name == "observation_history":
            path = f"{out_dir}/observation_history"
            marts.load_observation_history(spark, raw_observations(spark, data_dir), path, batch="load_day")
            return marts.read_history(spark, path)
        if name == "daily_summary":
            return write_table(spark, marts.daily_summary(built["daily_forecast"]), name, f"{out_dir}/{name}")
        if name == "daily_snapshot":
            return write_table(spark, marts.daily_snapshot(built["daily_summary"], built["observation_history"]),
                               name, f"{out_dir}/{name}")
        if name == "daily_trends":
            return write_table(spark, marts.daily_trends(built["daily_summary"]), name, f"{out_dir}/{name}")
        return write_table(spark, marts.extreme_days(built["daily_summary"]), name, f"{out_dir}/{name}")

    for model in MODEL_ORDER:
        mine = [c for c in checks if c.model == model]
        if _ancestors(model) & failed_models:
            results.append((model, "model", "skipped", None))
            results += [(c.name, "check", "skipped", None) for c in mine]
            failed_models.add(model)
            continue
        built[model] = build(model)
        results.append((model, "model", "success", None))
        if mine:
            counts = {r["check"]: r["failures"] for r in check_failures(model, built[model], checks).collect()}
            for c in mine:
                n = int(counts[c.name])
                results.append((c.name, "check", "pass" if n == 0 else "fail", n))
                if n:
                    failed_models.add(model)
    run = spark.createDataFrame(results, RUN_SCHEMA)
    run.write.mode("overwrite").parquet(f"{out_dir}/run_results")
    return spark.read.parquet(f"{out_dir}/run_results")


def build_weather_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the dependency-ordered build into a fresh folder and returns the run results."""
    return build_weather_marts(spark, data_dir, new_work_path(spark, "weather_marts"))
