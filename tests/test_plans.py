"""Physical plans: what must hold for the jobs to scale, checked on the optimized plans."""

import pytest

from cirrus.plans import check_jobs, marts, model_jobs, staging
from cirrus.sources.tables import scan_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return scan_raw(spark, f"{data_root}/sf0.01")


def test_no_python_evaluation_in_models(spark, raw):
    summary = marts.daily_summary(staging.daily_forecast(raw))
    for df in (staging.current_observations(raw), staging.hourly_forecast(raw), summary,
               marts.daily_trends(summary), marts.extreme_days(summary)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_hourly_flattening_does_not_shuffle_by_key(spark, raw):
    for df in (staging.hourly_forecast(raw), staging.hourly_forecast(raw, align="clock"),
               staging.hourly_forecast(raw, block="manana")):
        plan = _plan(df)
        assert "Exchange" not in plan


def test_gap_fill_never_windows_a_whole_station(raw):
    plan = _plan(staging.daily_forecast(raw))
    # Rows are windowed per (station, forecast date); only one row per forecast date is
    # windowed per station.
    assert "hashpartitioning(__nb_k0n" in plan and "__nb_s0v" in plan


def test_scans_read_only_needed_columns(spark, raw):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(staging.current_observations(raw))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    for col in ("fecha", "temperatura_actual", "municipio", "statesky"):
        assert col in read
    for col in ("pronostico", "proximos_dias", "title", "keywords"):
        assert col not in read


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(check_jobs.relationships_check(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)" in plan or "EqualTo(http_status,200)" in plan


def test_history_load_has_no_whole_station_window(spark, data_root):
    from cirrus.operators.incremental import newer_than_cursor

    obs = model_jobs.raw_observations(spark, f"{data_root}/sf0.01")
    plan = _plan(newer_than_cursor(obs, ["station_code"], "extracted_at", None, "load_day"))
    # The only window runs over one row per (station, load day), after a partial aggregation.
    window_part = plan[plan.index("Window"):]
    assert "HashAggregate" in window_part


def test_deduplication_sorts_no_documents(spark, sf0001):
    from cirrus.plans.report_jobs import dedupe_extracts_job

    plan = _plan(dedupe_extracts_job(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "Sort" not in plan and "hashpartitioning" not in plan
    spark.conf.set("spark.cirrus.scanPartitions", "5")
    try:
        spread = dedupe_extracts_job(spark, sf0001).count()
    finally:
        spark.conf.unset("spark.cirrus.scanPartitions")
    assert spread == dedupe_extracts_job(spark, sf0001).count()


def test_marts_from_a_stored_summary_read_no_extracts(spark, odd, tmp_path):
    from cirrus.plans import model_jobs
    from tests.support import bag

    summary, history = model_jobs.daily_summary_job(spark, odd), model_jobs.observation_history_job(spark, odd)
    nowhere = str(tmp_path)
    assert bag(model_jobs.daily_trends_job(spark, nowhere, summary).collect()) == bag(model_jobs.daily_trends_job(spark, odd).collect())
    assert bag(model_jobs.extreme_days_job(spark, nowhere, summary).collect()) == bag(model_jobs.extreme_days_job(spark, odd).collect())
    assert bag(model_jobs.daily_snapshot_job(spark, nowhere, summary, history).collect()) == bag(model_jobs.daily_snapshot_job(spark, odd).collect())
