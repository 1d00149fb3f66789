"""Approximate, graph and report jobs against brute-force computations."""

import math
from collections import Counter

import pytest

from cirrus.plans import quality_jobs
from cirrus.sources.tables import scan_raw


def _km(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 3961 * math.asin(math.sqrt(h)) * 1.60934


def test_validation_splits_the_table_and_counts_reasons(spark, data_root, tmp_path):
    raw = scan_raw(spark, f"{data_root}/odd")
    verdicts = Counter(r.reason for r in quality_jobs.validate_extracts(spark, raw, str(tmp_path)).collect())
    assert {r.reason: r.n_rows for r in spark.read.parquet(f"{tmp_path}/reason_counts").collect()} == verdicts
    parts = {r.status: r["count"] for r in spark.read.parquet(f"{tmp_path}/extracts").groupBy("status").count().collect()}
    assert parts == {"clean": verdicts[None], "quarantine": verdicts.total() - verdicts[None]}


def test_build_skips_downstream_of_failed_checks(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    out = str(tmp_path / "marts")
    run = {r.node: r for r in quality_jobs.build_weather_marts(spark, data_dir, out).collect()}
    assert len(run) == 8 + 43
    failed = {c.model for c in quality_jobs.declared_checks() if run[c.name].status == "fail"}
    for model in quality_jobs.MODEL_ORDER:
        upstream_bad = any(up in failed or run[up].status == "skipped" for up in quality_jobs._ancestors(model))
        assert run[model].status == ("skipped" if upstream_bad else "success"), model
        written = (tmp_path / "marts" / model).exists()
        if model in quality_jobs.MARTS:
            assert written == (run[model].status == "success"), model
