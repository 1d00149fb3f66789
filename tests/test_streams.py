"""Streams fed in several micro-batches with a restart in between end equal to the batch result."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cirrus.plans import marts, staging
from cirrus.sources.tables import read_table
from cirrus.streaming import observations, requests
from tests.support import bag


def _split(spark, data_dir, name, order_col, parts, tmp_path):
    """The table written as ``parts`` files, each holding a contiguous range of ``order_col``."""
    out = str(tmp_path / f"{name}-parts")
    read_table(spark, data_dir, name).repartitionByRange(parts, order_col).write.parquet(out)
    return sorted(glob.glob(os.path.join(out, "part-*.parquet")))


def _arrive(files, inbox):
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        shutil.copy(f, inbox)


@pytest.fixture
def landed_parts(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    return data_dir, _split(spark, data_dir, "weather_extracts", "_loaded_at", 4, tmp_path)


def test_stream_observations_restart_equals_batch(spark, landed_parts, tmp_path):
    data_dir, files = landed_parts
    inbox, target, ckpt = str(tmp_path / "inbox"), str(tmp_path / "history"), str(tmp_path / "ckpt")
    for chunk in (files[:2], files[2:]):
        _arrive(chunk, inbox)
        stream = observations.read_landed_stream(spark, inbox, max_files_per_trigger=1)
        observations.stream_observations(spark, stream, target, ckpt).awaitTermination()
    got = marts.read_merged_history(spark, target)
    obs = staging.current_observations(read_table(spark, data_dir, "weather_extracts"), lineage=True)
    want = marts.history_rows(obs).select(*marts.HISTORY_COLUMNS)
    assert bag(got.collect()) == bag(want.collect())


def test_stream_dedup_emits_each_record_id_once(spark, landed_parts, tmp_path):
    data_dir, files = landed_parts
    inbox, sink, ckpt = str(tmp_path / "inbox"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for chunk in (files[:1], files[1:3], files[3:]):
        _arrive(chunk, inbox)
        stream = observations.read_landed_stream(spark, inbox, max_files_per_trigger=1)
        requests.dedup_by_record_id(stream, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    raw = read_table(spark, data_dir, "weather_extracts")
    assert got.count() == raw.select("_raw_id").distinct().count()
    assert bag(got.collect()) == bag(raw.dropDuplicates(["_raw_id"]).collect())


def test_stream_status_windows_equal_batch_counts(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    files = _split(spark, data_dir, "fetch_log", "fetch_id", 3, tmp_path)
    inbox, target, ckpt = str(tmp_path / "inbox"), str(tmp_path / "windows"), str(tmp_path / "ckpt")
    for chunk in (files[:2], files[2:]):
        _arrive(chunk, inbox)
        stream = requests.read_request_stream(spark, inbox, max_files_per_trigger=1)
        requests.hourly_status_counts(stream, target, ckpt).awaitTermination()
    got = requests.read_status_counts(spark, target)
    log = read_table(spark, data_dir, "fetch_log")
    want = log.groupBy(F.date_trunc("hour", "requested_at").alias("window_start"),
                       requests.status_class(F.col("http_status")).alias("status_class")).agg(F.count(F.lit(1)).alias("n"))
    assert bag(got.collect()) == bag(want.collect())


def test_status_windows_are_stored_by_month_and_go_on_from_a_table_kept_by_day(spark, tmp_path):
    from cirrus.operators.commits import visible_loads
    from cirrus.operators.incremental import upsert

    target, inbox = str(tmp_path / "windows"), str(tmp_path / "inbox")
    old = spark.sql("""SELECT timestamp'2025-03-01 05:00:00' AS window_start, '2xx' AS status_class, 4L AS n, date'2025-03-01' AS window_day
                       UNION ALL SELECT timestamp'2025-03-09 07:00:00', 'timeout', 2L, date'2025-03-09'""")
    upsert(old, target, ["window_start", "status_class"], "window_day")
    log = spark.sql("SELECT id AS fetch_id, timestamp'2025-03-10 00:30:00' + make_interval(0, 0, 0, id) AS requested_at, 200 AS http_status FROM range(40)")
    log.write.parquet(inbox)
    requests.hourly_status_counts(requests.read_request_stream(spark, inbox), target, str(tmp_path / "ckpt")).awaitTermination()
    assert set(visible_loads(spark, target)) == {"2025-03", "2025-04"}
    got = {(str(r.window_start), r.status_class): r.n for r in requests.read_status_counts(spark, target).collect()}
    assert len(got) == 42 and got["2025-03-01 05:00:00", "2xx"] == 4 and got["2025-03-09 07:00:00", "timeout"] == 2


def test_stream_marts_equal_full_rebuild(spark, landed_parts, tmp_path):
    data_dir, files = landed_parts
    inbox = str(tmp_path / "inbox")
    targets = {n: str(tmp_path / n) for n in
               ("landed", "history", "daily_summary", "daily_snapshot", "daily_trends", "extreme_days")}
    for chunk in (files[:2], files[2:]):
        _arrive(chunk, inbox)
        stream = observations.read_landed_stream(spark, inbox, max_files_per_trigger=1)
        observations.stream_marts(spark, stream, targets, str(tmp_path / "ckpt")).awaitTermination()
    raw = read_table(spark, data_dir, "weather_extracts")
    summary = marts.daily_summary(staging.daily_forecast(raw))
    history = marts.read_merged_history(spark, targets["history"])
    expected = {
        "daily_summary": summary,
        "daily_snapshot": marts.daily_snapshot(summary, history),
        "daily_trends": marts.daily_trends(summary),
        "extreme_days": marts.extreme_days(summary),
    }
    for name, want in expected.items():
        got = observations.read_mart(spark, targets[name], want.columns)
        assert bag(got.collect()) == bag(want.collect()), name


def test_history_difference_is_the_late_rows(spark, data_root):
    from cirrus.plans import model_jobs, stream_jobs

    data_dir = f"{data_root}/odd"
    cols = marts.HISTORY_COLUMNS
    diff = stream_jobs.history_symmetric_diff_job(spark, data_dir).collect()
    cursor = {tuple(r) for r in model_jobs.observation_history_job(spark, data_dir).select(*cols).collect()}
    streamed = {tuple(r) for r in stream_jobs.stream_observations_job(spark, data_dir).select(*cols).collect()}
    assert {tuple(r)[1:] for r in diff if r.side == "a"} == cursor - streamed
    assert {tuple(r)[1:] for r in diff if r.side == "b"} == streamed - cursor
    assert cursor <= streamed   # the stream keeps every key the cursor load keeps, plus late rows


def test_stream_marts_tolerate_batches_without_forecasts(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    raw = read_table(spark, data_dir, "weather_extracts")
    inbox = str(tmp_path / "inbox")
    targets = {n: str(tmp_path / n) for n in
               ("landed", "history", "daily_summary", "daily_snapshot", "daily_trends", "extreme_days")}
    raw.limit(3).withColumn("proximos_dias", F.lit(None).cast("string")).write.parquet(inbox)
    stream = observations.read_landed_stream(spark, inbox)
    observations.stream_marts(spark, stream, targets, str(tmp_path / "ckpt")).awaitTermination()
    assert marts.read_merged_history(spark, targets["history"]).count() > 0


def test_stream_jobs_read_tables_stored_as_folders(spark, data_root, tmp_path):
    from cirrus.plans import stream_jobs

    for name in ("weather_extracts", "fetch_log"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (stream_jobs.stream_dedup_extracts_job, stream_jobs.stream_fetch_status_windows_job, stream_jobs.stream_observations_job):
        one, many = job(spark, f"{data_root}/sf0.001"), job(spark, str(tmp_path))
        assert one.count() == many.count() > 0


def test_a_stop_while_replacing_rows_loses_none(spark, tmp_path):
    from cirrus.operators.commits import read_loads
    from cirrus.operators.incremental import replace_rows, upsert

    def table(*rows):
        return spark.createDataFrame(rows, "k string, slice int, v int")

    path = str(tmp_path / "t")
    upsert(table(("a", 1, 1), ("b", 1, 2), ("c", 2, 3), (None, 3, 4)), path, ["k"], "slice")
    upsert(table(("a", 1, 10), ("d", 2, 11), (None, 3, 12)), path, ["k"], "slice", commit=False)
    # The job died after it had written only some of the slices.
    stray = sorted(glob.glob(f"{path}/rows/attempt=*-1"), key=os.path.getmtime)[-1]
    shutil.move(stray, str(tmp_path / "lost"))
    assert sorted(r["v"] for r in read_loads(spark, path, "v int").collect()) == [1, 2, 3, 4]
    upsert(table(("a", 1, 10), ("d", 2, 11), (None, 3, 12)), path, ["k"], "slice")
    assert sorted(r["v"] for r in read_loads(spark, path, "v int").collect()) == [2, 3, 10, 11, 12]
    replace_rows(table(("b", 1, 7)), table(("a", 1, 0), ("b", 1, 0), (None, 3, 0)), path, ["k"], "slice")
    assert sorted(r["v"] for r in read_loads(spark, path, "v int").collect()) == [3, 7, 11]


def test_merging_loads_changes_nothing_for_readers(spark, data_root, tmp_path):
    raw = read_table(spark, f"{data_root}/odd", "weather_extracts")
    observed, path = staging.current_observations(raw, lineage=True), str(tmp_path / "history")
    assert marts.compact_history(spark, path).count() == 0
    for part in range(5):
        marts.add_observations(observed.where(F.pmod(F.xxhash64("_raw_id"), F.lit(5)) == part), path, f"batch-{part}")
    want = bag(marts.read_merged_history(spark, path).collect())
    first = marts.compact_history(spark, path).collect()
    assert max(r["loads_before"] for r in first) == 5 and all(r["loads_after"] == 1 for r in first)
    stored = marts.read_loads(spark, path, marts.HISTORY_SCHEMA)
    assert bag(marts.read_merged_history(spark, path).collect()) == want and stored.count() == sum(want.values()) == sum(r["rows_after"] for r in first)
    files = set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    again = marts.compact_history(spark, path).collect()
    assert [(r["month"], r["rows_before"], r["rows_after"]) for r in again] == [(r["month"], r["rows_after"], r["rows_after"]) for r in first]
    assert set(glob.glob(f"{path}/**/*.parquet", recursive=True)) == files
    marts.add_observations(observed.limit(3), path, "late")
    assert bag(marts.read_merged_history(spark, path).collect()) == want


def test_many_small_loads_stay_few(spark, tmp_path):
    from cirrus.operators.commits import merge_loads, read_loads, visible_loads, write_load

    path, rows = str(tmp_path / "t"), spark.range(1)
    for n in range(15):
        write_load(rows.select((F.col("id") + n).alias("id")), path, f"batch-{n}")
        merge_loads(spark, path, rows.schema, keep=f"batch-{n}", most=3)
        assert len(visible_loads(spark, path)) <= 8 and f"batch-{n}" in visible_loads(spark, path)
        write_load(rows.select((F.col("id") + n).alias("id")), path, f"batch-{n}")  # the batch is repeated after a stop
    assert sorted(r["id"] for r in read_loads(spark, path, rows.schema).collect()) == list(range(15))
