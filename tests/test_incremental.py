"""Incremental loads against brute-force replays that apply one load day at a time."""

import glob
import os

import duckdb
import pytest

from cirrus.plans import mart_loads, marts, model_jobs, staging
from cirrus.plans.reference_sql import reference_sql
from cirrus.sources.tables import scan_raw
from tests.support import bag


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        target = "raw_all" if name == "weather_extracts" else name
        con.execute(f"CREATE VIEW {target} AS SELECT * FROM read_parquet('{path}')")
    return con


def replay_history(data_dir):
    """Applies each UTC load day in order with the per-station cursor and keyed upsert."""
    con = _duck(data_dir)
    con.execute("CREATE VIEW weather_extracts AS SELECT * FROM raw_all")
    cur = con.execute(f"SELECT *, CAST(timezone('UTC', _loaded_at) AS DATE) AS load_day FROM ({reference_sql('current_observations_lineage')})")
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    target = {}
    for day in sorted({r["load_day"] for r in rows}):
        cursor = {}
        for (st, _, ext), _row in target.items():
            cursor[st] = max(cursor.get(st, ext), ext)
        winners = {}
        for r in rows:
            if r["load_day"] != day:
                continue
            st = r["station_code"]
            if st in cursor and not r["extracted_at"] > cursor[st]:
                continue
            key = (st, r["date_time"], r["extracted_at"])
            version = (r["_generation_id"], r["_loaded_at"], r["_raw_id"])
            if key not in winners or version > winners[key][0]:
                winners[key] = (version, r)
        for key, (_, r) in winners.items():
            target[key] = r
    out = ["station_code", "date_time", "extracted_at", "temperature", "humidity", "wind_speed", "sky_condition"]
    return [tuple(r[c] for c in out) for r in target.values()]


def replay_append_new(data_dir):
    """After each UTC load day, recomputes the summary over all landed rows and inserts dates
    later than the station's newest stored date."""
    con = _duck(data_dir)
    days = [r[0] for r in con.execute(
        "SELECT DISTINCT CAST(timezone('UTC', _loaded_at) AS DATE) FROM raw_all ORDER BY 1").fetchall()]
    sql = reference_sql("daily_summary")
    target, cursor = {}, {}
    for day in days:
        con.execute(f"CREATE OR REPLACE VIEW weather_extracts AS SELECT * FROM raw_all "
                    f"WHERE CAST(timezone('UTC', _loaded_at) AS DATE) <= DATE '{day}'")
        fresh = [r for r in con.execute(sql).fetchall() if r[0] not in cursor or r[1] > cursor[r[0]]]
        for r in fresh:
            target[(r[0], r[1])] = r
        for r in fresh:
            cursor[r[0]] = max(cursor.get(r[0], r[1]), r[1])
    return list(target.values())


@pytest.mark.parametrize("folder", ["odd"])
def test_history_restart_equals_uninterrupted_run(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    resumed = model_jobs.observation_history_restart_job(spark, data_dir).collect()
    assert bag(resumed) == bag(model_jobs.observation_history_job(spark, data_dir).collect())


def test_unwritten_history_equals_written_history(spark, data_root):
    data_dir = f"{data_root}/odd"
    written = model_jobs.observation_history_job(spark, data_dir).collect()
    assert bag(model_jobs.history_of(spark, data_dir).collect()) == bag(written)


def test_an_interrupted_load_stays_invisible_and_can_be_repeated(spark, data_root, tmp_path):
    from cirrus.operators.commits import read_loads, write_load

    path, rows = str(tmp_path / "t"), spark.range(5)
    assert read_loads(spark, path, rows.schema) is None
    write_load(rows, path, "a")
    write_load(rows, path, "b", commit=False)
    assert read_loads(spark, path, rows.schema).count() == 5
    before = read_loads(spark, path, rows.schema)
    write_load(rows.where("id < 2"), path, "b")
    write_load(rows.where("id < 3"), path, "a")
    assert sorted(r.id for r in read_loads(spark, path, rows.schema).collect()) == [0, 0, 1, 1, 2]
    assert before.count() == 5  # a reader keeps the version it opened
    write_load(rows.where("false"), path, "a")
    assert read_loads(spark, path, rows.schema).count() == 2


def test_replaced_rows_can_be_read_where_they_were_written_before_others_see_them(spark, tmp_path):
    from cirrus.operators.commits import commit_loads, read_loads
    from cirrus.operators.incremental import replace_rows

    path, schema = str(tmp_path / "t"), "station string, slice int, value int"
    first = spark.createDataFrame([("a", 0, 1), ("b", 0, 1), (None, 1, 1)], schema)
    replace_rows(first, first, path, ["station"], "slice")
    newer = spark.createDataFrame([("a", 0, 2)], schema)
    folders = replace_rows(newer, newer, path, ["station"], "slice", commit=False)
    assert bag(read_loads(spark, path, schema).collect()) == bag([("a", 0, 1), ("b", 0, 1), (None, 1, 1)])
    assert bag(read_loads(spark, path, schema, folders=folders).collect()) == bag([("a", 0, 2), ("b", 0, 1)])
    commit_loads(spark, path, folders)
    assert bag(read_loads(spark, path, schema).collect()) == bag([("a", 0, 2), ("b", 0, 1), (None, 1, 1)])


def test_restated_marts_equal_full_rebuild_and_repeat_changes_nothing(spark, data_root, tmp_path):
    raw, store = scan_raw(spark, f"{data_root}/odd"), str(tmp_path / "store")
    early = marts.utc_date("_loaded_at") < "2025-03-10"
    mart_loads.restate_marts(spark, raw.where(early), store, "early")
    changes = {r.mart: r for r in mart_loads.restate_marts(spark, raw.where(~early), store, "late").collect()}
    summary = marts.daily_summary(staging.daily_forecast(raw))
    want = {"daily_summary": summary, "daily_snapshot": marts.daily_snapshot(summary, model_jobs.history_of(spark, f"{data_root}/odd")),
            "daily_trends": marts.daily_trends(summary), "extreme_days": marts.extreme_days(summary)}
    for name, mart in want.items():
        stored = mart_loads.read_loads(spark, f"{store}/{name}", mart.schema)
        assert bag(stored.collect()) == bag(mart.collect()), name
        assert changes[name].stored == mart.count() and changes[name].inserted > 0
    station, rest = raw.where("municipio LIKE '%50000000%'"), str(tmp_path / "one")
    mart_loads.restate_marts(spark, raw, rest, "all")
    untouched = {r["mart"]: r for r in mart_loads.restate_marts(spark, station, rest, "one station again").collect()}
    assert all(r["inserted"] == r["removed"] == 0 and r["stored"] == changes[name].stored for name, r in untouched.items())
    again = mart_loads.restate_marts(spark, raw.where(~early), store, "late").collect()
    assert [(r.inserted, r.changed, r.removed) for r in again] == [(0, 0, 0)] * 4


def test_a_load_reads_its_documents_once_for_forecasts_and_once_for_observations(spark, data_root, tmp_path):
    raw, rows = scan_raw(spark, f"{data_root}/odd"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    mart_loads.restate_marts(spark, raw.mapInArrow(counted, raw.schema), str(tmp_path / "store"), "all")
    assert rows.value == 2 * raw.count()


def test_single_days_are_replaced_in_known_slices(spark, tmp_path):
    from cirrus.operators.commits import read_loads, visible_loads
    from cirrus.operators.incremental import replace_rows

    path, schema, key = str(tmp_path / "t"), "station string, day int, slice int, value int", ["station", "day"]
    first = spark.createDataFrame([("a", 1, 0, 1), ("a", 2, 0, 1), (None, 1, 0, 1), (None, 2, 0, 1), ("b", 1, 1, 1)], schema)
    replace_rows(first, first, path, key, "slice")
    touched = spark.createDataFrame([("a", 1, 0, 0), (None, 1, 0, 0), (None, 1, 0, 0), ("a", 2, 0, 0)], schema)
    slices = {"0": visible_loads(spark, path)["0"], "2": None}
    replace_rows(spark.createDataFrame([("a", 1, 0, 2), (None, 1, 0, 2)], schema), touched, path, key, "slice", slices=slices)
    assert bag(read_loads(spark, path, schema).collect()) == bag([("a", 1, 0, 2), (None, 1, 0, 2), (None, 2, 0, 1), ("b", 1, 1, 1)])


def replay_append_marts(data_dir):
    """Applies one load day at a time to four tables, each adding only dates after its own newest one."""
    con = _duck(data_dir)
    con.execute("CREATE VIEW weather_extracts AS SELECT * FROM raw_all")
    cur = con.execute(f"SELECT *, CAST(timezone('UTC', _loaded_at) AS DATE) AS load_day FROM ({reference_sql('current_observations_lineage')})")
    cols = [d[0] for d in cur.description]
    observed = [dict(zip(cols, r)) for r in cur.fetchall()]
    measures = ["avg_max_temp", "avg_min_temp", "avg_precipitation_prob", "max_uv_index"]
    summary, history, trends, snapshot, extremes = {}, {}, {}, {}, {}
    for day in sorted({r["load_day"] for r in observed}):
        newest = {}
        for st, _, at in history:
            newest[st] = max(newest.get(st, at), at)
        today = [r for r in observed if r["load_day"] == day and (r["station_code"] not in newest or r["extracted_at"] > newest[r["station_code"]])]
        for r in sorted(today, key=lambda r: (r["_generation_id"], r["_loaded_at"], r["_raw_id"])):
            history[r["station_code"], r["date_time"], r["extracted_at"]] = r
        con.execute(f"CREATE OR REPLACE VIEW weather_extracts AS SELECT * FROM raw_all WHERE CAST(timezone('UTC', _loaded_at) AS DATE) <= DATE '{day}'")
        cur = con.execute(reference_sql("daily_summary"))
        names = [d[0] for d in cur.description]
        whole = {(r[0], r[1]): dict(zip(names, r)) for r in cur.fetchall()}

        def later(table, keys):
            last = {}
            for st, date in table:
                last[st] = max(last.get(st, date), date)
            return sorted((k for k in keys if k[0] not in last or k[1] > last[k[0]]), key=lambda k: (k[0] or "", k[1]))

        summary |= {k: whole[k] for k in later(summary, whole)}
        for k in later(snapshot, summary):
            same = [r for (st, at, _), r in history.items() if st == k[0] and at is not None and at.date() == k[1]]
            best = max(same, key=lambda r: r["extracted_at"], default={})
            snapshot[k] = (best.get("temperature"), best.get("extracted_at"))
        previous = None
        for k in later(trends, summary):
            base = summary[previous] if previous and previous[0] == k[0] else dict.fromkeys(measures)
            trends[k] = tuple(None if base[m] is None or summary[k][m] is None else summary[k][m] - base[m] for m in measures)
            previous = k
        ranks = {}
        for st in {k[0] for k in summary}:
            mine = [k for k in summary if k[0] == st]
            for i, m in enumerate(measures):
                def place(k, m=m, sign=1 if m == "avg_min_temp" else -1):
                    return (sign * float("inf") if summary[k][m] is None else sign * float(summary[k][m]), k[1])
                for n, k in enumerate(sorted(mine, key=place), 1):
                    ranks.setdefault(k, [0] * 4)[i] = n
        extremes |= {k: tuple(ranks[k]) for k in later(extremes, [k for k in ranks if 1 in ranks[k]])}
    shown = ["last_updated", *measures, "weather_conditions"]
    return [(*k, *[row[c] for c in shown], *snapshot[k], *trends[k], *extremes.get(k, [None] * 4)) for k, row in summary.items()]


def _rounded(rows):
    return bag([tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in r) for r in rows])
