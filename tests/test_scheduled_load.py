"""Scheduled loads into stored marts: which day takes what, and repeats."""

import datetime as dt

from pyspark.sql import functions as F

from cirrus.functions.values import iso_date, utc_date
from cirrus.operators.commits import read_loads
from cirrus.plans import mart_loads, staging
from cirrus.sources.tables import read_table, scan_raw
from tests.support import bag


def test_loads_follow_successful_syncs(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    raw = scan_raw(spark, data_dir).withColumn("day", utc_date("_loaded_at"))
    # Only some of the connections count here, so that days without a load occur.
    syncs = read_table(spark, data_dir, "sync_jobs").where(F.pmod(F.xxhash64(utc_date("ended_at")), F.lit(3)) == 0)
    for name, table in (("weather_extracts", raw.drop("day")), ("sync_jobs", syncs)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    ran = {r["d"] for r in syncs.where("job_type = 'sync' and status = 'succeeded'").select(utc_date("ended_at").alias("d")).collect()} - {None}
    landed = {}
    for r in raw.select("day").collect():
        landed[r["day"]] = landed.get(r["day"], 0) + 1
    takes = {d: min((x for x in ran if x >= d), default=None) for d in landed}
    raw = raw.withColumnRenamed("day", "landed_on")
    observed = staging.current_observations(raw, lineage=True, carry=("landed_on",)).collect()
    forecast = staging.forecast_days(raw, carry=("landed_on",)).select("station_code", "landed_on", iso_date("forecast_date").alias("date")).distinct().collect()
    newest, newest_date, want = {}, {}, {}
    for day in sorted(ran | landed.keys()):
        mine = {d for d, t in takes.items() if t == day}
        history = {(r["station_code"], r["date_time"], r["extracted_at"]) for r in observed
                   if r["landed_on"] in mine and r["extracted_at"] > newest.get(r["station_code"], dt.datetime.min)}
        days = {(r["station_code"], r["date"]) for r in forecast
                if r["landed_on"] in mine and r["date"] is not None and r["date"] > newest_date.get(r["station_code"], dt.date.min)}
        for station, _, at in history:
            newest[station] = max(newest.get(station, at), at)
        for station, date in days:
            newest_date[station] = max(newest_date.get(station, date), date)
        waiting = sum(n for d, n in landed.items() if d <= day and (takes[d] is None or takes[d] > day))
        want[day] = ("loaded" if day in ran else "waiting", landed.get(day, 0), sum(landed[d] for d in mine), waiting, len(history), len(days))
    found = {r["day"]: tuple(r)[1:] for r in mart_loads.scheduled_load_job(spark, str(tmp_path)).collect()}
    assert {day: r[:6] for day, r in found.items()} == want
    assert {"loaded", "waiting"} == {r[0] for r in found.values()} and sum(r[6] for r in found.values()) > 0


def test_a_repeated_load_changes_nothing_and_each_goes_on_from_the_last(spark, data_root, tmp_path):
    raw = scan_raw(spark, f"{data_root}/odd").withColumn("load_day", utc_date("_loaded_at"))
    loads = [("a", raw.where("load_day < '2025-02-10'")), ("b", raw.where("load_day >= '2025-02-10' AND load_day < '2025-04-01'")), ("c", raw.where("load_day >= '2025-04-01'"))]
    names = ["observation_history", "daily_summary", "daily_snapshot", "daily_trends", "extreme_days"]

    def tables(store):
        return {name: bag(read_loads(spark, f"{store}/{name}").drop("extracted_month").collect()) for name in names}

    steps, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    for name, rows in [*loads[:2], loads[1], loads[2], loads[1]]:  # one load is repeated at once and again after a later one
        mart_loads.append_marts(spark, rows, steps, name)
    mart_loads.append_marts(spark, raw, whole, "all")
    assert tables(steps) == tables(whole)
