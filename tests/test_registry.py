"""Registry refresh and province report against plain Python over the same extracts."""

import json
import unicodedata

import pytest
from pyspark.sql import functions as F

from cirrus.plans import registry_jobs, staging
from cirrus.sources.tables import STATIONS, read_table, scan_raw


def _kept(spark, data_dir):
    """The raw row that counts for every station and extraction time."""
    best = {}
    for r in scan_raw(spark, data_dir).collect():
        code = json.loads(r["municipio"]).get("codigoine")
        key, version = (code, r["_extracted_at"]), (r["_generation_id"], r["_loaded_at"], r["_raw_id"])
        if code is not None and (key not in best or version > best[key][0]):
            best[key] = version, r
    return {key: r for key, (_, r) in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registry_refresh(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    newest = {}
    for (code, at), row in _kept(spark, data_dir).items():
        if code not in newest or at > newest[code][0]:
            newest[code] = at, json.loads(row["municipio"])
    fields = ["name", "province", "latitude", "longitude", "altitude_m", "population"]
    sources = ["nombre", "provincia", "latitud", "longitud", "altitud", "poblacion"]

    def usable(place, field, source):
        text = place.get(source)
        text = text if text is None or isinstance(text, str) else json.dumps(text)
        try:
            return None if text is None or not text.strip() else text if field in ("name", "province") else float(text) if "tude" in field and field != "altitude_m" else int(text)
        except ValueError:
            return None

    want, matched = [], set()
    for s in read_table(spark, data_dir, "stations").collect():
        place = newest.get(s["ine_code"], (None, None))[1]
        new = [s[f] if place is None or usable(place, f, x) is None else usable(place, f, x) for f, x in zip(fields, sources)]
        status = "unseen" if place is None else "unchanged" if new == [s[f] for f in fields] else "changed"
        want.append((s["station_id"], s["ine_code"], *new, status))
        matched.add(s["ine_code"])
    want += [(None, code, *[usable(p, f, x) for f, x in zip(fields, sources)], "new") for code, (_, p) in newest.items() if code not in matched]
    found = registry_jobs.station_registry_refresh_job(spark, data_dir)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    again = registry_jobs.refresh_registry(found, registry_jobs.newest_places(scan_raw(spark, data_dir)))
    assert set(r["status"] for r in again.select("status").distinct().collect()) <= {"unchanged", "unseen"}


def test_unusable_place_values_keep_the_registry(spark):
    # Places made up for the test.
    places = [("1", {"nombre": "  ", "latitud": "x", "altitud": "12.5", "poblacion": " 70 "}), ("2", {"nombre": "Nova ", "longitud": "-.5", "altitud": "99999999999"})]
    raw = spark.createDataFrame([(json.dumps({"codigoine": c} | p), i) for i, (c, p) in enumerate(places)], "municipio string, n int").select(
        "municipio", F.timestamp_seconds("n").alias("_extracted_at"), F.lit(1).alias("_generation_id"), F.timestamp_seconds("n").alias("_loaded_at"), F.lit("r").alias("_raw_id"))
    row = dict(station_id=7, ine_code="1", name="Old", latitude=1.5, altitude_m=3, population=5)
    stations = spark.createDataFrame([tuple(row.get(f) for f in STATIONS.names)], STATIONS)
    found = {r["ine_code"]: tuple(r) for r in registry_jobs.refresh_registry(stations, registry_jobs.newest_places(raw)).collect()}
    assert found == {"1": (7, "1", "Old", None, 1.5, None, 3, 70, "changed"), "2": (None, "2", "Nova ", None, None, -0.5, None, None, "new")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_province_months(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    kept = {r["_raw_id"]: json.loads(r["municipio"]).get("provincia") for r in _kept(spark, data_dir).values()}
    raw = scan_raw(spark, data_dir).dropDuplicates(["_raw_id"])
    groups = {}
    for r in staging.current_observations(raw, lineage=True).collect():
        if r["_raw_id"] in kept and r["date_time"] is not None and r["temperature"] is not None:
            province = unicodedata.normalize("NFC", kept[r["_raw_id"]] or "").strip().lower()
            for key in (("month", province, r["date_time"].date().replace(day=1)), ("province", province, None), ("all", None, None)):
                groups.setdefault(key, []).append((r["temperature"], r["station_code"]))
    found = {tuple(r)[:3]: r for r in registry_jobs.province_month_report_job(spark, data_dir).collect()}
    assert found.keys() == groups.keys()
    for key, seen in groups.items():
        temps, r = [t for t, _ in seen], found[key]
        assert (r["n_stations"], r["n_observations"], r["min_temp"], r["max_temp"]) == (len({s for _, s in seen}), len(seen), min(temps), max(temps))
        assert r["mean_temp"] == pytest.approx(float(sum(temps)) / len(temps)) and r["hottest_station"] == min(s for t, s in seen if t == max(temps))


def test_provinces_written_differently_are_one(spark):
    names = ["Ávila", "ÁVILA ", " ávila", None, "", "Jaén"]
    rows = spark.createDataFrame([(f"s{i}", n, "2025-01-05", 10.0 + i) for i, n in enumerate(names)], "station_code string, province string, d string, t double").select(
        "station_code", "province", F.col("d").cast("timestamp_ntz").alias("date_time"), F.col("t").cast("decimal(4,1)").alias("temperature"))
    found = registry_jobs.province_months(rows).where("level = 'province'").collect()
    assert {r["province"]: (r["n_observations"], r["hottest_station"]) for r in found} == {"ávila": (3, "s2"), "": (2, "s4"), "jaén": (1, "s5")}
