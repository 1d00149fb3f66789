"""Weather alerts from a stream: any order and batching, with restarts, against plain Python."""

import random

from cirrus.functions.values import iso_date
from cirrus.plans import staging, stream_jobs
from cirrus.sources.tables import scan_raw
from cirrus.streaming import alerts, observations


def _plain(days):
    seen = {}
    for r in days:
        for hazard, value, warns in (("heat", r["max_temp"], lambda t: t >= 35), ("frost", r["min_temp"], lambda t: t <= 0)):
            if r["date"] is not None and value is not None:
                seen.setdefault((r["station_code"], r["date"], hazard), []).append((r["extracted_at"], value, warns(value)))
    found = {}
    for key, forecasts in seen.items():
        warned, last = [at for at, _, w in forecasts if w], max(at for at, _, _ in forecasts)
        if warned:
            values = [v for _, v, _ in forecasts]
            found[key] = min(warned), last, max(values) if key[2] == "heat" else min(values), any(w for at, _, w in forecasts if at == last)
    return found


def test_alerts_hold_in_any_order_and_are_raised_once(spark, data_root, tmp_path):
    raw = scan_raw(spark, f"{data_root}/odd")
    rows = raw.collect()
    random.Random(3).shuffle(rows)
    inbox, target, checkpoint = (str(tmp_path / n) for n in ("inbox", "alerts", "checkpoint"))
    size, raised = len(rows) // 6 + 1, []
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start:start + size], raw.schema).repartition(2).write.mode("append").parquet(inbox)
        if start // size % 2:  # every other time several files wait, and the stream starts again from its checkpoint
            alerts.stream_alerts(spark, observations.read_landed_stream(spark, inbox, max_files_per_trigger=1), target, checkpoint).awaitTermination()
            raised.append(alerts.raised_alerts(spark, target).count())
    want = _plain(staging.forecast_days(raw).withColumn("date", iso_date("forecast_date")).collect())
    assert {tuple(r)[:3]: tuple(r)[3:] for r in alerts.read_alerts(spark, target).collect()} == want
    keys = [tuple(r)[:3] for r in alerts.raised_alerts(spark, target).collect()]
    assert len(keys) == len(set(keys)) and set(keys) == want.keys() and 0 < raised[0] < raised[-1]
    job = stream_jobs.stream_weather_alerts_job(spark, f"{data_root}/odd")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in job.collect()} == want
