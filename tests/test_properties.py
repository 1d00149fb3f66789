"""Properties on random inputs: the two-level fill equals a plain scan of each series, known
values are kept, stations never affect each other, and reloading history changes nothing."""

import datetime as dt
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cirrus.operators.windows import fill_gaps

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["d1", "d2", "d3", "d4", None]),
              st.integers(0, 3), st.one_of(st.none(), st.integers(0, 100)), st.one_of(st.none(), st.sampled_from(["x", "y"]))),
    min_size=1, max_size=25)


def _scan(rows):
    """Nearest known values by a plain ordered scan of each station's rows."""
    def order(r):
        return (r[1] is not None, r[1] or "", r[2], r[5])
    out = {}
    for station in {r[0] for r in rows}:
        series = sorted([r for r in rows if r[0] == station], key=order)
        for i, r in enumerate(series):
            before = [s for s in series[:i] if s[3] is not None]
            after = [s for s in series[i + 1:] if s[3] is not None]
            sky_before = [s for s in series[:i] if s[4] is not None]
            if r[3] is not None:
                v = Decimal(r[3])
            elif before and after:
                v = (Decimal(before[-1][3]) + Decimal(after[0][3])) / 2
            else:
                v = Decimal(0)
            sky = r[4] if r[4] is not None else (sky_before[-1][4] if sky_before else None)
            out[r[5]] = (v, sky)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_two_level_fill_equals_plain_scan(spark, rows):
    rows = [(*r, i) for i, r in enumerate(rows)]  # a unique id orders ties like position + raw id
    df = spark.createDataFrame(rows, "st string, d string, o int, v int, sky string, id int")
    got = fill_gaps(df, {"v": "decimal(19,1)"}, ["sky"], keys=["st"], segment="d", order_by=["o", "id"]).collect()
    want = _scan(rows)
    assert {r.id: (r.v, r.sky) for r in got} == want


def test_filling_only_changed_dates_equals_filling_all(spark):
    from cirrus.plans import staging
    from cirrus.plans.mart_loads import restated_dates
    from tests.support import bag

    rng, loads = random.Random(4), ([], [], [])
    for n in range(2500):
        load = rng.choice((0, 0, 0, 0, 0, 1, 1, 1, 1, 2))
        day = rng.choice([None, "soon", *[f"2025-01-{d:02}" for d in range(1, 25)]])
        known = [Decimal(rng.randrange(100)) if rng.random() < 0.4 else None for _ in range(2)]
        loads[load].append((rng.choice([None, *[f"s{i}" for i in range(40)]]), dt.datetime(2025, 1, 1, rng.randrange(9)), f"r{n}", rng.randrange(3), day, *[Decimal(n)] * 4,
                            known[0], rng.choice([None, None, "rain", "sun"]), known[1]))
    columns = ("station_code string, extracted_at timestamp, _raw_id string, position int, forecast_date string, max_temp decimal(9,1), min_temp decimal(9,1), "
               "max_humidity decimal(9,1), min_humidity decimal(9,1), precipitation_probability decimal(19,1), sky_condition string, uv_index decimal(19,1)")
    first, second, third = (spark.createDataFrame(rows, columns) for rows in loads)
    before = staging.known_values(second, staging.known_values(first))
    known = staging.known_values(third, before)
    everything = first.union(second).union(third)
    assert bag(known.collect()) == bag(staging.known_values(everything).collect()) == bag(staging.known_values(third, known).collect())

    again = {(r["station_code"], str(r["date"])) for r in restated_dates(third, before, known).collect()}
    full, old = staging.fill_forecast_days(everything).collect(), staging.fill_forecast_days(first.union(second)).collect()
    part = spark.createDataFrame([r for rows in loads for r in rows if (r[0], r[4]) in again], columns)
    assert bag(staging.fill_forecast_days(part, known=known).collect()) == bag(r for r in full if (r["station_code"], r["forecast_date"]) in again)
    rest = [[r for r in rows if (r["station_code"], r["forecast_date"]) not in again and r["forecast_date"] not in (None, "soon")] for rows in (full, old)]
    assert bag(rest[0]) == bag(rest[1]) and len(rest[0]) > 300


def test_reloading_history_is_a_no_op(spark, data_root):
    from cirrus.plans import marts, model_jobs
    from cirrus.session import new_work_path
    from tests.support import bag

    obs = model_jobs.raw_observations(spark, f"{data_root}/odd")
    target = new_work_path(spark, "history")
    marts.load_observation_history(spark, obs, target, batch="load_day")
    first = bag(marts.read_history(spark, target).collect())
    marts.load_observation_history(spark, obs, target, batch="load_day")
    assert bag(marts.read_history(spark, target).collect()) == first
