"""Jobs that look across stations, against plain Python that compares every station with every other."""

import datetime as dt
import random
from collections import defaultdict
from math import asin, cos, radians, sin, sqrt
from statistics import median

import pytest

from cirrus.operators.graph import nearest_points, proximity_groups

DAY = dt.timedelta(days=1)


def _km(a, b):
    (la, lo), (lb, lp) = [[radians(x) for x in p] for p in (a, b)]
    return 2 * 3961 * 1.60934 * asin(sqrt(sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((lp - lo) / 2) ** 2))


def _groups(nodes, linked):
    """Every node's smallest reachable node."""
    out = {}
    for start in sorted(nodes):
        open_nodes = [] if start in out else [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in out:
                out[node] = start
                open_nodes += [m for m in nodes if m not in out and linked(node, m)]
    return out


def _scattered(n, seed, size):
    rng = random.Random(seed)
    points = {i: (40 + rng.random() * size, -4 + rng.random() * size) for i in range(n)}
    return points | {n: points[0], n + 1: (-89.9, 10.0), n + 2: (-89.9, -170.0)}  # a shared place, and two beside a pole


@pytest.mark.parametrize("max_km", [15.0, 28.0, 60.0])
def test_groups_of_near_points(spark, max_km):
    places = _scattered(150, 3, 4.0)
    points = spark.createDataFrame([(i, *p, i % 2) for i, p in places.items()], "id long, lat double, lon double, side int")
    found = {r["id"]: r["component"] for r in proximity_groups(points, max_km).collect()}
    assert found == _groups(places, lambda a, b: _km(places[a], places[b]) <= max_km)
    links = spark.createDataFrame([(0, 1), (2, 151)], "src long, dst long")
    found = {r["id"]: r["component"] for r in proximity_groups(points, max_km, links, layer="side").collect()}
    assert found == _groups(places, lambda a, b: {a, b} in ({0, 1}, {2, 151}) or a % 2 == b % 2 and _km(places[a], places[b]) <= max_km)


def test_nearest_points(spark):
    places = _scattered(60, 5, 9.0)
    points = spark.createDataFrame([(i, *p) for i, p in places.items()], "id long, lat double, lon double")
    found = defaultdict(list)
    for r in nearest_points(points, 7).collect():
        found[r["id"]].append((r["km"], r["other"]))
    for i, place in places.items():
        assert [o for _, o in sorted(found[i])] == [o for _, o in sorted((_km(place, p), o) for o, p in places.items() if o != i)[:7]]
    assert nearest_points(points.where("id < 3"), 7).count() == 6 and nearest_points(points.limit(0), 7).count() == 0


def _estimates(readings, places):
    """Observed value, estimate and number of neighbours for each station and date."""
    by_date, want = defaultdict(dict), {}
    for station, date, value in readings:
        by_date[date][station] = value
    for date, seen in by_date.items():
        for s, (at, height) in places.items():
            near = sorted((_km(at, places[o][0]), o) for o in seen if o != s)[:5]
            values = [seen[o] + 0.0065 * (places[o][1] - height) for _, o in near]
            want[s, date] = seen.get(s), median(values) if len(values) > 2 else None, len(near)
    return want


def _same(found, want):
    rows = {(r["station_id"], r["date"]): (r["observed"], r["estimate"], r["n_neighbours"]) for r in found.collect()}
    assert rows.keys() == want.keys()
    for key, row in rows.items():
        assert row == pytest.approx(want[key], abs=1e-6), key
