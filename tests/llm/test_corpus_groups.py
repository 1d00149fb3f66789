"""Operators that compare or combine rows, against brute force on small tables. All rows are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from cirrus.llm.packing import fill_patterns, pack_documents
from cirrus.llm.repeated_passages import drop_repeated_passages, remove_repeated_passages
from cirrus.llm.simhash import close_links, drop_near_duplicates, near_duplicate_groups
from cirrus.llm.vectors import near_duplicate_vectors
from cirrus.operators.graph import link_labels

WORDS = [f"w{i}" for i in range(400)]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 3) for i, t in rows], "doc_id long, text string, hash string, n_removed int")


def _reachable(ids, linked):
    """Smallest id reachable from each id, by repeated relaxation."""
    best = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            if best[a] != low or best[b] != low:
                best[a] = best[b] = low
                changed = True
    return best


def _variants(rng, count):
    base = [rng.choice(WORDS) for _ in range(300)]
    for _ in range(count):
        words = list(base)
        words[rng.randrange(300)] = rng.choice(WORDS)
        yield " ".join(words)


def test_fingerprints_and_groups(spark):
    rng = random.Random(5)
    texts = [*_variants(rng, 25), *[" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 40))) for _ in range(40)], "A b C d e", "a B c D\te ", None, "", "one", "É b"]
    rows = list(enumerate(texts)) + [(3, texts[3])]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in rows}
    best = _reachable(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    for dense in (2000, 2):
        found = near_duplicate_groups(_docs(spark, rows), dense=dense).collect()
        assert len(found) == len(rows)
        assert {r["id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {i: (prints[i], best[i]) for i in prints}
    kept = drop_near_duplicates(_docs(spark, [*rows, (None, "one")]))
    assert {r["doc_id"] for r in kept.collect()} == {i for i in prints if best[i] == i} | {None}


@pytest.mark.parametrize("max_bits,segments,dense", [(4, 3, 2000), (3, 2, 1), (5, 4, 3), (0, 3, 2000)])
def test_close_links_find_every_group(spark, max_bits, segments, dense):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(3):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    best = _reachable(signed, [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits])
    found = {r["id"]: r["component"] for r in link_labels(close_links(
        spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits, segments, dense)).collect()}
    assert {p: found.get(p, p) for p in signed} == best


def test_lookups_are_never_broadcast(spark):
    plan = close_links(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")))._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    assert sum("Generate" in line for line in plan) >= 4
    for i, line in enumerate(plan):
        if "BroadcastExchange" in line:
            inside = next((j for j in range(i + 1, len(plan)) if depth[j] <= depth[i]), len(plan))
            assert not any("Generate" in below for below in plan[i:inside])


def test_repeated_passages(spark):
    rng = random.Random(8)
    shared = [rng.choice(WORDS) for _ in range(30)]
    rows = []
    for i in range(40):
        own = [[rng.choice(WORDS) for _ in range(rng.randrange(0, 12))] for _ in range(3)]
        cut = rng.randrange(0, 20)
        rows.append((i * 3, " ".join(own[0] + shared[cut:cut + rng.randrange(5, 14)] + own[1] + shared[:rng.randrange(0, 14)] + own[2])))
    rows += [(200, rows[4][1]), (201, rows[4][1]), (202, "a b c"), (203, "a b c"), (300, None), (301, ""), (302, " \n ")]
    window, seen, expected = 10, {}, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            seen.setdefault(tuple(w[k:k + window]), i)
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] < i for j in range(k, k + window)}
        expected[i] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    found = remove_repeated_passages(_docs(spark, rows), window=window).collect()
    assert {r["id"]: (r["n_words"], r["n_removed"], (r["text"] or "").split()) for r in found} == expected
    # Rows without an id, and rows that repeat one, do not empty each other.
    again = [(1, rows[4][1]), (1, rows[4][1]), (None, rows[4][1]), (None, rows[4][1])]
    assert {r["n_removed"] for r in remove_repeated_passages(_docs(spark, again), window=window).collect()} == {0}
    left = drop_repeated_passages(_docs(spark, rows), window=window)
    assert left.columns == ["doc_id", "text", "hash", "n_removed"]
    assert {r["doc_id"] for r in left.collect()} == {i for i, (n, gone, _) in expected.items() if n == 0 or gone < n}


def test_vectors(spark):
    rng = np.random.default_rng(3)
    rows = []
    for centre in rng.standard_normal((6, 16)):
        rows += [(len(rows) + k, (centre + 0.02 * rng.standard_normal(16)).tolist(), k % 2) for k in range(14)]
    rows += [(100, rows[0][1], 0), (101, rows[0][1], None), (102, None, 0), (103, [0.0] * 16, 0), (104, [None] + [1.0] * 15, 0), (105, [float("nan")] * 16, 0), (106, [1e300] * 16, 1)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 101}
    label = {i: x for i, _, x in rows}
    linked = [(a, b) for a in units for b in units if a < b and label[a] == label[b] and units[a] @ units[b] >= 0.98]
    best = _reachable(label, linked)
    table = spark.createDataFrame([(i, v, x, 0) for i, v, x in rows], "vec_id long, embedding array<double>, label int, keys int")
    for block in (512, 3):
        found = near_duplicate_vectors(table, block=block).collect()
        assert {r["id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (sum(i in p for p in linked), best[i]) for i in label}


def test_small_buckets_of_vectors_are_compared_together(spark, monkeypatch):
    calls, apply = spark.sparkContext.accumulator(0), GroupedData.applyInArrow

    def counted(groups, compare, schema):
        def one(rows):
            calls.add(1)
            return compare(rows)
        return apply(groups, one, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    rng = np.random.default_rng(5)
    rows = [(2 * n + k, (centre + 0.001 * k).tolist(), n % 3) for n, centre in enumerate(rng.standard_normal((150, 32))) for k in (0, 1)]
    rows += [rows[0], (301, rows[4][1], None)]  # one row comes twice, one has no label
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r["id"], r["n_links"], r["component_id"]) for r in found) == sorted(
        [(i, 2 if i < 2 else 1, i - i % 2) for i in range(300)] + [(0, 2, 0), (301, 0, 301)])
    assert calls.value < 150


def test_packing_places_every_token_once(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randrange(0, 90)))) for i in range(150)] + [(7, "twice"), (None, None), (500, "a" * 9000)]
    capacity = 64
    found = pack_documents(_docs(spark, rows).repartition(5), capacity=capacity).collect()
    bins = {}
    for r in found:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"] and (r["piece"] == 0 or r["length"] == capacity)
    for places in bins.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    total = sum(r["length"] for r in found)
    assert len(bins) <= 1.01 * total / capacity + 1
    assert pack_documents(_docs(spark, rows).where("false")).count() == 0


def test_patterns_use_every_piece():
    counts = {5: 3, 7: 10_000_000, 3: 2, 10: 1}
    patterns = fill_patterns(counts, 10)
    assert {k: sum(t * p.count(k) for t, p in patterns) for k in counts} == counts
    assert all(sum(p) <= 10 for _, p in patterns) and len(patterns) < 8
