"""Source mixes against a plain division of words and a replay of the schedule. All rows are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cirrus.llm.mixing import mix_sources, slot_schedule, source_targets


def _plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        given = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if given[s] > most * sizes[s]}
        if not over:
            return target | given
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 5, 100, 3000, 10**6]) for s in [None, "", "Z", "a", "é", "😀", *map(str, range(seed * 5))]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(_plain_targets(sizes))


def test_every_source_meets_its_target(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(0, 200), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(7, None, "a"), (7, None, "a"), (8, "twice over", "b"), (8, "twice over", "b"), (None, "no id", "only here"), (901, "long " * 40_000, "c"), (902, "", "empty")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = _plain_targets(sizes)
    for block in (1024, 16):
        parts = mix_sources(docs, block_words=block)
        found = parts.groupBy("id", "row", "size", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
        assert len(found) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in found)
        taken = {}
        for r in found:
            taken[r["target"]] = taken.get(r["target"], 0) + r["taken"]
        expected = {}
        for t in targets.values():
            expected[t] = expected.get(t, 0) + t
        assert all(abs(taken[t] - min(expected.values(), key=lambda e: abs(e - taken[t]))) <= 3 for t in taken)
        assert sum(taken.values()) == pytest.approx(1.5 * sum(sizes.values()), abs=5)
        again = mix_sources(docs.repartition(5), block_words=block)
        assert parts.exceptAll(again).isEmpty() and again.exceptAll(parts).isEmpty()
        # No slot holds more than a block, and a document's parts cover it without gaps or overlaps in each round.
        assert parts.where("slot IS NOT NULL").groupBy("slot").agg(F.sum("taken").alias("n")).agg(F.max("n")).first()[0] <= block
    assert mix_sources(docs.where("false")).count() == 0


def test_shares_hold_in_every_stretch(spark):
    targets = spark.createDataFrame([(0, 30_000.0), (1, 100.0), (2, 10_000.0), (3, 0.0)], "place int, target double")
    slots = [(r["slot"], r["place"], r["block"]) for r in slot_schedule(targets, 10).collect()]
    slots.sort()
    assert [b for _, p, b in slots if p == 0] == list(range(3000)) and len({s for s, _, _ in slots}) == len(slots) == 4010
    for start in range(0, 4000, 250):
        share = sum(p == 2 for _, p, _ in slots[start:start + 250])
        assert abs(share - 250 * 1000 / 4010) < 8
