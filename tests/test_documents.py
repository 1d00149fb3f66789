"""Walking documents of unknown depth against a recursive walk in plain Python."""

import json

import pytest
from pyspark.sql import functions as F

from cirrus.operators.documents import document_shapes
from cirrus.plans.quality_jobs import payload_shape_report_job
from cirrus.sources.tables import scan_raw

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _walk(value, path="$"):
    yield path, KINDS[type(value)]
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from _walk(inner, f"{path}.{key}")
    elif isinstance(value, list):
        for inner in value:
            yield from _walk(inner, f"{path}[]")


def _plain(rows, documents, seen):
    found = {}
    for r in rows:
        for c in documents:
            if r[c] is None:
                continue
            try:
                values = list(_walk(json.loads(r[c])))
            except ValueError:
                values = [("$", "malformed")]
            for key in set(values):
                n, times = found.setdefault((c, *key), ([], []))
                n.append(values.count(key))
                times.append(r[seen])
    return {(*key, sum(n), len(n), min(times), max(times)) for key, (n, times) in found.items()}


def test_shapes_of_odd_documents(spark):
    deep = "[" * 40 + "1" + "]" * 40
    texts = [None, "", " ", "null", "1 2", "[1] [2]", "1],[2", '1,"a":2', "{} x", "[1,]", '{"a":{"B":[1,"x",null,{"b":true}]},"A":[]}', deep, '{"a.b":1.5,"":{}}', "true", '"s"']
    table = spark.createDataFrame([(t, texts[-i], i) for i, t in enumerate(texts)], "one string, path string, at long")
    found = {tuple(r) for r in document_shapes(table, ["one", "path"], "at").collect()}
    assert found == _plain(table.collect(), ["one", "path"], "at")
    assert document_shapes(table.where("false"), ["one"], "at").count() == 0


def test_shapes_are_counted_in_one_pass(spark):
    deep = '{"a":' * 60 + "1" + "}" * 60
    table = spark.createDataFrame([(deep, 1), ('{"a":1,"a":2}', 2), ("NaN", 3), ("9" * 5000, None)], "one string, at long")
    shapes = document_shapes(table, ["one"], "at")
    assert not shapes.inputFiles()  # nothing is stored on the way
    found = {r[1:3]: r[3:] for r in shapes.collect()}
    assert len(found) == 63 and found["$" + ".a" * 60, "number"] == (1, 1, 1, 1)
    assert found["$", "malformed"] == (2, 2, 2, 3) and found["$", "number"] == (1, 1, None, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shapes_of_landed_documents(spark, data_root, folder):
    report = payload_shape_report_job(spark, f"{data_root}/{folder}")
    documents = [r[0] for r in report.select("document").distinct().collect()]
    assert len(documents) == 8
    rows = scan_raw(spark, f"{data_root}/{folder}").select(*documents, F.col("_extracted_at")).collect()
    assert {tuple(r) for r in report.collect()} == _plain(rows, documents, "_extracted_at")
