"""Counting what JSON documents of unknown shape and depth hold."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
MALFORMED = [("$", "malformed")]


def _members(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("repeated key")
    return members


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers of any length are numbers; their values are not needed.
_PARSER = json.JSONDecoder(object_pairs_hook=_members, parse_int=float, parse_constant=_no_constant)


def value_shapes(text: str) -> list[tuple[str, str]]:
    """Path and kind of every value in a JSON text, or '$' and 'malformed' if it is not one whole JSON value.

    An object that repeats a key is not accepted, nor is a text nested more deeply than the parser can follow.
    """
    try:
        waiting = [("$", _PARSER.decode(text))]
    except (ValueError, RecursionError):
        return MALFORMED
    found = []
    while waiting:
        path, value = waiting.pop()
        kind = KINDS[type(value)]
        found.append((path, kind))
        if kind == "object":
            waiting += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif kind == "array":
            path += "[]"
            waiting += [(path, inner) for inner in value]
    return found


def document_shapes(table: DataFrame, documents: Sequence[str], seen: str) -> DataFrame:
    """Which paths and kinds of values the JSON texts in the columns ``documents`` hold.

    One row per ``document`` (the column), ``path`` and ``kind`` with the number of values, the number of rows with at least one, and the first and last ``seen`` of
    those rows. A path is '$' for the whole text, followed by '.' and the key for an object's member and '[]' for an array's element. A text that is not JSON counts as
    kind 'malformed' at '$'; NULL counts as no document.

    Each text is parsed once and counted where it is read. Only the counts of each batch of rows are exchanged and added up, so the work grows with the length of the texts,
    whatever their depth.
    """
    rows = table.select(F.col(seen).alias("seen"), *[F.col(c).alias(f"d{i}") for i, c in enumerate(documents)])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = batch.column(0).to_pylist()
            counts: dict[tuple[str, str, str], list] = {}
            for document, texts in zip(documents, batch.columns[1:]):
                for time, text in zip(times, texts):
                    if not text.is_valid:
                        continue
                    for (path, kind), n in Counter(value_shapes(text.as_py())).items():
                        entry = counts.setdefault((document, path, kind), [0, 0, time, time])
                        entry[0] += n
                        entry[1] += 1
                        if time is not None:
                            entry[2] = time if entry[2] is None else min(entry[2], time)
                            entry[3] = time if entry[3] is None else max(entry[3], time)
            # Half of a surrogate pair, which JSON can escape but UTF-8 cannot hold, becomes a question mark.
            names = [pa.array([key[i].encode(errors="replace").decode() for key in counts], pa.string()) for i in range(3)]
            sums = [pa.array([entry[i] for entry in counts.values()], pa.int64()) for i in range(2)]
            ends = [pa.array([entry[i] for entry in counts.values()], batch.column(0).type) for i in (2, 3)]
            yield pa.RecordBatch.from_arrays([*names, *sums, *ends], ["document", "path", "kind", "n_values", "n_rows", "first_seen", "last_seen"])

    kind = rows.schema["seen"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"document string, path string, kind string, n_values long, n_rows long, first_seen {kind}, last_seen {kind}")
    return counted.groupBy("document", "path", "kind").agg(F.sum("n_values").alias("n_values"), F.sum("n_rows").alias("n_rows"),
                                                           F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
