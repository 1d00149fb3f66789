"""Operators over document columns: typed path extraction and array flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.values import leaf_decimal


def extract_paths(df: DataFrame, col: str, paths: dict[str, tuple[str, str]]) -> DataFrame:
    """Adds typed columns read from a JSON text or variant column.

    ``paths`` maps an output name to (path, type); type 'string' keeps the text, 'decimal(p,s)'
    reads a decimal numeral (anything else is NULL). Quoted keys use ``$["@attributes"].x``; a
    missing path gives NULL. The document is parsed once per row.
    """
    doc = F.col(col) if dict(df.dtypes)[col] == "variant" else F.try_parse_json(col)
    out = df.withColumn("__doc", doc)
    for name, (path, dtype) in paths.items():
        text = F.try_variant_get("__doc", path, "string")
        if dtype.startswith("decimal"):
            p, s = (int(x) for x in dtype[len("decimal("):-1].split(","))
            value = leaf_decimal(text, p, s)
        else:
            value = text.cast(dtype) if dtype != "string" else text
        out = out.withColumn(name, value)
    return out.drop("__doc")


def flatten_array(df: DataFrame, col: str, path: str = "$", position: str = "index", value: str = "value") -> DataFrame:
    """One row per element of the array at ``path`` of a JSON text or variant column, with its
    0-based index; a missing, empty or non-array value gives no rows."""
    doc = F.col(col) if dict(df.dtypes)[col] == "variant" else F.try_parse_json(col)
    return df.select("*", F.posexplode(F.try_variant_get(doc, path, "array<variant>")).alias(position, value))
