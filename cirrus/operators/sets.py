"""Set operators: schema-aligning unions and tagged symmetric differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType


def symmetric_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (side 'a') and of ``b`` not in ``a`` (side 'b').

    Set semantics (EXCEPT DISTINCT): duplicates are ignored and NULLs compare equal.
    """
    cols = a.columns
    only_a = a.subtract(b.select(*cols)).select(F.lit("a").alias("side"), *cols)
    only_b = b.select(*cols).subtract(a).select(F.lit("b").alias("side"), *cols)
    return only_a.unionByName(only_b)


def _to_text(c: Column, source: DataType) -> Column:
    """Casts a value to text; doubles print as their shortest decimal with at least one fraction
    digit, never in exponent notation (12 gives '12.0', 1e7 gives '10000000.0')."""
    if not isinstance(source, (DoubleType, FloatType)):
        return c.cast("string")
    plain, form = c.cast("string"), r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    digits = F.concat(F.regexp_extract(plain, form, 2), F.regexp_replace(F.regexp_extract(plain, form, 3), "^0$", ""))
    power = F.regexp_extract(plain, form, 4).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(plain.rlike(form), F.concat(F.regexp_extract(plain, form, 1), F.when(power >= 0, large).otherwise(small))).otherwise(plain)


def _conform(c: str, source: DataType, target: DataType) -> Column:
    if source == target:
        return F.col(f"`{c}`")
    if isinstance(target, StringType):
        return _to_text(F.col(f"`{c}`"), source)
    return F.col(f"`{c}`").try_cast(target)


def union_relations(relations: Sequence[tuple[str, DataFrame]], column_override: dict[str, str] | None = None,
                    include: Sequence[str] = (), exclude: Sequence[str] = (),
                    source_column_name: str | None = "_dbt_source_relation", where: str | None = None) -> DataFrame:
    """UNION ALL by column name (case-insensitive) of named relations.

    Columns keep their first-seen order, name and type (unless ``column_override`` names a
    type); relations lacking a column give NULL. A leading source column holds each row's
    relation name unless ``source_column_name`` is None. ``where`` filters every input.
    Passing both ``include`` and ``exclude``, or filtering out every column, is an error.
    """
    if include and exclude:
        raise ValueError("pass either include or exclude, not both")
    if not relations:
        raise ValueError("no relations to union")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, DataType] = {}
    names: dict[str, str] = {}
    for _, df in relations:
        for field in df.schema.fields:
            key = field.name.lower()
            if inc and key not in inc or key in exc:
                continue
            if key not in types:
                order.append(key)
                names[key] = field.name
                types[key] = field.dataType
    if not order:
        raise ValueError("no columns left to union")
    for key, t in override.items():
        if key in types:
            from pyspark.sql.types import _parse_datatype_string

            types[key] = _parse_datatype_string(t)
    parts = []
    for rel_name, df in relations:
        present = {f.name.lower(): f for f in df.schema.fields}
        d = df.where(F.expr(where)) if where else df
        cols = [F.lit(rel_name).alias(source_column_name)] if source_column_name else []
        for key in order:
            if key in present:
                cols.append(_conform(present[key].name, present[key].dataType, types[key]).alias(names[key]))
            else:
                cols.append(F.lit(None).cast(types[key]).alias(names[key]))
        parts.append(d.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
