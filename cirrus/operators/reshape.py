"""Reshaping operators: column selection, NULL-ing empty text, wide-to-long and long-to-wide."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType


def star(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = "",
         relation_alias: str | None = None) -> DataFrame:
    """All columns except ``exclude`` (matched case-insensitively), in table order, optionally
    renamed with a prefix and suffix. Excluding every column gives a DataFrame with no columns."""
    dropped = {c.lower() for c in exclude}
    kept = [c for c in df.columns if c.lower() not in dropped]
    src = df.alias(relation_alias) if relation_alias else df
    cols = [F.col(f"{relation_alias}.`{c}`" if relation_alias else f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in kept]
    return src.select(*cols)


def nullcheck(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``''`` becomes NULL in the listed string columns; nothing is trimmed."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def nullcheck_table(df: DataFrame) -> DataFrame:
    """``''`` becomes NULL in every string column; other columns and column order are unchanged."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return nullcheck(df, text_cols)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: Sequence[str] = (), remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Wide to long: one row per input row and remaining column.

    ``exclude`` columns are kept as identifiers, ``remove`` columns are dropped, every other
    column becomes a (``field_name``, ``value_name``) row with its value cast to ``cast_to``.
    NULL values stay; booleans become 'true' / 'false'. Runs as a single expand, no shuffle.
    """
    ids = list(exclude)
    measures = [c for c in df.columns if c not in ids and c not in set(remove)]

    def as_target(c: str) -> Column:
        if isinstance(df.schema[c].dataType, BooleanType) and cast_to == "string":
            return F.when(F.col(c), F.lit("true")).when(~F.col(c), F.lit("false")).alias(c)
        return F.col(c).cast(cast_to).alias(c)

    typed = df.select(*ids, *[as_target(c) for c in measures])
    return typed.unpivot(ids, measures, field_name, value_name)


def column_name(value: str) -> str:
    """A value as an unquoted column name: its words in lower case joined by '_'.

    Only ASCII letters, digits and '_' stay, and a name never starts with a digit.
    """
    words = ("".join(c for c in word if c.isascii() and (c.isalnum() or c == "_")) for word in re.split("[ -]+", value.lower()))
    name = "_".join(words)
    return f"_{name}" if name[:1].isdigit() else name


def pivot(df: DataFrame, by: Sequence[str], column: str, values: Sequence, agg: str = "sum", cmp: str = "=",
          prefix: str = "", suffix: str = "", then_value=1, else_value=0, quote_identifiers: bool = True,
          distinct: bool = False) -> DataFrame:
    """One conditional aggregate per listed value, grouped by ``by``.

    Column ``<prefix><value><suffix>`` holds ``agg(CASE WHEN column <cmp> value THEN then_value
    ELSE else_value END)``; rows that do not match feed ``else_value`` into the aggregate, which
    matters for avg, min and count. Unquoted names follow :func:`column_name`. Values are passed in, never
    collected from the data, so the plan is fixed before it runs.
    """
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b, "<": lambda a, b: a < b,
           "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}
    fn = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}[agg]
    then_c = F.lit(then_value) if not isinstance(then_value, Column) else then_value
    else_c = F.lit(else_value) if not isinstance(else_value, Column) else else_value
    aggs = []
    for v in values:
        expr = F.when(ops[cmp](F.col(column), F.lit(v)), then_c).otherwise(else_c)
        if distinct:
            expr = F.count_distinct(expr) if agg == "count" else fn(expr)
        else:
            expr = fn(expr)
        name = f"{prefix}{v}{suffix}"
        aggs.append(expr.alias(name if quote_identifiers else column_name(name)))
    return df.groupBy(*by).agg(*aggs)
