"""Catalog sources: registering a data folder as a schema and unioning tables found by pattern."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators.sets import union_relations
from cirrus.session import table_path
from cirrus.sources.tables import SCHEMAS


def register_tables(spark: SparkSession, data_dir: str, database: str, names: Sequence[str] | None = None) -> list[str]:
    """Registers the feed's Parquet tables of ``data_dir`` as external tables of ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    registered = []
    for name in names or list(SCHEMAS):
        ddl = SCHEMAS[name].toDDL()
        # Dropping an external table removes only its catalog entry, never its files.
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({ddl}) USING parquet "
                  f"LOCATION '{table_path(data_dir, name)}'")
        registered.append(name)
    return registered


def _like(pattern: str) -> re.Pattern:
    """Case-insensitive regular expression for a SQL LIKE pattern ('%' any run, '_' any character)."""
    parts = []
    for ch in pattern:
        parts.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("^" + "".join(parts) + "$", re.IGNORECASE | re.DOTALL)


def tables_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "") -> list[tuple[str, str]]:
    """(database, table) pairs whose names match the LIKE patterns, in name order; ``exclude``
    is a LIKE pattern of table names to leave out."""
    schema_re, table_re = _like(schema_pattern), _like(table_pattern)
    exclude_re = _like(exclude) if exclude else None
    found = []
    for db in spark.catalog.listDatabases():
        if not schema_re.match(db.name):
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary or not table_re.match(t.name):
                continue
            if exclude_re is not None and exclude_re.match(t.name):
                continue
            found.append((db.name, t.name))
    return sorted(found)


def union_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "",
                     source_column_name: str = "source_relation") -> DataFrame:
    """Reads all matching tables as one by column name (first-seen order and types, NULL padding)."""
    found = tables_by_pattern(spark, schema_pattern, table_pattern, exclude)
    if not found:
        raise ValueError(f"no table matches {schema_pattern}.{table_pattern}")
    return union_relations([(t, spark.table(f"`{db}`.`{t}`")) for db, t in found], source_column_name=source_column_name)


def union_by_prefix(spark: SparkSession, schema: str, prefix: str, exclude: str = "",
                    source_column_name: str = "source_relation") -> DataFrame:
    """``union_by_pattern`` for tables whose names start with ``prefix`` (date-sharded tables)."""
    return union_by_pattern(spark, schema, f"{prefix}%", exclude, source_column_name)
