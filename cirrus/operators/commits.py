"""Tables that grow by whole loads, on plain Parquet.

A load writes its rows to a folder of their own and becomes visible by one further file that names the folder. A job that dies at
any point before that leaves the table as it was, and its stray rows are never read. One such file can also add several loads and take away others, all at once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ATTEMPT = "attempt"


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None, base: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet. ``base`` is the folder from which partitions are named."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = (reader.option("basePath", base) if base else reader).parquet(path)
        if schema is None:
            df.schema  # resolves the files now, so a missing path is reported here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _folder(path: str, attempt: str) -> str:
    return f"{path}/rows/{ATTEMPT}={attempt}"


def commit_loads(spark: SparkSession, path: str, folders: dict[str, str | None]) -> None:
    """Makes each load show the rows of its folder from now on, or none, by writing a single file."""
    now = time.time_ns()
    rows = [(load, attempt, now) for load, attempt in folders.items()]
    spark.createDataFrame(rows, "load string, attempt string, committed long").coalesce(1).write.mode("append").parquet(f"{path}/commits")


def write_load(rows: DataFrame, path: str, load: str | None = None, partition_by: Sequence[str] = (),
               order_by: Sequence[str] = (), replaces: Collection[str] = (), commit: bool = True) -> None:
    """Adds ``rows`` to the table at ``path`` and takes away the loads named in ``replaces``, all at once.

    A named ``load`` replaces the earlier load of that name, so repeating it does not double its rows; a table
    written under one name only is replaced as a whole. ``order_by`` lays the files out by those columns. With ``commit=False`` the
    rows are written but stay invisible, as when a job dies before its commit. Files of replaced loads stay until they are cleared away.
    """
    attempt = f"a{uuid.uuid4().hex}"
    if order_by:
        placed = rows.repartitionByRange(*order_by).sortWithinPartitions(*partition_by, *order_by)
    else:
        placed = rows.hint("rebalance", *partition_by)
    placed.write.partitionBy(*partition_by).parquet(_folder(path, attempt))
    if commit:
        commit_loads(rows.sparkSession, path, dict.fromkeys(replaces) | {load or attempt: attempt})


def write_loads(rows: DataFrame, path: str, by: str, partition_by: Sequence[str] = (), order_by: Sequence[str] = (), replaces: Collection[str] = (),
                commit: bool = True) -> dict[str, str | None]:
    """Adds ``rows`` as one load for each value of the column ``by``, which names it, and takes away the loads named in ``replaces``, all at once.

    The values must be such that they can name a folder, like numbers and dates, and not NULL. Files are ordered by ``order_by``. Returns the folder of each load. With
    ``commit=False`` nobody else sees the change until these are given to :func:`commit_loads`.
    """
    spark, prefix = rows.sparkSession, f"a{uuid.uuid4().hex}-"
    named = rows.withColumn(ATTEMPT, F.concat(F.lit(prefix), F.col(by).cast("string")))
    placed = named.hint("rebalance", ATTEMPT, *partition_by)
    placed = placed.sortWithinPartitions(ATTEMPT, *partition_by, *order_by) if order_by else placed
    placed.write.mode("append").partitionBy(ATTEMPT, *partition_by).parquet(f"{path}/rows")
    written = read_if_exists(spark, _folder(path, f"{prefix}*"), StructType([StructField(ATTEMPT, StringType())]), base=f"{path}/rows")
    # The names of the files tell which loads have rows, so none of the rows is read again.
    attempts = set() if written is None else {f.split(f"/{ATTEMPT}=")[1].split("/")[0] for f in written.inputFiles()}
    folders = dict.fromkeys(replaces) | {a.removeprefix(prefix): a for a in attempts}
    if commit:
        commit_loads(spark, path, folders)
    return folders


def merge_loads(spark: SparkSession, path: str, schema: StructType | str, partition_by: Sequence[str] = (), keep: str | None = None, most: int = 50) -> None:
    """Merges loads, except ``keep``, whenever there are ``most`` that went through equally many merges.

    Called after each load, it keeps the number of loads small however many were added, and writes each row again only a few times in all.
    """
    levels: dict[int, list[str]] = {}
    for load in visible_loads(spark, path).keys() - {keep}:
        levels.setdefault(int(load.split("-")[1]) if load.startswith("merged-") else 0, []).append(load)
    for level, loads in levels.items():
        if len(loads) >= most:
            write_load(read_loads(spark, path, schema, loads), path, f"merged-{level + 1}-{uuid.uuid4().hex}", partition_by, replaces=loads)


def visible_loads(spark: SparkSession, path: str) -> dict[str, str]:
    """The name of every visible load of the table at ``path``, with that of its folder."""
    commits = read_if_exists(spark, f"{path}/commits", StructType.fromDDL("load string, attempt string, committed long"))
    if commits is None:
        return {}
    newest = commits.groupBy("load").agg(F.max(F.struct("committed", ATTEMPT)).alias("last")).where(f"last.{ATTEMPT} IS NOT NULL")
    return {r[0]: r[1] for r in newest.select("load", f"last.{ATTEMPT}").collect()}


def read_loads(spark: SparkSession, path: str, schema: StructType | str | None = None, loads: Collection[str] | Callable[[str], bool] | None = None,
               with_folder: bool = False, folders: dict[str, str | None] | None = None) -> DataFrame | None:
    """The visible rows of the table at ``path`` as of now, or None if there are none.

    ``loads`` restricts them to the loads of these names, or to those whose names it accepts; only their folders are read. ``with_folder`` keeps the column that tells loads apart.
    With ``folders``, as :func:`write_loads` returns them, exactly these are read, committed or not.
    Only the names of the visible loads reach the driver. Reading exactly their folders also keeps two versions of a table apart
    within one query, where Spark would take two readers of the same folder for one.
    """
    wanted = loads if callable(loads) else lambda load: loads is None or load in loads
    found = visible_loads(spark, path) if folders is None else folders
    paths = [_folder(path, a) for load, a in found.items() if a and wanted(load)]
    if not paths:
        return None
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.option("basePath", f"{path}/rows")
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(ATTEMPT, StringType())]))
    rows = reader.parquet(*paths)
    return rows if with_folder else rows.drop(ATTEMPT) if schema is None else rows.select(*schema.names)
