"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import map_batches
from cirrus.operators.graph import link_labels
from cirrus.session import stage_table


SMALL, PACK = 8, 64  # buckets of so few vectors are compared together, about so many at a time


def unit_vector(values: list | None) -> bytes | None:
    """The vector scaled to length 1, as doubles; NULL if it is NULL, empty or zero or has NULL or non-finite components."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector /= largest  # so that squares neither overflow nor vanish
    return (vector / np.linalg.norm(vector)).tobytes()


def bucket_keys(vectors: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """One key per vector and table: the quantised values of ``projections`` random projections, hashed to 64 bits."""
    rng = np.random.Generator(np.random.PCG64(11))
    lines = rng.standard_normal((vectors.shape[1], tables * projections))
    shifts = rng.uniform(0, width, tables * projections)
    cells = np.floor((vectors @ lines + shifts) / width).astype(np.int64).view(np.uint64)
    mixers = rng.integers(1, 1 << 63, tables * projections, dtype=np.uint64) | np.uint64(1)
    return (cells * mixers).reshape(len(vectors), tables, projections).sum(axis=2, dtype=np.uint64).view(np.int64)


def _group_labels(close: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row of a symmetric link matrix."""
    labels = np.arange(len(close))
    while True:
        lower = np.minimum(labels, np.where(close, labels, len(close)).min(axis=1, initial=len(close)))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           threshold: float = 0.98, tables: int = 24, projections: int = 10, width: float = 1.0,
                           block: int = 512) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of every row: how many others it is linked to, and the smallest id reachable.

    Two vectors of one non-NULL label and one length are linked if they share a bucket in some table and their cosine
    in double precision is at least ``threshold``. At cosine 0.98 the defaults find over 98 of 100 pairs, more above it; labels with
    many millions of vectors want more ``projections`` and ``tables``. Vectors that are NULL, zero or hold NULL or non-finite components
    link with nothing. Rows with equal vectors and labels are compared once, and count as linked to each other.

    A bucket of any size is cut into blocks of about ``block`` vectors, and each pair of blocks is one small group, so
    no task holds a whole bucket. Most buckets hold only a few vectors; about ``PACK`` of these make one group. A pair counts only in the first table
    that it shares. Groups return counts and the links that hold their members together, not pairs.
    """
    def hashed(batch: pa.RecordBatch) -> list:
        return [batch.column(0), batch.column(1), [unit_vector(v) for v in batch.column(2).to_pylist()]]

    kind = rows.schema[label_col].dataType.simpleString()
    units = stage_table(map_batches(rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v")),
                                    hashed, f"id long, label {kind}, unit binary"), "unit-vectors")
    distinct = stage_table(units.where("label is not null and unit is not null").groupBy("label", "unit").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors").withColumn("size", F.length("unit"))

    def keyed(batch: pa.RecordBatch) -> list:
        units_, keys = batch.column(3).to_pylist(), [None] * batch.num_rows
        for size in {len(u) for u in units_}:
            at = [i for i, u in enumerate(units_) if len(u) == size]
            for i, found in zip(at, bucket_keys(np.frombuffer(b"".join(units_[i] for i in at)).reshape(len(at), -1), tables, projections, width)):
                keys[i] = found
        return [*batch.columns, keys]

    table = stage_table(map_batches(distinct.select("label", "first", "copies", "unit"), keyed,
                                    f"label {kind}, first long, copies long, unit binary, keys array<long>"), "vector-keys")
    entries = table.select("*", F.posexplode("keys").alias("turn", "key")).withColumn("size", F.length("unit"))
    bucket = ["label", "size", "turn", "key"]
    crowds = stage_table(entries.groupBy(*bucket).count().where("count > 1").select(
        *bucket, F.ceil(F.col("count") / block).cast("int").alias("blocks"), (F.col("count") <= SMALL).alias("small")), "shared-buckets")
    packs = crowds.where("small").count() // PACK + 1
    own = F.pmod(F.xxhash64("unit"), F.col("blocks")).cast("int")
    placed = entries.join(crowds, bucket).withColumn("own", own).withColumn("bucket", F.xxhash64(*bucket)).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.when(F.col("small"), F.pmod("bucket", F.lit(packs))).otherwise(F.col("bucket")).alias("pack"), "size", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "bucket", "turn", "label", "first", "copies", "unit", "keys")

    def compare(group: pa.Table) -> pa.Table:
        turn, buckets, cross = group["turn"].to_numpy(), group["bucket"].to_numpy(), group["a"][0].as_py() != group["b"][0].as_py()
        vectors = np.frombuffer(b"".join(group["unit"].to_pylist())).reshape(group.num_rows, -1)
        keys, side = np.array(group["keys"].to_pylist(), np.int64), group["own"].to_numpy()
        ids, copies = group["first"].to_numpy(), group["copies"].to_numpy()
        close = (vectors @ vectors.T >= threshold) & (buckets[:, None] == buckets)
        np.fill_diagonal(close, False)
        if cross:
            close &= side[:, None] != side
        fresh = close.copy()
        for earlier in range(turn.max()):
            fresh &= (keys[:, earlier, None] != keys[:, earlier]) | (turn <= earlier)
        order = np.argsort(ids, kind="stable")
        roots = np.empty(len(ids), np.int64)
        roots[order] = ids[order][_group_labels(close[np.ix_(order, order)])]
        kept = close.any(axis=1)
        return pa.table({"unit": group["unit"].filter(pa.array(kept)), "label": group["label"].filter(pa.array(kept)), "src": ids[kept],
                         "dst": roots[kept], "links": (fresh @ copies)[kept]})

    found = stage_table(placed.groupBy("pack", "size", "a", "b").applyInArrow(
        compare, f"unit binary, label {kind}, src long, dst long, links long"), "vector-links")
    labels = link_labels(found.select("src", "dst")).select(F.col("id").alias("first"), "component")
    links = found.groupBy("label", "unit").agg(F.sum("links").alias("links"))
    groups = stage_table(distinct.join(links, ["label", "unit"], "left").join(labels, "first", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")),
        "vector-groups")
    return units.join(groups, ["label", "unit"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
