"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import map_batches, text_bytes
from cirrus.operators.graph import link_labels
from cirrus.session import stage_table

BITS = 64
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: bit ``i`` is set if it is set in over half of the shingles' XXH64 hashes.

    Letters A to Z are lower-cased; a text shorter than a shingle is one shingle; no word gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle_words, len(words)) - 1:]
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip([0, *ends], last)], np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; a NULL text counts as empty."""

    def convert(batch: pa.RecordBatch) -> list:
        return [batch.column(0), [fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))]]

    return map_batches(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), convert,
                       "id long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ball(bits: range, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the given bit positions."""
    return [_signed(sum(1 << b for b in flips)) for r in range(radius + 1) for flips in combinations(bits, r)]


def _flipped(print_: Column, masks: list[int]) -> Column:
    return F.explode(F.transform(F.lit(masks), lambda m: m.bitwiseXOR(print_)))


def close_links(prints: DataFrame, max_bits: int = 4, segments: int = 3, dense: int = 2000) -> DataFrame:
    """Links (``src``, ``dst``) that connect distinct ``fingerprint`` values at ``max_bits`` or fewer differing bits.

    Fingerprints are cut into segments whose search radii add up so that any two close ones lie
    within the radius in at least one segment. Each fingerprint looks up the ball around its own
    value of every segment among all fingerprints and the full distance is verified. More
    than about 10**9 distinct fingerprints want ``segments=2``: longer keys, more lookups.

    A segment value shared by over ``dense`` fingerprints (many variants of one text) would give
    all pairs. Those fingerprints are linked through points half way between them instead: two lie
    within ``max_bits`` exactly if some 64-bit value is within half that of both, so linking each
    to the smallest fingerprint around every such value finds the same groups in linear work.

    Lookups are many times larger than the table that they are made from, which size estimates do not see. They are therefore joined by
    sorting on the executors; a broadcast would gather all of them in the driver's memory.
    """
    bounds = [round(BITS * i / segments) for i in range(segments + 1)]
    share, extra = divmod(max_bits + 1, segments)
    cells, probes = [], []
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        radius = share + (i < extra) - 1
        whole = _signed(((1 << high) - 1) ^ ((1 << low) - 1))
        if radius >= 0:
            cells.append((i, whole, 0))
            probes += [(i, whole, m) for m in _ball(range(low, high), radius)]

    def keyed(name: str, masks: list[tuple[int, int, int]]) -> DataFrame:
        parts = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(w).alias("whole"), F.lit(m).alias("flips"))
                          for i, w, m in masks])
        return prints.select(F.col("fingerprint").alias(name), F.explode(parts).alias("p")).select(
            name, "p.segment", F.col(name).bitwiseAND(F.col("p.whole")).bitwiseXOR(F.col("p.flips")).alias("key"))

    table, looked_up = keyed("dst", cells), keyed("src", probes)
    crowded = stage_table(table.groupBy("segment", "key").count().where(F.col("count") > dense).select("segment", "key"),
                          "crowded-segments")
    verified = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    matched = looked_up.join(crowded, ["segment", "key"], "left_anti").join(table.hint("merge"), ["segment", "key"]).where(
        (F.col("src") < F.col("dst")) & verified).select("src", "dst")
    inner = looked_up.join(crowded, ["segment", "key"], "left_semi").select("src").distinct()
    hubs = inner.select("src", _flipped(F.col("src"), _ball(range(BITS), max_bits // 2)).alias("point")).groupBy(
        "point").agg(F.min("src").alias("dst"))
    halfway = inner.select("src", _flipped(F.col("src"), _ball(range(BITS), ceil(max_bits / 2))).alias("point")).join(
        hubs.hint("merge"), "point").where("src != dst").select("src", "dst")
    return matched.unionByName(halfway)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                          max_bits: int = 4, segments: int = 3, dense: int = 2000) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` (smallest id reachable over close fingerprints) of every row.

    Equal fingerprints are collapsed before the search, so copies cost nothing there. Rows that
    repeat an id count as one document; rows without an id get the group of their fingerprint. An empty
    table gives an empty result, and other columns of ``docs`` are not read.
    """
    prints = stage_table(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = stage_table(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = close_links(firsts, max_bits, segments, dense)
    labels = link_labels(links).select(F.col("id").alias("fingerprint"), F.col("component").alias("root"))
    grouped = firsts.join(labels, "fingerprint")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("smallest"))
    linked = grouped.join(smallest, "root").select("fingerprint", "smallest")
    groups = stage_table(firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """Keeps the document with the smallest id of each group, with all its columns; rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    dropped = stage_table(groups.where("id != component_id").select(F.col("id").alias(id_col)).distinct(), "near-duplicates")
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
