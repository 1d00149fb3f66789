"""Removing passages that an earlier document already holds, by hashes of fixed-length word windows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import map_batches, text_bytes
from cirrus.llm.words import covered, sliding_min, window_hashes, word_hashes, word_spans
from cirrus.session import stage_table


def _anchors(words: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For each window, the smallest hash of its ``gram``-word runs: equal windows have equal anchors."""
    return sliding_min(window_hashes(words, gram), window - gram + 1)


def _cut(text: bytes, repeated: np.ndarray, window: int) -> tuple[bytes, int, int]:
    """The text without its repeated windows, its number of words and of removed words."""
    starts, ends = word_spans(text)
    gone = covered(np.flatnonzero(repeated), window, len(starts))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for first, stop in zip(edges[::2], edges[1::2]):  # maximal runs of removed words
        kept.append(text[at:starts[first]])
        at = starts[stop] if stop < len(starts) else ends[-1]
    return b"".join([*kept, text[at:]]), len(starts), int(gone.sum())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
                             carry: Sequence[str] = ()) -> DataFrame:
    """``docs`` with every word removed that lies in a window also starting in a document with a smaller id.

    Returns ``id``, the ``text`` left, ``n_words`` before removal and ``n_removed``. White space
    between kept words stays as it was. Windows are judged on the given texts, not on what is left. Rows that
    repeat an id count as one document and do not empty each other; rows without an id are kept
    whole and remove nothing. A NULL text stays NULL, with 0 words. The columns named in ``carry`` come along in the struct ``carried``.

    Whole copies are settled by a digest of their text. For the others, each window is represented by
    an anchor, the smallest hash of its short word runs; neighbouring windows mostly share it,
    so there are about twenty times fewer anchors than windows. Only windows
    whose anchor occurs in two documents can repeat, so only those are hashed, counted and compared.
    """
    gram = max(1, window // 5)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def anchor_rows(batch: pa.RecordBatch) -> list:
        found = [np.unique(_anchors(word_hashes(text), window, gram)).view(np.int64) for text in text_bytes(batch.column(1))]
        return [batch.column(0), batch.column(2), found]

    digests = rows.where("id is not null and text is not null").select("id", "text", F.md5("text").alias("digest"))
    seen = stage_table(map_batches(digests, anchor_rows, "id long, digest string, anchors array<long>"), "anchors")
    copies = seen.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    copies = stage_table(seen.select("id", "digest").join(copies, "digest").where("id > first").select("id", "digest"), "copied-texts")
    anchors = seen.join(copies.select("digest", "id"), ["digest", "id"], "left_anti").select("id", F.explode("anchors").alias("anchor"))
    shared = stage_table(anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("anchor"),
                         "shared-anchors")
    open_docs = stage_table(anchors.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors")), "open-documents")

    def window_rows(batch: pa.RecordBatch) -> list:
        ids, found = [], []
        for id_, text, known in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)):
            words = word_hashes(text)
            hits = np.isin(_anchors(words, window, gram).view(np.int64), known)
            hashes = np.unique(window_hashes(words, window)[hits]).view(np.int64)
            found.append(hashes)
            ids.append(np.full(len(hashes), id_))
        return [np.concatenate(ids), np.concatenate(found)] if ids else [[], []]

    windows = stage_table(map_batches(rows.join(open_docs, "id"), window_rows, "id long, hash long"), "shared-windows")
    firsts = stage_table(windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first != last").select("hash", "first"), "first-documents")
    repeats = windows.join(firsts, "hash").where("id > first").groupBy("id").agg(F.collect_set("hash").alias("hashes"))
    whole = copies.select("id", F.array().cast("array<long>").alias("hashes"), "digest")
    repeats = stage_table(repeats.select("id", "hashes", F.lit(None).cast("string").alias("digest")).unionByName(whole).groupBy("id").agg(
        F.flatten(F.collect_list("hashes")).alias("hashes"), F.collect_set("digest").alias("copied")), "repeats")

    def cut_rows(batch: pa.RecordBatch) -> list:
        texts, counts, removed = [], [], []
        raw = batch.column(1).to_pylist()
        for text, data, known, copied in zip(raw, text_bytes(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False),
                                             batch.column(3).to_pylist()):
            if known is None and not copied:
                texts.append(text)
                counts.append(len(word_spans(data)[0]))
                removed.append(0)
                continue
            hashes = window_hashes(word_hashes(data), window).view(np.int64)
            rest, n, gone = _cut(data, np.ones(len(hashes), bool) if copied else np.isin(hashes, known), window)
            texts.append(rest.decode())
            counts.append(n)
            removed.append(gone)
        return [batch.column(0), texts, counts, removed, batch.column(4)]

    carried = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in carry]).alias("carried")
    judged = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), carried).join(repeats, "id", "left").select(
        "id", "text", "hashes", F.coalesce(F.exists("copied", lambda d: d == F.md5("text")), F.lit(False)).alias("copied"), "carried")
    kind = judged.schema["carried"].dataType.simpleString()
    return map_batches(judged, cut_rows, f"id long, text string, n_words long, n_removed long, carried {kind}").withColumn(
        "carried", F.col("carried").dropFields("_") if carry else F.lit(None))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text_col``; rows that had words and have none left go."""
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    left = remove_repeated_passages(docs, id_col, text_col, window, others).where("n_words = 0 or n_removed < n_words")
    return left.select(*[F.col("text" if c == text_col else "id" if c == id_col else f"carried.`{c}`").alias(c) for c in docs.columns])
