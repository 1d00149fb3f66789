"""Packing tokenised documents into as few fixed-length sequences as possible by minimum bin slack."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import map_batches
from cirrus.llm.byte_pairs import vocabulary_path
from cirrus.llm.token_cache import WordCache, read_vocabulary
from cirrus.session import stage_table

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordCache:
    vocabulary = read_vocabulary(path)
    coder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=vocabulary["tokens"], special_tokens={})
    spaced = np.zeros(max(vocabulary["tokens"].values()) + 1, bool)
    spaced[[i for t, i in vocabulary["tokens"].items() if t[:1] in (b" ", b"\n")]] = True

    def encode(parts: list[str]) -> list[bytes]:
        ids = coder.encode_to_numpy("".join(parts), disallowed_special=())  # one call; several parts each begin with white space
        if len(parts) == 1:
            return [ids.tobytes()]
        cuts = np.flatnonzero(spaced[ids])
        if len(cuts) != len(parts):
            return [coder.encode_to_numpy(p, disallowed_special=()).tobytes() for p in parts]
        data, starts = ids.tobytes(), [0, *(4 * cuts[1:]).tolist()]
        return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]

    return WordCache(encode, vocabulary["special"], limit=300_000)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0,
                 vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """The pieces to pack: whole documents as token ids plus ``end_id``, cut only where longer than ``capacity``.

    Columns: ``id``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit numbers), ``ids`` (those bytes, NULL unless ``with_ids``), and ``part``
    and ``turn``, which number the pieces of equal length within a task. All pieces but the first are full. A NULL text counts as
    empty and gives one piece with the end token.
    """
    path = vocabulary_path(vocabulary)
    end = np.uint32(end_id).tobytes()
    turns = np.zeros(capacity + 1, np.int64)  # every task counts in its own copy

    def convert(batch: pa.RecordBatch) -> list:
        words, part = _tokenizer(path), TaskContext.get().partitionId()
        out: list[list] = [[] for _ in range(8)]
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = words.encode(text or "") + end
            stop, at, piece = (len(ids) // 4 - 1) % capacity + 1, 0, 0
            while at < len(ids) // 4:
                data = ids[4 * at:4 * stop]
                row = (id_, piece, at, stop - at, zlib.crc32(data), data if with_ids else None, part, int(turns[stop - at]))
                for column, value in zip(out, row):
                    column.append(value)
                turns[stop - at] += 1
                at, stop, piece = stop, stop + capacity, piece + 1
        return out

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), convert,
                       f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary, part int, turn long")


def _fullest(first: int, left: dict[int, int], order: list[int], capacity: int) -> list[int]:
    """Lengths that together with ``first`` fill a bin best, by subset sums kept as bits of one integer."""
    room = capacity - first
    reach, steps = 1, []
    for length in order:
        if length > room or reach >> room & 1:
            continue
        count, share = min(left[length] - (length == first), room // length), 1
        while count > 0:
            take = min(share, count)
            steps.append((length, take, reach))
            reach |= (reach << length * take) & ((1 << room + 1) - 1)
            count, share = count - take, share * 2
            if reach >> room & 1:
                break
    total, chosen = reach.bit_length() - 1, [first]
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def fill_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """How to fill bins from ``counts`` pieces of each length: (number of bins, lengths in each of them).

    Each step starts a bin with the longest piece left, finds the fullest feasible combination with the
    other lengths, and takes it out as often as the counts allow. Every step uses up a length or drops its count below the
    number needed, so the work depends on the number of different lengths, not on the number of pieces.
    """
    left, patterns = {k: n for k, n in counts.items() if n}, []
    order = sorted(left, reverse=True)
    while order:
        lengths = _fullest(order[0], left, order, capacity)
        need = {k: lengths.count(k) for k in set(lengths)}
        times = min(left[k] // n for k, n in need.items())
        patterns.append((times, lengths))
        for k, n in need.items():
            left[k] -= n * times
        order = [k for k in order if left[k]]
    return patterns


def _slots(patterns: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset in it): where the pieces of that rank and on go."""
    slots, used, sequence = {}, {}, 0
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return {k: np.array(v, np.int64) for k, v in slots.items()}


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces with ``length``, ``part`` and ``turn``.

    Only the number of pieces of each length reaches the driver: at most ``capacity`` rows for any amount of data. Pieces
    of one length are interchangeable; each finds its place by its rank among them, which is its turn in its
    part plus the pieces of that length in earlier parts.
    """
    from pyspark.sql import Window

    counts = stage_table(pieces.groupBy("length", "part").count(), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(fill_patterns(totals, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stage_table(counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "piece-ranks")
    names = [c for c in pieces.columns if c not in ("part", "turn")]
    ranked = pieces.join(before, ["length", "part"]).select(*names, (F.col("turn") + F.col("before")).alias("rank"))

    def place(batch: pa.RecordBatch) -> list:
        lengths, ranks = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
        found = np.empty((2, len(ranks)), np.int64)
        for length in np.unique(lengths):
            rows, table = np.flatnonzero(lengths == length), slots[int(length)]
            slot = table[np.searchsorted(table[:, 0], ranks[rows], side="right") - 1]
            found[0, rows] = slot[:, 1] + ranks[rows] - slot[:, 0]
            found[1, rows] = slot[:, 2]
        return [*batch.columns[:-1], found[0], found[1]]

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(names).schema)
    return map_batches(ranked, place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0,
                   vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenises and packs every document: the columns of :func:`token_pieces` up to ``ids``, ``sequence_id`` and ``offset``.

    The pieces of a sequence follow each other without gaps from offset 0 and hold at most ``capacity`` tokens. Repeated rows are
    packed each; other columns of ``docs`` are not read; an empty table gives no sequences.
    """
    pieces = token_pieces(docs, id_col, text_col, capacity, end_id, vocabulary, with_ids)
    return assign_sequences(stage_table(pieces if with_ids else pieces.drop("ids"), "token-pieces"), capacity)
