"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.batches import map_batches, small_batches, text_bytes

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
MOST_SLOTS = 22  # bits of a level's hash table, at most


def _grams(text: bytes, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, as one number; a text starts after line breaks."""
    data = np.frombuffer(b"\n" * order + text, np.uint8).astype(np.uint64)
    found = np.zeros(len(text), np.uint64)
    for i in range(order + 1):
        found = (found << np.uint64(8)) | data[i:i + len(text)]
    return found


@dataclass
class Level:
    """Code lengths in bits, one column per language, of the contexts of one length.

    ``costs`` belong to (context, byte) pairs seen in any language, ``escapes`` to contexts: what it costs to leave
    the context for the next shorter one (0 where a language never saw it).
    """

    grams: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def __post_init__(self) -> None:
        self._slots = None
        self._bits = min(MOST_SLOTS, len(self.grams).bit_length() + 4)  # so that few share a slot

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key in ``grams``, or -1."""
        if self._slots is None:
            self._slots = np.zeros(1 << self._bits, np.int32)
            self._slots[self._slot(self.grams)] = np.arange(len(self.grams))
        rows = self._slots[self._slot(keys)]
        missed = np.flatnonzero(self.grams[rows] != keys)
        rows[missed] = _row(self.grams, keys[missed])
        return rows

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_slots": None}


def _row(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    rows = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[rows] == keys, rows, -1)


@dataclass
class LanguageModel:
    """Frozen context trees of several languages, from the longest contexts to the empty one."""

    languages: list[str]
    levels: list[Level]

    def bits(self, text: bytes) -> np.ndarray:
        """Exact code length of the whole text under each language's tree.

        A byte is coded in the longest context in which the language has seen it. Every longer known context costs an
        escape, and a byte never seen costs 8 bits after the last escape.
        """
        keys = _grams(text, len(self.levels) - 1)
        total = np.zeros(len(self.languages))
        for depth, level in enumerate(self.levels):
            rows = level.find(keys)
            known = rows >= 0
            total += level.costs[rows if known.all() else rows[known]].sum(axis=0, dtype=np.float64)
            keys = keys[~known]
            if not len(keys):
                return total
            contexts = _row(level.contexts, keys >> np.uint64(8))
            total += level.escapes[contexts[contexts >= 0]].sum(axis=0, dtype=np.float64)
            keys &= np.uint64((1 << 8 * max(1, len(self.levels) - 1 - depth)) - 1)
        return total + 8.0 * len(keys)


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int) -> LanguageModel:
    """Context trees from each language's sorted grams of ``order + 1`` bytes and their counts.

    In a context with ``n`` bytes of ``q`` kinds, a byte seen ``c`` times has probability ``c / (n + q)`` and
    the escape ``q / (n + q)``.
    """
    languages, levels = sorted(counts), []
    if not languages:
        return LanguageModel([], [])
    for length in range(order + 1):
        mask, each = np.uint64((1 << 8 * (length + 1)) - 1), []
        for name in languages:
            grams, where = np.unique(counts[name][0] & mask, return_inverse=True)
            each.append((grams, np.bincount(where, weights=counts[name][1])))
        union = np.unique(np.concatenate([g for g, _ in each]))
        contexts = np.unique(union >> np.uint64(8))
        costs = np.empty((len(union), len(languages)), np.float32)
        escapes = np.zeros((len(contexts), len(languages)), np.float32)
        inside = np.searchsorted(contexts, union >> np.uint64(8))
        shorter = levels[-1].costs[np.searchsorted(levels[-1].grams, union & (mask >> np.uint64(8)))] if levels else np.full_like(costs, 8.0)
        for j, (grams, times) in enumerate(each):
            own = np.searchsorted(contexts, grams >> np.uint64(8))
            kinds = np.bincount(own, minlength=len(contexts))
            sizes = np.bincount(own, weights=times, minlength=len(contexts)) + kinds
            seen = kinds > 0
            escapes[seen, j] = np.log2(sizes[seen] / kinds[seen])
            costs[:, j] = escapes[inside, j] + shorter[:, j]
            costs[np.searchsorted(union, grams), j] = np.log2(sizes[own] / times)
        levels.append(Level(union, costs, contexts, escapes))
    return LanguageModel(languages, levels[::-1])


def train_language_model(docs: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", order: int = 3, rows_per_language: int = 500) -> LanguageModel:
    """Learns context trees from the whole texts of at most ``rows_per_language`` rows of each language.

    ``usable`` restricts the rows to learn from. The sample takes the smallest hashes of the ids, so it is the same on every run.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & (F.lit(True) if usable is None else usable)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen = rows.select("id", "lang", F.xxhash64("id").alias("hash"))
    for parts in ([F.col("lang"), F.pmod("hash", F.lit(256))], [F.col("lang")]):  # first within shares, so that no task gets a whole language
        turn = F.row_number().over(Window.partitionBy(*parts).orderBy("hash", "id"))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= rows_per_language).drop("turn")
    chosen = chosen.select("id", "lang").distinct()

    def count(batch: pa.RecordBatch) -> list:
        names, found, times = [], [], []
        for text, name in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
            grams, n = np.unique(_grams(text, order), return_counts=True)
            names += [name] * len(grams)
            found.append(grams.view(np.int64))
            times.append(n)
        return [names, np.concatenate(found), np.concatenate(times)] if found else [[], [], []]

    counted = map_batches(rows.join(F.broadcast(chosen), ["id", "lang"]).select("text", "lang"), count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = {}
    for name in counted["lang"].unique().to_pylist():
        part = counted.filter(pa.compute.equal(counted["lang"], name)).sort_by("gram")
        counts[name] = part["gram"].to_numpy().astype(np.uint64), part["n"].to_numpy()
    return build_model(counts, order)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``language``, ``score`` and ``bits_per_byte`` of every row's whole text.

    The language whose tree gives the shortest code wins, the first by name on a tie. ``score`` is its share of the languages' mean
    probabilities per byte. A text that is NULL or has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """

    def convert(batch: pa.RecordBatch) -> list:
        found = [describe(t or "", model) for t in batch.column(1).to_pylist()]
        return [batch.column(0), *map(list, zip(*found))] if found else [batch.column(0), [], [], []]

    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), convert,
                       f"id {docs.schema[id_col].dataType.simpleString()}, language string, score double, bits_per_byte double")


def describe(text: str, model: LanguageModel) -> tuple[str, float, float | None]:
    """Language, score and bits per byte of one text."""
    if not model.languages or not LETTER.search(text):
        return UNKNOWN, 0.0, None
    data = text.encode()
    bits = model.bits(data) / len(data)
    best = int(np.argmin(bits))
    return model.languages[best], float(1 / np.exp2(bits[best] - bits).sum()), float(bits[best])


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Rows, with all their columns, whose text some learned language codes in fewer than 8 bits a byte.

    Others (no letters, or no resemblance to any learned language) go. If no language was learned, every text with a letter stays.
    """
    place = docs.columns.index(text_col)

    def known(text: str) -> bool:
        if not model.languages:
            return LETTER.search(text) is not None
        name, _, bits = describe(text, model)
        return name != UNKNOWN and bits < 8

    def run(batches):
        for batch in small_batches(batches):
            yield batch.filter(pa.array([known(t.as_py() or "") for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
