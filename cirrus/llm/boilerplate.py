"""Quality rules: word statistics, and content or boilerplate lines by a linear-chain conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import map_batches, text_bytes
from cirrus.llm.words import covered, span_hashes, window_hashes, word_spans

REPEAT_WIDTH = 8
SYMBOLS = b"#*$%&|<>"
CONTENT, BOILERPLATE = 0, 1
FEATURES = ["bias", "few words", "many words", "symbols", "digits", "capitals", "long words", "no closing mark", "equals an earlier line", "repeated words"]


def _marks(*ranges: bytes) -> np.ndarray:
    table = np.zeros(256, np.float32)
    table[list(b"".join(ranges))] = 1
    return table


CLASSES = np.stack([_marks(SYMBOLS), _marks(b"0123456789"), _marks(bytes(range(65, 91)))], axis=1)
CLOSING = _marks(b".!?:;\"')").astype(bool)


@dataclass
class TextStatistics:
    """Counts over one text, and features (one row each) and sizes in words of its lines that have words."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    lines: np.ndarray
    sizes: np.ndarray


def describe_text(text: bytes) -> TextStatistics:
    """Statistics of a whole text.

    ``word_chars`` are the code points in words, ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words``
    the words in windows of eight words that occur twice or more in the text.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(text)
    if not len(starts):
        return TextStatistics(0, 0, int(CLASSES[data, 0].sum()), 0, 0, np.empty((0, len(FEATURES))), np.empty(0, np.int64))
    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
    line_of = np.searchsorted(line_starts, starts, side="right") - 1
    sizes = np.bincount(line_of, minlength=len(line_starts))
    used = np.flatnonzero(sizes)
    hashes = span_hashes(text, line_starts[used], line_ends[used])
    first = np.zeros(len(used), bool)
    first[np.unique(hashes, return_index=True)[1]] = True

    windows = window_hashes(span_hashes(text, starts, ends), REPEAT_WIDTH)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    repeated = covered(np.flatnonzero(again), REPEAT_WIDTH, len(starts))

    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = letters[ends] - letters[starts]
    last_word = np.cumsum(sizes)[used] - 1
    first_word = last_word - sizes[used] + 1
    size = sizes[used]
    line_chars = np.maximum(np.add.reduceat(chars, first_word), 1)
    classes = np.add.reduceat(CLASSES[data], line_starts[used], axis=0) / line_chars[:, None]
    lines = np.column_stack([
        np.ones(len(used)), size < 4, size > 12, np.minimum(classes[:, 0] * 5, 1), np.minimum(classes[:, 1] * 3, 1), classes[:, 2] > 0.5,
        line_chars / size > 9, ~CLOSING[data[ends[last_word] - 1]], ~first, np.add.reduceat(repeated, first_word, dtype=np.int64) / size])
    return TextStatistics(len(starts), int(chars.sum()), int(CLASSES[data, 0].sum()), int((~first).sum()), int(repeated.sum()), lines, size)


@dataclass
class LineModel:
    """Weights of the features per label, and of the label pairs of neighbouring lines."""

    emissions: np.ndarray
    transitions: np.ndarray

    def label(self, lines: np.ndarray) -> np.ndarray:
        """The most likely label sequence (Viterbi); content wins ties."""
        scores = (lines @ self.emissions).tolist()
        (cc, cb), (bc, bb) = self.transitions.tolist()
        content, other, back = 0.0, 0.0, []
        for c, b in scores:
            from_content = content + cc >= other + bc, content + cb >= other + bb
            content, other = max(content + cc, other + bc) + c, max(content + cb, other + bb) + b
            back.append(from_content)
        labels, at = np.zeros(len(scores), np.int8), CONTENT if content >= other else BOILERPLATE
        for i in range(len(scores) - 1, -1, -1):
            labels[i] = at
            at = CONTENT if back[i][at] else BOILERPLATE
        return labels


def _spliced(texts: list[tuple[np.ndarray, int]], longest: int = 12) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, some of its lines between lines of a text of the other label, with the label of every line.

    Texts that are all content or all boilerplate cannot show how often a page changes from one to the other.
    """
    rng, out = np.random.Generator(np.random.PCG64(5)), []
    for lines, label in texts:
        others = [x for x, y in texts if y != label]
        around = others[rng.integers(len(others))]
        parts = []
        for source, kind in ((around, 1 - label), (lines, label), (around, 1 - label)):
            start = rng.integers(len(source))
            part = source[start:start + rng.integers(1, longest + 1)]
            parts.append((part, np.full(len(part), kind)))
        out.append((np.concatenate([p for p, _ in parts]), np.concatenate([k for _, k in parts])))
    return out


def fit_line_model(texts: list[tuple[np.ndarray, int]], steps: int = 100, rate: float = 1.5, decay: float = 0.01, max_lines: int = 60) -> LineModel:
    """Maximum likelihood by gradient ascent, from line features of texts whose lines all have one known label.

    Longer texts are read in runs of ``max_lines`` lines. As many sequences that change between the labels are spliced from them.
    """
    emissions, transitions = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    texts = [(x, y) for x, y in texts if len(x)]
    if len({y for _, y in texts}) < 2:
        return LineModel(emissions, transitions)
    known = [(x, np.full(len(x), y)) for x, y in texts] + _spliced(texts)
    runs = [(x[i:i + max_lines], y[i:i + max_lines], 1 / len(x) / len(known)) for x, y in known for i in range(0, len(x), max_lines)]
    longest = max(len(x) for x, _, _ in runs)
    lines, live = np.zeros((len(runs), longest, len(FEATURES))), np.zeros((len(runs), longest), bool)
    truth = np.zeros((len(runs), longest, 2))
    for i, (x, y, _) in enumerate(runs):
        lines[i, :len(x)], live[i, :len(x)], truth[i, :len(x)] = x, True, np.eye(2)[y]
    weight = np.array([w for _, _, w in runs])  # each text counts the same
    actual = np.einsum("ntj,ntk,n->jk", truth[:, :-1], truth[:, 1:], weight)
    for _ in range(steps):
        scores = lines @ emissions
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        for t in range(longest):
            before = np.logaddexp.reduce(ahead[:, t - 1, :, None] + transitions, axis=1) if t else 0.0
            ahead[:, t] = np.where(live[:, t, None], before + scores[:, t], ahead[:, t - 1] if t else 0.0)
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(transitions + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(live[:, t + 1, None], after, 0.0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None]) * live[:, :, None]
        gap = (truth - chance) * weight[:, None, None]
        emissions += rate * (np.einsum("ntf,ntk->fk", lines, gap) - decay * emissions / 10)
        pairs = ahead[:, :-1, :, None] + transitions + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        seen = live[:, 1:, None, None]
        expected = (np.exp(np.where(seen, pairs, -np.inf)) * weight[:, None, None, None]).sum(axis=(0, 1))
        transitions += rate * (actual - expected - decay * transitions / 10)
    return LineModel(emissions, transitions)


def train_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
                     rows_per_class: int = 300, max_lines: int = 60) -> LineModel:
    """Learns from at most ``rows_per_class`` whole texts marked good (1) and bad (0), in runs of up to ``max_lines`` lines.

    Lines of good texts count as content, lines of bad ones as boilerplate. The sample takes the smallest hashes of the ids. Without rows of both
    classes the model calls every line content.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(quality_col).alias("quality")).where("id is not null")
    chosen = None
    for quality in (0, 1):
        some = known.where(F.col("quality") == quality).distinct().orderBy(F.xxhash64("id"), "id").limit(rows_per_class)
        chosen = some if chosen is None else chosen.unionByName(some)

    def convert(batch: pa.RecordBatch) -> list:
        return [[describe_text(t).lines.ravel() for t in text_bytes(batch.column(0))], batch.column(1)]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "quality")
    found = map_batches(rows, convert, f"lines array<double>, quality {labels.schema[quality_col].dataType.simpleString()}").collect()
    return fit_line_model([(np.array(r["lines"], float).reshape(-1, len(FEATURES)), CONTENT if r["quality"] == 1 else BOILERPLATE) for r in found],
                          max_lines=max_lines)


def judge_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20,
                  max_repeated: float = 0.3, min_content: float = 0.5) -> DataFrame:
    """Statistics and verdict of every row's whole text; NULL counts as a text without words.

    Columns: ``id``, the counts of :func:`describe_text`, ``base_failed`` (under ``min_words`` words, or more than the share
    ``max_repeated`` of them repeated), ``content_share`` (share of the words in lines labelled content, NULL without words) and
    ``kept`` (not failed, and at least ``min_content`` of the words are content).
    """
    def convert(batch: pa.RecordBatch) -> list:
        out: list[list] = [[] for _ in range(8)]
        for text in text_bytes(batch.column(1)):
            s = describe_text(text)
            share = float(s.sizes[model.label(s.lines) == CONTENT].sum() / s.n_words) if s.n_words else None
            failed = s.n_words < min_words or s.n_repeat_words > round(max_repeated * s.n_words, 9)
            row = (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words, failed, share, not failed and share >= min_content)
            for column, value in zip(out, row):
                column.append(value)
        return [batch.column(0), *out]

    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), convert,
                       f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, base_failed boolean, content_share double, kept boolean")
