"""Byte-pair encoding by longest matches with backtracking, and decoding through an offset table."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import map_batches
from cirrus.llm.token_cache import WordCache, read_vocabulary

# How byte-level BPE splits a text before merging: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class BytePairs:
    """Exact byte-pair encoding of byte strings in time linear in their length.

    A sequence of tokens is the result of the merges exactly if each neighbouring pair is
    compatible, meaning that no merge crosses the boundary between the two. So the longest token at each
    position is tried first, then its shorter prefixes, and a token without a compatible
    continuation is taken back. The compatible encoding of every prefix is unique, so a position that
    failed once is never tried again.
    """

    def __init__(self, path: str) -> None:
        vocabulary = read_vocabulary(path)
        self.special = vocabulary["special"]
        self._ids = ids = vocabulary["tokens"]
        self._ranks, self._parts, self._made = {}, {}, {}
        for rank, (left, right) in enumerate(vocabulary["merges"]):
            self._ranks[ids[left], ids[right]] = rank
            self._parts.setdefault(ids[left + right], (ids[left], ids[right]))
            self._made.setdefault(ids[left + right], rank)
        self._sizes = {i: len(t) for t, i in ids.items()}
        self._shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), None) for t, i in ids.items()}
        self._matcher = ahocorasick.Automaton()
        for token, i in ids.items():
            self._matcher.add_word(token.decode("latin-1"), i)
        self._matcher.make_automaton()
        self._pairs = PairTable(self._compatible)
        self._edges: dict[tuple[int, int], list[tuple[int, int, float]]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int, float]]:
        """The pieces that touch one side of a token while it is built: (piece, rank that made it, rank that absorbed it)."""
        if (token, side) not in self._edges:
            found, until, piece = [], float("inf"), token
            while piece is not None:
                made = self._made.get(piece, -1)
                found.append((piece, made, until))
                piece, until = self._parts[piece][side] if piece in self._parts else None, made
            self._edges[token, side] = found
        return self._edges[token, side]

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether the merges leave the boundary between two tokens alone."""
        # Of equal pairs the leftmost merges first: the left token's own merge wins a tie, the right one's loses it.
        return not any(
            rank is not None and max(made_a, made_b) < rank < until_a and rank <= until_b
            for a, made_a, until_a in self._edge(pair[0], 1) for b, made_b, until_b in self._edge(pair[1], 0)
            for rank in [self._ranks.get((a, b))])

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        text, fits = piece.decode("latin-1"), self._pairs.__getitem__
        tokens = [token for _, token in self._matcher.iter_long(text)]
        if all(map(fits, zip(tokens, tokens[1:]))):
            return tokens
        tokens, failed, at, token = [], set(), 0, tokens[0]
        while at < len(text):
            if token is None:
                failed.add(at)
                token = tokens.pop()
                at -= self._sizes[token]
                token = self._shorter[token]
                continue
            end = at + self._sizes[token]
            if end not in failed and (not tokens or fits((tokens[-1], token))):
                tokens.append(token)
                at = end
                token = next(self._matcher.iter_long(text, at))[1] if at < len(text) else None
            else:
                token = self._shorter[token]
        return tokens

    def encode(self, text: str) -> list[int]:
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):  # the usual part: one piece
            return self.encode_piece(text.encode())
        return [i for piece in PIECES.findall(text) for i in self.encode_piece(piece.encode())]


class PairTable(dict):
    """Answers of ``judge`` for pairs of tokens, each computed once."""

    def __init__(self, judge: Callable[[tuple[int, int]], bool]) -> None:
        super().__init__()
        self._judge = judge

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = answer = self._judge(pair)
        return answer


class OffsetTable:
    """All tokens' bytes in one array with each id's offset, so that decoding is a gather."""

    def __init__(self, path: str) -> None:
        vocabulary = read_vocabulary(path)
        by_id = {i: t for t, i in vocabulary["tokens"].items()} | {i: s.encode() for s, i in vocabulary["special"].items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def decode(self, ids: np.ndarray) -> str:
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        places = np.cumsum(sizes) - sizes
        return self._bytes[np.arange(sizes.sum()) + np.repeat(starts - places, sizes)].tobytes().decode(errors="replace")


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordCache:
    pairs = BytePairs(path)
    return WordCache(lambda parts: [array("I", pairs.encode(p)).tobytes() for p in parts], pairs.special)


@lru_cache(maxsize=1)
def _decoder(path: str) -> OffsetTable:
    return OffsetTable(path)


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``id`` and ``ids`` (token ids) of every row's whole text; a NULL text counts as empty and gives no ids.

    The vocabulary is a file that every executor can open. A special token's own string in a text gives its id.
    """
    path = vocabulary_path(vocabulary)

    def convert(batch: pa.RecordBatch) -> list:
        words = _encoder(path)
        found = [words.encode(t or "") for t in batch.column(1).to_pylist()]
        offsets = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(found))])
        return [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)]

    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), convert,
                       f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Adds ``text``, decoded from the column ``ids``, to the ``id`` and ``ids`` of :func:`encode_texts`.

    No ids give an empty text, NULL gives NULL; bytes that are not UTF-8 become replacement characters.
    """
    path = vocabulary_path(vocabulary)

    def convert(batch: pa.RecordBatch) -> list:
        table = _decoder(path)
        texts = [None if ids is None else table.decode(np.asarray(ids, np.int64)) for ids in batch.column(1).to_numpy(zero_copy_only=False)]
        return [batch.column(0), batch.column(1), texts]

    return map_batches(encoded.select("id", "ids"), convert,
                       f"id {encoded.schema['id'].dataType.simpleString()}, ids array<int>, text string")
