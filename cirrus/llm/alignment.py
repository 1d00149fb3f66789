"""Aligning the tokens that two tokenizers make of the same text, where both end a token at the same byte.

One tokenizer is a byte-level vocabulary file, the other a sentence-piece model. Both see the text with one space before it.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import map_batches
from cirrus.llm.byte_pairs import vocabulary_path
from cirrus.llm.packing import SPLIT
from cirrus.llm.token_cache import RecentWords, read_vocabulary
from cirrus.session import stage_table

# No token of either tokenizer reaches across a single space or line break between two words, so each word is aligned alone.
WORD_BORDER = re.compile(r"(?<=\S)(?=[ \n]\S)")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def piece_model_path(path: str | None = None) -> str:
    """The given sentence-piece model, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _piece_bytes(piece: str) -> bytes:
    byte = BYTE_PIECE.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


class Aligner:
    """Aligns whole texts word by word, each with the white space before it, keeping the alignments of the words met before.

    An alignment is (groups, links, number of byte-level tokens, number of pieces). ``groups`` is written as ``a1,a2|b1;a3|b2,b3`` with
    the ids in order. A link is the pair of tokens that end together, as ``byte-level id * number of pieces + piece id`` in 64 bits. At most
    ``limit`` words are kept.
    """

    def __init__(self, vocabulary: str, model: str, limit: int = 200_000) -> None:
        tokens = read_vocabulary(vocabulary)["tokens"]
        self._coder = tiktoken.Encoding("alignment", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        self._count = self._pieces.vocab_size()
        self._token_bytes = {i: t for t, i in tokens.items()}
        self._piece_bytes = [_piece_bytes(self._pieces.id_to_piece(i)) for i in range(self._count)]
        self._token_sizes = {i: len(t) for i, t in self._token_bytes.items()}
        self._piece_sizes = list(map(len, self._piece_bytes))
        self._names = list(map(str, range(max(self._count, max(self._token_bytes) + 1))))
        self._known = RecentWords(limit)

    def _align(self, word: str, a: list[int], b: list[int]) -> tuple[str, bytes, int, int]:
        """The alignment of one word from its ids; no groups if the tokens do not spell it."""
        spelled_a, spelled_b = (b"".join(map(known.__getitem__, ids)) for known, ids in ((self._token_bytes, a), (self._piece_bytes, b)))
        if not spelled_a == spelled_b == word.encode():
            return "", b"", 0, 0
        sizes_a, sizes_b, names = self._token_sizes, self._piece_sizes, self._names
        groups, links, to_a, to_b, end_a, end_b = [], [], 0, 0, 0, 0
        while to_a < len(a):
            from_a, from_b = to_a, to_b
            end_a, end_b = end_a + sizes_a[a[to_a]], end_b + sizes_b[b[to_b]]
            to_a, to_b = to_a + 1, to_b + 1
            while end_a != end_b:
                if end_a < end_b:
                    end_a, to_a = end_a + sizes_a[a[to_a]], to_a + 1
                else:
                    end_b, to_b = end_b + sizes_b[b[to_b]], to_b + 1
            last_a, last_b = a[to_a - 1], b[to_b - 1]
            if to_a - from_a == to_b - from_b == 1:
                groups.append(names[last_a] + "|" + names[last_b])
            else:
                groups.append(",".join([names[i] for i in a[from_a:to_a]]) + "|" + ",".join([names[i] for i in b[from_b:to_b]]))
            links.append(last_a * self._count + last_b)  # no token is empty, so one of each ends here
        return ";".join(groups), array("q", links).tobytes(), len(a), len(b)

    def _learn(self, words: list[str]) -> dict[str, tuple[str, bytes, int, int]]:
        # The model puts a space before every text: it stands for the word's own, or is left out again.
        pieces = self._pieces.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return {w: self._align(w, self._coder.encode_ordinary(w), b if w[0] == " " else b[1:]) for w, b in zip(words, pieces)}

    def align(self, text: str | None) -> tuple[str, bytes, int, int]:
        """The alignment of a whole text; all empty if there is no text or its tokens do not spell it."""
        if not text:
            return "", b"", 0, 0
        found = self._known.find(WORD_BORDER.split(" " + text), self._learn)
        groups, links, count_a, count_b = zip(*found)
        return (";".join(groups), b"".join(links), sum(count_a), sum(count_b)) if all(count_a) else ("", b"", 0, 0)


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: str) -> Aligner:
    return Aligner(vocabulary, model)


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                 model: str | None = None) -> DataFrame:
    """Token groups of every row's whole text: ``id``, ``n_a``, ``n_b``, ``groups``, ``links``.

    ``groups`` and ``links`` are those of :class:`Aligner`; ``n_a`` and ``n_b`` count the tokens. Special tokens' strings in a text are
    plain text. A NULL or empty text, and one that a tokenizer changes (such as one with the piece model's own space
    sign), has no tokens. Repeated rows are aligned each; other columns are not read. Both files must be readable by every executor.
    """
    vocabulary, model = vocabulary_path(vocabulary), piece_model_path(model)

    def convert(batch: pa.RecordBatch) -> list:
        aligner = _aligner(vocabulary, model)
        groups, links, count_a, count_b = zip(*map(aligner.align, batch.column(1).to_pylist()))
        offsets = np.cumsum([0, *map(len, links)]) // 8
        pairs = pa.Array.from_buffers(pa.int64(), int(offsets[-1]), [None, pa.py_buffer(b"".join(links))])
        return [batch.column(0), list(count_a), list(count_b), list(groups), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)]

    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), convert,
                       f"id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, groups string, links array<long>")


def link_counts(aligned: DataFrame, piece_count: int) -> DataFrame:
    """How often each link occurs in all rows (``link``, ``n``), and whether no other link of its piece is more frequent (``best``).

    Of two tokens that end together one is the end of the other. So there are at most as many different links as the
    two vocabularies have bytes, however much text there is.
    """
    counts = stage_table(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "link-counts")
    piece = F.col("link") % piece_count
    highest = counts.groupBy(piece.alias("piece")).agg(F.max("n").alias("highest"))
    return counts.join(highest, piece == F.col("piece")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, model: str | None = None) -> DataFrame:
    """Adds to stored rows with ``links`` how many there are (``n_links``), how many are their piece's most frequent (``n_best``) and the
    sum of their counts over all rows (``count_sum``)."""
    piece_count = sentencepiece.SentencePieceProcessor(model_file=piece_model_path(model)).vocab_size()
    known = link_counts(aligned, piece_count).orderBy("link").toArrow()  # bounded by the vocabularies
    keys, counts, best = (known[c].to_numpy() for c in ("link", "n", "best"))
    at = aligned.columns.index("links")

    def convert(batch: pa.RecordBatch) -> list:
        links = batch.column(at)
        places = np.searchsorted(keys, links.flatten().to_numpy(zero_copy_only=False))
        sizes = np.diff(links.offsets.to_numpy())
        ends = np.cumsum(sizes)

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values[places], dtype=np.int64)])
            return sums[ends] - sums[ends - sizes]

        return [*batch.columns, sizes.astype(np.int64), total(best), total(counts)]

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema)
    return map_batches(aligned, convert, f"{fields}, n_links long, n_best long, count_sum long")
