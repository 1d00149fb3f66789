"""Tokenising whole texts word by word, with the ids of frequent words kept in memory.

Byte-level BPE never merges across the boundary between a word and the white space after it. So a text
whose words are parted by single spaces or line breaks can be cut before each of them, and every part
encoded alone. Texts with longer runs of white space are encoded in one piece.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from typing import Any

SPACE_RUN = re.compile(r"\s\s|\s$")


@lru_cache(maxsize=1)
def read_vocabulary(path: str) -> dict:
    """Vocabulary of a byte-level BPE file: ``tokens`` (bytes to id), ``merges`` (pairs in rank order), ``special``."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Byte-level files write each byte as a printable character: itself, or the next one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}

    def raw(token: str) -> bytes:
        return bytes(map(letters.__getitem__, token))

    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
    return {"tokens": {raw(t): i for t, i in content["model"]["vocab"].items() if t not in special},
            "merges": [(raw(a), raw(b)) for a, b in pairs], "special": special}


class RecentWords:
    """What was worked out for the words met last, at most ``limit`` of them.

    Words are kept in two halves. When the newer half is full, the older one is forgotten; a word met again moves to the newer half. So frequent words stay, and memory is
    bounded on any vocabulary.
    """

    def __init__(self, limit: int) -> None:
        self._half = limit // 2
        self._new: dict[str, Any] = {}
        self._old: dict[str, Any] = {}

    def __len__(self) -> int:
        return len(self._new) + len(self._old)

    def find(self, words: list[str], work_out: Callable[[list[str]], dict[str, Any]]) -> list:
        """The value of each word; ``work_out`` gives those of words that are not known. Values are never None."""
        found = list(map(self._new.get, words))
        if None in found:
            missing = {w for w, value in zip(words, found) if value is None}
            fresh = {w: self._old[w] for w in missing if w in self._old}
            unknown = list(missing - fresh.keys())
            if unknown:
                fresh.update(work_out(unknown))
            found = [fresh[w] if value is None else value for w, value in zip(words, found)]
            if len(self._new) + len(fresh) > self._half:
                self._old, self._new = self._new, {}
            self._new.update((w, value) for w, value in fresh.items() if len(w) <= 64)
        return found


class WordCache:
    """Encodes whole texts, keeping the ids of the words met last.

    ``encode_parts`` turns parts (a word with the one space or line break before it) into their ids, as little-endian
    unsigned 32-bit bytes. At most ``limit`` parts are kept, so memory stays bounded on any vocabulary.
    """

    def __init__(self, encode_parts: Callable[[list[str]], list[bytes]], special: dict[str, int], limit: int = 700_000) -> None:
        self._encode, self._special = encode_parts, special
        self._known = RecentWords(limit)
        self._marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _parts(self, words: list[str]) -> dict[str, bytes]:
        return dict(zip(words, self._encode([w if w[:1] == "\n" else " " + w for w in words])))

    def _plain(self, text: str) -> bytes:
        if SPACE_RUN.search(text) or text[:1].isspace():
            return self._encode([text])[0]
        first, *words = text.replace("\n", " \n").split(" ")
        return self._encode([first])[0] + b"".join(self._known.find(words, self._parts))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; a special token's own string in it gives that token's id."""
        if self._marks is None or not any(s in text for s in self._special):
            return self._plain(text) if text else b""
        return b"".join(array("I", [self._special[p]]).tobytes() if p in self._special else self._plain(p)
                        for p in self._marks.split(text) if p)
