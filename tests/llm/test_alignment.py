"""Token alignment against both libraries run on whole texts. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from cirrus.llm.alignment import Aligner, align_tokens, piece_model_path
from cirrus.llm.byte_pairs import vocabulary_path
from cirrus.llm.jobs import token_alignment_job

PARTS = [" ", "  ", "\n", "\t", "the", "reading", "é", "½", "...", "'s", "<|endoftext|>", "</s>", "<s>", "日本", "aaaa", "😀", "_", "ing", "tion ", "\r\n", "12", "\x1c", "\xa0", "　", "ﬁ", " \n", "<0x41>"]


def _sizes(texts):
    """(ids, bytes) of every token of both libraries, or None where they do not spell the text."""
    library, pieces = Tokenizer.from_file(vocabulary_path()), sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    library.encode_special_tokens = True
    for text in texts:
        if not text:
            yield None
            continue
        whole, encoded = (" " + text).encode(), library.encode(" " + text, add_special_tokens=False)
        a, at = [], 0
        for i, token in zip(encoded.ids, encoded.tokens):  # byte-level tokens have one character for each byte
            a.append((i, whole[at:at + len(token)]))
            at += len(token)
        b = []
        for i in pieces.encode(text):
            piece = pieces.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
        yield (a, b) if at == len(whole) and b"".join(t for _, t in b) == whole else None


def _plain(texts):
    rows, counts = [], Counter()
    for both in _sizes(texts):
        if both is None:
            rows.append(None)
            continue
        ends = [dict(), dict()]
        for side, tokens in enumerate(both):
            at = 0
            for n, (i, spelled) in enumerate(tokens):
                at += len(spelled)
                ends[side][at] = (n, i)
        groups, links, start = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = ends[0][end][0] + 1, ends[1][end][0] + 1
            groups.append("|".join(",".join(str(i) for i, _ in both[s][start[s]:stop[s]]) for s in (0, 1)))
            links.append((ends[0][end][1], ends[1][end][1]))
            start = stop
        counts.update(links)
        rows.append((len(both[0]), len(both[1]), ";".join(groups), links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for row in rows:
        if row is None:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            a, b, groups, links = row
            yield (a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                   hashlib.sha256(groups.encode()).hexdigest())


def test_alignment_equals_that_of_whole_texts(spark, tmp_path):
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 30))) for _ in range(1500)]
    texts += [None, "", " ", "\n", "a▁b", "x " * 3000, "a" * 5000, texts[0], "the cat sat\non the mat"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment_job(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(_plain(texts)))
    assert align_tokens(docs.where("false")).count() == 0


def test_frequent_words_are_aligned_once(monkeypatch):
    aligner, seen = Aligner(vocabulary_path(), piece_model_path(), limit=8), []
    learn = aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda words: seen.extend(words) or learn(words))
    for i in range(50):
        aligner.align(f"often rare{i}")
    assert seen.count(" often") == 1 and len(aligner._known) <= 8
