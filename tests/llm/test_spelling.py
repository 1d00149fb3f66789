"""Spelling groups against all pairs of a small vocabulary. All words are made up for the tests."""

import random

from cirrus.llm.spelling import group_spellings, text_words, word_counts


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))): rng.choice([1, 1, 2, 3, 5, 5, 12, 40, 90]) for _ in range(500)}
    words |= {"aaaa": 7, "aaaaa": 20, "日本": 3, "日本語": 9, "far away": 2, "x$y": 4, "xy": 9}
    expected = {}
    for word, n in words.items():
        near = [w for w in words if w != word and abs(len(w) - len(word)) < 2 and _one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w.encode()), default=None)
        expected[word] = (best if best and words[best] >= 2 * n else None, n, len(near))
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()] + [(None, 5, "x")], "word string, n long, near string")
    found = {r["word"]: r for r in group_spellings(table).collect()}
    assert {w: (r["form"], r["n"], r["n_near"]) for w, r in found.items()} == expected
    for word, row in found.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        assert row["root"] == root and row["form_n"] == (words[row["form"]] if row["form"] else None)
    assert group_spellings(table.where("false")).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Élan ÀB's x1Y", 0), (1, "élan", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert sorted(tuple(r) for r in text_words(docs).collect()) == [(1, "s"), (1, "x"), (1, "y"), (1, "Àb"), (1, "Élan"), (1, "élan")]
    again = docs.unionByName(docs)
    assert {tuple(r) for r in word_counts(text_words(again), min_length=4, min_count=2).collect()} == {("Élan", 2), ("élan", 2)}
