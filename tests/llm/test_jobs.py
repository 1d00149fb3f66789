"""Digests and places that the jobs return, and the whole pipeline, against plain versions. All texts and addresses are made up for the tests."""

import hashlib
import random
import re
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from cirrus.llm import jobs
from cirrus.llm.byte_pairs import vocabulary_path
from cirrus.llm.personal_data import KINDS
from tests.llm.test_corpus_text import _plain_spans

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the river and morning light were under green stones while people walked through quiet streets with paper letters about their work".split()
SPANISH = "el puente y la noche eran muy largos cuando los vecinos caminaban por calles estrechas con cartas sobre su trabajo diario".split()


def _prose(seed, count, words=ENGLISH):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + (rng.choice(".,") if rng.random() < 0.1 else "") for _ in range(count))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


SHARED = _prose(99, 70)
TEXTS = {
    1: _prose(1, 300), 2: _prose(2, 200) + " " + SHARED + "\n" + _prose(3, 90), 3: _prose(4, 150) + "\t" + SHARED + " " + _prose(5, 200),
    4: _prose(1, 300).upper(), 5: _prose(6, 120) + " write to ann@mail.example.org or 10.2.3.4 " + _prose(7, 100), 6: None, 7: "", 8: "12 34 -- 56",
    9: _prose(8, 5000), 10: _prose(9, 250, SPANISH), 11: "é 4111 1111 1111 1111, +1 (017) 555-7713", 12: " \n", 13: _prose(10, 260, SPANISH),
}


def _write(spark, folder, texts):
    langs = {10: "es", 13: "es", 6: None, 7: None, 8: None, 11: None, 12: None}
    rows = [(i, t, langs.get(i, "en"), "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("corpus"), TEXTS)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def test_personal_data(spark, folder):
    for row in jobs.personal_data_job(spark, folder).collect():
        spans = _plain_spans(TEXTS[row["doc_id"]])
        assert row["base_sha256"] == _sha(",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans))
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(KINDS[s[1]] == k for s in spans) for k in ("email", "ip", "card", "phone")]


def test_tokens(spark, folder, library):
    for row in jobs.token_round_trip_job(spark, folder).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), _sha(",".join(map(str, ids))))
        assert row["decoded_sha256"] == _sha(library.decode(ids, skip_special_tokens=False))


def test_fingerprints(spark, folder):
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.near_duplicates_job(spark, folder).collect()}
    for i, text in TEXTS.items():
        words = _words((text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        assert found[i][0] == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"
    assert [found[i][1] for i in (1, 4, 6, 7, 12)] == [1, 1, 6, 6, 6]


def test_repeated_passages(spark, folder):
    seen, window = {}, 50
    found = {r["doc_id"]: r for r in jobs.repeated_passages_job(spark, folder).collect()}
    for i, text in sorted(TEXTS.items()):
        words, gone = _words(text), set()
        for k in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[k:k + window]), i) < i:
                gone |= set(range(k, k + window))
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        assert found[i]["kept_sha256"] == _sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    assert found[3]["n_removed"] == 70


def _check_places(rows, capacity=2048):
    """Every sequence is filled without gaps, and there are no more of them than their tokens need."""
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in bins.values():
        places.sort()
        assert all(offset == sum(n for _, n in places[:k]) for k, (offset, _) in enumerate(places))
        assert sum(n for _, n in places) <= capacity
    return len(bins), -(-sum(r["length"] for r in rows) // capacity)


def test_packing(spark, folder, library):
    rows = jobs.packing_job(spark, folder).collect()
    used, needed = _check_places(rows)
    assert used == needed
    for i, text in TEXTS.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 2048))) and sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in part))


def test_languages(spark, folder):
    found = {r["doc_id"]: r for r in jobs.language_job(spark, folder).collect()}
    assert {i: r["held_out"] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
    assert all(found[i]["lang_pred"] == "und" for i in (6, 7, 8, 12)) and all(0 <= r["score"] <= 1 for r in found.values())


def test_pipeline_from_documents_to_sequences(spark, folder, library):
    rows = corpus_pipeline.run(spark, folder).collect()
    _check_places(rows)
    texts = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        texts.setdefault(r["doc_id"], []).extend(int.from_bytes(r["ids"][k:k + 4], "little") for k in range(0, len(r["ids"]), 4))
    texts = {i: library.decode(ids[:-1], skip_special_tokens=False) for i, ids in texts.items()}
    assert {1, 2, 3, 5, 9, 10, 13} <= texts.keys() and not texts.keys() & {4, 6, 7, 8, 12}
    assert all(texts[i] == TEXTS[i] for i in (1, 2, 9, 10, 13))
    assert _words(texts[3]) == _words(TEXTS[3])[:150] + _words(TEXTS[3])[220:]
    assert texts[5] == TEXTS[5].replace("ann@mail.example.org", "[EMAIL]").replace("10.2.3.4", "[IP]")


def test_pipeline_and_jobs_on_an_empty_table(spark, tmp_path):
    folder = _write(spark, tmp_path, {1: "x"})
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{folder}/none/documents.parquet")
    for job in (corpus_pipeline.run, jobs.near_duplicates_job, jobs.repeated_passages_job, jobs.language_job, jobs.packing_job):
        assert job(spark, f"{folder}/none").count() == 0
