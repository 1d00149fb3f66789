"""Operators on single texts against plain versions of the same rules. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import textwrap
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cirrus.llm.boilerplate import BOILERPLATE, CONTENT, describe_text, judge_quality, train_line_model
from cirrus.llm.byte_pairs import decode_ids, encode_texts, vocabulary_path
from cirrus.llm.language import _grams, build_model, keep_known_languages, predict_language, train_language_model
from cirrus.llm.licenses import find_licenses, known_licenses
from cirrus.llm.main_text import extract_main_text, main_text
from cirrus.llm.personal_data import KINDS, find_personal_data, redact_personal_data
from cirrus.llm.token_cache import WordCache
from corpus_pipeline import known_language

WORDS = ["river", "stone", "light", "morning", "paper", "green", "walk", "under", "seven", "cloud"]


def _docs(spark, texts, start=0):
    """Documents with columns whose names the operators also use."""
    rows = [(start + i, t, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words double")


def _random_text(rng, parts, most=30):
    return "".join(rng.choice(parts) for _ in range(rng.randrange(most)))


def _luhn(digits):
    turned = [int(d) for d in digits][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(turned)) % 10 == 0


def _plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            valid = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.group().split(".")),
                     "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}
            if valid[kind]:
                found.append((match.start(), KINDS.index(kind), match.end()))
    return sorted(found)


def test_fixed_personal_data_matches_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["a", "b.", "@", "@x.y", "1", "22", ".", ".5", "+", "-", " ", "(", ")", "4111 1111 1111 1111", "é", "😀", "1.2.3.4", "+1 (017) 555-7713", "_", "255", "0"]
    texts = [_random_text(rng, parts) for _ in range(3000)] + [None, "", "1" * 30000, "a" * 50000 + "@", "1 " * 20000, "a@b.c " * 500]
    found = {r["id"]: [tuple(s) for s in r["fixed"]] for r in find_personal_data(_docs(spark, texts)).collect()}
    assert found == {i: _plain_spans(t) for i, t in enumerate(texts)}


def test_proposals_need_a_fitting_context_and_never_replace_fixed_spans(spark):
    texts = ["please call (312) 555-0147 today", "invoice 312 555 0147 is paid", 'token = "9f3ac2d41b77e05c"', "the password: required field", "mail jo.lee [at] example [dot] org",
             "see +1 312 555 0147"]
    found = {r["id"]: [KINDS[s["rank"]] for s in r["spans"]] for r in find_personal_data(_docs(spark, texts)).collect()}
    assert found == {0: ["phone"], 1: [], 2: ["secret"], 3: [], 4: ["email"], 5: ["phone"]}


def test_redaction_keeps_everything_else(spark):
    docs = _docs(spark, ["é a@b.co, 1.2.3.4 end", None, "", "nothing here"])
    left = redact_personal_data(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {0: "é [EMAIL], [IP] end", 1: None, 2: "", 3: "nothing here"}


def test_texts_with_thousands_of_matches_are_redacted_whole(spark):
    # Addresses and numbers made up for the test.
    parts = [("ann@mail.example.org", "[EMAIL]"), ("10.2.3.4", "[IP]"), ("please call (312) 555-0147", "please call [PHONE]"), ("wörds only", "wörds only"),
             ("+34 600 100 200", "[PHONE]"), ('token = "9f3ac2d41b77e05c"', "[SECRET]\"")]
    chosen = [random.Random(6).choice(parts) for _ in range(9000)]
    docs = _docs(spark, [", ".join(c[0] for c in chosen[:n]) for n in (9000, 401, 400, 201, 200, 1)])
    found = {r["doc_id"]: r["text"] for r in redact_personal_data(docs).collect()}
    assert found == {i: ", ".join(c[1] for c in chosen[:n]) for i, n in enumerate((9000, 401, 400, 201, 200, 1))}


def test_byte_pairs_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library, rng = Tokenizer.from_file(vocabulary_path()), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "the", "\x1c", "\x85", "\xa0", "é", "1", "½", "!", "...", "'s", "<|endoftext|>", "日本", "aaaa", "😀", "_", "ing", "tion", "\r\n", "0"]
    texts = [_random_text(rng, parts) for _ in range(2000)] + ["a" * 3000, " " * 999, "ab" * 999, "", None]
    for row in decode_ids(encode_texts(_docs(spark, texts))).collect():
        ids = library.encode(texts[row["id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_tokenising_keeps_only_recent_words():
    asked = []

    def encode(parts):
        asked.extend(parts)
        return [p.encode("utf-32-le") for p in parts]

    cache = WordCache(encode, {}, limit=100)
    for i in range(2000):
        text = f"start often\nw{i} x{i}"
        assert cache.encode(text) == text.encode("utf-32-le")
        assert len(cache._known) <= 100
    assert asked.count(" often") == 1  # a frequent word stays known while rare ones are forgotten


def test_language_on_held_out_rows_and_odd_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    tested = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs, ~tested, rows_per_language=60)
    found = predict_language(docs.where(tested), model).join(docs.select(F.col("doc_id").alias("id"), "lang"), "id")
    assert found.where("language = lang").count() >= 0.98 * found.count()
    odd = _docs(spark, [None, "", "123 ...", "ж", "the and of " * 20000])
    rows = {r["id"]: r for r in predict_language(odd, model).collect()}
    assert [rows[i]["language"] for i in range(3)] == ["und"] * 3 and rows[4]["language"] == "en"
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and rows[3]["language"] in model.languages
    kept = keep_known_languages(odd, model)
    assert kept.columns == odd.columns and [r["doc_id"] for r in kept.collect()] == [4]


def test_pipeline_keeps_rare_and_unlabelled_languages(spark):
    english = [(i, "the river and the morning light " * 5, "en") for i in range(40)]
    rare = next(i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 4 == 2)
    docs = spark.createDataFrame([*english, (rare, "река и утренний свет " * 5, "ru"), (300, "123 ...", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in known_language(spark, docs, "").collect()} == {*range(40), rare}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in known_language(spark, unlabelled, "").collect()} == {*range(40), rare}


def test_language_tables_take_memory_in_proportion_to_what_was_learned():
    grams = np.unique(_grams(b"the river and the morning light", 3))
    model = build_model({"en": (grams, np.ones(len(grams)))}, 3)
    model.bits(b"the light and the river")
    assert all(level._slots.size <= 64 * len(level.grams) for level in model.levels if level._slots is not None)


def test_code_length_is_that_of_a_plain_context_tree(spark):
    docs = spark.createDataFrame([(1, "abracadabra", "x"), (2, "abba baab", "x"), (3, "zzz top", "y")], "doc_id long, text string, lang string")
    model = train_language_model(docs, order=2)
    seen = {}
    for _, text, lang in docs.collect():
        data = "\n\n" + text
        for i in range(2, len(data)):
            for n in range(3):
                seen.setdefault((lang, data[i - n:i]), []).append(data[i])

    def bits(lang, text):
        total, data = 0.0, "\n\n" + text
        for i in range(2, len(data)):
            for n in (2, 1, 0, -1):
                if n < 0:
                    total += 8
                    break
                symbols = seen.get((lang, data[i - n:i]), [])
                if data[i] in symbols:
                    total -= np.log2(symbols.count(data[i]) / (len(symbols) + len(set(symbols))))
                    break
                if symbols:
                    total -= np.log2(len(set(symbols)) / (len(symbols) + len(set(symbols))))
        return total

    for text in ("abra", "zebra top", "q", "baab zzz"):
        assert model.bits(text.encode()) == pytest.approx([bits(lang, text) for lang in model.languages], rel=1e-5)


def test_text_statistics_match_a_plain_count():
    rng = random.Random(2)
    texts = [" ".join(rng.choice(WORDS[:4]) + rng.choice(["", "\n", " é#", "\t"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    for text in [*texts, "", " \n ", "a\na\n\n a\na", "x y"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        found = describe_text(text.encode())
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_separates_labelled_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "labels"))
    model = train_line_model(docs, labels)
    found = judge_quality(docs, model).join(labels.withColumnRenamed("doc_id", "id"), "id")
    good, bad = found.where("quality = 1 and not base_failed"), found.where("quality = 0")
    assert good.where("kept").count() >= 0.97 * good.count() and bad.where("not kept").count() >= 0.8 * bad.count()
    rows = {r["id"]: r for r in judge_quality(_docs(spark, [None, "", "a b"]), model).collect()}
    assert all(r["base_failed"] and not r["kept"] for r in rows.values())
    untrained = train_line_model(docs, labels.where("quality = 5"))
    assert (untrained.label(np.ones((3, len(model.emissions)))) == CONTENT).all() and BOILERPLATE != CONTENT


def test_quality_keeps_prose_between_menus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = train_line_model(docs, spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"))
    menu = ["Home | News | Contact", "LOGIN", "Share * Print * Save"]
    prose = ["The old mill by the river was sold last autumn.", "Its new owners come from the next valley and have baked bread for thirty years.",
             "They kept the wheel, which still turns when the snow melts.", "Most of the flour goes to three small shops in town.",
             "On Saturdays visitors may watch how the stones are cleaned, and children get a bun.", "Nobody expected that so many people would come.",
             "By noon the yard is full, and the last loaf is gone well before closing time.", "Next year a second oven will be built behind the barn."]
    labels = model.label(describe_text("\n".join(menu + prose + menu).encode()).lines)
    assert labels.tolist() == [BOILERPLATE] * 3 + [CONTENT] * 8 + [BOILERPLATE] * 3


def test_quality_learns_from_long_texts(spark):
    good, bad = "The river and the stones lay in the morning light.\n" * 3, "".join(f"LOGIN {i} | MENU\n" for i in range(150))
    docs = _docs(spark, [good, bad] * 5)
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = train_line_model(docs, labels)
    assert (model.label(describe_text(bad.encode()).lines) == BOILERPLATE).all()
    assert (model.label(describe_text(good.encode()).lines) == CONTENT).all()


def test_licenses_ignore_layout_and_spelling(spark):
    mit = next(r["text"] for r in known_licenses(spark).collect() if r["license"] == "MIT")
    other = "Copyright (c) 2031 Somebody\n\n" + mit.upper().replace(",", " ,\n").replace("SUBLICENSE", "sublicence")
    rows = {r["id"]: r for r in find_licenses(_docs(spark, [mit, other, mit + " more", None, "", "..."])).collect()}
    assert [rows[i]["license"] for i in range(6)] == ["MIT", "MIT", None, None, None, None]
    assert [rows[i]["digest"] is None for i in range(6)] == [False] * 3 + [True] * 3


def test_licenses_match_wrapped_titled_and_signed_copies(spark):
    known = {r["license"]: r["text"] for r in known_licenses(spark).collect()}
    copies = [(name, "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in re.split(r"\n\s*\n", text)))
              for name, text in known.items() for width in (40, 61, 62, 80, 81, 10 ** 6)]
    copies += [(name, " ".join(text.split())) for name, text in known.items()]
    notice = "Copyright (c) 2031 Somebody with a long name and others\nCopyright 2032 Another\n\n"
    copies += [("MIT", "MIT License\n\n" + notice + known["MIT"]), ("MIT", "The MIT License (MIT)\n" + known["MIT"]), ("ISC", "ISC License\n\n" + notice + known["ISC"]),
               ("MIT", "Copyright Somebody, Inc. and others.\n\n" + known["MIT"]),
               ("Apache-2.0", known["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2031 Somebody"))]
    holder = known["BSD-3-Clause"].replace("The Regents of the University of California", "2031, Somebody").replace("the University", "the copyright holder")
    holder = holder.replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT HOLDER OR")
    copies += [("BSD-3-Clause", "BSD 3-Clause License\n\n" + holder), ("BSD-3-Clause", re.sub(r"(?m)^\d\.", "*", holder))]
    copies += [(None, known["MIT"].replace("free of charge", "for a fee")), (None, notice + "An essay. " * 40 + "\n\n" + known["MIT"]), (None, "MIT License")]
    found = {r["id"]: r["license"] for r in find_licenses(_docs(spark, [text for _, text in copies])).collect()}
    assert [(found[i], text[:60]) for i, (_, text) in enumerate(copies)] == [(name, text[:60]) for name, text in copies]


def test_licenses_with_other_terms_are_not_recognised(spark):
    known = {r["license"]: r["text"] for r in known_licenses(spark).collect()}
    people = ", ".join(f"Person Number{i} <p{i}@example.org>" for i in range(30))
    added = ["Commercial use is strictly forbidden without a paid contract.", "For evaluation only.", "You must not sell it.", "Subject to further terms."]
    texts = [("MIT", f"Copyright (c) 2031 {people}\n\n{known['MIT']}"), ("MIT", f"Copyright (c) May 2031 {people} All rights reserved. {' '.join(known['MIT'].split())}")]
    for terms in added:
        texts += [(None, f"Copyright (c) 2031 Acme. {terms}\n\n{known['MIT']}"), (None, f"Copyright (c) 2031 Acme\n{terms} {' '.join(known['MIT'].split())}"),
                  (None, known["BSD-3-Clause"].replace("Neither the name of", f"Neither the name of Acme. {terms}"))]
    texts += [(None, "(c) 1 " * 50_000), (None, known["MIT"] + " (c) 1" * 50_000)]
    found = {r["id"]: r["license"] for r in find_licenses(_docs(spark, [text for _, text in texts])).collect()}
    assert [found[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_main_text_leaves_page_furniture_out(spark):
    long = "A long sentence, with commas, that tells of the river, the stones and the morning light on them."
    page = f"""<html><head><title>t</title><script>if (a<b) x("</p>")</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice"><p>{long} We use cookies.</p></div><div id=main><h1>Head &amp; line</h1><p>{long}<p>Second&nbsp;<b>bold</b>
      part, {long}<br>after<!-- <p>no</p> --></p><ul><li>one, two</li></ul><form><p>{long}</p></form></div>
      <div class="comments"><p>{long} {long} {long} reader</p></div><aside>{long}</aside><footer>&copy; x</footer>"""
    assert main_text(page) == f"Head & line\n{long}\nSecond bold part, {long} after\none, two"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>"), (4, "plain &lt;text&gt;"), (5, "<div>" * 3000 + "deep")], "page_id long, html string")
    assert {r["id"]: r["text"] for r in extract_main_text(pages).collect()} == {1: "", 2: "", 3: "", 4: "plain <text>", 5: "deep"}


def test_main_text_leaves_notices_and_site_names_out():
    text = "The river, the stones and the morning light."
    notice = f"<div class=cookie-notice><p>{'We use cookies, and so do our partners. ' * 20}</p></div>"
    assert main_text(f"<body>{notice}<div><h2>Title</h2><p>{text}</p></div></body>") == f"Title\n{text}"
    assert main_text(f"<body>{notice}<p>{text}</p></body>") == text
    assert main_text(f"<body><main><h1>Title</h1><div class='alert'>Our office is closed today.</div><p>{text}</p></main></body>") == f"Title\n{text}"
    site = "<header><h1>The Daily Stone</h1><p>News from the river</p></header>"
    assert main_text(f"<body>{site}<div><h2>Title</h2><p>{text}</p></div></body>") == f"Title\n{text}"


def test_main_text_is_quick_on_unclosed_tags():
    start = time.process_time()
    assert main_text("<p>" + "<b>x " * 20_000) == " ".join("x" * 20_000)
    assert main_text("<b>x " * 20_000 + "</i>" * 20_000) == " ".join("x" * 20_000)
    assert time.process_time() - start < 8


def test_main_text_keeps_short_parts_beside_long_ones():
    long, short = "The river, the stones and the light. " * 9, "One short part, with a comma."
    parts = f"<section>{f'<p>{long}</p>' * 10}</section><section><p>{short}</p></section><ul><li>first</li></ul><table><tr><td>cell</td></tr></table>"
    whole = "\n".join(["Title", *[long.strip()] * 10, short, "first", "cell"])
    links = "<div><a href=/a>Another page</a> <a href=/b>One more page</a></div>"
    assert main_text(f"<body>{links}<article><h1>Title</h1>{parts}</article></body>") == whole
    assert main_text(f"<body>{links}<main><h1>Title</h1><article>{parts}</article>{links}</main></body>") == whole
    apart = parts.replace("<section>", "<div><div>").replace("</section>", "</div></div>")
    assert main_text(f"<body><a href=/>Home</a> | <a href=/c>Contact</a>{links}<div><h1>Title</h1>{apart}</div></body>") == whole


@pytest.mark.parametrize("wrapper", ["div class='layout no-sidebar'", "div class='post has-comments'", "form id=page method=post", "div class=widget", "div id=header-and-menu"])
def test_main_text_survives_wrappers_that_look_like_furniture(wrapper):
    text, end = "The river, the stones and the morning light. " * 5, wrapper.split()[0]
    around = "<nav><a href=/>Home</a></nav>{}<div class=comments><article class=comment-body><p>" + text * 9 + "reader</p></article></div><footer>Imprint</footer>"
    for body in (f"<article><header class=entry-header><h1>Title</h1></header><p>{text}</p></article>", f"<main><h1>Title</h1><p>{text}</p></main>",
                 f"<div class=content-header><h1>Title</h1></div><div><p>{text}</p></div>"):
        assert main_text(f"<body><{wrapper}>{around.format(body)}</{end}></body>") == f"Title\n{text.strip()}"
    widgets = "".join(f"<div class='elementor-widget elementor-widget-text'><p>{n} {text}</p></div>" for n in "abc")
    assert main_text(f"<body><{wrapper}>{widgets}</{end}></body>") == "\n".join(f"{n} {text.strip()}" for n in "abc")


def test_main_text_keeps_formulas_without_their_annotations():
    formula = ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>x = {2}</annotation>"
               "<annotation-xml><ci>x</ci></annotation-xml></semantics></math>")
    assert main_text(f"<article><p>So {formula} holds, as shown.</p></article>") == "So x=2 holds, as shown."


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).where("false")
    for frame in (find_personal_data(none), redact_personal_data(none), encode_texts(none), find_licenses(none)):
        assert frame.count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
