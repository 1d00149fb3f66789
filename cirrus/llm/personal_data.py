"""Finding and redacting personal data with SQL functions only.

Four kinds have fixed formats and are always reported. Beyond them, generous patterns propose
candidates, and boosted trees over their format and context choose which to add.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import boosted_trees

KINDS = ["email", "ip", "card", "phone", "secret"]  # order of spans that start together

# Possessive quantifiers and starts at the edge of a run keep the search linear on long texts without changing a match.
FIXED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must contain for a pattern to match at all.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}

# Candidates: numbers grouped like telephone numbers, addresses with spelled-out signs, named credentials.
PROPOSED = {
    "phone": r"(?<![0-9A-Za-z.,/+-])\(?[0-9]{2,5}\)?[ .-][0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9A-Za-z/])",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]++)++",
    "secret": r"""(?i)(?<![a-z0-9])(?:password|passwd|pwd|secret|token|api[_-]?key)["']?\s{0,3}[:=]\s{0,3}["']?[^\s"',;]{4,}""",
}
PROPOSAL_NEEDED = {"phone": r"[0-9][ .-][0-9]|\)[ .-][0-9]", "email": r"[\[(]at[\])]", "secret": "[:=]"}
CONTEXT = 24  # characters before a candidate that its features see
BLOCK = 200  # matches that are worked on together, so that the work on a text grows with its length and not with the square of it


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _blocks(items: Column) -> Column:
    """The items in runs of up to ``BLOCK``; one empty run if there are none."""
    return _let(items, lambda a: F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(a) - 1, F.lit(0)) / BLOCK).cast("int")),
                                             lambda i: F.slice(a, i * BLOCK + 1, BLOCK)))


def _found(text: Column, pattern: str, needed: str) -> Column:
    """Matches of a pattern as structs (start, end, value), in code points with the end exclusive."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def last(done: Column, otherwise: Column) -> Column:
        return F.coalesce(F.try_element_at(done, F.lit(-1)), otherwise)

    def add(done: Column, pair: Column, offset: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], offset) + pair["gap"]
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + F.char_length(pair["value"])).alias("end"),
                                               pair["value"].alias("value"))))

    def from_offsets(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, p: n + p["gap"] + F.char_length(p["value"])))
        ends = F.aggregate(sizes, F.array().cast("array<int>"), lambda done, n: F.concat(done, F.array(last(done, F.lit(0)) + n)))
        return F.flatten(F.zip_with(blocks, F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(blocks) - 1)),
                                    lambda b, offset: F.aggregate(b, none, lambda done, pair: add(done, pair, offset))))

    def place(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        pairs = F.zip_with(gaps, values, lambda g, v: F.struct(F.char_length(g).alias("gap"), v.alias("value")))
        return F.when(F.size(values) > 0, _let(_blocks(pairs), from_offsets)).otherwise(none)

    return F.when(text.rlike(needed), _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn checksum: from the right, every second one is doubled and its digits added."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.try_cast("int") + 1)))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "card":
        return F.when(count.between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return count.between(10, 15)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return F.lit(True)


def _features(kind: Column, value: Column, before: Column) -> list[Column]:
    """Format and context of a candidate as numbers."""
    text = F.lower(before)
    flag = [
        text.rlike(r"(?:tel|phone|call|fax|mobile|cell|dial|ring)[^0-9]{0,12}$"),
        text.rlike(r"(?:order|invoice|version|isbn|ref|item|page|no\.?|nr\.?|date|sku)[^0-9]{0,8}$"),
        value.rlike(r"^\("),
        value.rlike(r"(?:19|20)[0-9]{2}[ .-][01][0-9][ .-][0-3][0-9]"),
        value.rlike(r"[0-9]") & value.rlike(r"[A-Za-z]{1}[^:=]*$"),
    ]
    last = F.regexp_extract(value, r"[:=]\s*[\"']?(.*)$", 1)
    return [F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int"), F.length(_digits(value)), F.length(value),
            F.size(F.split(value, "[0-9]+")) - 1, F.length(last), F.length(F.regexp_replace(last, "[^0-9]", "")),
            *[f.cast("int") for f in flag]]


def _examples() -> list[tuple[str, str, str, int]]:
    """Invented candidates (kind, value, text before, label) from which the trees learn."""
    rng, rows = random.Random(20), []

    def number(shape: str) -> str:
        return "".join(rng.choice("123456789") if c == "9" else c for c in shape)

    def word(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))

    for _ in range(60):
        cue, other = rng.choice(["call ", "tel. ", "phone: ", "mobile ", "fax ", "dial "]), word("abcdeinorst ", 10, 20) + " "
        plain = rng.choice(["order ", "invoice no. ", "version ", "item ", "ref ", "page "])
        for shape in ("(999) 999-9999", "999-999-9999", "999.999.9999", "99 99 99 99 99", "9999 999 9999"):
            rows += [("phone", number(shape), cue, 1), ("phone", number(shape), plain, 0)]
        rows += [("phone", number("(999) 999-9999"), other, 1), ("phone", number("999-999-9999"), other, 1)]
        rows += [("phone", number(s), c, 0) for s in ("99 99 99", "999 999 999 999", "99.99.99", "99-999-99") for c in (other, plain)]
        rows += [("phone", f"20{number('99')}-0{number('9')}-1{number('9')}", c, 0) for c in (other, plain, cue)]
        sign, dot = rng.choice(["[at]", "(at)", " [at] ", " (at) "]), rng.choice(["[dot]", " (dot) ", "."])
        rows.append(("email", word("abcdeinorst.", 3, 12) + sign + word("abcdeinorst", 3, 10) + dot + rng.choice(["com", "org", "net"]), other, 1))
        name, mark = rng.choice(["password", "token", "api_key", "secret", "pwd", "Token"]), rng.choice(["=", ": ", ' = "', ":"])
        rows += [("secret", name + mark + word("0123456789abcdef", 8, 40), other, 1),
                 ("secret", name + mark + word("0123456789abcdefghiXYZ!%", 10, 30) + "7", other, 1),
                 ("secret", name + mark + word("abcdeinorst", 4, 11), other, 0)]
    return rows


@lru_cache(maxsize=1)
def _selector(spark: SparkSession) -> tuple[list, float]:
    """Trees fitted on two thirds of the examples, and the lowest score at which 99 % of the others' picks are right."""
    examples = spark.createDataFrame(_examples(), "kind string, value string, before string, label int")
    rows = examples.select("label", *[f.alias(f"f{i}") for i, f in enumerate(_features(F.col("kind"), F.col("value"), F.col("before")))]).collect()
    table = np.array(rows, float)
    held = np.arange(len(table)) % 3 == 0
    trees = boosted_trees.fit(table[~held, 1:], table[~held, 0])
    scores, labels = boosted_trees.scores(trees, table[held, 1:]), table[held, 0]
    order = np.argsort(-scores)
    precision = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    return trees, max(0.0, float(scores[order][np.flatnonzero(precision >= 0.99).max(initial=0)]))


def _spans(spark: SparkSession, text: Column) -> tuple[Column, Column]:
    """Structs (start, rank, end) of the fixed kinds and of the proposals chosen by the trees."""
    trees, threshold = _selector(spark)

    def placed(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end")))

    def valid(kind: str) -> Column:
        return placed(kind, F.filter(_found(text, FIXED[kind], NEEDED[kind]), lambda m: _valid(kind, m["value"])))

    def likely(kind: str) -> Column:
        def chosen(block: Column) -> Column:
            start = F.greatest(block[0]["start"] - CONTEXT, F.lit(0))
            around = F.struct(start.alias("start"), F.substring(text, start + 1, F.element_at(block, -1)["start"] - start).alias("text"))

            def score(m: Column, near: Column) -> Column:
                before = F.substring(near["text"], F.greatest(m["start"] - CONTEXT, F.lit(0)) - near["start"] + 1, F.least(m["start"], F.lit(CONTEXT)))
                return boosted_trees.score_column(trees, _features(F.lit(kind), m["value"], before))

            return _let(around, lambda near: F.filter(block, lambda m: score(m, near) >= threshold))

        found = _let(_found(text, PROPOSED[kind], PROPOSAL_NEEDED[kind]), lambda all_: F.when(F.size(all_) == 0, all_).otherwise(
            F.flatten(F.transform(_blocks(all_), chosen))))
        return placed(kind, found)

    return F.concat(*map(valid, FIXED)), F.concat(*map(likely, PROPOSED))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fixed`` and ``spans`` of every row: structs (start, rank, end) in order, in code points, end exclusive.

    ``rank`` is the kind's place in ``KINDS``. ``fixed`` has the matches of the fixed formats; ``spans`` also has the chosen proposals
    that touch none of them. A NULL or empty text has none.
    """
    spark = docs.sparkSession
    fixed, proposed = _spans(spark, F.col("text"))
    both = _let(F.array_sort(fixed), lambda f: F.struct(f.alias("fixed"), _merged(f, proposed).alias("spans")))
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id", both.alias("found")).select("id", "found.fixed", "found.spans")


def _merged(fixed: Column, proposed: Column) -> Column:
    def free(f: Column, block: Column) -> Column:
        near = F.filter(f, lambda y: (y["start"] < F.array_max(block["end"])) & (block[0]["start"] < y["end"]))
        return _let(near, lambda n: F.filter(block, lambda x: ~F.exists(n, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))))

    return _let(F.struct(fixed.alias("f"), proposed.alias("p")), lambda s: F.when(F.size(s["p"]) == 0, s["f"]).otherwise(
        F.array_sort(F.concat(s["f"], F.flatten(F.transform(_blocks(F.array_sort(s["p"])), lambda block: free(s["f"], block)))))))


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans give one mark, that of the first. Other columns and texts without personal data stay as they are.
    """
    text = F.col(f"`{text_col}`")
    fixed, proposed = _spans(docs.sparkSession, F.coalesce(text, F.lit("")))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column, piece: Column) -> Column:
        kept = F.substring(piece["text"], done["at"] - piece["at"] + 1, span["start"] - done["at"])
        fresh = F.concat(done["parts"], F.array(kept, F.element_at(names, span["rank"] + 1)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], fresh).otherwise(done["parts"]).alias("parts"))

    def cut_block(done: Column, block: Column) -> Column:
        piece = F.struct(done["at"].alias("at"), F.substring(text, done["at"] + 1, F.array_max(block["end"]) - done["at"]).alias("text"))
        redone = _let(piece, lambda p: F.aggregate(block, F.struct(p["at"].alias("at"), start["parts"].alias("parts")), lambda d, span: cut(d, span, p)))
        return _let(redone, lambda r: F.struct(r["at"].alias("at"), F.concat(done["parts"], F.array(F.array_join(r["parts"], ""))).alias("parts")))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text)))

    spans = _merged(F.array_sort(fixed), proposed)
    redacted = _let(spans, lambda s: F.when(F.size(s) == 0, text).otherwise(F.aggregate(_blocks(s), start, cut_block, rest)))
    return docs.withColumn(text_col, redacted)
