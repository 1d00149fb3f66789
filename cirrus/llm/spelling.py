"""Grouping spelling variants: words one edit apart, found through sorted rotations (a permuterm index).

A word with an end mark has one rotation for each of its characters and one for the mark. Turned so that the edited character
comes last, two words that differ in it share everything before it, wherever in the word the edit is. A word that lacks the character has just that
shared part as a rotation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.session import stage_table

WORD = r"[A-Za-zÀ-ÿ]+"
END = "\x00"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", pattern: str = WORD) -> DataFrame:
    """Every word of every whole text, in lower case as far as ASCII letters go (``id``, ``word``); a NULL text has none."""
    ascii_lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(ascii_lower, F.lit(pattern), F.lit(0))).alias("word"))


def word_counts(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Occurrences ``n`` of each ``word`` that has at least ``min_length`` characters and occurs at least ``min_count`` times."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotations(counts: DataFrame) -> DataFrame:
    """``start`` of each rotation that two words one edit apart share, with what the word has after it.

    ``after`` is 0 for the whole rotation, and otherwise says that one character follows: 2 for the first of a run of equal
    characters, 1 for the others. Taking out any character of a run gives the same word, so only the first counts as taken out.
    """
    marked = F.concat("word", F.lit(END))
    turned = counts.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at")).select(
        "word", "n", "at", F.concat(F.substr(marked, F.col("at") + 1), F.substr(marked, F.lit(1), F.col("at"))).alias("rotation"))
    last, before = F.substr("word", F.col("at"), F.lit(1)), F.substr("word", F.col("at") - 1, F.lit(1))
    whole = F.struct(F.col("rotation").alias("start"), F.lit(0).alias("after"))
    shortened = F.struct(F.substr("rotation", F.lit(1), F.char_length("word")).alias("start"),
                         F.when((F.col("at") > 1) & (last == before), 1).otherwise(2).alias("after"))
    return turned.select("word", "n", F.inline(F.when(F.col("at") > 0, F.array(whole, shortened)).otherwise(F.array(whole))))


def nearest_words(counts: DataFrame) -> DataFrame:
    """For each word with a word one edit away: how many such words there are (``n_near``) and the most frequent of them.

    An edit is one character inserted, deleted or replaced. Of equally frequent words the first by code point is taken (``near``, ``near_n``).
    Words that share a start differ in one character, so a group never holds more words than there are different characters. Each word gets its best
    neighbour in the group and their number; pairs are not written out.
    """
    member = F.struct((-F.col("n")).alias("rank"), "word", "after")
    groups = _rotations(counts).groupBy("start").agg(F.sort_array(F.collect_list(member)).alias("members")).where(F.size("members") > 1)

    def near(one: Column, other: Column) -> Column:
        # Both lack the shared start's next character only if they are the same word; 0 and 2 differ by an insertion.
        return (one["word"] != other["word"]) & (one["after"] + other["after"] != 1)

    def summary(one: Column) -> Column:
        others = F.filter("members", lambda other: near(one, other))
        return F.struct(one["word"].alias("word"), F.size(others).alias("count"),
                        F.get(others, F.lit(0))["rank"].alias("rank"), F.get(others, F.lit(0))["word"].alias("near"))

    found = groups.select(F.inline(F.transform("members", summary))).where("count > 0")
    best = F.min(F.struct("rank", "near"))
    return found.groupBy("word").agg(F.sum("count").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def _follow(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form`` (``root``), doubling the steps each time."""
    roots = stage_table(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage_table(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return roots.select("word", "root")


def group_spellings(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word of ``counts`` (``word``, ``n``) with the more usual spelling it is a variant of, if any.

    ``form`` is the word's most frequent neighbour by one edit, if that occurs at least ``ratio`` times as often (``form_n``); ``root`` is
    where following the forms ends, the word itself if it has none; ``n_near`` counts all neighbours. As counts at least
    double with each step, forms never lead in a circle. NULL words are left out; an empty table gives none. Words must be distinct and free of the character NUL.
    """
    counts = counts.where(F.col("word").isNotNull()).select("word", "n")
    known = stage_table(counts.join(nearest_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("near_n") >= ratio * F.col("n"), F.col(c)).alias(name) for c, name in (("near", "form"), ("near_n", "form_n"))]), "spelling-forms")
    return known.join(_follow(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
