"""Recognising documents that are the full text of a known licence, with SQL functions only."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence-matching practice treats as equal: each word on the left reads as the one on the right.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "authorisation": "authorization", "authorised": "authorized", "favour": "favor", "honour": "honor", "organisation": "organization",
    "recognised": "recognized", "utilisation": "utilization", "whilst": "while", "wilful": "willful", "noninfringement": "non infringement",
    "https": "http", "cancelled": "canceled", "centre": "center", "analogue": "analog", "artefact": "artifact",
}
# First words of licences and of the notes they tell users to add; names of copyright holders stand before them.
OPENINGS = "|".join(words.replace(" ", r"[^\p{L}\p{N}]+") for words in (
    "permission is hereby granted", "permission to use copy", "redistribution and use in source", "everyone is permitted to copy",
    "licensed under the apache license", "this program is free software", "this library is free software"))
NOTICE = r"(?:copyright\s*(?:\(c\)|[©<\[{\d])|©|\(c\)\s*\d|all\s+rights\s+reserved)"
# Words that state terms. Notices consist of names, years and addresses; text with any of these words is never taken for part of one.
TERMS = ("is|are|be|been|was|were|may(?!\\W+\\d)|must|shall|should|will|would|can|cannot|do|does|not|no|none|without|only|except|unless|if|provided|subject|"
         "us(?:e|ed|es|er|ers|ing|age)|cop(?:y|ies|ied|ying)|modif\\w*|\\w*distribut\\w*|publish\\w*|sell|sold|sale|resale|rent|lease|commercial\\w*|noncommercial|personal|"
         "internal|evaluation|educational|permi\\w+|prohibit\\w*|forbid\\w*|restrict\\w*|allow\\w*|grant\\w*|requir\\w*|consent|approv\\w*|terms?|conditions?|agree\\w*|"
         "contract\\w*|fees?|pa(?:y|id|yment|yments)|royalt\\w*|licen[cs]\\w*|warrant\\w*|liab\\w*|patents?|confidential|proprietary|secret|expires?|terminat\\w*")
# The end of a sentence (not of a short form) that neither an opening nor another notice follows: what comes next is other text.
SENTENCE_END = rf"(?<=\p{{L}}{{4}})(?<!\b(?:corp|univ|dept|prof))\.\s++(?!{OPENINGS}|{NOTICE}|copyright)"
# A notice and all that follows it, up to an opening, other text or a word that states terms.
NOTICES = rf"(?is){NOTICE}(?:(?!{OPENINGS}|\b(?:{TERMS})\b|{SENTENCE_END}).)*+"
# Such notices between marks, where an opening follows.
MARKED_NOTICES = rf"(?i)\x01[^\x01\x02]*+\x02(?={OPENINGS})"
# Lines with a notice at the start of a paragraph.
NOTICE_LINES = (r"(?i)(\A|\n[^\S\n]*\n)(?:[\s*#/;\x01\x02]*+(?:copyright\b(?!\s+(?:holders?|owners?|notices?|laws?|licen[cs]es?|and)\b)|©|\(c\)\s*\d|all rights reserved)"
                rf"(?:(?!\b(?:{TERMS})\b)[^\n])*+(?=\n|\z))++")
# Titles of the licences, in normalised words.
TITLES = (r"^ *(?:(?:the )?(?:mit|expat|isc|(?:new |modified |revised )?bsd|bsd 3 clause|3 clause bsd)(?: new or revised)? license(?: mit| expat| isc| bsd 3 clause)? "
          r"|apache license version 2 0(?: january 2004)?(?: http www apache org licenses)? |gnu (?:lesser )?general public license version [23](?: 1)?(?: \d+)? (?:june|february) \d{4} "
          r"|mozilla public license version 2 0 |(?:creative commons )?(?:legal code )?cc0 1 0 universal )+(?=\S)")
# Names and list marks that differ between copies of the BSD licence.
BSD_PARTS = {
    r" \w (?=redistributions (?:of source|in binary)|neither the name)": " ",
    rf"(?<=neither the name of )(?:(?!(?:{TERMS}|nor) )\S+ )++(?=nor the names of )": "holder ",
    rf"(?<=this software is provided by )(?:(?!(?:{TERMS}) |and contributors as is )\S+ )++(?=and contributors as is )": "holder ",
    rf"(?<=in no event shall )(?:(?!(?:{TERMS}) |or contributors be liable )\S+ )++(?=or contributors be liable )": "holder ",
}
TEXTS = Path(__file__).with_name("license_texts")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts that come with the library: ``license`` (its identifier) and ``text``."""
    rows = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(rows, "license string, text string")


def normalised(text: Column) -> Column:
    """A text without what may differ between copies of one licence.

    Copyright notices, however long, and titles go, but no text that states terms; letters become lower case, equivalent spellings become one, and each run of other characters
    than letters and digits becomes one space. How lines are wrapped makes no difference.
    """
    marked = F.regexp_replace(F.translate(text, "\x01\x02", "  "), NOTICES, "\x01$0\x02")
    plain = F.regexp_replace(F.regexp_replace(marked, MARKED_NOTICES, " "), NOTICE_LINES, "$1")
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for other, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {usual} "))
    words = F.regexp_replace(F.regexp_replace(words, " +", " "), TITLES, "")
    for other, usual in BSD_PARTS.items():
        words = F.regexp_replace(words, other, usual)
    return F.trim(words)


def find_licenses(docs: DataFrame, licenses: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``digest`` and ``license`` of every row; ``license`` is NULL unless the whole text is a known licence.

    ``licenses`` has the columns ``license`` and ``text``; of identifiers with equal texts the first by name counts. Texts that
    are NULL or empty after normalising match nothing and have a NULL digest.
    """
    def digest(text: Column) -> Column:
        return F.when(text != "", F.sha2(text, 256))

    known = (known_licenses(docs.sparkSession) if licenses is None else licenses).select(
        "license", normalised(F.col("text")).alias("plain")).groupBy(digest(F.col("plain")).alias("digest")).agg(F.min("license").alias("license"))
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("plain")).select("id", digest(F.col("plain")).alias("digest"))
    return rows.join(known.where("digest is not null"), "digest", "left").select("id", "digest", "license")
