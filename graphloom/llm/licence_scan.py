"""Find known licences in documents by the digest of their canonical text."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import materialize

# Short notices that name a licence, or grant none, as they stand in documents on a line of their own.
NOTICES = {
    "All-Rights-Reserved": ("All rights reserved.",),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License."),
}
# Spellings that mean the same; both sides of a comparison are rewritten alike.
EQUIVALENT_SPELLINGS = (
    (r"licenc", "licens"), (r"\bsub licens", "sublicens"), (r"is(e|ed|es|ing|ations?)\b", "iz$1"),
    (r"\b(fav|hon|lab|col)our", "$1or"), (r"\bnon (commercial|infring)", "non$1"), (r"\bwhilst\b", "while"),
)


# A copyright notice: the word or sign with a year or placeholder, or both word and sign.  It ends with its paragraph,
# or where the terms begin.
_NOTICE = (r"(?:copyright|\(c\)|©)[ :,]*(?:(?:copyright|\(c\)|©)|(?=(?:19|20)\d\d|[<\[{]))"
           r".*?(?=\n|\z|all rights reserved|everyone is permitted|permission is hereby|permission to use|"
           r"redistribution and use|licensed under|this program is|this library is)")


def _unified(text: Column) -> Column:
    """Lower-case text with equivalent spellings unified and everything but letters, digits and line breaks as spaces."""
    plain = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, spelling in EQUIVALENT_SPELLINGS:
        plain = F.regexp_replace(plain, pattern, spelling)
    return plain


def canonical_text(text: str | Column) -> Column:
    """A text without what differs between copies of one licence: case, punctuation, spelling, notices and line ends.

    Copyright notices go, the terms of a licence stay, also where they speak of copyright or are numbered "(c)".
    Null becomes empty.
    """
    paragraphs = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s*\n\s*\n\s*", "\u2029")
    lines = F.translate(F.regexp_replace(paragraphs, r"\s+", " "), "\u2029", "\n")
    return F.trim(_unified(F.translate(F.regexp_replace(lines, _NOTICE, " "), "\n", " ")))


def _forms(text: str) -> list[str]:
    """A licence as copies have it: with or without a title of one line, and a line that reserves all rights."""
    title, _, rest = text.partition("\n\n")
    if "\n" in title or not title.endswith("License"):
        return [text]
    holder, _, terms = rest.partition("\n\n")
    return [f"{top}{holder}\n{reserved}\n{terms}" for top in (f"{title}\n\n", "")
            for reserved in ("", "All rights reserved.\n")]


def bundled_licences(spark: SparkSession) -> DataFrame:
    """The licences and notices that come with this package: ``license_id`` and ``text``."""
    texts = [(f.name.removesuffix(".txt"), t)
             for f in files("graphloom.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")
             for t in _forms(f.read_text("utf-8"))]
    return spark.createDataFrame(texts + [(name, t) for name, notices in NOTICES.items() for t in notices],
                                 "license_id string, text string")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up each whole text, and each whole line of it, among known licence texts.

    ``known`` has ``license_id`` and ``text``.  Returns one row for each row of ``docs``, with ``line_no`` 0, the
    digest of its whole canonical text and the ``license_id`` it equals, or null; and one row more for each line
    that is itself a known text, such as a licence notice, with the line's number from 1.

    The digests of known texts are written first, so Spark knows their size: it broadcasts a small table and
    shuffles by digest beyond that.  Null and empty texts have no licence.  Of two known licences with equal
    canonical texts the first by name counts.  Repeated rows stay repeated.
    """
    known = materialize(known.select("license_id", F.sha2(canonical_text("text"), 256).alias("digest"))
                        .where(F.col("digest") != F.sha2(F.lit(""), 256))
                        .groupBy("digest").agg(F.min("license_id").alias("license_id")), "licences")
    canonical = docs.select("doc_id", canonical_text("text").alias("whole"),
                            _unified(F.lower(F.coalesce("text", F.lit("")))).alias("lines"))
    parts = F.concat(
        F.array(F.struct(F.lit(0).alias("line_no"), F.sha2("whole", 256).alias("digest"))),
        F.transform(F.split("lines", "\n"), lambda line, i: F.struct(
            (i + 1).alias("line_no"), F.sha2(F.trim(line), 256).alias("digest"))))
    return (canonical.select("doc_id", F.inline(parts)).join(known, "digest", "left")
            .where("line_no = 0 or license_id is not null").select("doc_id", "line_no", "digest", "license_id"))


def scan_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences found in the whole ``documents`` table."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), bundled_licences(spark))
