"""Licence notices found by ordered signature rules.

One search over a text tells whether it mentions licences at all.  Only then
is it split into words, and rules are tried where their keyword stands, each
on the few words around it.  The first rule that matches there wins; a
detection that lies within another one is suppressed, so "Apache License" does
not count beside "Licensed under the Apache License, Version 2.0".
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.license_rules import signature_rules
from claimlake.sources.tables import read_table

#: A word is a run of digits, letters and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Without one of these, no signature can match.
STEMS = (
    *("licen[cs]", "spdx", "copyright", "permission", "public", "unencumbered", "wtfpl", "creative", "cecill", "evil"),
    *("warranty", "reserved", "proprietary", f"cc{GAP}by", "cc0", "0bsd", "bsd", "gpl", "mpl", "epl", "cddl", "eupl"),
    *("perl", "ncsa", "redistribution", f"under{GAP}mit", f"gnu{GAP}gpl"),
)
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Words before and from the keyword on that a rule sees; more than any signature has.
BEFORE, AFTER = 10, 32


def _rules_by_keyword() -> Column:
    by_keyword: dict[str, list] = {}
    for rule in signature_rules():
        by_keyword.setdefault(rule["keyword"], []).append({"label": rule["label"], "pattern": rule["pattern"]})
    return F.from_json(F.lit(json.dumps(by_keyword)), "map<string,array<struct<label:string,pattern:string>>>")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def find_licenses(docs: DataFrame, text_column: str = "text", phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Adds ``phrases`` and ``detections`` to every row, arrays of (``start``, ``end``, ``label``) in words.

    ``phrases`` has every place where the words of a given phrase stand
    consecutively; none of them is suppressed.  ``detections`` has what the
    signature rules leave.  Words are counted from 0, A-Z are lower-cased, a
    NULL text has no words.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    stems = [*STEMS, *(GAP.join(map(re.escape, p.split())) for p in phrases)]
    keywords = sorted({r["keyword"] for r in signature_rules()} | {p.split()[0] for p in phrases})
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.when(text.rlike(f"(?i){'|'.join(stems)}"), F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)))
    staged = docs.withColumn("_words", F.coalesce(words, F.array().cast("array<string>")))
    at = F.array_compact(F.transform("_words", lambda w, i: F.when(w.isin(keywords), i)))

    def window(i: Column) -> Column:
        """The words around a keyword, each behind a space and the keyword behind " |"."""
        start = F.greatest(i - BEFORE, F.lit(0))
        before = F.array_join(F.slice("_words", start + 1, i - start), " ")
        after = F.array_join(F.slice("_words", i + 1, F.lit(AFTER)), " ")
        return F.struct(
            i.cast("bigint").alias("at"),
            F.get("_words", i).alias("keyword"),
            F.concat(F.lit(" "), before, F.when(i > 0, " ").otherwise(""), F.lit("|"), after, F.lit(" ")).alias("around"),
        )

    staged = staged.withColumn("_windows", F.transform(at, window)).withColumn("_rules", _rules_by_keyword())

    def placed(phrase: str) -> Column:
        found = F.filter("_windows", lambda w: F.contains(w["around"], F.lit(f"|{phrase} ")))
        return F.transform(
            found,
            lambda w: F.struct(
                w["at"].alias("start"),
                (w["at"] + len(phrase.split())).alias("end"),
                F.lit(phrases[phrase]).alias("label"),
            ),
        )

    def first_match(w: Column) -> Column:
        """The span and label of the first of the keyword's rules that matches."""
        rules = F.coalesce(F.try_element_at("_rules", w["keyword"]), F.array().cast("array<struct<label:string,pattern:string>>"))
        tried = F.transform(
            rules,
            lambda r: F.struct(F.regexp_substr(w["around"], r["pattern"]).alias("found"), r["label"].alias("label")),
        )
        hit = F.get(F.filter(tried, lambda t: t["found"].isNotNull()), F.lit(0))
        left = F.split_part(hit["found"], F.lit("|"), F.lit(1))
        right = F.split_part(hit["found"], F.lit("|"), F.lit(2))
        return F.when(
            hit.isNotNull(),
            F.struct(
                (w["at"] - _spaces(left) + 1).alias("start"),
                (w["at"] + _spaces(right) + 1).alias("end"),
                hit["label"].alias("label"),
            ),
        )

    staged = staged.withColumns(
        {
            "phrases": F.array_sort(F.concat(*map(placed, phrases))),
            "_found": F.array_compact(F.transform("_windows", first_match)),
        }
    )
    # There is one detection per keyword, and each holds its keyword, so one
    # that contains another is at most so many places away from it.
    reach = BEFORE + AFTER

    def suppressed(d: Column, i: Column) -> Column:
        near = F.slice("_found", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1))
        wider = lambda e: (e["start"] <= d["start"]) & (e["end"] >= d["end"]) & (e["end"] - e["start"] > d["end"] - d["start"])
        return F.exists(near, wider)

    left = F.filter("_found", lambda d, i: ~suppressed(d, i))
    return staged.withColumn("detections", F.array_sort(F.array_distinct(left))).drop(
        "_words", "_windows", "_rules", "_found"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the places of the plain phrases, the labels found, and the strength of the evidence.

    ``score`` is 0 without a detection and nears 1 with the words that
    detections cover.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_licenses(docs)
    covered = F.aggregate("detections", F.lit(0).cast("bigint"), lambda n, d: n + d["end"] - d["start"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"),
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "detections.label")).alias("labels"),
        (covered / (covered + 4)).alias("score"),
    )
