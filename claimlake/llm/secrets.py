"""Secrets in texts: known shapes, and strings that are too random to be words.

Known shapes are found by pattern.  Besides, every long run of key-like
characters is a candidate: a window slides over it, the Shannon entropy of the
window is kept up to date from the counts of the character that enters and the
one that leaves, and the candidate is reported if its most random window
reaches the limit of its character class.  An allow-list explains some whole
strings; placeholders and the like only excuse the windows that they touch.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.spans import match_spans
from claimlake.sources.tables import read_table

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group whose length counts, and its least length; spans at one place sort in this order.
SHAPES = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character class and the bits per character from which a window of it counts as random.
LIMITS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z]+$", 4.1), (r"", 3.6))
#: Harmless strings that look random: UUIDs, words joined by signs.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[A-Za-z]*([-_/+=][A-Za-z]*)+$",
)
#: Harmless parts of a string: long repeats, placeholders, runs of the alphabet or of digits.
HARMLESS_PARTS = (
    r"(.)\1{5,}"
    r"|(?i:example|placeholder|changeme|your[-_]?(?:api|key|token|secret)|dummy)"
    r"|(?i:abcdefgh)|012345678?|12345678"
)


def window_entropy(text: Column, size: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``size`` neighbouring characters.

    With n * log2(n) summed over the counts n of a window's characters, one step
    changes two counts.  A text shorter than the window has entropy 0.
    """

    def gain(letter: Column, window: Column) -> Column:
        """What one occurrence of the letter adds to the sum."""
        n = F.size(F.filter(window, lambda x: x == letter)).cast("double")
        return n * F.log2(n) - F.when(n > 1, (n - 1) * F.log2(n - 1)).otherwise(F.lit(0.0))

    def most(letters: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            start = F.greatest(at - size + 1, F.lit(1))
            before = F.greatest(at - size, F.lit(1))
            leaving = F.when(at > size, gain(F.element_at(letters, before), F.slice(letters, before, size))).otherwise(F.lit(0.0))
            total = state["total"] - leaving + gain(F.element_at(letters, at), F.slice(letters, start, at - start + 1))
            bits = F.when(at >= size, F.log2(F.lit(float(size))) - total / size).otherwise(F.lit(0.0))
            return F.struct(total.alias("total"), F.greatest(state["most"], bits).alias("most"))

        places = F.sequence(F.lit(1), F.greatest(F.size(letters), F.lit(1)))
        return F.aggregate(places, F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("most")), step, lambda s: s["most"])

    # As the variable of a function, the letters are split once and not at every step.
    return F.element_at(F.transform(F.array(F.split(text, "")), most), 1)


def looks_random(text: Column) -> Column:
    """A window that touches no harmless part reaches the limit of the string's class, and no pattern allows the whole string."""
    limit = F.coalesce(*[F.when(text.rlike(kind), F.lit(bits)) for kind, bits in LIMITS])
    bits = F.array_max(F.transform(F.split(text, HARMLESS_PARTS), lambda part: window_entropy(part)))
    return ~reduce(or_, [text.rlike(p) for p in ALLOWED]) & (bits >= limit)


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds ``secrets``, an array of (``start``, ``rank``, ``end``, ``kind``) in order of place, to every row.

    Positions count code points, ``end`` is exclusive.  A NULL text has none.
    Random strings have the kind ``random``; one that lies in a span of a known
    shape is not reported again.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def of_kind(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind"))
        )

    def of_shape(rank: int) -> Column:
        kind, pattern, group, least = SHAPES[rank]
        return of_kind(F.filter(match_spans(text, pattern, group), lambda s: F.length(s["found"]) >= least), rank, kind)

    known = F.concat(*map(of_shape, range(len(SHAPES))))
    with_known = docs.withColumn("_known", known).withColumn("_strings", match_spans(text, CANDIDATE))
    new = F.filter(
        "_strings",
        lambda s: ~F.exists("_known", lambda k: (k["start"] <= s["start"]) & (k["end"] >= s["end"])) & looks_random(s["found"]),
    )
    found = F.array_sort(F.concat("_known", of_kind(new, len(SHAPES), "random")))
    return with_known.withColumn("secrets", found).drop("_known", "_strings")


def listed(spans: Column) -> Column:
    """The spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number of secrets of each known shape, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    known = F.filter("secrets", lambda s: s["rank"] < len(SHAPES))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in SHAPES]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
