"""Recognising known customers whose identifiers were mistyped.

Each identifier of two persons is equal, near (one typing error apart: a
character missing, added, changed, or swapped with its neighbour) or different.
How much each outcome speaks for one person is learned from the data by
expectation maximisation, without examples of right links.

Texts that are one typing error apart share a variant: the text itself or the
text without one of its characters.  Pairs meet on shared variants, so all pairs
that are equal or near in either identifier are compared, and no others need be.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.text import normalised_aadhaar, normalised_pan
from claimlake.operators.joins import attach_by_key
from claimlake.sources.files import saved_table

IDENTIFIERS = ("pan_number", "aadhaar_number")
DIFFERENT, NEAR, EQUAL = range(3)
LONGEST_MISTYPED = 64


def persons_of(sales: DataFrame) -> DataFrame:
    """One row per customer code with its greatest normalised identifiers; codes that lack one are left out."""
    pan, aadhaar = (F.col(f"pii_fields.{c}") for c in IDENTIFIERS)
    return (
        sales.where("customer_code IS NOT NULL")
        .groupBy("customer_code")
        .agg(F.max(normalised_pan(pan)).alias("pan_number"), F.max(normalised_aadhaar(aadhaar)).alias("aadhaar_number"))
        .where("pan_number IS NOT NULL AND aadhaar_number IS NOT NULL")
    )


def typing_variants(text: Column) -> Column:
    """The text and the text without each one of its characters.

    Texts of more than 64 characters are no identifiers that somebody typed;
    they have no variant but themselves.  NULL for a missing text.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))
    whole = F.array(text)
    return F.when(F.length(text) <= LONGEST_MISTYPED, F.array_union(whole, shorter)).when(text.isNotNull(), whole)


def agreement(a: Column, b: Column) -> Column:
    """2 for equal identifiers, 1 for near ones, else 0; a missing one is different from all."""
    near = F.arrays_overlap(typing_variants(a), typing_variants(b))
    return F.when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT)


def _keyed(persons: DataFrame) -> DataFrame:
    """A row per person and variant of an identifier; ``kind`` tells which identifier it is."""

    def keys(kind: int) -> Column:
        tagged = F.transform(typing_variants(F.col(IDENTIFIERS[kind])), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("variant")))
        return F.coalesce(tagged, F.array().cast("array<struct<kind:int,variant:string>>"))

    return persons.select("*", F.explode(F.concat(keys(0), keys(1))).alias("key"))


def compared_pairs(incoming: DataFrame, known: DataFrame, most_holders: int = 100) -> DataFrame:
    """Pairs (``incoming_id``, ``known_id``) that agree in an identifier, with both agreements.

    Both tables have ``id``, unique, and the two identifiers, each pair of them
    once.  A variant that more than ``most_holders`` rows of a table share, as
    a placeholder in place of a real number, tells nobody apart: such rows meet
    on the other identifier, or on the variants of both together.
    """
    sides = {"incoming": saved_table(_keyed(incoming), "incoming-keys"), "known": saved_table(_keyed(known), "known-keys")}
    counts = [s.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_holders) for s in sides.values()]
    common = saved_table(counts[0].union(counts[1]).select("key").distinct(), "common-keys")

    def joined(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = (t.toDF(*[f"{side}_{c}" if c != "key" else c for c in t.columns]) for side, t in (("incoming", a), ("known", b)))
        levels = [agreement(F.col(f"incoming_{c}"), F.col(f"known_{c}")).alias(c) for c in IDENTIFIERS]
        return a.join(b, "key").select("incoming_id", "known_id", *levels)

    def on_both(side: DataFrame) -> DataFrame:
        """Rows with common variants of both identifiers, by all combinations of these."""
        held = attach_by_key(side, common, ["key"], how="left_semi").groupBy("id", *IDENTIFIERS)
        variants = held.agg(*[F.collect_set(F.when(F.col("key.kind") == k, F.col("key.variant"))).alias(f"_{k}") for k in (0, 1)])
        first = variants.select("id", *IDENTIFIERS, F.explode("_0").alias("_pan"), "_1")
        second = first.select("id", *IDENTIFIERS, "_pan", F.explode("_1").alias("_aadhaar"))
        return second.select("id", *IDENTIFIERS, F.struct("_pan", "_aadhaar").alias("key"))

    rare = [attach_by_key(side, common, ["key"], how="left_anti") for side in sides.values()]
    pairs = joined(*rare)
    if not common.isEmpty():
        pairs = pairs.union(joined(*[on_both(side) for side in sides.values()]))
    return saved_table(pairs.distinct(), "compared-pairs")


@dataclass(frozen=True)
class LinkModel:
    """Share of pairs that are one person, and how often each agreement occurs in such pairs and in others."""

    share: float
    same: tuple[tuple[float, ...], ...]
    other: tuple[tuple[float, ...], ...]

    def probability(self, levels: tuple[int, ...]) -> float:
        """Probability that a pair with these agreements is one person."""
        same, other = self.share, 1 - self.share
        for i, level in enumerate(levels):
            same, other = same * self.same[i][level], other * self.other[i][level]
        return same / (same + other)


def fit_link_model(counts: dict[tuple[int, ...], float], rounds: int = 200) -> LinkModel:
    """Learns a ``LinkModel`` from the number of pairs with each combination of agreements.

    Agreements are taken as independent within pairs of one person, and within
    all others.  Half a pair is added to each combination, so that one never
    seen is unlikely, not impossible.
    """
    fields = range(len(next(iter(counts))))
    counts = {levels: counts.get(levels, 0) + 0.5 for levels in product(range(3), repeat=len(fields))}
    # To begin with, pairs that agree in all identifiers count as one person.
    weights = {levels: 0.99 if min(levels) > DIFFERENT else 0.01 if max(levels) > DIFFERENT else 0.0 for levels in counts}
    total = sum(counts.values())

    def frequencies(weight) -> tuple[tuple[float, ...], ...]:
        whole = sum(n * weight(levels) for levels, n in counts.items())
        return tuple(
            tuple(sum(n * weight(levels) for levels, n in counts.items() if levels[i] == level) / whole for level in range(3))
            for i in fields
        )

    for _ in range(rounds):
        share = sum(n * weights[levels] for levels, n in counts.items()) / total
        model = LinkModel(share, frequencies(weights.get), frequencies(lambda levels: 1 - weights[levels]))
        weights = {levels: model.probability(levels) for levels in counts}
    return model


def _distinct_persons(rows: DataFrame, id_column: str) -> DataFrame:
    """Each combination of identifiers once, under its smallest id."""
    return rows.groupBy(*IDENTIFIERS).agg(F.min(id_column).alias("id")).select("id", *IDENTIFIERS)


def link_persons(incoming: DataFrame, known: DataFrame, least: float = 0.5) -> DataFrame:
    """``incoming`` with the known customer each record is taken for, and the probability of that.

    ``known`` has ``customer_code`` and the two identifiers, ``incoming`` has
    the identifiers and any other columns.  Adds ``known_customer_code`` and
    ``match_probability``: the most probable known customer, the smallest code
    of equally probable ones, or NULL in both where none reaches ``least``.
    Known customers with equal identifiers count as one, by their smallest code.
    """
    people = saved_table(_distinct_persons(known, "customer_code"), "known-persons")
    numbered = incoming.select(*IDENTIFIERS).distinct().withColumn("id", F.monotonically_increasing_id())
    records = saved_table(numbered.select("id", *IDENTIFIERS), "incoming-persons")
    pairs = compared_pairs(records, people)
    # At most eight combinations; all pairs that never met differ in both identifiers.
    counts = {tuple(r[c] for c in IDENTIFIERS): r["count"] for r in pairs.groupBy(*IDENTIFIERS).count().collect()}
    counts[DIFFERENT, DIFFERENT] = max(records.count() * people.count() - sum(counts.values()), 0)
    model = fit_link_model(counts)
    probability = F.lit(0.0)
    for levels in product(range(3), repeat=len(IDENTIFIERS)):
        same = [F.col(c) == level for c, level in zip(IDENTIFIERS, levels)]
        probability = F.when(same[0] & same[1], model.probability(levels)).otherwise(probability)
    best = (
        pairs.select("incoming_id", "known_id", probability.alias("p"))
        .where(F.col("p") >= least)
        .groupBy(F.col("incoming_id").alias("id"))
        .agg(F.min(F.struct((-F.col("p")).alias("p"), "known_id")).alias("best"))
        .select("id", F.col("best.known_id").alias("known_customer_code"), (-F.col("best.p")).alias("match_probability"))
    )
    found = attach_by_key(records, best, ["id"]).where("known_customer_code IS NOT NULL").drop("id")
    return attach_by_key(incoming, found, IDENTIFIERS, null_safe=True)
