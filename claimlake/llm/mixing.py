"""Mixing sources to target weights by repeating and thinning documents.

The words of every source are summed, the wanted total is shared out by
weight, and each source gets a repetition rate.  A document is then emitted
floor(rate) times, plus once more with a probability equal to the fraction.
That draw is a seeded hash of the document's id, so a rerun makes the same mix
and no document needs to know of any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlake.llm.words import WORD
from claimlake.operators.joins import attach_by_key
from claimlake.sources.files import checkpoint_table
from claimlake.sources.tables import read_table


def word_count(text: Column) -> Column:
    """Number of words; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds ``weight``: the sources in code-point order, NULL last, take ``weights`` in turn.

    Sources are numbered within ranges of their order, so any number of them
    can be ranked without gathering them in one task.
    """
    order = F.col("source").asc_nulls_last()
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint_table(
        sources.repartitionByRange(tasks, order)
        .sortWithinPartitions(order)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND(F.lit(2**33 - 1))})
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")
    )
    turn = (F.col("_place") + F.col("_offset")) % len(weights)
    return attach_by_key(ranged, offsets, ["_range"]).select(
        *sources.columns, F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight")
    )


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target``, the words that each source gives to the mix.

    ``sources`` has (``source``, ``source_size``, ``weight``).  ``share`` times
    all words are divided by weight; no source gives more than ``most`` times
    its own words, and what lies above is divided again among the others until
    none is above.  That ends with one level of words per weight, which is
    found from sums over the sources.  A source without a weight gives nothing.
    """
    sources = checkpoint_table(sources.withColumn("weight", F.coalesce("weight", F.lit(0))))
    limit = most * F.col("source_size")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("weight") * level >= limit
        filled, open_weight = sources.agg(
            F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        raised = (wanted - most * (filled or 0)) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to rows with (``doc_id``, ``source``, ``size``).

    Rows without words have no share in the sums; they are repeated at their
    source's rate like all others.  Rows that repeat an id are drawn alike.
    Columns of ``docs`` with the names of the added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(totals, weights), share, most).drop("weight")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(2**53)
    return attach_by_key(docs, targets, ["source"], null_safe=True).withColumn(
        "copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")
    )


def mix_sources(docs: DataFrame, **setting) -> DataFrame:
    """The mix itself: the rows of ``docs`` with their columns, each as often as it is taken."""
    whole = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("_doc"))
    return (
        with_copies(whole, **setting)
        .select("_doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("_doc.*")
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = read_table(spark, root, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
