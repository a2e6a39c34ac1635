"""Exact deduplication of documents by content hash, checked byte by byte.

Documents are grouped by a 128-bit hash of their normalised text, and the
smallest id of a group stays.  Equal hashes alone are not trusted: inside each
group the smallest and the largest text are compared, which every task does
for its own rows first, so even a group with a third of all documents sends
two texts per task.  Should texts differ under one hash, that group is divided
by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.joins import attach_by_key
from claimlake.sources.files import checkpoint_table
from claimlake.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def content_hash(text: Column) -> Column:
    """128 bits of the text."""
    return F.unhex(F.md5(text))


def mark_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hash_text: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Adds ``keep_id``, ``group_size`` and ``kept`` to every row of ``docs``.

    ``keep_id`` is the smallest id among the rows with an equal normalised
    text.  Ids order the rows, so rows that repeat the smallest id are all
    kept.  A NULL text equals an empty one.  A NULL id is never chosen while
    the group has another; a group with NULL ids alone keeps its rows.  Columns
    of ``docs`` with the names of the added ones are replaced.
    """
    added = ("keep_id", "group_size", "kept")
    text = normalised_text(docs[text_column])
    rows = docs.drop(*added).withColumn("_hash", hash_text(text))

    def groups(keyed: DataFrame, *keys: str) -> DataFrame:
        counted = keyed.groupBy(*keys).agg(
            F.min(id_column).alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        return checkpoint_table(counted.where("group_size > 1"))

    repeated = groups(rows, "_hash")
    suspects = attach_by_key(
        rows.select("_hash", normalised_text(F.col(text_column)).alias("_text")),
        repeated.select("_hash"),
        ["_hash"],
        how="left_semi",
    )
    clashes = checkpoint_table(
        suspects.groupBy("_hash")
        .agg(F.min("_text").alias("_first"), F.max("_text").alias("_last"))
        .where("_first != _last")
        .select("_hash", F.lit(True).alias("_clash"))
    )
    keys = ["_hash"]
    if not clashes.isEmpty():
        rows = attach_by_key(rows, clashes, ["_hash"]).withColumn(
            "_differs", F.when(F.col("_clash"), normalised_text(F.col(text_column)))
        )
        keys = ["_hash", "_differs"]
        repeated = groups(rows, *keys)
    return (
        attach_by_key(rows, repeated, keys, null_safe=True)
        .withColumns(
            {
                # A group of one has no row in the table of groups.
                "keep_id": F.when(F.col("group_size").isNull(), F.col(id_column)).otherwise(F.col("keep_id")),
                "group_size": F.coalesce("group_size", F.lit(1).cast("bigint")),
            }
        )
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("keep_id")))
        .select(*[c for c in docs.columns if c not in added], *added)
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_exact_copies`` keeps, with their columns."""
    named = {c: f"_own_{c}" for c in ("keep_id", "group_size", "kept") if c in docs.columns}
    marked = mark_exact_copies(docs.withColumnsRenamed(named), id_column, text_column)
    kept = marked.where("kept").drop("keep_id", "group_size", "kept")
    return kept.withColumnsRenamed({v: k for k, v in named.items()})


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the copy that stays, the number of copies and the text's digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return mark_exact_copies(docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(normalised_text(F.col("text")), 256).alias("text_sha256"),
    )


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body)
"""
