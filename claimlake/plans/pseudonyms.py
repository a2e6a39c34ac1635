"""Pseudonyms that need a secret key, in place of the plain digests of personal identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.hashing import sha256_hex
from claimlake.functions.pseudonyms import keyed_digest
from claimlake.operators.joins import attach_by_key
from claimlake.plans.layers import bronze_layer
from claimlake.schema import DIGEST_SUFFIX, IDENTIFIER_FIELDS, IDENTIFIER_STRUCT
from claimlake.sources.files import saved_table
from claimlake.sources.tables import policy_sales
from claimlake.workdir import new_work_dir

KINDS = dict(zip(IDENTIFIER_FIELDS, ("pan", "aadhaar"), strict=True))
#: Key for trying the job out; real runs pass their own.
SAMPLE_KEY = bytes(range(32))


def pseudonym_table(sales: DataFrame, key: bytes, key_version: int) -> DataFrame:
    """One row per kind and different identifier: its plain digest and its pseudonym under ``key``.

    Data delivered with plain digests is carried over by a join with this table.
    """
    texts = F.explode(
        F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{IDENTIFIER_STRUCT}.{f}").alias("text")) for f, kind in KINDS.items()])
    )
    found = sales.select(texts.alias("_id")).select("_id.*").where("text IS NOT NULL").distinct()
    return found.select(
        "kind", sha256_hex("text").alias("plain_digest"), keyed_digest(key)("text").alias("pseudonym"),
        F.lit(key_version).alias("key_version"),
    )


def with_pseudonyms(rows: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """``rows`` of any layer with the pseudonyms in place of its plain digests; NULL stays NULL."""
    columns = rows.columns
    for field, kind in KINDS.items():
        name = field + DIGEST_SUFFIX
        own = pseudonyms.where(F.col("kind") == kind).select(F.col("plain_digest").alias(name), F.col("pseudonym").alias("_new"))
        rows = attach_by_key(rows, own, [name]).withColumn(name, F.col("_new")).drop("_new")
    return rows.select(*columns)


# Job over a data root holding the policy_sales table.


def keyed_pseudonyms(
    spark: SparkSession, root: str, key: bytes = SAMPLE_KEY, key_version: int = 1, out: str | None = None
) -> DataFrame:
    """Writes bronze with pseudonyms to ``<out>/bronze`` and returns the table that carries older deliveries over."""
    out = (out or new_work_dir(spark, "pseudonyms")).rstrip("/")
    table = saved_table(pseudonym_table(policy_sales(spark, root), key, key_version), "pseudonym-table")
    with_pseudonyms(bronze_layer(policy_sales(spark, root)), table).write.parquet(f"{out}/bronze")
    return table
