"""Erasing persons from the stored sales, the stored feed and all layers.

A person may hold several customer codes, and some records name a person by an
identifier only.  All of these go.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.hashing import sha256_hex
from claimlake.functions.text import normalised_aadhaar, normalised_pan
from claimlake.operators.joins import attach_by_key
from claimlake.plans.identity import identity_clusters_of
from claimlake.plans.layers import attach_policy_figures, bronze_layer, silver_layer
from claimlake.plans.quality import normalised_identifier_digests
from claimlake.sources.feed import explode_records, spread_for_parsing
from claimlake.sources.files import checkpoint_table
from claimlake.sources.published import Publisher, published_version

DATASETS = ("sales", "feed", "bronze", "silver", "claim_policy")


class Persons(NamedTuple):
    """All by which the records of some persons are known: a table with one column for each."""

    customer_code: DataFrame
    pan_digest: DataFrame
    aadhaar_digest: DataFrame


def persons_behind(codes: DataFrame, sales: DataFrame) -> Persons:
    """The persons who hold the customer codes, with their other codes and their identifiers."""
    digests = checkpoint_table(normalised_identifier_digests(sales))
    clusters = checkpoint_table(identity_clusters_of(digests))
    asked = attach_by_key(clusters, codes.select("customer_code").distinct(), ["customer_code"], how="left_semi")
    held = attach_by_key(clusters, asked.select("cluster_id").distinct(), ["cluster_id"], how="left_semi")
    # A code that no sale has may still stand in the feed.
    every_code = held.select("customer_code").union(codes.select("customer_code")).distinct()
    theirs = checkpoint_table(attach_by_key(digests, every_code, ["customer_code"], how="left_semi"))
    return Persons(checkpoint_table(every_code), *(theirs.select(c).where(F.col(c).isNotNull()).distinct() for c in Persons._fields[1:]))


def marked_records(records: DataFrame, persons: Persons) -> DataFrame:
    """Sale records with ``_erased``: whether the code or an identifier is one of the persons'."""
    marked = records.select(
        "*",
        F.col("customer_code").alias("_customer_code"),
        sha256_hex(normalised_pan(F.col("pii_fields.pan_number"))).alias("_pan_digest"),
        sha256_hex(normalised_aadhaar(F.col("pii_fields.aadhaar_number"))).alias("_aadhaar_digest"),
    )
    hits = [f"_by_{name}" for name in Persons._fields]
    for name, hit, known in zip(Persons._fields, hits, persons):
        marked = attach_by_key(marked, known.select(F.col(name).alias(f"_{name}"), F.lit(True).alias(hit)), [f"_{name}"])
    return marked.select(*records.columns, F.coalesce(*hits, F.lit(False)).alias("_erased"))


def remaining_sales(sales: DataFrame, persons: Persons) -> DataFrame:
    """The sale records of everybody else."""
    return marked_records(sales, persons).where("NOT _erased").drop("_erased")


def remaining_feed(feed: DataFrame, persons: Persons) -> DataFrame:
    """The feed lines without a record of the persons; a line goes whole, with any other record in it."""
    digest = F.sha2("payload", 256)
    records = explode_records(spread_for_parsing(feed.select("payload")).withColumn("_line", digest), keep=["_line"])
    theirs = marked_records(records, persons).where("_erased").select("_line").distinct()
    return attach_by_key(feed.withColumn("_line", digest), theirs, ["_line"], how="left_anti").drop("_line")


def publish_datasets(publisher: Publisher, sales: DataFrame, feed: DataFrame, as_of: str | None = None) -> None:
    """Writes sales, feed and the layers built from the sales, which become visible together."""
    spark, folder = sales.sparkSession, publisher.new_folder()

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    stored("feed", feed)
    bronze = stored("bronze", bronze_layer(stored("sales", sales)))
    stored("silver", silver_layer(bronze, as_of))
    stored("claim_policy", attach_policy_figures(bronze))
    publisher.publish(folder)


def read_datasets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The datasets that are published in ``root`` now."""
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is published in {root}")
    return {name: spark.read.parquet(f"{version.folder}/{name}") for name in DATASETS}


def erase_persons(publisher: Publisher, codes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Publishes the datasets without the persons who hold ``codes``; returns the rows of each before and after.

    Versions that the publisher wrote earlier are removed, as the persons are
    still in them.  Versions by other publishers, and tables that runs left in
    the shared checkpoint folder, are for their owner to clear.
    """
    spark = codes.sparkSession
    before = read_datasets(spark, publisher.root)
    counts = {name: rows.count() for name, rows in before.items()}
    persons = persons_behind(codes, before["sales"])
    publish_datasets(publisher, remaining_sales(before["sales"], persons), remaining_feed(before["feed"], persons), as_of)
    publisher.remove_superseded()
    after = read_datasets(spark, publisher.root)
    rows = [(name, counts[name], after[name].count()) for name in DATASETS]
    return spark.createDataFrame(rows, "dataset string, rows_before bigint, rows_after bigint")
