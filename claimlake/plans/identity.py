"""Identity resolution: customer codes that belong to one person.

Two customer codes are linked when they share a normalised tax id or
national id digest; codes linked directly or through a chain of links form
one identity cluster, named by its smallest code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.graph import connected_components, with_component_size
from claimlake.plans.quality import normalised_identifier_digests
from claimlake.sources.files import saved_table
from claimlake.sources.tables import policy_sales


def identity_clusters_of(digests: DataFrame) -> DataFrame:
    """One row per customer code with its cluster id and cluster size."""
    digests = saved_table(digests, "identifier-digests")

    def held(kind: str, digest: str) -> DataFrame:
        # 16 bytes tell identifiers apart as well as the 64 digits, and are sent around in every round.
        ident = F.unhex(F.md5(F.concat(F.lit(f"{kind}:"), digest)))
        return digests.select("customer_code", ident.alias("ident"))

    memberships = held("pan", "pan_digest").unionByName(held("aadhaar", "aadhaar_digest"))
    labels = connected_components(digests, memberships, "customer_code", "ident")
    sized = with_component_size(labels, "customer_code")
    return sized.select(
        "customer_code",
        F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Identity clusters of all customer codes in the sale records."""
    return identity_clusters_of(normalised_identifier_digests(policy_sales(spark, root)))
