"""Parquet tables of a data root (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one parquet table; projections and filters push down to the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def policy_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "policy_sales")


def sale_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_feed")


def policy_plans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "policy_plans")


def claim_movements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "claim_movements")
