"""Sketch-based reports stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from claimlake.plans import claims
from claimlake.plans.layers import bronze_claims


def test_distinct_customers_by_city_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.city: r.customers_estimate for r in claims.approx_distinct_customers_by_city(spark, root).collect()}
    sales = spark.read.parquet(f"{root}/policy_sales.parquet").where("customer_code IS NOT NULL")
    exact = {r.city: r.n for r in sales.groupBy("city").agg(F.count_distinct("customer_code").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n


def test_claim_quantiles_within_one_percent_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.policy_id: r for r in claims.approx_claim_quantiles_by_policy(spark, root).collect()}
    rows = bronze_claims(spark, root).where("claim_amount IS NOT NULL").select("policy_id", "claim_amount").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.policy_id, []).append(r.claim_amount)
    assert got.keys() == groups.keys()
    for pid, values in groups.items():
        values.sort()
        n = len(values)
        assert got[pid].claims == n
        for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90), (0.99, got[pid].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_cities_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = claims.approx_top_cities_by_claims(spark, root).collect()
    exact = (bronze_claims(spark, root).where("city IS NOT NULL").groupBy("city").count()
             .orderBy(F.col("count").desc(), F.col("city")).limit(10).collect())
    assert [(r.rank, r.city, r.claim_rows_estimate) for r in got] == [
        (i + 1, r.city, r["count"]) for i, r in enumerate(exact)]


def test_distinct_customers_by_month_within_five_percent(spark, data_dir):
    from claimlake.functions.dates import iso_calendar_date

    root = f"{data_dir}/sf0.01"
    got = {(r.year, r.month): r.customers_estimate
           for r in claims.approx_distinct_customers_by_month(spark, root).collect()}
    d = iso_calendar_date(F.col("sale.sale_date"))
    sales = spark.read.parquet(f"{root}/policy_sales.parquet").where("customer_code IS NOT NULL")
    exact = {(r.y, r.m): r.n for r in sales.groupBy(F.year(d).alias("y"), F.month(d).alias("m"))
             .agg(F.count_distinct("customer_code").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
