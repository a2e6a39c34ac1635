"""Keyed pseudonyms, monthly customer sketches and claim figures as of a sale."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimlake.functions.dates import layout_calendar_date
from claimlake.functions.pseudonyms import keyed_digest
from claimlake.plans import asof, layers, overlap, pseudonyms
from claimlake.sources.tables import policy_sales
from oracle import assert_same, duck, rows_of_spark


def test_known_vectors_of_the_keyed_digest(spark):
    row = spark.createDataFrame([("Hi There",), (None,)], "t string").select(keyed_digest(b"\x0b" * 20)("t")).collect()
    assert [r[0] for r in row] == ["b0344c61d8db38535ca8afceaf0bf12b881dc200c9833da726e9376c2e32cff7", None]


def test_pseudonyms_replace_plain_digests(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    table = pseudonyms.keyed_pseudonyms(spark, root, out=str(tmp_path))
    other = pseudonyms.pseudonym_table(policy_sales(spark, root), b"another key", 2)
    new = {(r["kind"], r["plain_digest"]): r["pseudonym"] for r in table.collect()}
    old = {(r["kind"], r["plain_digest"]): r["pseudonym"] for r in other.collect()}
    assert new.keys() == old.keys() and not set(new.values()) & set(old.values())
    plain = layers.bronze_claims(spark, root)
    names = {"pan_number_encrypted": "pan", "aadhaar_number_encrypted": "aadhaar"}
    want = sorted(str({**r.asDict(), **{c: new.get((k, r[c])) for c, k in names.items()}}) for r in plain.collect())
    assert sorted(str(r.asDict()) for r in spark.read.parquet(f"{tmp_path}/bronze").collect()) == want
    assert "\\x00\\x01\\x02" not in table._jdf.queryExecution().toString()


@pytest.mark.parametrize("size", [14, 12])
def test_month_overlaps_are_near_the_exact_numbers(spark, sf001, size):
    date = layout_calendar_date("sale.sale_date")
    customers = defaultdict(set)
    for code, at in policy_sales(spark, sf001).select("customer_code", (F.year(date) * 12 + F.month(date)).alias("at")).dropna().collect():
        customers[at].add(code)
    got = overlap.month_overlaps(overlap.month_sketches(policy_sales(spark, sf001), size), size).collect()
    assert len(got) == len(customers) * (len(customers) + 1) // 2
    allowed = 0 if size == 14 else 0.05
    for a, b, c, d, reached, common in got:
        first, last = a * 12 + b, c * 12 + d
        exact = len(set().union(*(customers[k] for k in range(first, last + 1) if k in customers)))
        assert abs(reached - exact) <= allowed * exact
        assert abs(common - len(customers[first] & customers[last])) <= allowed * len(customers[first] | customers[last])


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_figures_as_of_a_sale_equal_their_sql(spark, data_dir, sf):
    assert_same(asof.policy_figures_as_of_sale(spark, f"{data_dir}/{sf}"), duck(f"{data_dir}/{sf}"), asof.POLICY_FIGURES_AS_OF_SALE_SQL)


def test_a_claim_of_the_same_day_is_not_an_earlier_one(spark):
    sales = spark.createDataFrame([(1, "P", "2024-01-02"), (2, "P", "2024-01-03"), (3, "Q", "2024-01-03")], "sale_id int, policy_id string, d string")
    claims = spark.createDataFrame([("P", "2024-01-02", None), ("P", "2024-01-02", 5), (None, "2024-01-01", 9)], "policy_id string, d string, claimed_amt int")
    got = asof.claims_before(
        sales.select("sale_id", "policy_id", F.to_date("d").alias("sale_date_parsed")), claims.withColumn("booked_on", F.to_date("d"))
    )
    assert rows_of_spark(got.drop("policy_id", "sale_date_parsed")) == rows_of_spark(
        spark.createDataFrame([(1, 0, None, None), (2, 2, 5, 5.0), (3, 0, None, None)], "a int, b bigint, c bigint, d double")
    )
