"""Properties of the layers over the sample tables."""

from pyspark.sql import functions as F

from claimlake.operators.transforms import dedupe_rows, fill_nulls
from claimlake.plans import layers
from oracle import rows_of_spark


def test_dedupe_and_fill_are_idempotent(spark, data_dir):
    bronze = layers.bronze_claims(spark, f"{data_dir}/odd")
    once = dedupe_rows(fill_nulls(bronze))
    twice = dedupe_rows(fill_nulls(once))
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_no_output_holds_a_raw_identifier(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sales = spark.read.parquet(f"{root}/policy_sales.parquet")
    raw_ids = sales.select(F.explode(F.array("pii_fields.pan_number", "pii_fields.aadhaar_number")).alias("v")) \
        .where(F.col("v").isNotNull() & (F.col("v") != "")).distinct()
    for job in (layers.bronze_claims, layers.silver_claims, layers.gold_claim_policy, layers.flat_sales_hashed):
        out = job(spark, root)
        texts = out.select(F.explode(F.array(*[F.col(c).cast("string") for c, t in out.dtypes
                                                if not t.startswith("array")])).alias("v"))
        assert texts.join(raw_ids, "v", "left_semi").count() == 0, job.__name__
