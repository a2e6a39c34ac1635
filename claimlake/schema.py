"""Declared schemas and column orders of every layer.

The schema is declared up front and never inferred: money and calendar
fields are 32-bit integers, ids are 64-bit, dates inside records are text
exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALE = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("final_premium_amt", T.IntegerType()),
        T.StructField("sales_mode", T.StringType()),
    ]
)

REVENUE = T.StructType(
    [
        T.StructField("revenue_id", T.LongType()),
        T.StructField("revenue_date", T.StringType()),
        T.StructField("revenue_amt", T.IntegerType()),
    ]
)

PII = T.StructType(
    [
        T.StructField("pan_number", T.StringType()),
        T.StructField("aadhaar_number", T.StringType()),
    ]
)

# One nested record per policy sale, in table order.
SALE_RECORD = T.StructType(
    [
        T.StructField("customer_code", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("base_coverage_amt", T.IntegerType()),
        T.StructField("base_premium_amt", T.IntegerType()),
        T.StructField("sale", SALE),
        T.StructField("revenue", REVENUE),
        T.StructField("claims", T.ArrayType(T.IntegerType())),
        T.StructField("date", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("pii_fields", PII),
    ]
)

RECORD_FIELDS = [f.name for f in SALE_RECORD.fields]

# Struct parents promoted to top-level columns, in the order their leaves appear.
FLATTENED_STRUCTS = ("sale", "revenue")
IDENTIFIER_STRUCT = "pii_fields"
IDENTIFIER_FIELDS = ("pan_number", "aadhaar_number")
DIGEST_SUFFIX = "_encrypted"

# Bronze: one row per claim element, identifiers replaced by digests.
BRONZE_COLUMNS = [
    "customer_code", "age", "age_group", "city", "acquisition_channel", "policy_id",
    "base_coverage_amt", "base_premium_amt", "date", "day", "month", "year", "day_type",
    "sale_id", "sale_date", "final_premium_amt", "sales_mode",
    "revenue_id", "revenue_date", "revenue_amt",
    "claim_amount", "pan_number_encrypted", "aadhaar_number_encrypted",
]

# Flat sale table: the bronze columns with the claims array in place of claim_amount.
FLAT_SALE_COLUMNS = [c if c != "claim_amount" else "claims" for c in BRONZE_COLUMNS]

# Silver: sale fields first, then customer and plan fields, then the load date.
SILVER_COLUMNS = [
    "sale_id", "sale_date", "final_premium_amt", "sales_mode",
    "revenue_id", "revenue_date", "revenue_amt",
    "customer_code", "age", "age_group", "city", "acquisition_channel", "policy_id",
    "base_coverage_amt", "base_premium_amt", "date", "day", "month", "year", "day_type",
    "claim_amount", "pan_number_encrypted", "aadhaar_number_encrypted", "etl_date",
]

POLICY_KPI_COLUMNS = ["total_claims", "total_claim_amount", "avg_claim_amount"]

# Inbound feed rows: one JSON line per stored row.
FEED_KEY_COLUMNS = ["file_name", "line_no", "received_at"]
