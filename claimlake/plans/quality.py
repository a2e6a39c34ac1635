"""Data-quality reports over the sale records and the plan catalog.

They let a load be judged before layers are built: rule violations, label
and calendar inconsistencies, unknown or mismatching plans, restated sale
ids, date layouts and spellings of the same city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.dates import iso_calendar_date, layout_calendar_date
from claimlake.functions.hashing import sha256_hex
from claimlake.functions.text import (
    canonical_text,
    normalised_aadhaar,
    normalised_pan,
    strip_ws,
    upper_ascii,
)
from claimlake.operators.joins import attach_by_key
from claimlake.schema import RECORD_FIELDS
from claimlake.sources.tables import policy_plans, policy_sales
from claimlake.sqlparts import CANONICAL_CITY_SQL, iso_date_sql, layout_date_sql

# Validation rules, in report order.
VALIDATION_RULES = [
    "customer_code_null",
    "sale_id_null",
    "policy_id_null",
    "age_out_of_range",
    "sale_date_unreadable",
    "claims_null",
    "claim_amount_negative",
    "exact_duplicate",
]

# Age group label expected for an age: (label, lowest age, highest age).
AGE_GROUPS = [("18-24", None, 24), ("25-40", 25, 40), ("41-60", 41, 60), ("61+", 61, None)]

# DuckDB reference SQL stating what each job returns.
RECORD_VALIDATION_REPORT_SQL = f"""
WITH c AS (SELECT
  count(*) FILTER (WHERE customer_code IS NULL) AS customer_code_null,
  count(*) FILTER (WHERE sale.sale_id IS NULL) AS sale_id_null,
  count(*) FILTER (WHERE policy_id IS NULL) AS policy_id_null,
  count(*) FILTER (WHERE age < 0 OR age > 120) AS age_out_of_range,
  count(*) FILTER (WHERE {iso_date_sql('sale.sale_date')} IS NULL) AS sale_date_unreadable,
  count(*) FILTER (WHERE claims IS NULL) AS claims_null,
  count(*) FILTER (WHERE list_min(claims) < 0) AS claim_amount_negative,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM policy_sales)) AS exact_duplicate,
  count(*) AS total
  FROM policy_sales)
SELECT rule, violations, total AS rows FROM c
UNPIVOT (violations FOR rule IN (customer_code_null, sale_id_null, policy_id_null, age_out_of_range,
  sale_date_unreadable, claims_null, claim_amount_negative, exact_duplicate))"""

AGE_GROUP_MISMATCHES_SQL = """
WITH r AS (SELECT age_group, CASE WHEN age <= 24 THEN '18-24' WHEN age <= 40 THEN '25-40'
             WHEN age <= 60 THEN '41-60' ELSE '61+' END AS expected_group
           FROM policy_sales WHERE age BETWEEN 0 AND 120)
SELECT age_group, expected_group, count(*) AS rows FROM r
WHERE age_group IS NULL OR age_group <> expected_group GROUP BY ALL"""

UNKNOWN_POLICY_SALES_SQL = """
SELECT s.policy_id, count(*) AS rows,
  bool_or(upper(trim(s.policy_id)) IN (SELECT policy_id FROM policy_plans)) AS normalised_match
FROM policy_sales s WHERE s.policy_id IS NOT NULL
  AND s.policy_id NOT IN (SELECT policy_id FROM policy_plans)
GROUP BY s.policy_id"""

PREMIUM_CATALOG_DEVIATION_SQL = """
SELECT p.policy_id, count(*) AS rows,
  count(*) FILTER (WHERE s.base_coverage_amt <> p.base_coverage_amt) AS coverage_deviations,
  count(*) FILTER (WHERE s.base_premium_amt <> p.base_premium_amt) AS premium_deviations
FROM policy_sales s JOIN policy_plans p ON s.policy_id = p.policy_id GROUP BY p.policy_id"""

DATE_FIELD_CONSISTENCY_SQL = f"""
WITH r AS (SELECT {layout_date_sql('date')} AS d, {layout_date_sql('sale.sale_date')} AS sd,
             day, month, year, lower(trim(day_type)) AS dt FROM policy_sales),
c AS (SELECT
  count(*) FILTER (WHERE d IS NOT NULL AND sd IS NOT NULL AND d <> sd) AS date_vs_sale_date,
  count(*) FILTER (WHERE d IS NOT NULL AND (day <> day(d) OR month <> month(d) OR year <> year(d))) AS parts_vs_date,
  count(*) FILTER (WHERE d IS NOT NULL AND dt IN ('weekday', 'weekend')
    AND dt <> CASE WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'weekday' END) AS day_type_vs_date,
  count(*) FILTER (WHERE d IS NOT NULL) AS checked
  FROM r)
SELECT check_name, violations, checked FROM c
UNPIVOT (violations FOR check_name IN (date_vs_sale_date, parts_vs_date, day_type_vs_date))"""

SALES_OUTSIDE_PLAN_WINDOW_SQL = f"""
SELECT DISTINCT s.sale.sale_id AS sale_id, s.policy_id, {layout_date_sql('s.sale.sale_date')} AS sale_date_parsed,
  p.launched_on, p.retired_on
FROM policy_sales s JOIN policy_plans p ON s.policy_id = p.policy_id
WHERE s.sale.sale_id IS NOT NULL AND {layout_date_sql('s.sale.sale_date')} IS NOT NULL
  AND ({layout_date_sql('s.sale.sale_date')} < p.launched_on
       OR (p.retired_on IS NOT NULL AND {layout_date_sql('s.sale.sale_date')} > p.retired_on))"""

SALE_DATE_LAYOUTS_SQL = f"""
SELECT sale_date, {layout_date_sql('sale_date')} AS sale_date_parsed
FROM (SELECT DISTINCT sale.sale_date AS sale_date FROM policy_sales WHERE sale.sale_date IS NOT NULL)"""

SALE_ID_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM policy_sales WHERE sale.sale_id IS NOT NULL GROUP BY ALL)
SELECT sale.sale_id AS sale_id, count(*) AS versions, sum(n) AS rows FROM v
GROUP BY sale.sale_id HAVING count(*) >= 2"""

IDENTIFIER_DIGESTS_NORMALISED_SQL = r"""
WITH n AS (SELECT customer_code,
  NULLIF(upper(regexp_replace(pii_fields.pan_number, '\s+', '', 'g')), '') AS pan,
  NULLIF(regexp_replace(pii_fields.aadhaar_number, '\s+', '', 'g'), '') AS aad
  FROM policy_sales WHERE customer_code IS NOT NULL)
SELECT DISTINCT customer_code, sha256(pan) AS pan_digest, sha256(aad) AS aadhaar_digest FROM n"""

CITY_NAME_NORMALISATION_SQL = f"""
WITH c AS (SELECT city, customer_code, {CANONICAL_CITY_SQL} AS canonical_city
  FROM policy_sales WHERE city IS NOT NULL)
SELECT canonical_city, count(DISTINCT city) AS spellings, count(*) AS rows,
  count(DISTINCT customer_code) AS customers
FROM c WHERE canonical_city <> '' GROUP BY canonical_city"""


def validation_counts(raw: DataFrame) -> DataFrame:
    """One row per rule with its violations and the number of input rows.

    Rows are first grouped by their whole content, which both removes exact
    copies (to count duplicates) and lets every other rule be summed with
    the group's multiplicity, all in one aggregation.
    """
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    flags = {
        "customer_code_null": F.col("customer_code").isNull(),
        "sale_id_null": F.col("sale.sale_id").isNull(),
        "policy_id_null": F.col("policy_id").isNull(),
        "age_out_of_range": (F.col("age") < 0) | (F.col("age") > 120),
        "sale_date_unreadable": iso_calendar_date(F.col("sale.sale_date")).isNull(),
        "claims_null": F.col("claims").isNull(),
        "claim_amount_negative": F.exists(F.col("claims"), lambda x: x < 0),
    }
    sums = [F.coalesce(F.sum(F.when(c, n)), F.lit(0)).cast("bigint").alias(k) for k, c in flags.items()]
    totals = grouped.agg(
        *sums,
        F.coalesce(F.sum(n) - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("exact_duplicate"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
    )
    return totals.unpivot("rows", VALIDATION_RULES, "rule", "violations").select(
        "rule", "violations", "rows"
    )


def age_group_expected(age) -> F.Column:
    """The age group label an age should carry."""
    out = None
    for label, low, high in AGE_GROUPS:
        cond = age <= high if high is not None else F.lit(True)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def age_label_mismatches(raw: DataFrame) -> DataFrame:
    """Rows whose age group label disagrees with the age, per (label, expected label)."""
    rows = raw.where(F.col("age").between(0, 120)).select(
        "age_group", age_group_expected(F.col("age")).alias("expected_group")
    )
    bad = rows.where(F.col("age_group").isNull() | (F.col("age_group") != F.col("expected_group")))
    return bad.groupBy("age_group", "expected_group").agg(F.count(F.lit(1)).alias("rows"))


def unknown_policies(raw: DataFrame, plans: DataFrame) -> DataFrame:
    """Policy ids of sale rows that equal no catalog id, with whether a trimmed,
    upper-cased form would.  Sale rows are reduced per id before meeting the
    (small) catalog."""
    per_id = raw.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    ids = plans.select("policy_id").distinct()
    exact = ids.select("policy_id", F.lit(True).alias("_exact"))
    unknown = attach_by_key(per_id, exact, ["policy_id"]).where(F.col("_exact").isNull())
    unknown = unknown.withColumn("_norm", upper_ascii(strip_ws("policy_id")))
    norm = ids.select(F.col("policy_id").alias("_norm"), F.lit(True).alias("normalised_match"))
    out = attach_by_key(unknown, norm, ["_norm"])
    return out.select(
        "policy_id", "rows", F.coalesce("normalised_match", F.lit(False)).alias("normalised_match")
    )


def catalog_deviations(raw: DataFrame, plans: DataFrame) -> DataFrame:
    """Per catalog plan: matching sale rows and those whose base amounts differ."""
    per_amounts = raw.groupBy("policy_id", "base_coverage_amt", "base_premium_amt").agg(
        F.count(F.lit(1)).alias("_n")
    )
    catalog = plans.select(
        "policy_id",
        F.col("base_coverage_amt").alias("_cov"),
        F.col("base_premium_amt").alias("_prem"),
    )
    j = attach_by_key(per_amounts, catalog, ["policy_id"], how="inner")
    n = F.col("_n")
    return j.groupBy("policy_id").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("base_coverage_amt") != F.col("_cov"), n)), F.lit(0))
        .cast("bigint")
        .alias("coverage_deviations"),
        F.coalesce(F.sum(F.when(F.col("base_premium_amt") != F.col("_prem"), n)), F.lit(0))
        .cast("bigint")
        .alias("premium_deviations"),
    )


def date_consistency(raw: DataFrame) -> DataFrame:
    """Three calendar checks of each record's posting date, with their violations."""
    d = layout_calendar_date("date")
    sd = layout_calendar_date(F.col("sale.sale_date"))
    dt = F.lower(strip_ws("day_type"))
    weekend = F.dayofweek(d).isin(1, 7)
    checks = {
        "date_vs_sale_date": d.isNotNull() & sd.isNotNull() & (d != sd),
        "parts_vs_date": d.isNotNull()
        & (
            (F.col("day") != F.dayofmonth(d))
            | (F.col("month") != F.month(d))
            | (F.col("year") != F.year(d))
        ),
        "day_type_vs_date": d.isNotNull()
        & dt.isin("weekday", "weekend")
        & (dt != F.when(weekend, "weekend").otherwise("weekday")),
    }
    totals = raw.agg(
        *[F.count(F.when(c, 1)).alias(k) for k, c in checks.items()],
        F.count(d).alias("checked"),
    )
    return totals.unpivot("checked", list(checks), "check_name", "violations").select(
        "check_name", "violations", "checked"
    )


def city_spellings(raw: DataFrame) -> DataFrame:
    """Raw city spellings grouped under canonical names, with spellings, rows and customers.

    Rows are reduced to (spelling, customer) pairs first; the canonical form
    (which needs a Unicode normaliser, a Python step) is computed once per
    distinct spelling and attached with a size-checked join.
    """
    pairs = raw.where(F.col("city").isNotNull()).groupBy("city", "customer_code").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    spellings = pairs.select("city").distinct()
    mapping = spellings.select("city", canonical_text("city").alias("canonical_city"))
    j = attach_by_key(pairs, mapping, ["city"]).where(F.col("canonical_city") != "")
    return j.groupBy("canonical_city").agg(
        F.count_distinct("city").alias("spellings"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count_distinct("customer_code").alias("customers"),
    )


def outside_plan_window(raw: DataFrame, plans: DataFrame) -> DataFrame:
    """Sales dated before their plan's launch or after its retirement."""
    d = layout_calendar_date(F.col("sale.sale_date"))
    sales = (
        raw.select(F.col("sale.sale_id").alias("sale_id"), "policy_id", d.alias("sale_date_parsed"))
        .where(F.col("sale_id").isNotNull() & F.col("sale_date_parsed").isNotNull())
        .distinct()
    )
    catalog = plans.select("policy_id", "launched_on", "retired_on")
    j = attach_by_key(sales, catalog, ["policy_id"], how="inner")
    return j.where(
        (F.col("sale_date_parsed") < F.col("launched_on"))
        | (F.col("retired_on").isNotNull() & (F.col("sale_date_parsed") > F.col("retired_on")))
    )


def date_layouts(raw: DataFrame) -> DataFrame:
    """Every distinct sale date text with the calendar date it reads as."""
    texts = raw.select(F.col("sale.sale_date").alias("sale_date")).where(
        F.col("sale_date").isNotNull()
    ).distinct()
    return texts.withColumn("sale_date_parsed", layout_calendar_date("sale_date"))


def restated_sale_ids(raw: DataFrame) -> DataFrame:
    """Sale ids stored with more than one distinct record content.

    Rows are grouped by their whole content (a version) first, then versions
    per sale id are counted; both steps combine map-side.
    """
    versions = (
        raw.where(F.col("sale.sale_id").isNotNull())
        .groupBy(*RECORD_FIELDS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_id = versions.groupBy(F.col("sale.sale_id").alias("sale_id")).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("bigint").alias("rows")
    )
    return per_id.where(F.col("versions") >= 2)


def normalised_identifier_digests(raw: DataFrame) -> DataFrame:
    """Each customer code with digests of its normalised tax and national ids.

    Spelling variants of one identifier (case, spacing) share a digest.
    """
    # Copies are removed among the bytes, which are half as long as their hexadecimal digits.
    found = (
        raw.where(F.col("customer_code").isNotNull())
        .select(
            "customer_code",
            F.unhex(sha256_hex(normalised_pan(F.col("pii_fields.pan_number")))).alias("pan"),
            F.unhex(sha256_hex(normalised_aadhaar(F.col("pii_fields.aadhaar_number")))).alias("aadhaar"),
        )
        .distinct()
    )
    return found.select(
        "customer_code", F.lower(F.hex("pan")).alias("pan_digest"), F.lower(F.hex("aadhaar")).alias("aadhaar_digest")
    )


# Jobs over a data root holding the policy_sales and policy_plans tables.


def record_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each validation rule."""
    return validation_counts(policy_sales(spark, root))


def age_group_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose age group label disagrees with the age."""
    return age_label_mismatches(policy_sales(spark, root))


def unknown_policy_sales(spark: SparkSession, root: str) -> DataFrame:
    """Policy ids missing from the catalog."""
    return unknown_policies(policy_sales(spark, root), policy_plans(spark, root))


def premium_catalog_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Per plan, sale rows whose base amounts differ from the catalog."""
    return catalog_deviations(policy_sales(spark, root), policy_plans(spark, root))


def date_field_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Posting date against calendar parts, day type and sale date."""
    return date_consistency(policy_sales(spark, root))


def city_name_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """City spellings grouped under canonical names."""
    return city_spellings(policy_sales(spark, root))


def sales_outside_plan_window(spark: SparkSession, root: str) -> DataFrame:
    """Sales dated outside their plan's time on sale."""
    return outside_plan_window(policy_sales(spark, root), policy_plans(spark, root))


def sale_date_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale date texts read into calendar dates."""
    return date_layouts(policy_sales(spark, root))


def sale_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sale ids with more than one distinct record content."""
    return restated_sale_ids(policy_sales(spark, root))


def identifier_digests_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Customer codes with digests of their normalised identifiers."""
    return normalised_identifier_digests(policy_sales(spark, root))
