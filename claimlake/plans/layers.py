"""Bronze, silver and gold layers over nested policy-sale records.

* bronze: structs flattened, one row per claim amount, identifiers digested
* silver: bronze reordered, stamped with the load date, NULLs filled,
  duplicate rows dropped and the age scrubbed to text
* gold:   every bronze claim row with its policy's claim count, total and
  average; the distribution, customer and monthly figures live in
  ``claimlake.plans.kpis``

Gold figures are computed from bronze, not from silver: silver's filling
and deduplication change the counts (a NULL policy becomes '' and two equal
claims on one sale merge).  ``gold_claim_policy_silver`` offers the silver
variant explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.joins import attach_by_key
from claimlake.operators.transforms import (
    add_load_date,
    cast_columns,
    dedupe_rows,
    explode_array,
    fill_nulls,
    flatten_structs,
    hash_columns,
    scrub_text,
    select_columns,
)
from claimlake.schema import (
    BRONZE_COLUMNS,
    FLAT_SALE_COLUMNS,
    IDENTIFIER_FIELDS,
    POLICY_KPI_COLUMNS,
    SILVER_COLUMNS,
)
from claimlake.sources.tables import policy_sales
from claimlake.sqlparts import BRONZE_CTE, BRONZE_SQL, DIGESTS_SQL, FLAT_SALE_SELECT_SQL

# DuckDB reference SQL stating what each job returns.
BRONZE_CLAIMS_SQL = BRONZE_SQL

BRONZE_KEEP_EMPTY_SQL = f"""
SELECT {FLAT_SALE_SELECT_SQL},
  unnest(CASE WHEN claims IS NULL OR len(claims) = 0 THEN [NULL::INTEGER] ELSE claims END) AS claim_amount,
  {DIGESTS_SQL}
FROM policy_sales"""

FLAT_SALES_HASHED_SQL = f"SELECT {FLAT_SALE_SELECT_SQL}, claims, {DIGESTS_SQL} FROM policy_sales"

SILVER_CLAIMS_SQL = f"""{BRONZE_CTE},
filled AS (
  SELECT DISTINCT coalesce(sale_id, 0) AS sale_id, coalesce(sale_date, '') AS sale_date,
    coalesce(final_premium_amt, 0) AS final_premium_amt, coalesce(sales_mode, '') AS sales_mode,
    coalesce(revenue_id, 0) AS revenue_id, coalesce(revenue_date, '') AS revenue_date,
    coalesce(revenue_amt, 0) AS revenue_amt, coalesce(customer_code, 0) AS customer_code,
    coalesce(age, 0) AS age, coalesce(age_group, '') AS age_group, coalesce(city, '') AS city,
    coalesce(acquisition_channel, '') AS acquisition_channel, coalesce(policy_id, '') AS policy_id,
    coalesce(base_coverage_amt, 0) AS base_coverage_amt, coalesce(base_premium_amt, 0) AS base_premium_amt,
    coalesce(date, '') AS date, coalesce(day, 0) AS day, coalesce(month, 0) AS month,
    coalesce(year, 0) AS year, coalesce(day_type, '') AS day_type,
    coalesce(claim_amount, 0) AS claim_amount,
    coalesce(pan_number_encrypted, '') AS pan_number_encrypted,
    coalesce(aadhaar_number_encrypted, '') AS aadhaar_number_encrypted,
    strftime(current_date, '%d-%m-%Y') AS etl_date
  FROM bronze)
SELECT sale_id, sale_date, final_premium_amt, sales_mode, revenue_id, revenue_date, revenue_amt,
  customer_code, regexp_replace(CAST(age AS VARCHAR), '[^a-zA-Z0-9 ]', ' ', 'g') AS age,
  age_group, city, acquisition_channel, policy_id, base_coverage_amt, base_premium_amt, date, day,
  month, year, day_type, claim_amount, pan_number_encrypted, aadhaar_number_encrypted, etl_date
FROM filled"""

_FIGURES_SQL = """SELECT policy_id, count(*) AS total_claims,
  CAST(sum(claim_amount) AS BIGINT) AS total_claim_amount, avg(claim_amount) AS avg_claim_amount
FROM {src} GROUP BY policy_id"""

POLICY_CLAIM_KPIS_SQL = f"{BRONZE_CTE} {_FIGURES_SQL.format(src='bronze')}"

POLICY_CLAIM_KPIS_SILVER_SQL = f"WITH silver AS ({SILVER_CLAIMS_SQL}) {_FIGURES_SQL.format(src='silver')}"

_BRONZE_REST = """b.customer_code, b.age, b.age_group, b.city, b.acquisition_channel,
  b.base_coverage_amt, b.base_premium_amt, b.date, b.day, b.month, b.year, b.day_type, b.sale_id,
  b.sale_date, b.final_premium_amt, b.sales_mode, b.revenue_id, b.revenue_date, b.revenue_amt,
  b.claim_amount, b.pan_number_encrypted, b.aadhaar_number_encrypted"""

GOLD_CLAIM_POLICY_SQL = f"""{BRONZE_CTE}, k AS ({_FIGURES_SQL.format(src='bronze')})
SELECT b.policy_id, {_BRONZE_REST}, k.total_claims, k.total_claim_amount, k.avg_claim_amount
FROM bronze b LEFT JOIN k ON b.policy_id = k.policy_id"""

GOLD_CLAIM_POLICY_NULL_GROUP_FILLED_SQL = f"""{BRONZE_CTE}, k AS ({_FIGURES_SQL.format(src='bronze')})
SELECT b.policy_id, {_BRONZE_REST}, k.total_claims, k.total_claim_amount, k.avg_claim_amount
FROM bronze b LEFT JOIN k ON b.policy_id IS NOT DISTINCT FROM k.policy_id"""

GOLD_CLAIM_POLICY_SILVER_SQL = f"""WITH s AS ({SILVER_CLAIMS_SQL}), k AS ({_FIGURES_SQL.format(src='s')})
SELECT s.policy_id, s.sale_id, s.sale_date, s.final_premium_amt, s.sales_mode, s.revenue_id,
  s.revenue_date, s.revenue_amt, s.customer_code, s.age, s.age_group, s.city, s.acquisition_channel,
  s.base_coverage_amt, s.base_premium_amt, s.date, s.day, s.month, s.year, s.day_type,
  s.claim_amount, s.pan_number_encrypted, s.aadhaar_number_encrypted, s.etl_date,
  k.total_claims, k.total_claim_amount, k.avg_claim_amount
FROM s JOIN k ON s.policy_id = k.policy_id"""


def flat_sales(raw: DataFrame) -> DataFrame:
    """Sale-grain flat table: struct leaves promoted, claims kept as an array,
    identifiers replaced by their digests.  One row per input row."""
    flat = flatten_structs(raw, ["sale", "revenue", "pii_fields"])
    hashed = hash_columns(flat, IDENTIFIER_FIELDS)
    return hashed.select(*FLAT_SALE_COLUMNS)


def bronze_layer(raw: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per claim element of every sale record, identifiers digested.

    NULL and repeated claim amounts are kept.  A sale whose claims array is
    NULL or empty gives no row, or one placeholder row with a NULL amount
    when ``keep_empty`` is set.  A narrow plan: no shuffle.
    """
    flat = flat_sales(raw)
    return explode_array(flat, "claims", "claim_amount", keep_empty=keep_empty).select(*BRONZE_COLUMNS)


def silver_layer(bronze: DataFrame, as_of: str | None = None) -> DataFrame:
    """Bronze reordered, stamped, filled, deduplicated and scrubbed, in that order.

    Filling happens before deduplication, so a NULL and a 0 claim on the same
    sale merge.  ``age`` becomes text with every character other than ASCII
    letters, digits and space replaced by a space (``-7`` gives ``' 7'``).
    """
    return (
        bronze.transform(lambda d: select_columns(d, SILVER_COLUMNS[:-1]))
        .transform(lambda d: add_load_date(d, as_of))
        .transform(fill_nulls)
        .transform(dedupe_rows)
        .transform(lambda d: scrub_text(d, ["age"]))
    )


def policy_claim_figures(claims: DataFrame, key: str = "policy_id") -> DataFrame:
    """Per key: claim rows, sum of the non-NULL amounts and their mean.

    One aggregation with a map-side partial step, so a hot policy is
    combined per task before anything is shuffled.  A NULL key is its own
    group.
    """
    figures = claims.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.avg("claim_amount").alias("avg_claim_amount"),
    )
    return cast_columns(figures, {"total_claim_amount": "bigint"})


def attach_policy_figures(
    claims: DataFrame, key: str = "policy_id", fill_null_group: bool = False
) -> DataFrame:
    """Every claim row once, key first, then its policy's three figures.

    The figures come from one aggregate joined back once.  Rows with a NULL
    key get NULL figures, unless ``fill_null_group`` is set, in which case
    they receive the figures of the NULL-key group.
    """
    figures = policy_claim_figures(claims, key)
    joined = attach_by_key(claims, figures, [key], how="left", null_safe=fill_null_group)
    rest = [c for c in claims.columns if c != key]
    return joined.select(key, *rest, *POLICY_KPI_COLUMNS)


def gold_layer(
    claims: DataFrame, previous: tuple[int, int] = (2023, 2), current: tuple[int, int] = (2023, 3)
) -> dict[str, DataFrame]:
    """The gold tables over one shared claim-row input (bronze by default).

    Independent lazy plans: the enriched claim rows, the three customer
    distributions, the customer total, the monthly figures and the ratio
    retention between two months.
    """
    from claimlake.plans.kpis import customer_rows_by, distinct_customer_total, monthly_revenue, ratio_retention

    monthly = monthly_revenue(claims)
    return {
        "claim_policy": attach_policy_figures(claims),
        "age_group": customer_rows_by(claims, "age_group"),
        "channel": customer_rows_by(claims, "acquisition_channel"),
        "city": customer_rows_by(claims, "city"),
        "total_customers": distinct_customer_total(claims),
        "monthly": monthly,
        "retention": ratio_retention(monthly, previous, current),
    }


# Jobs over a data root holding the policy_sales table.


def bronze_claims(spark: SparkSession, root: str) -> DataFrame:
    """Bronze claim rows of every policy sale record."""
    return bronze_layer(policy_sales(spark, root))


def explode_claims_keep_empty(spark: SparkSession, root: str) -> DataFrame:
    """Bronze claim rows plus one placeholder row per sale without claims."""
    return bronze_layer(policy_sales(spark, root), keep_empty=True)


def flat_sales_hashed(spark: SparkSession, root: str) -> DataFrame:
    """Sale-grain flat table with digested identifiers; sales without claims stay."""
    return flat_sales(policy_sales(spark, root))


def silver_claims(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Silver claim rows, stamped with ``as_of`` (default: today)."""
    return silver_layer(bronze_claims(spark, root), as_of)


def gold_claim_policy(spark: SparkSession, root: str) -> DataFrame:
    """Bronze claim rows enriched with their policy's figures."""
    return attach_policy_figures(bronze_claims(spark, root))


def gold_claim_policy_null_group_filled(spark: SparkSession, root: str) -> DataFrame:
    """As ``gold_claim_policy``, but rows without a policy get the NULL group's figures."""
    return attach_policy_figures(bronze_claims(spark, root), fill_null_group=True)


def gold_claim_policy_silver(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Silver rows enriched with figures computed from silver."""
    return attach_policy_figures(silver_claims(spark, root, as_of))


def policy_claim_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row per policy id (NULL its own group) with its bronze claim figures."""
    return policy_claim_figures(bronze_claims(spark, root))


def policy_claim_kpis_silver(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Policy claim figures over silver rows (NULL amounts already 0)."""
    return policy_claim_figures(silver_claims(spark, root, as_of))
