"""Fragments of the DuckDB reference SQL used to check the jobs.

Each job module keeps the SQL that states its result as a constant beside
the job; these fragments are the pieces they share.
"""

# Calendar date of ISO text yyyy-[m]m-[d]d, optionally followed by a time.
_ISO_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"


def iso_date_sql(c: str) -> str:
    t = f"trim({c})"
    return (
        f"(CASE WHEN regexp_matches({t}, '{_ISO_RE}') THEN TRY_CAST("
        f"regexp_extract({t}, '{_ISO_RE}', 1) || '-' || lpad(regexp_extract({t}, '{_ISO_RE}', 2), 2, '0')"
        f" || '-' || lpad(regexp_extract({t}, '{_ISO_RE}', 3), 2, '0') AS DATE) END)"
    )


# Canonical form of a city's name.
CANONICAL_CITY_SQL = r"lower(regexp_replace(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"

_TIME = r"( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_YMD = r"^(\d{4})-(\d{2})-(\d{2})" + _TIME + "$"
_YMD_SLASH = r"^(\d{4})/(\d{2})/(\d{2})" + _TIME + "$"
_DMY = r"^(\d{2})-(\d{2})-(\d{4})" + _TIME + "$"


def layout_date_sql(c: str) -> str:
    t = f"trim({c})"

    def part(rx: str, i: int) -> str:
        return f"regexp_extract({t}, '{rx}', {i})"

    return (
        f"(CASE WHEN regexp_matches({t}, '{_YMD}') THEN TRY_CAST({part(_YMD, 1)} || '-' || {part(_YMD, 2)} || '-' || {part(_YMD, 3)} AS DATE)"
        f" WHEN regexp_matches({t}, '{_YMD_SLASH}') THEN TRY_CAST({part(_YMD_SLASH, 1)} || '-' || {part(_YMD_SLASH, 2)} || '-' || {part(_YMD_SLASH, 3)} AS DATE)"
        f" WHEN regexp_matches({t}, '{_DMY}') THEN TRY_CAST({part(_DMY, 3)} || '-' || {part(_DMY, 2)} || '-' || {part(_DMY, 1)} AS DATE)"
        f" END)"
    )


FLAT_SALE_SELECT_SQL = """
  customer_code, age, age_group, city, acquisition_channel, policy_id,
  base_coverage_amt, base_premium_amt, date, day, month, year, day_type,
  sale.sale_id AS sale_id, sale.sale_date AS sale_date,
  sale.final_premium_amt AS final_premium_amt, sale.sales_mode AS sales_mode,
  revenue.revenue_id AS revenue_id, revenue.revenue_date AS revenue_date,
  revenue.revenue_amt AS revenue_amt"""

DIGESTS_SQL = """
  sha256(pii_fields.pan_number) AS pan_number_encrypted,
  sha256(pii_fields.aadhaar_number) AS aadhaar_number_encrypted"""

# Bronze claim rows: one per element of claims.
BRONZE_SQL = f"SELECT {FLAT_SALE_SELECT_SQL}, unnest(claims) AS claim_amount, {DIGESTS_SQL} FROM policy_sales"

BRONZE_CTE = f"WITH bronze AS ({BRONZE_SQL})"

# Distinct sale records (exact copies once).
DISTINCT_SALES_CTE = "WITH sales AS (SELECT DISTINCT * FROM policy_sales)"
