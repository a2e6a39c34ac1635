"""Expected number of claims from a multiplicative tariff, the base for setting premiums.

Every product line, age group and sales channel has a factor.  The expected
claims of a combination are its sales times its three factors, and add up to the
claims that each line, each age group and each channel really had.
"""

from __future__ import annotations

from math import prod

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.text import strip_ws, upper_ascii
from claimlake.operators.joins import attach_by_key
from claimlake.plans.revenue import distinct_sales
from claimlake.sources.files import checkpoint_table, replace_table
from claimlake.sources.tables import policy_plans, policy_sales
from claimlake.workdir import new_work_dir

RATED_BY = ("product_line", "age_group", "acquisition_channel")
TARIFF = "rated_by string, label string, factor double"


def claim_counts(sales: DataFrame, plans: DataFrame) -> DataFrame:
    """Sales and their claims per product line, age group and channel.

    Sales with a NULL in ``claims`` are left out, as nobody knows how many
    claims they had; NULL amounts in the array are claims.  A missing age group
    or channel is a label of its own.
    """
    per_policy = (
        sales.where("claims IS NOT NULL")
        .groupBy(
            upper_ascii(strip_ws("policy_id")).alias("policy_id"),
            "age_group",
            F.lower(strip_ws("acquisition_channel")).alias("acquisition_channel"),
        )
        .agg(F.count(F.lit(1)).alias("sales"), F.sum(F.size("claims")).alias("claims"))
    )
    lined = attach_by_key(per_policy, plans.select("policy_id", "product_line"), ["policy_id"])
    line = F.coalesce("product_line", F.lit("unknown")).alias("product_line")
    return lined.groupBy(line, *RATED_BY[1:]).agg(F.sum("sales").alias("sales"), F.sum("claims").alias("claims"))


def fit_factors(
    sales: np.ndarray, claims: np.ndarray, labels: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 100_000
) -> list[np.ndarray]:
    """A factor for each label, so that sales times factors add up to the claims of every label.

    ``labels`` holds, per kind of label, its number in each row.  The factors
    of one kind are set in turn to what the others leave over.  Where some
    combinations were never sold, the sums may be met only in the limit; then
    the error shrinks with the number of rounds, to about 1 in ``rounds``.
    """
    wanted = [np.bincount(kind, claims) for kind in labels]
    factors = [np.ones(len(sums)) for sums in wanted]
    for _ in range(rounds):
        for i, kind in enumerate(labels):
            others = prod((factors[j][other] for j, other in enumerate(labels) if j != i), start=sales)
            reached = np.bincount(kind, others)
            factors[i] = np.divide(wanted[i], reached, out=np.zeros(len(reached)), where=reached > 0)
        fitted = prod((f[kind] for f, kind in zip(factors, labels)), start=sales)
        off = [np.abs(np.bincount(kind, fitted) - sums) / np.maximum(sums, 1) for kind, sums in zip(labels, wanted)]
        if max((o.max(initial=0) for o in off), default=0) <= tolerance:
            break
    return factors


def tariff_of(counts: DataFrame) -> DataFrame:
    """(``rated_by``, ``label``, ``factor``) rows of the tariff that fits ``claim_counts``.

    Only the counts reach the driver, one row for each combination of three
    labels, however many sales there are.
    """
    cells = counts.toPandas()
    coded = [cells[c].astype(object).where(cells[c].notna(), None) for c in RATED_BY]
    names = [list(dict.fromkeys(c)) for c in coded]
    labels = [np.array([known.index(v) for v in c], dtype=int) for known, c in zip(names, coded)]
    factors = fit_factors(cells["sales"].to_numpy(float), cells["claims"].to_numpy(float), labels)
    rows = [(c, label, float(f)) for c, known, fitted in zip(RATED_BY, names, factors) for label, f in zip(known, fitted)]
    return counts.sparkSession.createDataFrame(rows, TARIFF)


def expected_claims(counts: DataFrame, tariff: DataFrame) -> DataFrame:
    """``counts`` with the claims that the tariff expects; a label without a factor gives NULL."""
    rated = counts
    for c in RATED_BY:
        factors = tariff.where(F.col("rated_by") == c).select(F.col("label").alias(c), F.col("factor").alias(f"_{c}"))
        rated = attach_by_key(rated, factors, [c], null_safe=True)
    expected = prod((F.col(f"_{c}") for c in RATED_BY), start=F.col("sales"))
    return rated.select(*RATED_BY, "sales", "claims", expected.alias("expected_claims"))


def claim_frequency_rating(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Expected claims per product line, age group and channel; the tariff is written to ``<out>/tariff``."""
    out = (out or new_work_dir(spark, "rating")).rstrip("/")
    counts = checkpoint_table(claim_counts(distinct_sales(policy_sales(spark, root)), policy_plans(spark, root)))
    return expected_claims(counts, replace_table(tariff_of(counts), f"{out}/tariff"))
