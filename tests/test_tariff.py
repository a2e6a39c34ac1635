from collections import Counter

import numpy as np
import pytest

from claimlake.plans import tariff
from oracle import duck

COUNTS_SQL = """SELECT coalesce(p.product_line, 'unknown'), age_group, lower(trim(acquisition_channel)), count(*), sum(len(claims))
FROM (SELECT DISTINCT * FROM policy_sales WHERE claims IS NOT NULL) s
LEFT JOIN policy_plans p ON p.policy_id = upper(trim(s.policy_id)) GROUP BY ALL"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_expected_claims_meet_the_claims_of_every_label(spark, data_dir, tmp_path, sf):
    root = f"{data_dir}/{sf}"
    rows = [tuple(r) for r in tariff.claim_frequency_rating(spark, root, str(tmp_path)).collect()]
    assert Counter(r[:5] for r in rows) == Counter(duck(root).execute(COUNTS_SQL).fetchall())
    for i in range(3):
        claims, expected = Counter(), Counter()
        for r in rows:
            claims[r[i]] += r[4]
            expected[r[i]] += r[5]
        assert expected == pytest.approx(claims, rel=1e-4)
    # What is expected is the sales times one written factor per label.
    factor = {(r.rated_by, r.label): r.factor for r in spark.read.parquet(f"{tmp_path}/tariff").collect()}
    for r in rows:
        assert r[5] == pytest.approx(r[3] * np.prod([factor[c, label] for c, label in zip(tariff.RATED_BY, r)]))


def _fitted(sales, claims, labels):
    factors = tariff.fit_factors(np.array(sales, float), np.array(claims, float), [np.array(k) for k in labels])
    return np.array(sales) * np.prod([f[k] for f, k in zip(factors, labels)], axis=0)


def test_known_factors_are_found_again():
    labels = np.array([(a, b, c) for a in range(3) for b in range(4) for c in range(2)]).T
    sales = 10 + np.arange(24) * 7 % 13
    claims = sales * np.array([0.1, 0.4, 0.9])[labels[0]] * np.array([1, 2, 0, 3])[labels[1]] * np.array([1, 0.5])[labels[2]]
    assert _fitted(sales, claims, labels) == pytest.approx(claims)


def test_limit_where_no_factors_meet_the_sums():
    # The second line was never sold to the first group, so the middle row can only tend to 0.
    assert _fitted([1, 1, 1], [1, 0, 1], [[0, 0, 1], [0, 1, 1], [0, 0, 0]]) == pytest.approx([1, 0, 1], abs=1e-4)


def test_no_sales(spark):
    schema = "product_line string, age_group string, acquisition_channel string, sales long, claims long"
    none = spark.createDataFrame([], schema)
    assert tariff.expected_claims(none, tariff.tariff_of(none)).count() == 0
