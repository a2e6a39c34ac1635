"""Small hand-built sale records covering the edge cases of the layers.

All values are made up for the tests.  In order: a plain sale, a repeated
claim, a NULL claim, a negative age, an exact copy, an empty claims array, a
NULL claims array, and a record with NULL keys and NULL structs.
"""

from claimlake.schema import SALE_RECORD


def _rec(customer_code=None, age=None, age_group=None, city=None, channel=None, policy_id=None,
         cov=None, prem=None, sale=None, revenue=None, claims=None, date=None, day=None,
         month=None, year=None, day_type=None, pii=None):
    return (customer_code, age, age_group, city, channel, policy_id, cov, prem, sale, revenue,
            claims, date, day, month, year, day_type, pii)


GOLDEN_RECORDS = [
    _rec(1, 30, "25-40", "North", "web", "P1", 50000, 90,
         (1, "2023-02-10", 100, "online"), (1, "2023-02-10", 100), [10, 20],
         "2023-02-10", 10, 2, 2023, "weekday", ("abc", "")),
    _rec(2, 45, "41-60", "South", "agent", "P1", sale=(2, "2023-02-20", None, None),
         revenue=(None, None, 200), claims=[30, 30]),
    _rec(1, 30, "25-40", "North", "web", "P2", sale=(3, "2023-03-05", None, None),
         revenue=(None, None, 300), claims=[5, None, 25]),
    _rec(3, -7, "18-24", None, "web", "P2", sale=(4, "2023-03-15", None, None),
         revenue=(None, None, 400), claims=[15]),
    _rec(3, -7, "18-24", None, "web", "P2", sale=(4, "2023-03-15", None, None),
         revenue=(None, None, 400), claims=[15]),
    _rec(4, policy_id="P1", sale=(5, "2023-03-20", None, None), revenue=(None, None, 500), claims=[]),
    _rec(5, policy_id="P3", sale=(6, "2023-02-25", None, None), revenue=(None, None, 600), claims=None),
    _rec(city="East", claims=[40]),
]


def golden_sales(spark):
    return spark.createDataFrame(GOLDEN_RECORDS, SALE_RECORD)
