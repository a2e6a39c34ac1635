import datetime as dt
import random

from claimlake.operators.sequence import sequence_within_groups


def test_sequence_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    sale = 0
    # Customer 1 holds far more rows than all others together.
    for cust, n in [(1, 3000), (2, 5), (3, 1), (4, 40)]:
        for _ in range(n):
            sale += 1
            rows.append((cust, sale, dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(900))))
    df = spark.createDataFrame(rows, "customer_code long, sale_id long, d date")
    ranged = sequence_within_groups(
        df, "customer_code", ["d", "sale_id"], carry="d", num_partitions=16, max_window_rows=100
    )
    windowed = sequence_within_groups(df, "customer_code", ["d", "sale_id"], carry="d")
    got = {(r.customer_code, r.sale_id): (r.seq, r.prev) for r in ranged.collect()}
    assert got == {(r.customer_code, r.sale_id): (r.seq, r.prev) for r in windowed.collect()}
    want = {}
    for cust in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == cust), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(mine):
            want[(cust, r[1])] = (i + 1, mine[i - 1][2] if i else None)
    assert got == want
