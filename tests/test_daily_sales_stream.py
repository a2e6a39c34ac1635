import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from claimlake.streaming import daily_sales as ds

SCHEMA = "file_name string, line_no int, received_at timestamp, payload string"
START = datetime(2024, 3, 1, 22, tzinfo=timezone.utc)


def _deliveries():
    """Made-up deliveries, one every 9 hours, some of them repeated up to seven days later."""
    arrivals = []
    for k in range(40):
        at = START + timedelta(hours=9 * k)
        payloads = [json.dumps({"policy_id": p, "sale": {"final_premium_amt": a}}) for p, a in (("A", k), (None, 5), ("B", None))]
        payloads += ["", "{cut", json.dumps([{"policy_id": "A"}, {"policy_id": "a "}])]
        lines = [(f"f{k}", n, payload) for n, payload in enumerate(payloads)]
        arrivals.append((at, [*lines, lines[0]]))
        if k % 3 == 0:
            arrivals.append((at + timedelta(days=(k % 4) * 7 / 3), lines))
    return sorted(arrivals, key=lambda a: a[0])


def _expected(arrivals):
    seen, days = set(), defaultdict(lambda: [0, 0])
    for at, lines in arrivals:
        for name, number, payload in lines:
            if (name, number) in seen or not payload.endswith(("}", "]")):
                continue
            seen.add((name, number))
            records = json.loads(payload)
            for record in records if isinstance(records, list) else [records]:
                figures = days[at.date(), record["policy_id"]]
                figures[0] += 1
                figures[1] += record.get("sale", {}).get("final_premium_amt") or 0
    return {(*key, *figures) for key, figures in days.items()}


def _land(spark, arrivals, folder, name, modified):
    rows = [(file, number, at, payload) for at, lines in arrivals for file, number, payload in lines]
    path = f"{folder}/{name}.parquet"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    os.rename(f"{folder}-{name}/{part}", path)
    # File streams read files in the order of their modification.
    os.utime(path, (modified, modified))


@pytest.mark.parametrize("batches", [1, 4])
def test_days_equal_a_count_of_first_arrivals_across_restarts(spark, tmp_path, batches):
    arrivals, src, out = _deliveries(), tmp_path / "src", str(tmp_path / "out")
    src.mkdir()
    size = -(-len(arrivals) // batches)
    closed, remembered = set(), []
    for k in range(batches):
        _land(spark, arrivals[k * size : (k + 1) * size], str(src), f"part-{k}", 1_700_000_000 + k)
        now = set(map(tuple, ds.stream_daily_sales(spark, str(src), out, max_files_per_trigger=1).collect()))
        assert closed <= now and len({row[:2] for row in now}) == len(now)
        closed = now
        remembered.append(ds.remembered(spark, out, k)[0].count())
    # Nothing new has arrived, but the feed is known to have ended.
    got = ds.stream_daily_sales(spark, str(src), out, feed_ended=True).collect()
    assert set(map(tuple, got)) == _expected(arrivals) and len(got) == len(_expected(arrivals))
    assert spark.read.parquet(f"{out}/late").count() == 0
    # Six lines every nine hours: what is remembered covers seven days, however long the stream runs.
    assert max(remembered) <= 6 * (7 * 24 // 9 + 1)


def test_replayed_batch_and_late_lines_leave_written_days_alone(spark, tmp_path):
    out, handle = str(tmp_path), ds.daily_sales_handler(str(tmp_path))
    line = json.dumps({"policy_id": "A"})

    def batch(*rows):
        return spark.createDataFrame([(f, 1, at and START + timedelta(days=at - 1), line) for f, at in rows], SCHEMA)

    handle(batch(("a", 1), ("b", 2)), 0)
    for _ in range(2):
        handle(batch(("c", 2), ("d", 4), ("late", 1), ("no time", None)), 1)
    handle(batch().limit(0), 2)
    days = spark.read.parquet(f"{out}/days").orderBy("arrival_date")
    assert [(r["arrival_date"].day, r["sales"]) for r in days.collect()] == [(1, 1), (2, 2)]
    assert spark.read.parquet(f"{out}/late").count() == 2
    assert [r["arrival_date"].day for r in ds.remembered(spark, out, 2)[1].collect()] == [4]
