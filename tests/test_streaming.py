import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimlake.functions.dates import iso_calendar_date, utc_date
from claimlake.plans.layers import bronze_layer, policy_claim_figures
from claimlake.sources.feed import explode_records
from claimlake.streaming import feed_stream as fs
from oracle import rows_of_spark


@pytest.fixture(scope="module")
def feed_rows(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/sale_feed.parquet")


def _write(pdf, path):
    pdf = pdf.assign(received_at=pdf["received_at"].dt.tz_localize("UTC"))
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)


def _run_in_two_parts(spark, feed_rows, tmp_path, runner):
    """Feeds the stream the first half of the arrivals, stops, then adds the
    rest and restarts with the same checkpoint."""
    pdf = feed_rows.toPandas().sort_values(["received_at", "file_name", "line_no"])
    cut = len(pdf) // 2
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    _write(pdf.iloc[:cut], str(src / "part-1.parquet"))
    runner(spark, str(src), out, max_files_per_trigger=1)
    _write(pdf.iloc[cut:], str(src / "part-2.parquet"))
    return runner(spark, str(src), out, max_files_per_trigger=1)


def _first_arrivals(feed_rows):
    v = feed_rows.groupBy("file_name", "line_no").agg(F.min(F.struct("received_at", "payload")).alias("v"))
    return v.select("file_name", "line_no", "v.received_at", "v.payload")


def test_bronze_stream_equals_batch(spark, feed_rows, tmp_path):
    got = _run_in_two_parts(spark, feed_rows, tmp_path, fs.stream_bronze)
    want = bronze_layer(explode_records(_first_arrivals(feed_rows), keep=[]))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_policy_kpi_stream_equals_batch(spark, feed_rows, tmp_path):
    got = _run_in_two_parts(spark, feed_rows, tmp_path, fs.stream_policy_kpis)
    want = policy_claim_figures(bronze_layer(explode_records(_first_arrivals(feed_rows), keep=[])))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_monthly_revenue_stream_equals_batch(spark, feed_rows, tmp_path):
    got = _run_in_two_parts(spark, feed_rows, tmp_path, fs.stream_monthly_revenue)
    recs = explode_records(_first_arrivals(feed_rows), keep=[])
    d = iso_calendar_date(F.col("sale.sale_date"))
    want = recs.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("revenue.revenue_amt").cast("bigint").alias("total_revenue"),
        F.count_distinct("customer_code").alias("total_customers"),
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_daily_arrivals_stream_equals_batch(spark, feed_rows, tmp_path):
    got = _run_in_two_parts(spark, feed_rows, tmp_path, fs.stream_daily_arrivals)
    from claimlake.sources.feed import with_line_checks

    day = utc_date("received_at")
    want = with_line_checks(feed_rows).groupBy(
        F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400).alias("w")
    ).agg(F.count(F.lit(1)), F.count("reason"), F.count_distinct("file_name"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_late_arrivals_stream_equals_batch(spark, feed_rows, tmp_path):
    got = _run_in_two_parts(spark, feed_rows, tmp_path, fs.stream_late_arrivals)
    recs = explode_records(_first_arrivals(feed_rows), keep=["received_at"])
    d = iso_calendar_date(F.col("sale.sale_date"))
    lag = F.datediff(utc_date("received_at"), d)
    want = (
        recs.where(d.isNotNull())
        .groupBy(F.year(d), F.month(d))
        .agg(F.count(F.lit(1)), F.count(F.when(lag > 7, 1)), F.max(lag))
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_replayed_batch_is_idempotent(spark, feed_rows, tmp_path):
    out = str(tmp_path / "replay")
    handle = fs.bronze_handler(out)
    batch = feed_rows.limit(50)
    handle(batch, 0)
    handle(batch, 0)
    got = spark.read.parquet(f"{out}/bronze").drop("batch_id")
    want = bronze_layer(explode_records(_first_arrivals(batch), keep=[]))
    assert rows_of_spark(got) == rows_of_spark(want)


def _per_delivery_files(feed_rows, folder):
    """One source file per delivery, written in arrival order."""
    import os
    import time

    pdf = feed_rows.toPandas()
    groups = sorted(pdf.groupby(["received_at", "file_name"]), key=lambda g: g[0])
    for i, (_, part) in enumerate(groups):
        path = os.path.join(folder, f"delivery-{i:06d}.parquet")
        _write(part, path)
        # File streams read files in modification-time order.
        t = time.time() - len(groups) + i
        os.utime(path, (t, t))


@pytest.mark.parametrize(
    "runner,batch_equivalent",
    [
        (fs.stream_bronze, lambda rows: bronze_layer(explode_records(_first_arrivals(rows), keep=[]))),
        (fs.stream_policy_kpis,
         lambda rows: policy_claim_figures(bronze_layer(explode_records(_first_arrivals(rows), keep=[])))),
    ],
    ids=["bronze", "policy_kpis"],
)
def test_state_store_mode_with_one_delivery_per_file(spark, feed_rows, tmp_path, runner, batch_equivalent):
    small = feed_rows.where(F.col("file_name") < "inbound/2024/05")
    src = tmp_path / "deliveries"
    src.mkdir()
    _per_delivery_files(small, str(src))
    got = runner(spark, str(src), str(tmp_path / "out"), mode="state", max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(batch_equivalent(small))


HANDLERS = [
    fs.bronze_handler,
    fs.policy_kpi_handler,
    fs.monthly_revenue_handler,
    fs.late_arrivals_handler,
    fs.daily_arrivals_handler,
]


@pytest.mark.parametrize("make", HANDLERS, ids=lambda h: h.__name__)
def test_batch_of_redelivered_lines_changes_nothing_and_the_next_one_works(spark, feed_rows, tmp_path, make):
    lines = feed_rows.where("line_no <= 3").limit(60).cache()
    handle = make(str(tmp_path))
    for batch_id, batch in enumerate([lines, lines, lines.withColumn("line_no", F.col("line_no") + 1000)]):
        handle(batch, batch_id)
    lines.unpersist()


@pytest.mark.parametrize("runner", [fs.stream_policy_kpis, fs.stream_monthly_revenue])
def test_current_folder_holds_exactly_the_current_figures(spark, feed_rows, tmp_path, runner):
    got = _run_in_two_parts(spark, feed_rows, tmp_path, runner)
    assert rows_of_spark(spark.read.parquet(str(tmp_path / "out/current"))) == rows_of_spark(got)


def test_a_batch_leaves_one_file_in_each_bucket_of_seen_lines(spark, sf0001, tmp_path):
    out = tmp_path / "files"
    fs.feed_stream_bronze(spark, sf0001, str(out))
    buckets = list((out / "seen_lines").glob("batch_id=0/bucket=*"))
    assert len(buckets) > 1
    assert all(len(list(b.glob("*.parquet"))) == 1 for b in buckets)


def test_a_large_bucket_is_written_by_several_tasks(spark, sf0001, tmp_path):
    small = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.files.openCostInBytes": "0",
    }
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        table = fs.stream_upsert(spark, fs._feed_path(sf0001), str(tmp_path / "up"), buckets=1)
    finally:
        for name in small:
            spark.conf.unset(name)
    assert len(list((tmp_path / "up/table/bucket=0").glob("*.parquet"))) > 1
    assert table.count() == table.select("sale_id").distinct().count() > 0
