import json

import pytest

from claimlake.sources.files import read_nested_json, write_csv


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_whole_file_array_reads_one_row_per_element(spark, tmp_path):
    recs = [{"customer_code": 1, "claims": [1, 2]}, {"customer_code": 2, "claims": []}]
    df = read_nested_json(spark, _write(tmp_path / "a.json", json.dumps(recs)))
    assert sorted(r.customer_code for r in df.collect()) == [1, 2]


def test_json_lines(spark, tmp_path):
    text = "\n".join(json.dumps({"customer_code": i}) for i in range(5))
    df = read_nested_json(spark, _write(tmp_path / "l.json", text), multiline=False)
    assert df.count() == 5


def test_bad_values_become_null_and_siblings_stay(spark, tmp_path):
    rec = {"customer_code": 7, "age": "2", "base_premium_amt": 1.5, "base_coverage_amt": 3000000000,
           "city": 12, "sale": {"sale_id": 3, "final_premium_amt": "x"}, "claims": [1, "z"], "Policy_ID": "P"}
    row = read_nested_json(spark, _write(tmp_path / "b.json", json.dumps([rec]))).first()
    assert row.customer_code == 7 and row.age is None and row.base_premium_amt is None
    assert row.base_coverage_amt is None and row.city == "12" and row.policy_id is None
    assert row.sale.sale_id == 3 and row.sale.final_premium_amt is None
    assert row.claims is None


def test_failfast_raises(spark, tmp_path):
    path = _write(tmp_path / "f.json", json.dumps([{"age": "old"}]))
    with pytest.raises(Exception):
        read_nested_json(spark, path, mode="FAILFAST").collect()


def test_csv_round_trip_with_exact_options(spark, tmp_path):
    df = spark.createDataFrame([(" 7",), ("",), (None,), ('a"b,c',)], "v string")
    opts = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N", "escape": '"'}
    write_csv(df, str(tmp_path / "c"), **opts)
    back = spark.read.schema("v string").option("header", True)
    for k, v in opts.items():
        back = back.option(k, v)
    got = sorted((r.v for r in back.csv(str(tmp_path / "c")).collect()), key=lambda v: (v is None, v))
    assert got == sorted([" 7", "", None, 'a"b,c'], key=lambda v: (v is None, v))


def test_json_input_gives_the_same_bronze(spark, data_dir, tmp_path):
    from claimlake.plans.layers import bronze_layer
    from oracle import rows_of_spark

    sales = spark.read.parquet(f"{data_dir}/odd/policy_sales.parquet")
    # One JSON document holding an array of every record, as files are delivered.
    records = [json.loads(line) for line in sales.toJSON().collect()]
    path = _write(tmp_path / "sales.json", json.dumps(records))
    from_json = read_nested_json(spark, path)
    assert rows_of_spark(bronze_layer(from_json)) == rows_of_spark(bronze_layer(sales))


def test_truncated_whole_file_gives_one_empty_record(spark, tmp_path):
    # A made-up file cut off in the middle of its second record.
    text = json.dumps([{"customer_code": 1}, {"customer_code": 2}])[:-8]
    rows = read_nested_json(spark, _write(tmp_path / "t.json", text)).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])
