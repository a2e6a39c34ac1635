"""JSON documents made up for this test."""

from claimlake.plans.documents import bronze_from_documents


def test_a_cut_off_document_gives_no_rows_and_is_named(spark, tmp_path):
    record = '{"claims": [5,\n null], "customer_code": 7,\n "sale": {"sale_id": 1}}'
    for name, text in {"a": f"[{record},\n{record}]\n", "b": f"[{record}, {record[:-9]}", "c": record, "d": "[]", "e": ""}.items():
        (tmp_path / f"{name}.json").write_text(text)
    bronze, unreadable = bronze_from_documents(spark, str(tmp_path))
    assert sorted((r["customer_code"], r["sale_id"], r["claim_amount"] or 0) for r in bronze.collect()) == [(7, 1, 0)] * 3 + [(7, 1, 5)] * 3
    assert [r["path"][-6:] for r in unreadable.collect()] == ["b.json"]
