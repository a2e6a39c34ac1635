import datetime as dt
from claimlake.sources.feed import with_line_checks

# Feed lines made up for the test, one per fault or accepted variation.
_OK = '{"customer_code": 1, "age": 30, "policy_id": "P1", "sale": {"sale_id": 7, "sale_date": "2023-01-02"}, "claims": [1, 2]}'
LINES = [
    ("ok", _OK, None, 1),
    ("blank_empty", "", "blank", 0),
    ("blank_spaces", "   ", "blank", 0),
    ("not_json", "nonsense", "not_json", 0),
    ("cut_off", '{"customer_code": 1, "age": 3', "not_json", 0),
    ("array_of_two", f"[{_OK}, {_OK}]", None, 2),
    ("text_in_number", '{"customer_code": "50000123", "age": 2}', "type_mismatch", 1),
    ("word_in_number", '{"age": "forty"}', "type_mismatch", 1),
    ("fraction", '{"base_premium_amt": 1.5}', "type_mismatch", 1),
    ("int_overflow", '{"base_coverage_amt": 3000000000}', "type_mismatch", 1),
    ("text_in_claims", '{"claims": [1, "x"]}', "type_mismatch", 1),
    ("bad_leaf", '{"sale": {"sale_id": 5, "final_premium_amt": 2.5}}', "type_mismatch", 1),
    ("struct_not_object", '{"revenue": 5}', "type_mismatch", 1),
    ("wrong_case_key", '{"Policy_ID": "P1", "age": 3}', None, 1),
    ("unknown_key", '{"extra": "x", "age": 3}', None, 1),
    ("number_in_text", '{"city": 12, "age": 3}', None, 1),
    ("null_value", '{"age": null, "claims": [null, 3]}', None, 1),
]


def _feed(spark):
    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [(f"inbound/{name}.json", i + 1, t, payload) for i, (name, payload, _, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, payload string")


def test_text_after_a_record_is_not_json(spark):
    # Lines made up for this test.
    bad = ['{"age": 3} trailing words', '{"age": 3}{"age": 4}', "{'age': 3}", '{"age": 3}] [', '{"age": 3}, {"age": 4}']
    good = ['{"age": 3}', '  [{"age": 3}, {"age": 4}] ', "{}"]
    rows = spark.createDataFrame([(x,) for x in bad + good], "payload string")
    reasons = {r["payload"]: r["reason"] for r in with_line_checks(rows).collect()}
    assert [reasons[x] for x in bad] == ["not_json"] * len(bad)
    assert [reasons[x] for x in good] == [None] * len(good)
