from itertools import product

import pytest

from claimlake.plans.linkage import DIFFERENT, EQUAL, NEAR, compared_pairs, fit_link_model, link_persons

KNOWN = "customer_code long, pan_number string, aadhaar_number string"
RECORDS = "record string, pan_number string, aadhaar_number string"


def _variants(text):
    return {text} | {text[:i] + text[i + 1:] for i in range(len(text))}


def _agreement(a, b):
    if a is None or b is None:
        return DIFFERENT
    return EQUAL if a == b else NEAR if _variants(a) & _variants(b) else DIFFERENT


def _pairs(spark, incoming, known, **options):
    schema = "id long, pan_number string, aadhaar_number string"
    found = compared_pairs(spark.createDataFrame(incoming, schema), spark.createDataFrame(known, schema), **options)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_all_pairs_that_agree_somewhere_are_compared(spark):
    # Made-up short identifiers, so that many are one typing error apart.
    texts = ["".join(t) for t in product("AB", repeat=4)]
    incoming = [(i, a, b) for i, (a, b) in enumerate(zip(texts, reversed(texts)))] + [(90, None, "ABBA"), (91, None, None)]
    known = [(i, a + "C", b[1:]) for i, (a, b) in enumerate(zip(texts, texts))] + [(90, "ABAB", None)]
    want = {
        (i, k, _agreement(a, c), _agreement(b, d))
        for (i, a, b), (k, c, d) in product(incoming, known)
        if _agreement(a, c) or _agreement(b, d)
    }
    assert _pairs(spark, incoming, known) == want


def test_common_placeholders_meet_on_the_other_identifier_or_on_both(spark):
    # Made-up placeholders: many rows share a tax id, and many share a national id.
    known = [(i, "XXXXX", f"{i:03d}{i:03d}{i:03d}") for i in range(30)] + [(100 + i, f"{i:03d}{i:03d}{i:03d}", "00000") for i in range(30)]
    known.append((500, "XXXXX", "00000"))
    got = _pairs(spark, [(1, "XXXXX", "007007007"), (2, "XXXX", "0000"), (3, "XXXXX", "999999")], known, most_holders=10)
    assert got == {(1, 7, EQUAL, EQUAL), (2, 500, NEAR, NEAR)}


def test_model_learns_the_share_of_true_pairs():
    # 1,000 true pairs among a million, of which nine in ten have an error in the first identifier.
    same = {(NEAR, EQUAL): 900, (EQUAL, EQUAL): 100}
    chance = {(NEAR, DIFFERENT): 50, (DIFFERENT, EQUAL): 20, (DIFFERENT, DIFFERENT): 998_930}
    model = fit_link_model(same | chance)
    assert model.share == pytest.approx(0.001, rel=0.05)
    assert model.probability((NEAR, EQUAL)) > 0.99
    assert model.probability((DIFFERENT, DIFFERENT)) < 0.001


def test_mistyped_records_find_their_customer(spark):
    # Made-up identifiers; every record has one typing error in each.
    people = [(i, f"P{i * 7919 % 100003:05d}Q{i * 31 % 997:03d}", f"{i * 104729 % 999983:06d}{i * 7727 % 999979:06d}") for i in range(1, 201)]
    twin = (900, *people[4][1:])
    records = [(f"r{i}", pan[1] + pan[0] + pan[2:], aadhaar[:3] + aadhaar[4:]) for i, pan, aadhaar in people]
    strangers = [("s1", "ZZZZZZZZZZ", "ABCDEFGHIJKL"), ("s2", None, None), ("s3", "", "x" * 20_000)]
    known = spark.createDataFrame([*people, twin], KNOWN)
    # A repeated record stays repeated.
    incoming = spark.createDataFrame([*records, records[0], *strangers], RECORDS)
    got = sorted((r.record, r.known_customer_code) for r in link_persons(incoming, known).collect())
    want = [(f"r{i}", i) for i, *_ in people] + [("r1", 1), ("s1", None), ("s2", None), ("s3", None)]
    assert got == sorted(want)


def test_empty_tables(spark):
    none, nobody = spark.createDataFrame([], RECORDS), spark.createDataFrame([], KNOWN)
    record = spark.createDataFrame([("r", "ABCDE1234F", "123456789012")], RECORDS)
    assert link_persons(none, nobody).count() == 0
    assert [tuple(r)[-2:] for r in link_persons(record, nobody).collect()] == [(None, None)]
