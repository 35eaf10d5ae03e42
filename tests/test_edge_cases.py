"""NULL, NaN, tolerance and window-edge behaviour of the rules and features."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.functions.parsing import blank_missing_tokens
from rowgate.operators.contract import coerce_bets
from rowgate.operators.features import customer_features
from rowgate.operators.report import validation_report
from rowgate.operators.rules import annotate_with_flags, feature_window
from tests.bets import csv_rows, text_frame

# Made-up bets, one odd case per row; `note` says what the row shows.
EDGES = """
bet_id,customer_id,bet_datetime,bet_num,betting_amount,price,category,stake_type,bet_result,payout,house_return,want_reasons,note
,c1,2024-01-01,1,10,2,sports,cash,no-return,0,10,duplicate_bet_id,NULL ids equal each other
abc,c1,2024-01-02,2,10,2,sports,cash,no-return,0,10,duplicate_bet_id,unparsable id is NULL
3,,2024-01-03,1,10,2,sports,cash,no-return,0,10,,NULL customer is valid
4,NA,2024-01-04,1,10,2,sports,cash,no-return,0,10,,NA token is NULL so the pair rule is skipped
5,c2,2024-01-05,0,10,2,sports,cash,no-return,0,10,bet_num_not_positive_integer,zero
6,c2,2024-01-06,0,10,2,sports,cash,no-return,0,10,bet_num_not_positive_integer,repeated bad number skips the pair rule
7,c2,2024-01-07,1.5,10,2,sports,cash,no-return,0,10,bet_num_not_positive_integer,fraction
8,c2,2024-01-08,1.0000005,10,2,sports,cash,no-return,0,10,,just above an integer passes
9,c2,2024-01-09,1.9999995,10,2,sports,cash,no-return,0,10,bet_num_not_positive_integer,just below fails
10,c2,2024-01-10,0.0000005,10,2,sports,cash,no-return,0,10,,in the health window only
11,c2,2024-01-11,20.0000005,10,2,sports,cash,no-return,0,10,,in neither window
12,c3,2024-01-12,1,NaN,2,sports,cash,no-return,0,10,betting_amount_not_gt_0,NaN stake skips the formulas
13,c3,2024-01-13,2,10,,sports,cash,no-return,99,10,price_not_gt_1,NULL price hides a wrong payout
14,c3,2024-01-14,3,10,2,sports,cash,no-return,,10,payout_mismatch,NULL actual is a mismatch
15,c3,2024-01-15,4,10,2,Sports,cash,no-return,0,10,invalid_category,case matters
16,c3,2024-01-16,5,10,2,sports,cash,no-return,0.0000005,10,,inside tolerance
17,c3,2024-01-17,6,10,2,sports,cash,no-return,0.000002,10,payout_mismatch,outside tolerance
18,c4,2024-01-18,1,inf,2,sports,cash,no-return,0,inf,,infinity equals infinity
19,c5,2024-01-19,1,-5,2,sports,cash,no-return,0,-5,betting_amount_not_gt_0,formulas still apply
20,c5,2024-01-20,21,10,2,sports,cash,no-return,0,10,,valid but outside the window
21,c3,2023-12-31,7,10,2,racing,bonus,no-return,0,0,,lost bonus bet dated before bet 5
22,c3,2024-01-22,20,10,2,sports,cash,no-return,0,10,duplicate_bet_id,twin lies outside the window
22.0,c6,2024-01-23,50,10,2,sports,cash,no-return,0,10,duplicate_bet_id,ids compare as numbers
24,c7,2024-01-24,1,10d,2,sports,cash,no-return,0,10,betting_amount_not_gt_0,Java literal is not a number
25,c7,,,,,,,,,,"invalid_bet_datetime,bet_num_not_positive_integer,betting_amount_not_gt_0,price_not_gt_1,invalid_category,invalid_stake_type,invalid_bet_result",all NULL
"""


@pytest.fixture(scope="module")
def annotated(spark):
    rows = csv_rows(EDGES)
    cols = list(betting.BET_COLUMNS) + ["want_reasons", "note"]
    raw = text_frame(spark, rows, cols)
    raw = raw.select(
        *[blank_missing_tokens(F.col(c)).alias(c) for c in betting.BET_COLUMNS], "want_reasons", "note"
    )
    return annotate_with_flags(coerce_bets(raw, keep=("want_reasons", "note"))).cache()


def test_reasons(annotated):
    for r in annotated.collect():
        assert r["invalid_reasons"] == (r["want_reasons"] or ""), r["note"]
        assert r["is_valid"] == (r["invalid_reasons"] == "")


def test_features(annotated):
    feats = {r["customer_id"]: r for r in customer_features(feature_window(annotated)).collect()}
    assert set(feats) == {"c2", "c3", "c4", None}
    assert feats["c2"]["bets_used"] == 1 and feats["c2"]["first_bet_datetime"] == datetime(2024, 1, 8)
    assert feats["c3"]["bets_used"] == 2 and feats["c3"]["first_bet_datetime"] == datetime(2024, 1, 16)
    assert feats["c4"]["total_betting_amount"] == float("inf")
    assert feats[None]["bets_used"] == 2 and feats[None]["first_bet_datetime"] == datetime(2024, 1, 3)
    assert all(f["twentieth_bet_datetime"] is None for f in feats.values())


def test_empty_input_gives_zero_report(spark):
    empty = text_frame(spark, [], list(betting.BET_COLUMNS))
    row = validation_report(annotate_with_flags(coerce_bets(empty))).first().asDict()
    assert row.pop("window_definition") == betting.window_definition()
    assert row.pop("pct_invalid_bets_in_first_20_window") == 0.0
    assert set(row.values()) == {0}


def test_one_null_id_is_valid(spark):
    rows = [{"bet_id": None, "customer_id": "x", "bet_datetime": "2024-01-01", "bet_num": "1",
             "betting_amount": "1", "price": "2", "category": "sports", "stake_type": "cash",
             "bet_result": "no-return", "payout": "0", "house_return": "1"}]
    a = annotate_with_flags(coerce_bets(text_frame(spark, rows))).first()
    assert a["is_valid"]


def test_parsers(spark):
    cases = [
        ("22", 22), ("22.0", 22), ("-7", -7), ("2.5", None), ("1e3", 1000), ("bad-id", None),
        ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), ("", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    from rowgate.functions.parsing import parse_bigint, parse_double, parse_timestamp

    got = [r[0] for r in df.select(parse_bigint("t")).collect()]
    assert got == [w for _, w in cases]
    nums = ["1.5", ".5", "5.", "-1e-3", "inf", "-Infinity", "NaN", "10d", "1,250.00", " 12", "EVS", "0x1p3"]
    want = [1.5, 0.5, 5.0, -0.001, float("inf"), float("-inf"), None, None, None, None, None, None]
    df = spark.createDataFrame([(c,) for c in nums], "t string")
    assert [r[0] for r in df.select(parse_double("t")).collect()] == want
    times = ["2024-01-04 16:04:46.923000+10:00", "2024-01-04T16:04:46.923", "2024-01-01",
             "0000-00-00 00:00:00", "2024-02-30", "01/03/2024 23:11", "2024-01-01 10:00",
             "2024-01-01 10:00:00.1234567", "TBC"]
    want = [datetime(2024, 1, 4, 16, 4, 46, 923000), datetime(2024, 1, 4, 16, 4, 46, 923000),
            datetime(2024, 1, 1), None, None, None, None, datetime(2024, 1, 1, 10, 0, 0, 123456), None]
    df = spark.createDataFrame([(c,) for c in times], "t string")
    assert [r[0] for r in df.select(parse_timestamp("t")).collect()] == want
