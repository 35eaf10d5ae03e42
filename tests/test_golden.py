"""Golden cases: a dirty table that trips every rule, and the window boundary."""

import json
import math
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.contract import MissingColumnsError, coerce_bets
from rowgate.operators.features import customer_features
from rowgate.operators.report import report_row_to_dict, validation_report
from rowgate.operators.rules import annotate_with_flags, feature_window, quarantine_rows, valid_rows
from rowgate.plans import jobs
from rowgate.sources.sinks import latest_run, quarantine_schema, read_csv
from tests.bets import csv_rows, text_frame

# Bets invented for this test: two sound ones, and at least one for every rule.
DIRTY = """
bet_id,customer_id,bet_datetime,bet_num,betting_amount,price,category,stake_type,bet_result,payout,house_return,want_payout,want_return,want_reasons
11,north,2024-03-01 08:00:00,1,8,2.5,racing,cash,return,20,-12,20,-12,
12,north,2024-03-02 08:00:00,2,4,3,racing,bonus,return,8,-8,8,-8,
13,north,,3,6,2,sports,cash,no-return,0,6,0,6,invalid_bet_datetime
14,north,2024-03-04 08:00:00,-1,6,2,sports,cash,no-return,0,6,0,6,bet_num_not_positive_integer
15,south,2024-03-01 09:00:00,1,-3,2,sports,cash,no-return,0,-3,0,-3,betting_amount_not_gt_0
16,south,2024-03-02 09:00:00,2,5,0.5,tennis,cash,no-return,0,5,0,5,"price_not_gt_1,invalid_category"
17,south,2024-03-03 09:00:00,3,5,4,sports,points,no-return,9,9,0,,invalid_stake_type
18,south,2024-03-04 09:00:00,4,5,4,sports,cash,void,9,9,,,invalid_bet_result
19,west,2024-03-01 10:00:00,7,10,1.5,racing,cash,return,16,-6,15,-5,"duplicate_customer_bet_num,payout_mismatch,house_return_mismatch"
20,west,2024-03-02 10:00:00,7,10,1.5,racing,cash,return,15,-5,15,-5,duplicate_customer_bet_num
21,east,2024-03-01 11:00:00,25,2,2,sports,cash,no-return,0,2,0,2,duplicate_bet_id
21,north,2024-03-09 08:00:00,9,2,2,sports,cash,no-return,0,2,0,2,duplicate_bet_id
"""

DIRTY_REPORT = {
    "total_bets_input": 12,
    "total_valid_bets": 2,
    "total_invalid_bets": 10,
    "unique_customers_input": 4,
    "unique_customers_with_valid_bets": 1,
    "users_removed_all_bets_invalid": 3,
    "invalid_by_rule": {
        "duplicate_bet_id": 2,
        "invalid_bet_datetime": 1,
        "bet_num_not_positive_integer": 1,
        "duplicate_customer_bet_num": 2,
        "betting_amount_not_gt_0": 1,
        "price_not_gt_1": 1,
        "invalid_category": 1,
        "invalid_stake_type": 1,
        "invalid_bet_result": 1,
        "payout_mismatch": 1,
        "house_return_mismatch": 1,
    },
    "first_20_window_health": {
        "window_definition": "raw bet_num between 1 and 20 inclusive",
        "users_with_at_least_1_invalid_bet_in_first_20": 3,
        "total_bets_in_first_20_window": 10,
        "invalid_bets_in_first_20_window": 8,
        "pct_invalid_bets_in_first_20_window": 8 / 10,
        "users_with_invalid_first_bet": 1,
    },
}


@pytest.fixture(scope="module")
def dirty(spark):
    rows = csv_rows(DIRTY)
    cols = list(betting.BET_COLUMNS) + ["want_payout", "want_return", "want_reasons"]
    return text_frame(spark, rows, cols)


def test_report_matches_golden(dirty):
    annotated = annotate_with_flags(coerce_bets(dirty))
    report = report_row_to_dict(validation_report(annotated).first())
    assert report == DIRTY_REPORT


def test_every_row_has_expected_reasons_and_values(dirty):
    annotated = annotate_with_flags(coerce_bets(dirty, keep=("want_payout", "want_return", "want_reasons")))
    for r in annotated.collect():
        assert r["invalid_reasons"] == (r["want_reasons"] or ""), r["bet_id"]
        for got, want in ((r["expected_payout"], r["want_payout"]), (r["expected_house_return"], r["want_return"])):
            if want is None:
                assert got is None
            else:
                assert math.isclose(got, float(want), abs_tol=1e-9)


def test_quarantine_lists_three_reasons_in_order(dirty):
    annotated = annotate_with_flags(coerce_bets(dirty))
    bad = quarantine_rows(annotated)
    assert betting.EXPECTED_PAYOUT in bad.columns and betting.EXPECTED_HOUSE_RETURN in bad.columns
    row = bad.filter(F.col("bet_id") == 19).first()
    assert row["invalid_reasons"].split(",") == [
        "duplicate_customer_bet_num",
        "payout_mismatch",
        "house_return_mismatch",
    ]
    assert valid_rows(annotated).count() == 2


def test_validation_job_writes_all_outputs(spark, dirty, out_dir):
    jobs.validation_job(dirty.limit(1), out_dir)
    report = jobs.validation_job(dirty, out_dir)
    assert report_row_to_dict(report.first()) == DIRTY_REPORT
    out_dir = latest_run(spark, out_dir)
    written = json.loads("".join(r.value for r in spark.read.text(os.path.join(out_dir, "validation_report.json")).collect()))
    assert list(written) == list(DIRTY_REPORT)
    assert written == DIRTY_REPORT
    assert spark.read.parquet(os.path.join(out_dir, "valid_bets.parquet")).count() == 2
    back = read_csv(spark, os.path.join(out_dir, "invalid_bets.csv"), quarantine_schema())
    assert back.count() == 10
    assert set(back.columns) >= {"invalid_reasons", "expected_payout"}


def test_missing_columns_fail_before_work(spark):
    df = text_frame(spark, [{}], [c for c in betting.BET_COLUMNS if c not in ("price", "payout")])
    with pytest.raises(MissingColumnsError, match="Missing required columns: price, payout"):
        coerce_bets(df)


# Bets invented for this test: one customer's bets at and beyond the edge of the window.
BOUNDARY = """
bet_id,customer_id,bet_datetime,bet_num,betting_amount,price,category,stake_type,bet_result,payout,house_return
31,harbour,2024-05-06 07:30:00,1,12,1.5,racing,cash,no-return,0,12
32,harbour,2024-06-07 07:30:00,20,4,6,sports,cash,return,24,-20
33,harbour,2024-07-08 07:30:00,21,50,2,sports,bonus,return,50,-50
"""


def test_features_use_only_bets_one_to_twenty(spark, out_dir):
    typed = coerce_bets(text_frame(spark, csv_rows(BOUNDARY)))
    valid_path = os.path.join(out_dir, "valid")
    typed.write.parquet(valid_path)
    at = datetime(2024, 2, 1, 12, 0, tzinfo=timezone.utc)
    feats = jobs.feature_job(spark, valid_path, out_dir, generated_at=at).collect()
    assert len(feats) == 1
    f = feats[0]
    assert f["bets_used"] == 2
    assert f["total_betting_amount"] == 16.0
    assert f["first_bet_datetime"] == datetime(2024, 5, 6, 7, 30)
    assert f["twentieth_bet_datetime"] == datetime(2024, 6, 7, 7, 30)
    assert (f["mean_betting_amount"], f["mean_price"]) == (8.0, 3.75)
    assert (f["pct_racing"], f["pct_cash"], f["pct_return"]) == (0.5, 1.0, 0.5)
    assert (f["total_payout"], f["total_house_return"]) == (24.0, -8.0)
    stamp = spark.read.parquet(os.path.join(latest_run(spark, out_dir), "customer_features.parquet")).schema["feature_generated_at"]
    assert stamp.dataType.typeName() == "timestamp"


def test_feature_stamp_is_one_instant(spark):
    typed = coerce_bets(text_frame(spark, csv_rows(BOUNDARY)))
    annotated = annotate_with_flags(typed)
    feats = customer_features(feature_window(annotated))
    assert feats.select("feature_generated_at").distinct().count() == 1


def test_rows_that_arrive_between_two_calls_count(spark, out_dir):
    row = {"bet_id": "5", "customer_id": "north", "bet_num": "1"}
    text_frame(spark, [row]).write.parquet(out_dir + "/feed")
    count = lambda: annotate_with_flags(coerce_bets(spark.read.parquet(out_dir + "/feed"))).filter(
        F.col("invalid_reasons").contains("duplicate_bet_id")
    ).count()
    assert count() == 0
    text_frame(spark, [row]).write.mode("append").parquet(out_dir + "/feed")
    assert count() == 2
