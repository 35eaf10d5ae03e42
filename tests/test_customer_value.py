"""Value after the first bets, weekly losses, win rates by price, and repaired text."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bets import text_frame
from rowgate import betting
from rowgate.operators.calibration import price_calibration
from rowgate.operators.contract import BET_SCHEMA, coerce_bets
from rowgate.operators.customer_value import customer_value_labels, largest_weekly_loss
from rowgate.operators.rules import annotate_with_flags, valid_rows
from rowgate.plans.jobs import repair_job


def _valid(spark, bets):
    """Typed bets invented for the test, from their customer, time, number and other columns."""
    rest = {"betting_amount": 1.0, "price": 2.0, "category": "sports", "stake_type": "cash", "bet_result": "no-return", "payout": 0.0}
    rows = [{**rest, "bet_id": i, "house_return": 1.0, **bet} for i, bet in enumerate(bets)]
    return spark.createDataFrame([tuple(r.get(c) for c in betting.BET_COLUMNS) for r in rows], BET_SCHEMA)


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    return valid_rows(annotate_with_flags(coerce_bets(spark.read.parquet(f"{data_dir}/sf0.001/bet_feed.parquet")))).cache()


def test_later_bets_count_from_the_twentieth_for_ninety_days(spark):
    start = datetime(2024, 1, 1)
    first = [{"customer_id": c, "bet_num": float(n), "bet_datetime": start} for c in ("a", "b", "c") for n in range(1, 21)]
    first = [b for b in first if (b["customer_id"], b["bet_num"]) != ("c", 20.0)]
    later = [
        {"customer_id": "a", "bet_num": n, "bet_datetime": start + after, "betting_amount": 10.0 ** (n - 21)}
        for n, after in ((21.0, timedelta(0)), (22.0, timedelta(days=90)), (23.0, timedelta(days=90, microseconds=-1)), (24.0, -timedelta(days=1)))
    ]
    valid = _valid(spark, first + later + [{"customer_id": "c", "bet_num": 21.0, "bet_datetime": start}])
    columns = ["customer_id", "bets_used", "later_bets", "later_betting_amount", "later_house_return"]
    found = customer_value_labels(valid, start + timedelta(days=90))
    assert sorted(map(tuple, found.select(columns).collect())) == [("a", 20, 2, 101.0, 2.0), ("b", 20, 0, 0.0, 0.0)]
    early = customer_value_labels(valid, start + timedelta(days=90, microseconds=-1))
    assert {tuple(r) for r in early.select(columns[2:]).collect()} == {(None, None, None)}
    assert customer_value_labels(valid.limit(0), None).count() == 0


def test_weekly_loss_at_the_edge_of_a_week(spark):
    start = datetime(2024, 3, 5, 12)
    lost = [(0, 5.0), (7, 4.0), (7, 1.0), (13, 2.0), (14, -1.0)]
    bets = [{"customer_id": "a", "bet_datetime": start + timedelta(days=d), "house_return": x} for d, x in lost]
    bets += [{"customer_id": "b", "bet_datetime": start, "house_return": -3.0}, {"customer_id": None, "bet_datetime": start}]
    bets.append({"customer_id": "c", "bet_datetime": start, "house_return": float("inf")})
    found = {tuple(r) for r in largest_weekly_loss(_valid(spark, bets)).collect()}
    assert found == {("a", 7.0, start + timedelta(days=13)), ("b", 0.0, None)}


def test_weekly_loss_against_every_bet(feed):
    bets = defaultdict(list)
    for r in feed.filter("customer_id IS NOT NULL AND abs(house_return) < double('inf')").collect():
        bets[r.customer_id].append((r.bet_datetime, r.house_return))
    found = {r.customer_id: r for r in largest_weekly_loss(feed).collect()}
    assert found.keys() == bets.keys()
    for customer, own in bets.items():
        losses = {t: sum(x for s, x in own if t - timedelta(days=7) < s <= t) for t, _ in own}
        most = max(losses.values())
        assert found[customer].largest_loss == pytest.approx(most if most >= 0.005 else 0.0, abs=1e-6)
        if most >= 0.005:
            assert losses[found[customer].reached_at] == pytest.approx(most, abs=1e-6)


def test_shares_of_wins_never_rise_with_the_price(spark, feed):
    wins = {1.5: (1, 2), 2.0: (3, 4), 3.0: (0, 1), 4.0: (1, 3)}
    bets = [{"price": p, "bet_result": "return" if i < won else "no-return"} for p, (won, n) in wins.items() for i in range(n)]
    found = {r.price: r for r in price_calibration(_valid(spark, bets)).collect()}
    # By hand: the first two prices share 4 of 6 wins, the last two 1 of 4.
    assert [found[p].fitted_return_share for p in wins] == pytest.approx([2 / 3, 2 / 3, 1 / 4, 1 / 4])
    assert found[4.0].payback == pytest.approx(1.0) and (found[2.0].bets, found[2.0].returned) == (4, 3)
    by_category = defaultdict(list)
    for r in price_calibration(feed).orderBy("price").collect():
        by_category[r.category].append(r)
    for rows in by_category.values():
        shares = [r.fitted_return_share for r in rows]
        assert shares == sorted(shares, reverse=True) and 0 <= shares[-1] <= shares[0] <= 1
        assert sum(r.bets * r.fitted_return_share for r in rows) == pytest.approx(sum(r.returned for r in rows))


def test_repaired_text_is_validated_as_a_whole(spark, out_dir):
    bet = dict(zip(betting.BET_COLUMNS, ("1", "ann", "2024-01-01", "1", "1000", "2.0", "sports", "cash", "no-return", "0", "1000")))
    rows = [
        bet,
        {**bet, "bet_id": "2", "bet_num": "2", "betting_amount": "1,000.00", "category": " Sports\t"},
        {**bet, "bet_id": "3", "customer_id": "Bob", "bet_num": "3"},
        {**bet, "bet_id": "4", "customer_id": "bob ", "bet_num": "3"},
        {**bet, "bet_id": "5", "bet_num": "5", "betting_amount": "12,5"},
        {**bet, "bet_id": "6", "customer_id": "CÉ", "bet_num": "6", "bet_datetime": "\n2024-01-01"},
        {**bet, "bet_id": "7", "customer_id": None, "bet_num": "7"},
    ]
    found = repair_job(text_frame(spark, rows), out_dir)
    assert found.columns == [*betting.BET_COLUMNS, "repaired_columns", "recovered"]
    have = {r.bet_id: (r.customer_id, r.repaired_columns, r.recovered) for r in found.collect()}
    assert have == {
        1: ("ann", "", False), 2: ("ann", "betting_amount,category", True),
        6: ("cÉ", "customer_id,bet_datetime", True), 7: (None, "", False),
    }
    failed = spark.read.option("header", True).option("recursiveFileLookup", True).csv(
        [os.path.join(out_dir, run, "unrepaired_bets.csv") for run in os.listdir(out_dir) if run.startswith("run-")]
    )
    assert {r.bet_id: r.invalid_reasons for r in failed.filter(F.col("bet_id") < 5).collect()} == {
        "3": "duplicate_customer_bet_num", "4": "duplicate_customer_bet_num"
    }
