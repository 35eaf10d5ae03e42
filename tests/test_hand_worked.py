"""Ten made-up bets, with every figure worked out by hand."""

from datetime import date, datetime

import pytest

from rowgate import betting
from rowgate.plans import catalog

COLUMNS = [*betting.BET_COLUMNS, "feed_file", "received_at"]
# bet, customer, time, number, stake, price, category, stake type, result, payout, house return
BETS = """
1,a,2024-01-05 10:00:00,1,10,2.0,sports,cash,return,20,-10
2,a,2024-01-06 10:00:00,2,5,3.0,racing,cash,no-return,0,5
3,a,2024-01-07 10:00:00,3,5,3.0,Sports,cash,no-return,0,5
4,a,2024-02-01 10:00:00,20,10,3.0,racing,bonus,return,20,-20
5,a,2024-02-02 10:00:00,21,100,2.0,sports,cash,no-return,0,100
6,b,2024-01-05 11:00:00,1,10,1.0,sports,cash,no-return,0,10
7,c,2024-01-05 12:00:00,2,10,2.0,sports,cash,no-return,0,10
8,c,2024-01-05 13:00:00,2,10,2.0,sports,cash,no-return,0,10
9,c,2024-02-05 13:00:00,3,8,2.5,sports,cash,return,15,-7
10,,2024-03-05 13:00:00,1,4,2.0,sports,cash,no-return,0,4
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("bets"))
    lines = BETS.split()
    lines = [f"{x} {y}" for x, y in zip(lines[::2], lines[1::2])]
    rows = [(*(v or None for v in line.split(",")), "f1.csv", datetime(2024, 4, 1)) for line in lines]
    schema = ", ".join(f"{c} string" for c in COLUMNS[:-1]) + ", received_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/bet_feed.parquet")
    files = {
        "f1.csv": [",".join(betting.BET_COLUMNS), *lines],
        "wide.csv": [",".join(betting.BET_COLUMNS), lines[0] + ",more"],
        "quoted.csv": [",".join(betting.BET_COLUMNS), ",".join(['"x"'] * 100_000)],
    }
    numbered = [(name, i + 1, line) for name, file in files.items() for i, line in enumerate(file)]
    spark.createDataFrame(numbered, "file_name string, line_no long, line string").write.parquet(f"{root}/feed_lines.parquet")
    arrivals = [(name, datetime(2024, 4, i + 1)) for i, name in enumerate(files)]
    spark.createDataFrame(arrivals, "file_name string, arrived_at timestamp_ntz").write.parquet(f"{root}/file_arrivals.parquet")
    return root


def rows(query, spark, folder):
    return [tuple(r) for r in query(spark, folder).collect()]


FIGURES = {
    "row_totals": [(10, 5, 5)],
    "customers_input": [(3,)],
    "customers_valid": [(1,)],  # only a; b and c have no valid bet, and a bet without a customer counts for none
    "customers_removed": [(2,)],
    "invalid_by_rule": [(0, 0, 0, 2, 0, 1, 1, 0, 0, 1, 1)],
    "window_totals": [(9, 5)],  # all but the bet numbered 21
    "window_invalid_ratio": [(5 / 9,)],
    "window_customers_affected": [(3,)],
    "feature_cohorts_by_month": [(date(2024, 1, 1), 1, 3.0, 25.0, 2 / 3, 2 / 3, -25.0)],
    "customer_segments": [("a", 3, "new", "racing", "cash_led", "regular", "new/racing/cash_led/regular")],
    "approx_distinct_bet_ids": [(10, 10.0)],
    "approx_daily_customers": [
        (date(2024, 1, 5), 1, 1.0), (date(2024, 1, 6), 1, 1.0), (date(2024, 2, 1), 1, 1.0), (date(2024, 2, 2), 1, 1.0),
        (date(2024, 3, 5), 1, 0.0),
    ],
    "approx_stake_quantiles": [("racing", 2, 5.0, 10.0, 10.0), ("sports", 3, 10.0, 100.0, 100.0)],
    "payout_corrections": [("c", 1, 0, 5.0, 0.0)],
    "undelivered_bets": [("a", 4, 19, 16), ("c", 1, 1, 1)],
}


@pytest.mark.parametrize("name", FIGURES)
def test_figures(spark, folder, name):
    assert sorted(rows(getattr(catalog, name), spark, folder)) == FIGURES[name]


FEATURES = [
    ("a", datetime(2024, 1, 5, 10), datetime(2024, 2, 1, 10), 3, 25.0, 25 / 3, 8 / 3, 2 / 3, 2 / 3, 2 / 3, 40.0, -25.0),
    (None, datetime(2024, 3, 5, 13), None, 1, 4.0, 4.0, 2.0, 0.0, 1.0, 0.0, 0.0, 4.0),
]


@pytest.mark.parametrize("name", ["features_sorted", "raw_to_features", "validate_then_features"])
def test_features_in_order_of_customers(spark, folder, name):
    found = rows(getattr(catalog, name), spark, folder)
    assert [row[:2] for row in found] == [row[:2] for row in FEATURES]
    assert [list(row[3:12]) for row in found] == [pytest.approx(list(row[3:])) for row in FEATURES]


def test_features_beside_the_health_of_their_window(spark, folder):
    found = {r.customer_id: (r.bets_used, r.window_invalid_rows, r.invalid_first_bet) for r in catalog.features_with_window_health(spark, folder).collect()}
    assert found == {"a": (3, 1, False), None: (1, 0, False)}


def test_review_sample_has_each_failed_rule(spark, folder):
    found = [(r.rule, r.pick, r.bet_id) for r in catalog.quarantine_review_sample(spark, folder).collect()]
    assert sorted(found) == [
        ("duplicate_customer_bet_num", 1, 7), ("duplicate_customer_bet_num", 2, 8), ("house_return_mismatch", 1, 9),
        ("invalid_category", 1, 3), ("payout_mismatch", 1, 9), ("price_not_gt_1", 1, 6),
    ]


def test_csv_files_give_the_same_report_and_bad_ones_do_not_stop_the_job(spark, folder):
    assert rows(catalog.csv_validation_job, spark, folder) == rows(catalog.validation_report, spark, folder)


def test_csv_intake_goes_on_with_files_that_came_since(spark, folder):
    first = sorted(rows(catalog.csv_intake_job, spark, folder))
    assert [(r[1], *r[3:]) for r in first] == [("f1.csv", True, 10, 5, 5), ("wide.csv", False, 0, 5, 5), ("quoted.csv", False, 0, 5, 5)]
    line = BETS.split("\n")[1].replace("1,a", "11,z", 1)
    more = [("late.csv", 1, ",".join(betting.BET_COLUMNS)), ("late.csv", 2, line)]
    spark.createDataFrame(more, "file_name string, line_no long, line string").write.mode("append").parquet(f"{folder}/feed_lines.parquet")
    arrival = [("late.csv", datetime(2024, 3, 1))]  # logged late, so it comes after the files taken in before
    spark.createDataFrame(arrival, "file_name string, arrived_at timestamp_ntz").write.mode("append").parquet(f"{folder}/file_arrivals.parquet")
    second = sorted(rows(catalog.csv_intake_job, spark, folder))
    assert second[:3] == first and [(r[0], r[1], *r[3:]) for r in second[3:]] == [(4, "late.csv", True, 1, 6, 5)]
