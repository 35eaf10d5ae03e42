"""What was known when: snapshots, recovered bets, the log of CSV files and the forecast."""

import math
import re
from datetime import datetime

from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.contract import coerce_bets
from rowgate.operators.features import customer_features
from rowgate.operators.forecast import forecast_errors, later_stake_forecast
from rowgate.operators.recovery import valid_after_collapse
from rowgate.operators.rules import annotate_with_flags, feature_window, valid_rows
from rowgate.operators.estimates import approx_trailing_customers, daily_customer_sketches
from rowgate.operators import snapshots
from rowgate.operators.repeats import PLACE, split_by_repeats
from rowgate.operators.snapshots import feature_snapshots_by_month, valid_bets_history
from rowgate.plans.outputs import fresh_output_dir
from rowgate.streaming.incremental import FeedHistory, take_in_csv_files


def _feed(spark, data_dir):
    return coerce_bets(spark.read.parquet(f"{data_dir}/odd/bet_feed.parquet"), keep=["received_at", "feed_file"])


def _by_customer(rows, columns):
    return {r["customer_id"]: [r[c] for c in columns] for r in rows}


def test_snapshots_equal_features_of_what_had_come_by_then(spark, data_dir):
    feed = _feed(spark, data_dir)
    found = feature_snapshots_by_month(feed).collect()
    months = sorted({r.snapshot_month for r in found})
    columns = [c for c in betting.FEATURE_COLUMNS if c not in ("customer_id", "feature_generated_at")]
    for month, following in [(months[3], months[4]), (months[-1], None)]:
        then = feed if following is None else feed.filter(F.col("received_at") < F.lit(following))
        wanted = _by_customer(customer_features(feature_window(annotate_with_flags(then))).collect(), columns)
        have = _by_customer([r for r in found if r.snapshot_month == month], columns)
        assert have.keys() == wanted.keys()
        for customer, values in wanted.items():
            for a, b in zip(have[customer], values):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(b, float) else a == b, customer


def test_history_gives_the_valid_bets_and_lost_ones_of_any_time(spark, data_dir):
    feed = _feed(spark, data_dir)
    history = valid_bets_history(feed).cache()
    times = [r[0] for r in feed.select("received_at").distinct().orderBy("received_at").collect()]
    for t in (times[0], times[len(times) // 2], times[-1]):
        then = annotate_with_flags(feed.filter(F.col("received_at") <= F.lit(t).cast("timestamp_ntz")))
        at = F.lit(t).cast("timestamp_ntz")
        found = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert sorted(map(str, found.select(*betting.BET_COLUMNS).collect())) == sorted(map(str, valid_rows(then).collect()))
        lost = {r.bet_id: r.invalid_reasons for r in history.filter(F.col("valid_to") == at).collect()}
        reasons = {(r.bet_id, r.invalid_reasons) for r in then.filter("NOT is_valid").collect()}
        assert set(lost.items()) <= reasons
    assert history.filter("valid_to IS NOT NULL").count() > 0
    history.unpersist()


def test_bets_that_repeat_nothing_stay_where_they_are(spark, data_dir):
    rows = _feed(spark, data_dir).withColumn(PLACE, F.col("received_at").cast("string"))
    alike, alone = split_by_repeats(rows)
    plan = alone._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    annotated = annotate_with_flags(rows)
    repeated = F.col("_fails_duplicate_bet_id") | F.col("_fails_duplicate_customer_bet_num")
    assert alike.count() == annotated.filter(repeated).count() > 0
    assert alone.count() == annotated.filter(~repeated).count() > 0


def test_a_snapshot_task_gets_so_many_bets(spark, data_dir, monkeypatch):
    monkeypatch.setattr(snapshots, "TASK_BETS", 100)
    feed = _feed(spark, data_dir)
    bets = valid_bets_history(feed).filter("customer_id IS NOT NULL AND bet_num BETWEEN 1 AND 20").count()
    plan = feature_snapshots_by_month(feed)._jdf.queryExecution().toString()
    least = min(int(n) for n in re.findall(r"RepartitionByExpression \[customer_id#\d+\], (\d+)", plan))
    # Bets that turn invalid in the month they came in are in no snapshot.
    assert 1 < least <= 1 + bets // 100


def test_trailing_customers_are_close_to_the_exact_counts(spark, data_dir):
    valid = valid_rows(annotate_with_flags(_feed(spark, data_dir)))
    days = {}
    for r in valid.select(F.to_date("bet_datetime").alias("day"), "customer_id").distinct().collect():
        days.setdefault(r.day, set()).add(r.customer_id)
    found = approx_trailing_customers(daily_customer_sketches(valid)).collect()
    assert {r.bet_date for r in found} == set(days)
    for r in found:
        for span, estimate in ((7, r.customers_7_days), (30, r.customers_30_days)):
            exact = len(set().union(*(c for day, c in days.items() if 0 <= (r.bet_date - day).days < span)) - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_recovered_bets_complete_the_valid_table(spark, data_dir):
    feed = _feed(spark, data_dir)
    found = valid_after_collapse(feed).collect()
    collapsed = feed.groupBy(*betting.BET_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("at"))
    wanted = annotate_with_flags(collapsed).filter("is_valid").select(*betting.BET_COLUMNS, "n", "at").collect()
    assert len(found) == len(wanted)
    assert {r.bet_id: tuple(r) for r in found} == {r.bet_id: tuple(r) for r in wanted}
    valid = {r.bet_id for r in valid_rows(annotate_with_flags(feed)).collect()}
    recovered = {r.bet_id for r in found if r.deliveries > 1}
    assert recovered and not recovered & valid
    assert recovered | valid == {r.bet_id for r in found}


# Made-up files for this test: the second repeats a bet of the first, the third lacks columns.
HEADER = ",".join(betting.BET_COLUMNS)
BET = "{},c{},2024-05-01 10:00:00,{},10,2.0,sports,cash,return,20,-10"
FILES = {
    "b.csv": [HEADER, BET.format(1, 1, 1), BET.format(2, 1, 2)],
    "a.csv": [HEADER, BET.format(2, 2, 1), BET.format(3, 2, 2)],
    "bad.csv": ["bet_id,price", "7,2.0"],
    "empty.csv": [HEADER],
    "late.csv": [HEADER, BET.format(1, 1, 1)],
    "never arrived.csv": [HEADER, BET.format(9, 9, 9)],
}


def test_csv_log_follows_each_file_and_later_arrivals(spark):
    lines = spark.createDataFrame(
        [(name, i + 1, line) for name, file in FILES.items() for i, line in enumerate(file)], "file_name string, line_no long, line string"
    )
    arrivals = [("b.csv", 1), ("b.csv", 9), ("a.csv", 2), ("bad.csv", 2), ("empty.csv", 3), ("late.csv", 4), ("no lines.csv", 1)]
    table = spark.createDataFrame([(n, datetime(2024, 6, d)) for n, d in arrivals], "file_name string, arrived_at timestamp_ntz")
    history = FeedHistory(spark, fresh_output_dir(spark, "csv-log"), with_features=False)
    assert take_in_csv_files(history, lines, table.filter("file_name <> 'late.csv'"))
    assert take_in_csv_files(history, lines, table)
    assert not take_in_csv_files(history, lines, table)
    log = [
        (r.merge_no, r.feed_file, r.received_at.day, r.reason is None, r.rows, r.total_valid_bets, r.total_invalid_bets)
        for r in history.log().orderBy("merge_no").collect()
    ]
    assert log == [
        (1, "b.csv", 1, True, 2, 2, 0),
        (2, "a.csv", 2, True, 2, 2, 2),
        (3, "bad.csv", 2, False, 0, 2, 2),
        (4, "empty.csv", 3, True, 0, 2, 2),
        (5, "late.csv", 4, True, 1, 1, 4),
    ]
    assert [r.bet_id for r in valid_rows(history.annotated()).collect()] == [3]


def test_forecast_halves_the_error_of_the_median(spark, data_dir):
    valid = valid_rows(annotate_with_flags(_feed(spark, data_dir)))
    found = later_stake_forecast(valid).cache()
    errors = forecast_errors(found).first()
    assert errors.customers >= 50 and errors.forecast_error <= errors.median_error / 2
    known = found.filter("later_mean_stake IS NOT NULL").count()
    assert 0.15 * known <= errors.customers <= 0.25 * known
    assert found.filter("predicted_mean_stake IS NULL OR NOT predicted_mean_stake BETWEEN 0 AND 1e300").isEmpty()
    found.unpersist()


def test_forecast_without_later_bets_is_the_first_mean(spark):
    bets = spark.createDataFrame(
        [("a", 1.0, 5.0), ("a", 2.0, 7.0), ("b", 1.0, math.inf), ("c", 30.0, 4.0)], "customer_id string, bet_num double, betting_amount double"
    )
    found = {r.customer_id: (r.later_mean_stake, r.held_out, r.predicted_mean_stake) for r in later_stake_forecast(bets.filter("customer_id <> 'c'")).collect()}
    assert found == {"a": (None, False, 6.0), "b": (None, False, 0.0)}
    assert later_stake_forecast(bets.filter("false")).isEmpty()
