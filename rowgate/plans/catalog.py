"""Named queries over a folder of bet tables.

Every function takes (spark, folder), reads the tables it needs from
`<folder>/<table>.parquet` and returns a lazy DataFrame. They are the entry
points a scheduler or notebook calls; the work itself lives in
`rowgate.operators`.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators import calibration, customer_value, estimates, features, forecast, insights, numbering, report, segments, snapshots
from rowgate.operators.contract import coerce_bets as coerce
from rowgate.operators.contract import unparsable_values as count_unparsable
from rowgate.functions.parsing import parse_timestamp
from rowgate.operators.csv_text import ingest_lines, malformed_lines, require_columns_per_file
from rowgate.operators.recovery import valid_after_collapse
from rowgate.operators.rules import (
    annotate_with_flags,
    drop_flags,
    feature_window as select_feature_window,
    formula_guard as guard_expr,
    health_window as select_health_window,
    quarantine_rows as select_quarantine,
    row_rules,
    valid_rows as select_valid,
    with_expected_values,
)
from rowgate.operators.sequence import written_copy
from rowgate.plans import jobs
from rowgate.plans.outputs import job_output_dir
from rowgate.sources.tables import (
    read_bet_feed,
    read_feed_lines,
    read_table,
    read_typed_feed,
    read_typed_ledger,
)
from rowgate.streaming.incremental import FeedHistory, arrived_files, feed_files, take_in_csv_files
from rowgate.streaming.store import buckets_for

# ---------------------------------------------------------------- inputs


def _annotated_feed(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return annotate_with_flags(coerce(read_bet_feed(spark, folder), keep=keep))


def _valid_feed(spark: SparkSession, folder: str) -> DataFrame:
    return select_valid(_annotated_feed(spark, folder))


def _feature_window_feed(spark: SparkSession, folder: str) -> DataFrame:
    return select_feature_window(_annotated_feed(spark, folder))


def _features_feed(spark: SparkSession, folder: str) -> DataFrame:
    return features.customer_features(_feature_window_feed(spark, folder))


# ---------------------------------------------------------------- typing


def coerce_bets(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed typed to the contract; unparsable values are NULL."""
    return read_typed_feed(spark, folder)


def unparsable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed column: rows, NULL texts and texts that fail to parse."""
    return count_unparsable(read_bet_feed(spark, folder))


# ---------------------------------------------------------------- rules


def _row_rule_rows(spark: SparkSession, folder: str, rule: str, extra=()) -> DataFrame:
    typed = with_expected_values(read_typed_feed(spark, folder))
    return typed.filter(row_rules()[rule]).select(*betting.BET_COLUMNS, *extra)


def _cross_row_rule_rows(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    annotated = _annotated_feed(spark, folder)
    return insights_rule_rows(annotated, rule)


def insights_rule_rows(annotated: DataFrame, rule: str) -> DataFrame:
    """Rows failing one rule, with the eleven typed columns."""
    from rowgate.operators.rules import rule_failures

    return rule_failures(annotated, rule).select(*betting.BET_COLUMNS)


def duplicate_bet_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a bet id that occurs more than once."""
    return _cross_row_rule_rows(spark, folder, "duplicate_bet_id")


def duplicate_customer_bet_num(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a (customer, bet_num) pair that occurs more than once."""
    return _cross_row_rule_rows(spark, folder, "duplicate_customer_bet_num")


def invalid_bet_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose time is missing or did not parse."""
    return _row_rule_rows(spark, folder, "invalid_bet_datetime")


def bet_num_not_positive_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose sequence number is not a positive integer within tolerance."""
    return _row_rule_rows(spark, folder, "bet_num_not_positive_integer")


def betting_amount_not_gt_0(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose stake is missing or not above zero."""
    return _row_rule_rows(spark, folder, "betting_amount_not_gt_0")


def price_not_gt_1(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose odds are missing or not above 1."""
    return _row_rule_rows(spark, folder, "price_not_gt_1")


def invalid_category(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose category is not exactly sports or racing."""
    return _row_rule_rows(spark, folder, "invalid_category")


def invalid_stake_type(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose stake type is not exactly cash or bonus."""
    return _row_rule_rows(spark, folder, "invalid_stake_type")


def invalid_bet_result(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose result is not exactly return or no-return."""
    return _row_rule_rows(spark, folder, "invalid_bet_result")


def payout_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Checked bets whose payout differs from the expected payout."""
    return _row_rule_rows(spark, folder, "payout_mismatch", [betting.EXPECTED_PAYOUT])


def house_return_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Checked bets whose house return differs from the expected one."""
    return _row_rule_rows(spark, folder, "house_return_mismatch", [betting.EXPECTED_HOUSE_RETURN])


def formula_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Every bet with `checked`: whether its settlement formulas are checked."""
    return read_typed_feed(spark, folder).withColumn("checked", guard_expr())


def expected_payout(spark: SparkSession, folder: str) -> DataFrame:
    """Every bet with its recomputed payout."""
    return with_expected_values(read_typed_feed(spark, folder)).select(
        *betting.BET_COLUMNS, betting.EXPECTED_PAYOUT
    )


def expected_house_return(spark: SparkSession, folder: str) -> DataFrame:
    """Every bet with its recomputed house return."""
    return with_expected_values(read_typed_feed(spark, folder)).select(
        *betting.BET_COLUMNS, betting.EXPECTED_HOUSE_RETURN
    )


# ---------------------------------------------------------------- annotation


def annotate_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Every bet with expected values, failed rules and a validity flag."""
    return drop_flags(_annotated_feed(spark, folder))


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bets that fail no rule."""
    return _valid_feed(spark, folder)


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bets that fail a rule, with expected values and reasons."""
    return select_quarantine(_annotated_feed(spark, folder))


def health_window(spark: SparkSession, folder: str) -> DataFrame:
    """Bets, valid or not, in the raw first-20 health window."""
    return select_health_window(_annotated_feed(spark, folder))


def feature_window(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bets numbered 1 to 20."""
    return _feature_window_feed(spark, folder)


# ---------------------------------------------------------------- report


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row data quality report."""
    return report.validation_report(_annotated_feed(spark, folder))


def row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Input, valid and invalid bet counts."""
    a = _annotated_feed(spark, folder)
    t = a.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(betting.IS_VALID)).alias("v"))
    return t.select(
        F.col("n").cast("bigint").alias("total_bets_input"),
        F.col("v").cast("bigint").alias("total_valid_bets"),
        (F.col("n") - F.col("v")).cast("bigint").alias("total_invalid_bets"),
    )


def customers_input(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-NULL customers."""
    typed = read_typed_feed(spark, folder)
    return typed.agg(F.count_distinct("customer_id").cast("bigint").alias("unique_customers_input"))


def customers_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers with at least one valid bet."""
    v = _valid_feed(spark, folder)
    return v.agg(
        F.count_distinct("customer_id").cast("bigint").alias("unique_customers_with_valid_bets")
    )


def customers_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Customers none of whose bets is valid."""
    a = _annotated_feed(spark, folder).filter(F.col("customer_id").isNotNull())
    per = a.groupBy("customer_id").agg(F.bool_or(betting.IS_VALID).alias("any_valid"))
    return per.agg(F.count_if(~F.col("any_valid")).cast("bigint").alias("users_removed_all_bets_invalid"))


def invalid_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per rule, zeros included."""
    from rowgate.operators.rules import flag_column

    a = _annotated_feed(spark, folder)
    return a.agg(*[F.count_if(F.col(flag_column(r))).cast("bigint").alias(r) for r in betting.RULE_NAMES])


def window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bets and invalid bets in the health window."""
    w = health_window(spark, folder)
    return w.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_bets_in_first_20_window"),
        F.count_if(~F.col(betting.IS_VALID)).cast("bigint").alias("invalid_bets_in_first_20_window"),
    )


def window_invalid_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid share of the health window, 0.0 when it is empty."""
    t = window_totals(spark, folder)
    return t.select(
        F.coalesce(
            F.try_divide(
                F.col("invalid_bets_in_first_20_window").cast("double"),
                F.col("total_bets_in_first_20_window").cast("double"),
            ),
            F.lit(0.0),
        ).alias("pct_invalid_bets_in_first_20_window")
    )


def window_customers_affected(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with an invalid bet in the health window."""
    w = health_window(spark, folder).filter(~F.col(betting.IS_VALID))
    return w.agg(
        F.count_distinct("customer_id").cast("bigint").alias("users_with_at_least_1_invalid_bet_in_first_20")
    )


def invalid_first_bet(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose bet numbered 1 is invalid."""
    a = _annotated_feed(spark, folder).filter(
        (F.col("bet_num") == F.lit(1.0)) & ~F.col(betting.IS_VALID)
    )
    return a.agg(F.count_distinct("customer_id").cast("bigint").alias("users_with_invalid_first_bet"))


def customer_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer quality counts behind the report."""
    return report.customer_quality_profile(_annotated_feed(spark, folder))


# ---------------------------------------------------------------- features


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per customer over valid bets numbered 1 to 20."""
    return _features_feed(spark, folder)


def features_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table ordered by customer, NULL last."""
    return features.sort_features(_features_feed(spark, folder))


def valid_bet_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's window bets numbered by sequence number."""
    return features.valid_bet_order(_feature_window_feed(spark, folder))


def first_bet_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Time of each customer's lowest-numbered valid window bet."""
    return features.first_bet_datetime(_feature_window_feed(spark, folder))


def twentieth_bet_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Time of each customer's valid bet numbered exactly 20, or NULL."""
    return features.twentieth_bet_datetime(_feature_window_feed(spark, folder))


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each customer's first 20 numbers lack a valid bet."""
    return features.window_coverage(_feature_window_feed(spark, folder))


def bet_order_time_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bets dated before the customer's previous valid bet."""
    return features.bet_order_time_conflicts(_valid_feed(spark, folder))


def features_with_window_health(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with the customer's window health."""
    return features.features_with_window_health(_annotated_feed(spark, folder))


def bets_used_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per number of valid window bets."""
    return features.bets_used_histogram(_features_feed(spark, folder))


def feature_cohorts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean features per month of the first valid window bet."""
    return features.feature_cohorts_by_month(_features_feed(spark, folder))


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly feature means compared with the month before."""
    return features.feature_drift_by_month(_features_feed(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour segment of every real customer from its features."""
    feats = _features_feed(spark, folder).filter(F.col("customer_id").isNotNull())
    return segments.customer_segments(feats)


# ---------------------------------------------------------------- breakdowns


def top_customers_by_bets(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with most rows."""
    return insights.top_customers_by_bets(_annotated_feed(spark, folder))


def rule_failures_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per rule and bet day."""
    return insights.rule_failures_by_day(_annotated_feed(spark, folder))


def rule_failures_by_feed_file(spark: SparkSession, folder: str) -> DataFrame:
    """Quality per delivered feed file."""
    return insights.rule_failures_by_feed_file(
        _annotated_feed(spark, folder, keep=("feed_file", "received_at"))
    )


def reason_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per combination of failed rules."""
    return insights.reason_combinations(quarantine_rows(spark, folder))


def rule_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each pair of rules together."""
    return insights.rule_cooccurrence(_annotated_feed(spark, folder))


def duplicate_bet_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every bet id seen more than once, described."""
    return insights.duplicate_bet_groups(read_typed_feed(spark, folder))


def exact_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records delivered more than once with identical text."""
    return insights.exact_repeated_rows(read_bet_feed(spark, folder))


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, bets that arrived more than a day late."""
    raw = read_bet_feed(spark, folder)
    typed = raw.select("received_at", parse_timestamp("bet_datetime").alias("bet_datetime"))
    return insights.late_arrivals_by_day(typed)


def settlement_totals_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-bet totals per category, stake type and result."""
    return insights.settlement_totals_by_segment(_valid_feed(spark, folder))


def customer_lifetime_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Stakes, payouts and house return of each customer over all valid bets."""
    return insights.customer_lifetime_settlement(_valid_feed(spark, folder))


def customer_retention_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each monthly cohort still bet in later months, and what they bring."""
    return insights.customer_retention_by_month(_valid_feed(spark, folder))


def largest_weekly_loss(spark: SparkSession, folder: str) -> DataFrame:
    """The most each customer lost within a week, to find those who need protection."""
    return customer_value.largest_weekly_loss(_valid_feed(spark, folder))


def price_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How often bets at each price win, and at which prices the house pays back too much."""
    return calibration.price_calibration(_valid_feed(spark, folder))


def customer_value_labels(spark: SparkSession, folder: str) -> DataFrame:
    """First-20 features beside what each customer staked and lost in the 90 days after."""
    return jobs.value_label_job(read_bet_feed(spark, folder), job_output_dir(spark, "value_labels", folder))


def repair_bets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bets of the feed once letter case, outer white space and thousands separators are mended."""
    return jobs.repair_job(read_bet_feed(spark, folder), job_output_dir(spark, "repair_bets", folder))


def payout_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer was paid too little or too much on bets that are otherwise sound."""
    return insights.payout_corrections(_annotated_feed(spark, folder))


def undelivered_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of bet numbers that each customer's history lacks, to be delivered again."""
    return numbering.undelivered_bets(read_typed_feed(spark, folder))


def daily_house_return(spark: SparkSession, folder: str) -> DataFrame:
    """Daily turnover, payouts and house result from valid bets."""
    return insights.daily_house_return(_valid_feed(spark, folder))


def quarantine_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A stable sample of quarantined bets per rule."""
    annotated = _annotated_feed(spark, folder).filter(~F.col(betting.IS_VALID))
    return insights.quarantine_review_sample(written_copy(annotated, "quarantined-bets"))


# ---------------------------------------------------------------- estimates


def approx_customers_input(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers."""
    return estimates.approx_customers_input(read_typed_feed(spark, folder))


def approx_distinct_bet_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct bet ids."""
    return estimates.approx_distinct_bet_ids(read_typed_feed(spark, folder))


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: bets and estimated distinct customers of valid bets."""
    return estimates.approx_daily_customers(_valid_feed(spark, folder))


def approx_trailing_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated weekly and monthly active customers for each day, from one stored sketch a day."""
    sketches = written_copy(estimates.daily_customer_sketches(_valid_feed(spark, folder)), "daily-customers")
    return estimates.approx_trailing_customers(sketches)


def approx_stake_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: bets and estimated stake quantiles of valid bets."""
    return estimates.approx_stake_quantiles(_valid_feed(spark, folder))


# ---------------------------------------------------------------- CSV files


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file, the contract columns its header lacks."""
    return require_columns_per_file(read_feed_lines(spark, folder))


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CSV data lines whose field count differs from the header's."""
    return malformed_lines(read_feed_lines(spark, folder))


def csv_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the accepted CSV files."""
    return ingest_lines(read_feed_lines(spark, folder))


def csv_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the accepted CSV files end to end; returns the report."""
    from rowgate.operators.csv_text import rejected_files
    from rowgate.sources import sinks

    lines = read_feed_lines(spark, folder)
    typed = ingest_lines(lines).select(*betting.BET_COLUMNS)

    def write(run: str) -> DataFrame:
        sinks.write_csv(rejected_files(lines), sinks.output_path(run, "rejected_files.csv"))
        return jobs.validate_and_write(typed, run)[0]

    return sinks.publish_run(spark, job_output_dir(spark, "csv_validation", folder), write)


# ---------------------------------------------------------------- jobs


def validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw feed, write the three outputs, return the report."""
    return jobs.validation_job(read_bet_feed(spark, folder), job_output_dir(spark, "validation", folder))


def validate_typed_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report of the typed ledger, without re-parsing."""
    from rowgate.operators.rules import annotate_with_flags as annotate

    return report.validation_report(annotate(read_typed_ledger(spark, folder)))


def typed_quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows of the typed ledger with expected values and reasons."""
    return select_quarantine(annotate_with_flags(read_typed_ledger(spark, folder)))


def feature_job(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the ledger taken as already validated, written as Parquet."""
    from rowgate.sources.tables import table_path

    return jobs.feature_job(spark, table_path(folder, "bet_ledger"), job_output_dir(spark, "features", folder))


def raw_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed straight to the written feature table."""
    return jobs.raw_to_features(read_bet_feed(spark, folder), job_output_dir(spark, "raw_features", folder))


def validate_then_features(spark: SparkSession, folder: str) -> DataFrame:
    """Validation outputs, then features from the written valid bets."""
    return jobs.validate_then_features(read_bet_feed(spark, folder), job_output_dir(spark, "pipeline", folder))


# ---------------------------------------------------------------- incremental


def _continued(
    spark: SparkSession, folder: str, job: str, bets: DataFrame, files: DataFrame, with_features: bool = False
) -> FeedHistory:
    """The store of an earlier call over the same tables, so that a call merges only files that
    arrived since. If files that it merged have changed or are gone, a new store begins."""
    buckets = buckets_for(bets)
    for number in count():
        # Stores of the former layout, right in the job's folder, are left alone.
        root = os.path.join(job_output_dir(spark, job, folder), "layout-2", f"store-{number:04d}")
        history = FeedHistory(spark, root, with_features, buckets)
        if history.agrees_with(files):
            return history


def _merged_feed(spark: SparkSession, folder: str, job: str, with_features: bool) -> FeedHistory:
    feed = read_bet_feed(spark, folder)
    history = _continued(spark, folder, job, feed, feed_files(feed), with_features)
    history.merge(feed)
    return history


def incremental_validation_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored valid bets after merging every new feed file in arrival order."""
    return _merged_feed(spark, folder, "merged-bets", False).valid()


def incremental_feature_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored features after merging every new feed file in arrival order."""
    return _merged_feed(spark, folder, "merged-features", True).features()


def csv_intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take in new CSV files in order of arrival; returns what each file so far changed."""
    lines, arrivals = read_feed_lines(spark, folder), read_table(spark, folder, "file_arrivals")
    history = _continued(spark, folder, "csv-intake", lines, arrived_files(lines, arrivals))
    take_in_csv_files(history, lines, arrivals)
    return history.log().select(
        "merge_no",
        F.col("feed_file").alias("file_name"),
        F.col("received_at").alias("arrived_at"),
        F.col("reason").isNull().alias("accepted"),
        "rows",
        "total_valid_bets",
        "total_invalid_bets",
    )


# ---------------------------------------------------------------- from the whole history


def recover_repeated_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Bets that are good once repeated deliveries count as one. They are written
    with the other valid bets as one table."""
    bets = coerce(read_bet_feed(spark, folder), keep=["received_at"])
    return written_copy(valid_after_collapse(bets), "completed-valid-bets").filter("deliveries > 1")


def feature_snapshots_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The customer features as they stood at each month's end."""
    return snapshots.feature_snapshots_by_month(coerce(read_bet_feed(spark, folder), keep=["received_at"]))


def valid_bets_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every bet that was ever valid, with the period in which it was, written as one table."""
    bets = coerce(read_bet_feed(spark, folder), keep=["received_at"])
    return written_copy(snapshots.valid_bets_history(bets), "valid-bets-history")


def later_stake_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of each customer's mean stake after the first twenty bets. The
    error on held-out customers is written beside that of the median."""
    found = written_copy(forecast.later_stake_forecast(_valid_feed(spark, folder)), "stake-forecast")
    written_copy(forecast.forecast_errors(found), "stake-forecast-errors")
    return found
