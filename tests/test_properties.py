"""Laws that hold on any input, checked on the odd tables (NULLs, repeats)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.contract import coerce_bets, normalize_typed_bets
from rowgate.operators.report import validation_report
from rowgate.operators.rules import annotate_bets, annotate_with_flags, quarantine_rows, valid_rows
from rowgate.plans import catalog


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def typed(spark, odd):
    return coerce_bets(spark.read.parquet(f"{odd}/bet_feed.parquet")).cache()


def test_valid_plus_quarantine_is_input(typed):
    a = annotate_with_flags(typed)
    assert valid_rows(a).count() + quarantine_rows(a).count() == typed.count()


def test_valid_rows_pass_again(typed):
    valid = valid_rows(annotate_with_flags(typed))
    again = annotate_with_flags(normalize_typed_bets(valid))
    assert again.filter(~F.col(betting.IS_VALID)).count() == 0


def test_report_laws(typed):
    r = validation_report(annotate_with_flags(typed)).first()
    assert r.total_valid_bets + r.total_invalid_bets == r.total_bets_input
    assert r.unique_customers_with_valid_bets + r.users_removed_all_bets_invalid == r.unique_customers_input
    assert sum(r[n] for n in betting.RULE_NAMES) >= r.total_invalid_bets


def _rows(df):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def test_result_does_not_depend_on_partitioning(typed):
    a = _rows(annotate_bets(typed.repartition(3)))
    b = _rows(annotate_bets(typed.repartition(11, "customer_id")))
    assert a == b


def test_profile_agrees_with_report(spark, odd):
    prof = catalog.customer_quality_profile(spark, odd).filter(F.col("customer_id").isNotNull())
    r = catalog.validation_report(spark, odd).first()
    assert prof.filter("invalid_first_bet").count() == r.users_with_invalid_first_bet
    assert prof.filter("window_invalid_rows > 0").count() == r.users_with_at_least_1_invalid_bet_in_first_20
    assert prof.filter("valid_rows = 0").count() == r.users_removed_all_bets_invalid


def test_approximations_within_bounds(spark, odd):
    est = catalog.approx_customers_input(spark, odd).first()[0]
    exact = catalog.customers_input(spark, odd).first()[0]
    assert abs(est - exact) <= 0.02 * exact
