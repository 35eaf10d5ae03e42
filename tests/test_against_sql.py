"""Every exact query against its reference SQL run in DuckDB, on the small
tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

import math
import os

import duckdb
import pandas as pd
import pytest

from rowgate.plans import catalog
from rowgate.plans import reference_sql as ref

CASES = {
    "coerce_bets": ref.COERCE_BETS_SQL,
    "unparsable_values": ref.UNPARSABLE_VALUES_SQL,
    "annotate_bets": ref.ANNOTATE_BETS_SQL,
    "valid_rows": ref.VALID_ROWS_SQL,
    "quarantine_rows": ref.QUARANTINE_ROWS_SQL,
    "health_window": ref.HEALTH_WINDOW_SQL,
    "feature_window": ref.FEATURE_WINDOW_SQL,
    "duplicate_bet_id": ref.rule_rows_sql("duplicate_bet_id"),
    "duplicate_customer_bet_num": ref.rule_rows_sql("duplicate_customer_bet_num"),
    "payout_mismatch": ref.rule_rows_sql("payout_mismatch", ", expected_payout"),
    "house_return_mismatch": ref.rule_rows_sql("house_return_mismatch", ", expected_house_return"),
    "formula_guard": ref.FORMULA_GUARD_SQL,
    "validation_report": ref.VALIDATION_REPORT_SQL,
    "row_totals": ref.ROW_TOTALS_SQL,
    "customers_valid": ref.CUSTOMERS_VALID_SQL,
    "invalid_by_rule": ref.INVALID_BY_RULE_SQL,
    "window_totals": ref.WINDOW_TOTALS_SQL,
    "window_invalid_ratio": ref.WINDOW_INVALID_RATIO_SQL,
    "window_customers_affected": ref.WINDOW_CUSTOMERS_AFFECTED_SQL,
    "customer_retention_by_month": ref.CUSTOMER_RETENTION_BY_MONTH_SQL,
    "payout_corrections": ref.PAYOUT_CORRECTIONS_SQL,
    "undelivered_bets": ref.UNDELIVERED_BETS_SQL,
    "customers_removed": ref.CUSTOMERS_REMOVED_SQL,
    "invalid_first_bet": ref.INVALID_FIRST_BET_SQL,
    "customer_quality_profile": ref.CUSTOMER_QUALITY_PROFILE_SQL,
    "valid_bet_order": ref.VALID_BET_ORDER_SQL,
    "first_bet_datetime": ref.FIRST_BET_DATETIME_SQL,
    "twentieth_bet_datetime": ref.TWENTIETH_BET_DATETIME_SQL,
    "window_coverage": ref.WINDOW_COVERAGE_SQL,
    "bet_order_time_conflicts": ref.BET_ORDER_TIME_CONFLICTS_SQL,
    "bets_used_histogram": ref.BETS_USED_HISTOGRAM_SQL,
    "top_customers_by_bets": ref.TOP_CUSTOMERS_BY_BETS_SQL,
    "rule_failures_by_day": ref.RULE_FAILURES_BY_DAY_SQL,
    "rule_failures_by_feed_file": ref.RULE_FAILURES_BY_FEED_FILE_SQL,
    "reason_combinations": ref.REASON_COMBINATIONS_SQL,
    "rule_cooccurrence": ref.RULE_COOCCURRENCE_SQL,
    "duplicate_bet_groups": ref.DUPLICATE_BET_GROUPS_SQL,
    "exact_repeated_rows": ref.EXACT_REPEATED_ROWS_SQL,
    "late_arrivals_by_day": ref.LATE_ARRIVALS_BY_DAY_SQL,
    "settlement_totals_by_segment": ref.SETTLEMENT_TOTALS_BY_SEGMENT_SQL,
    "customer_lifetime_settlement": ref.CUSTOMER_LIFETIME_SETTLEMENT_SQL,
    "daily_house_return": ref.DAILY_HOUSE_RETURN_SQL,
    "validate_typed_bets": ref.TYPED_LEDGER_REPORT_SQL,
    "typed_quarantine_rows": ref.TYPED_QUARANTINE_ROWS_SQL,
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("bet_feed", "bet_ledger", "feed_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(catalog, name)(spark, folder).collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.execute(CASES[name]).fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
