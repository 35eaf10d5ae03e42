"""Monthly feature means against the month before, worked out by hand."""

from datetime import date

import pytest

from rowgate.operators.features import DRIFT_FEATURES, feature_drift_by_month


def test_shift_gap_and_values_left_out(spark):
    inf = float("inf")
    stakes = [("2024-01-05", 1.0), ("2024-01-09", 3.0), ("2024-02-01", 11.0), ("2024-02-02", 13.0), ("2024-02-03", inf),
              ("2024-02-03", float("nan")), ("2024-02-04", None), ("2024-04-30", 5.0)]
    rows = [(f"c{i}", day, stake) for i, (day, stake) in enumerate(stakes)] + [(None, "2024-01-01", 900.0)]
    df = spark.createDataFrame(rows, "customer_id string, day string, total_betting_amount double").selectExpr(
        "customer_id", "CAST(day AS TIMESTAMP_NTZ) AS first_bet_datetime", "total_betting_amount",
        *[f"2.0D AS {f}" for f in DRIFT_FEATURES if f != "total_betting_amount"],
    )
    found = {(r.cohort_month, r.feature): tuple(r)[2:] for r in feature_drift_by_month(df).collect()}
    assert len(found) == 3 * len(DRIFT_FEATURES)
    january, february, april = (found[date(2024, m, 1), "total_betting_amount"] for m in (1, 2, 4))
    assert january == (2, 2.0, None, None, None, False)
    # Both months have variance 2 and two values, so the error is sqrt(2).
    assert february == (2, 12.0, 2.0, 10.0, pytest.approx(10 / 2**0.5), True)
    assert april == (1, 5.0, None, None, None, False)
    assert found[date(2024, 2, 1), "pct_cash"] == (5, 2.0, 2.0, 0.0, None, False)
