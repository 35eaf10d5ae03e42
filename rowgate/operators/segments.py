"""Behaviour segments of customers from their first-N features.

Segments are deterministic rules over the feature row, so they are stable
between runs and explainable to the people who use them:

- history: `new` (fewer than 5 window bets), `partial` (5 to N-1) or
  `complete` (N);
- preference: `racing` when at least half the window bets are on racing,
  else `sports`;
- funding: `bonus_led` when fewer than half the bets are staked in cash,
  else `cash_led`;
- value: `high_stake` when the mean stake is at or above the given
  threshold, else `regular`.

The segment name joins the four parts with '/'. Computed per row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate import betting

HIGH_STAKE = 50.0


def customer_segments(
    features: DataFrame, size: int = betting.WINDOW_SIZE, high_stake: float = HIGH_STAKE
) -> DataFrame:
    """customer_id, the four segment parts and the joined segment name."""
    history = (
        F.when(F.col("bets_used") >= size, F.lit("complete"))
        .when(F.col("bets_used") >= 5, F.lit("partial"))
        .otherwise(F.lit("new"))
    )
    preference = F.when(F.col("pct_racing") >= 0.5, F.lit("racing")).otherwise(F.lit("sports"))
    funding = F.when(F.col("pct_cash") < 0.5, F.lit("bonus_led")).otherwise(F.lit("cash_led"))
    value = F.when(
        F.coalesce(F.col("mean_betting_amount") >= F.lit(high_stake), F.lit(False)),
        F.lit("high_stake"),
    ).otherwise(F.lit("regular"))
    parts = features.select(
        "customer_id",
        "bets_used",
        history.alias("history"),
        preference.alias("preference"),
        funding.alias("funding"),
        value.alias("value"),
    )
    return parts.withColumn(
        "segment", F.concat_ws("/", "history", "preference", "funding", "value")
    )
