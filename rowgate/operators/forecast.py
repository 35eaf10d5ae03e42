"""Forecast of what customers stake per bet after their first twenty bets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.rules import in_feature_window
from rowgate.operators.sequence import written_copy

HELD_OUT_SHARE = 0.2


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def later_stake_forecast(valid: DataFrame, size: int = betting.WINDOW_SIZE) -> DataFrame:
    """Per customer with first bets: later_mean_stake, held_out, predicted_mean_stake.

    The logarithm of the later mean stake is fitted as a line over that of the
    mean stake in the first bets, on the customers not held out. Stakes spread
    over orders of magnitude, so this keeps a few large ones from ruling the fit.
    A customer whose first stakes have no finite mean gets the typical later
    stake; if nothing can be learned, the forecast is the first mean, or 0.
    """
    stake = _finite(F.col("betting_amount"))
    first = in_feature_window(size)
    customers = written_copy(
        valid.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(first).alias("_bets"),
            _finite(F.avg(F.when(first, F.col("betting_amount")))).alias("_first"),
            _finite(F.avg(F.when(F.col("bet_num") > size, stake))).alias("later_mean_stake"),
        )
        .filter("_bets > 0")
        .withColumn("_draw", F.xxhash64(F.lit("held out"), "customer_id")),
        "customer-stakes",
    )
    known = customers.filter(F.col("later_mean_stake").isNotNull())
    edge = known.agg(F.percentile_approx("_draw", HELD_OUT_SHARE, 10_000)).first()[0]
    held_out = F.col("later_mean_stake").isNotNull() & F.coalesce(F.col("_draw") < F.lit(edge).cast("bigint"), F.lit(False))
    before, after = F.log("_first"), F.log("later_mean_stake")
    line = known.filter(~held_out).agg(
        F.regr_slope(after, before).alias("slope"), F.regr_intercept(after, before).alias("start"), F.avg(after).alias("typical")
    ).first()
    slope, start, typical = (F.lit(line[name]).cast("double") for name in ("slope", "start", "typical"))
    predicted = F.coalesce(_finite(F.exp(start + slope * before)), _finite(F.exp(typical)), F.col("_first"), F.lit(0.0))
    return customers.select("customer_id", "later_mean_stake", held_out.alias("held_out"), predicted.alias("predicted_mean_stake"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean absolute error on held-out customers, beside that of always
    forecasting the median of the others."""
    later, held_out = F.col("later_mean_stake"), F.col("held_out")
    median = forecast.filter(~held_out).agg(F.percentile_approx(later, 0.5, 10_000)).first()[0]
    return forecast.filter(held_out).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.abs(later - F.col("predicted_mean_stake"))).alias("forecast_error"),
        F.avg(F.abs(later - F.lit(median).cast("double"))).alias("median_error"),
    )
