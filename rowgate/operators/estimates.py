"""Approximate counts and quantiles for very large feeds.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable
sketches: each task builds a small fixed-size sketch and only the sketches are
shuffled, so memory does not grow with the data and a hot key costs nothing
extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
CUSTOMER_RSD = 0.005
BET_ID_RSD = 0.005
DAILY_RSD = 0.01
# Rank accuracy of the quantile sketch (rank error about rows / accuracy).
QUANTILE_ACCURACY = 100_000
# Stored sketches have 2 ** SKETCH_BITS registers: a relative standard error of about 0.6%.
SKETCH_BITS = 15


def approx_customers_input(typed: DataFrame, rsd: float = CUSTOMER_RSD) -> DataFrame:
    """Estimated distinct non-NULL customers."""
    return typed.agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("unique_customers_estimate")
    )


def approx_distinct_bet_ids(typed: DataFrame, rsd: float = BET_ID_RSD) -> DataFrame:
    """Exact row count and estimated distinct non-NULL bet ids."""
    return typed.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("bet_id", rsd).cast("double").alias("distinct_bet_ids_estimate"),
    )


def approx_daily_customers(valid: DataFrame, rsd: float = DAILY_RSD) -> DataFrame:
    """Per bet date: exact bets and estimated distinct customers."""
    return valid.groupBy(F.to_date("bet_datetime").alias("bet_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bets"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
    )


def approx_stake_quantiles(valid: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact bets and estimated p50, p90 and p99 stake."""
    q = F.percentile_approx("betting_amount", [0.5, 0.9, 0.99], accuracy)
    per = valid.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("bets"), q.alias("_q"))
    return per.select(
        "category",
        "bets",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def daily_customer_sketches(valid: DataFrame) -> DataFrame:
    """(bet_date, sketch) of each day's customers. Sketches of any days can be joined to one."""
    return valid.groupBy(F.to_date("bet_datetime").alias("bet_date")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("sketch")
    )


def approx_trailing_customers(sketches: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Per day with a sketch: estimated distinct customers of the last `short` and the last `long` days.

    A day's sketch goes to each day whose span it is in, so the work grows with
    the number of days, not of bets.
    """
    later = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(long - 1)), lambda n: F.date_add("bet_date", n)))
    dealt = sketches.select("sketch", later.alias("back", "day"))

    def estimate(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")

    found = dealt.groupBy(F.col("day").alias("bet_date")).agg(
        estimate(F.when(F.col("back") < short, F.col("sketch"))).alias(f"customers_{short}_days"),
        estimate(F.col("sketch")).alias(f"customers_{long}_days"),
    )
    return found.join(sketches.select("bet_date"), "bet_date", "left_semi")
