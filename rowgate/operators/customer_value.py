"""What customers are worth after their first bets, and how much they lose in a week."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.features import customer_features
from rowgate.operators.sequence import written_copy


def customer_value_labels(valid: DataFrame, data_end: datetime | None, days: int = 90) -> DataFrame:
    """First-N features of customers with an Nth bet, beside their later bets in the `days` after it.

    Later bets have higher numbers, so no bet is on both sides. Their figures are
    NULL if the period was not over at `data_end`. The features are stored before
    the join, so that Spark can split the bets of a very active customer.
    """
    known = valid.filter(F.col("customer_id").isNotNull())
    window = known.filter(F.col("bet_num").between(1.0, float(betting.WINDOW_SIZE)))
    features = written_copy(
        customer_features(window).drop("feature_generated_at").filter(F.col("twentieth_bet_datetime").isNotNull()), "value-features"
    )
    begin = F.col("twentieth_bet_datetime")
    end = begin + F.expr(f"INTERVAL '{days}' DAY")
    later = (
        known.filter(F.col("bet_num") > float(betting.WINDOW_SIZE))
        .join(features.select("customer_id", begin), "customer_id")
        .filter((F.col("bet_datetime") >= begin) & (F.col("bet_datetime") < end))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("later_bets"),
            F.sum("betting_amount").alias("later_betting_amount"),
            F.sum("house_return").alias("later_house_return"),
        )
    )
    over = end <= F.lit(data_end and str(data_end)).cast("timestamp_ntz")
    figures = {"later_bets": F.lit(0), "later_betting_amount": F.lit(0.0), "later_house_return": F.lit(0.0)}
    return features.join(later, "customer_id", "left").select(
        *features.columns, *[F.when(over, F.coalesce(c, none)).alias(c) for c, none in figures.items()]
    )


def largest_weekly_loss(valid: DataFrame, least: float = 0.005) -> DataFrame:
    """The most each customer lost in the seven days up to one of their bets, and when.

    Bets are summed by instant and put into their calendar week and the next, so a
    window sees two weeks of a customer and never a whole history. A week's loss is
    the difference of two running sums, so the work grows with the bets alone.
    """
    instants = (
        valid.filter(F.col("customer_id").isNotNull() & (F.abs("house_return") < float("inf")))
        .groupBy("customer_id", "bet_datetime")
        .agg(F.sum("house_return").alias("lost"))
    )
    week = F.floor(F.datediff("bet_datetime", F.lit("1970-01-01")) / 7)
    placed = instants.withColumn("week", F.explode(F.array(week, week + 1))).withColumn("own", F.col("week") == week)
    rows = "OVER (PARTITION BY customer_id, week ORDER BY bet_datetime RANGE BETWEEN UNBOUNDED PRECEDING AND"
    losses = placed.withColumn(
        "loss", F.expr(f"sum(lost) {rows} CURRENT ROW) - coalesce(sum(lost) {rows} INTERVAL '7' DAY PRECEDING), 0)")
    )
    most = losses.filter("own").groupBy("customer_id").agg(F.max(F.struct("loss", "bet_datetime")).alias("most"))
    real = F.col("most.loss") >= least
    return most.select(
        "customer_id",
        F.when(real, F.col("most.loss")).otherwise(0.0).alias("largest_loss"),
        F.when(real, F.col("most.bet_datetime")).alias("reached_at"),
    )
