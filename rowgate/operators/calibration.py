"""How often bets at each price win."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.sequence import written_copy


def price_calibration(valid: DataFrame) -> DataFrame:
    """Per category and price: bets, wins, the fitted share of wins and what a staked unit pays back.

    The fit is the least-squares one that never rises with the price, each bet
    weighing the same. It sees one weighted row for each price, not the bets.
    """
    prices = written_copy(
        valid.filter(F.abs("price") < float("inf"))
        .groupBy("category", "price")
        .agg(F.count(F.lit(1)).alias("bets"), F.count_if(F.col("bet_result") == "return").alias("returned")),
        "bets-by-price",
    ).withColumn("_share", F.col("returned") / F.col("bets")).withColumn("_weight", F.col("bets").cast("double"))
    fit = IsotonicRegression(
        isotonic=False, featuresCol="price", labelCol="_share", weightCol="_weight", predictionCol="fitted_return_share"
    )
    fitted = None
    for category in betting.ALLOWED_CATEGORIES:
        own = prices.filter(F.col("category") == category)
        shares = own.withColumn("fitted_return_share", F.lit(0.0)) if own.isEmpty() else fit.fit(own).transform(own)
        fitted = shares if fitted is None else fitted.unionByName(shares)
    return fitted.select(
        "category", "price", "bets", "returned", "fitted_return_share",
        (F.col("price") * F.col("fitted_return_share")).alias("payback"),
    )
