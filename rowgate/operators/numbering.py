"""Gaps in the numbering of each customer's bets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.rules import pair_eligible
from rowgate.operators.sequence import SLICE_WIDTH, previous_in_groups

# From here on, a double does not hold every whole number.
LEAST_INEXACT = 2.0**53


def undelivered_bets(typed: DataFrame, slice_width: float = SLICE_WIDTH) -> DataFrame:
    """customer_id, first_bet_num, last_bet_num, bets: each unbroken run of numbers that no
    bet has, between 1 and the customer's highest number.

    A bet has its number whether it is valid or not. The number before each is
    looked up in slices of the numbering, so a gap may reach over any number of
    slices, and a customer of any size is spread over tasks.
    """
    numbered = typed.filter(F.coalesce(pair_eligible(), F.lit(False)) & (F.col("bet_num") < F.lit(LEAST_INEXACT)))
    delivered = numbered.select("customer_id", F.floor("bet_num").alias("number")).filter("number >= 1").distinct()
    found = previous_in_groups(delivered, "customer_id", "number", ["number"], slice_width=slice_width)
    gaps = found.select(
        "customer_id",
        (F.coalesce("prev_number", F.lit(0)) + 1).cast("bigint").alias("first_bet_num"),
        (F.col("number") - 1).cast("bigint").alias("last_bet_num"),
    )
    return gaps.filter("first_bet_num <= last_bet_num").withColumn("bets", F.expr("last_bet_num - first_bet_num + 1"))
