"""Good bets that only look bad because their record was delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.rules import annotate_with_flags
from rowgate.operators.sequence import written_copy
from rowgate.operators.uniqueness import flag_repeated


def collapse_deliveries(bets: DataFrame) -> DataFrame:
    """One row for rows equal in all contract columns, with how many they were
    (`deliveries`) and when the first came (`first_received_at`).

    Equal rows share their bet id, so only rows with a repeated id are shuffled.
    """
    flagged = flag_repeated(bets, ["bet_id"], "_repeated")
    single = flagged.filter(~F.col("_repeated")).select(
        *betting.BET_COLUMNS, F.lit(1).cast("bigint").alias("deliveries"), F.col("received_at").alias("first_received_at")
    )
    several = flagged.filter("_repeated").groupBy(*betting.BET_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received_at")
    )
    return single.unionByName(several)


def valid_after_collapse(bets: DataFrame) -> DataFrame:
    """Valid bets once repeated deliveries count as one. `bets` are typed, with received_at."""
    collapsed = written_copy(collapse_deliveries(bets), "collapsed-bets")
    return annotate_with_flags(collapsed).filter(F.col(betting.IS_VALID)).select(
        *betting.BET_COLUMNS, "deliveries", "first_received_at"
    )
