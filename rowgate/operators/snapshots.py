"""Bets and customer features as they stood at earlier times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.features import feature_aggregates
from rowgate.operators.repeats import INVALID_FROM, PLACE, valid_spans, with_repeat_places
from rowgate.operators.rules import in_feature_window
from rowgate.operators.sequence import written_copy

# A task holds the figures of its customers for every month, so it gets so many window bets.
TASK_BETS = 100_000


def feature_snapshots_by_month(bets: DataFrame, size: int = betting.WINDOW_SIZE) -> DataFrame:
    """Per month and customer, the features from the bets received by then.

    `bets` are typed, with received_at. A bet counts from the month it came in
    until a repeat of its keys comes in. A known customer's few window bets are
    brought together before they are dealt to months; the bets without a
    customer may be many, so their sums are combined in every task instead.
    """
    month = F.trunc(F.to_date("received_at"), "month")
    rows = written_copy(bets.select(*betting.BET_COLUMNS, month.alias(PLACE)), "monthly-bets")
    last = F.lit(rows.agg(F.max(PLACE)).first()[0]).cast("date")
    window = written_copy(valid_spans(with_repeat_places(rows)).filter(in_feature_window(size)), "monthly-window")
    until = F.least(last, F.add_months(INVALID_FROM, -1))
    months = F.explode(F.sequence(F.col(PLACE), until, F.expr("INTERVAL 1 MONTH")))

    def snapshots(part: DataFrame) -> DataFrame:
        dealt = part.withColumn("snapshot_month", months)
        return dealt.groupBy("snapshot_month", "customer_id").agg(*feature_aggregates(size))

    known = window.filter(F.col("customer_id").isNotNull())
    known = known.repartition(1 + known.count() // TASK_BETS, "customer_id")
    return snapshots(known).unionByName(snapshots(window.filter(F.col("customer_id").isNull())))


def valid_bets_history(bets: DataFrame) -> DataFrame:
    """Every bet that was valid when it came in, with the time from which it no longer was.

    `bets` are typed, with received_at; rows of one instant come in together. The
    rows with valid_from up to a time, and valid_to null or later, are the valid
    bets of that time.
    """
    # Text of one length, to the microsecond, sorts like the times.
    place = F.date_format("received_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    rows = written_copy(bets.select(*betting.BET_COLUMNS, place.alias(PLACE)), "received-bets")
    return valid_spans(with_repeat_places(rows)).select(
        *betting.BET_COLUMNS,
        F.col(PLACE).cast("timestamp_ntz").alias("valid_from"),
        F.col(INVALID_FROM).cast("timestamp_ntz").alias("valid_to"),
        betting.INVALID_REASONS,
    )
