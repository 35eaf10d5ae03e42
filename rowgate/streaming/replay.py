"""Replay a stored bet feed as a stream, to bring streamed tables up to date with it.

The feed lands one quarter of arrivals at a time. Each is landed whole before the
stream goes on from its checkpoint, so the stream gets rows in arrival order.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators.rules import drop_flags
from rowgate.plans.outputs import fresh_output_dir
from rowgate.sources.tables import read_bet_feed
from rowgate.streaming.live import (
    HourlyBetCounts,
    feed_stream,
    start_hourly_stream,
    start_validation_stream,
)
from rowgate.streaming.store import BetStore, buckets_for

QUARTER = "year(received_at) * 4 + quarter(received_at)"


def arrival_quarters(feed: DataFrame) -> list[int]:
    """The quarters in which rows arrived, in order."""
    return sorted(r[0] for r in feed.selectExpr(QUARTER).distinct().collect())


def replay(feed: DataFrame, landing: str, resume: Callable[[], object], quarters: list[int]) -> None:
    """Land the rows of each quarter, then let the stream take them in."""
    for quarter in quarters:
        feed.filter(F.expr(QUARTER) == quarter).write.mode("append").parquet(landing)
        resume()


def _validated_store(spark: SparkSession, folder: str, with_features: bool = False) -> BetStore:
    root = fresh_output_dir(spark, "stream_validation")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    feed = read_bet_feed(spark, folder)
    store = BetStore(spark, os.path.join(root, "store"), with_features, buckets_for(feed))
    replay(
        feed,
        landing,
        lambda: start_validation_stream(feed_stream(spark, landing), store, checkpoint).awaitTermination(),
        arrival_quarters(feed),
    )
    return store


def streaming_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated rows once the whole feed has streamed in."""
    return drop_flags(_validated_store(spark, folder).annotated())


def streaming_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report once the whole feed has streamed in."""
    return _validated_store(spark, folder).report()


def streaming_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table once the whole feed has streamed in."""
    return _validated_store(spark, folder, with_features=True).features()


def run_hourly_stream(spark: SparkSession, landing: str, root: str) -> HourlyBetCounts:
    """Run the hourly stream over what has landed, resuming from `root`."""
    counts = HourlyBetCounts(spark, os.path.join(root, "counts"))
    query = start_hourly_stream(feed_stream(spark, landing), counts, os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return counts


def streaming_hourly_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Per-hour on-time and late bets once the whole feed has streamed in."""
    root, feed = fresh_output_dir(spark, "stream_hourly"), read_bet_feed(spark, folder)
    landing = os.path.join(root, "landing")
    replay(feed, landing, lambda: run_hourly_stream(spark, landing, root), arrival_quarters(feed))
    return HourlyBetCounts(spark, os.path.join(root, "counts")).totals()
