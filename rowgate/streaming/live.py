"""Structured Streaming over a folder where feed files land.

`start_validation_stream` hands every micro-batch to a `BetStore`
through `foreachBatch`. The stream's checkpoint records which files each
micro-batch read; the store records which micro-batches it committed. A
micro-batch replayed after a stop is skipped by the store, so rows are
neither lost nor counted twice.

`start_hourly_stream` counts bets per hour of bet time. A row is late when it
arrives more than `lateness` after its bet time; late rows are counted apart
and never added to the on-time totals. Spark's streaming state holds the
hourly totals; each micro-batch publishes them as a new version and emits
the hours that can no longer receive an on-time row, each hour once.
"""

from __future__ import annotations

import os
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from rowgate.functions.parsing import parse_double, parse_timestamp
from rowgate.streaming.store import BetStore

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "bet_id", "customer_id", "bet_datetime", "bet_num", "betting_amount", "price",
        "category", "stake_type", "bet_result", "payout", "house_return", "feed_file",
    )]
    + [T.StructField("received_at", T.TimestampNTZType())]
)


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw feed rows from Parquet files landing in a folder,
    oldest file first; a micro-batch takes all new files or so many."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_validation_stream(
    stream: DataFrame,
    store: BetStore,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the store's valid, quarantine, report and feature tables current."""

    def merge(batch: DataFrame, epoch: int) -> None:
        store.merge_batch(batch, f"epoch{epoch:08d}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


class HourlyBetCounts:
    """Per-hour on-time and late bet counts kept by Spark's streaming state.

    The hourly totals are a streaming aggregation in complete mode: Spark's
    state store holds one row per hour (bounded by the time span of the feed,
    not by its volume) and restores it from the checkpoint on restart. Every
    micro-batch hands the complete hourly table to `publish`, which writes it
    as version `epoch`, then the hours that closed with that batch, then a
    commit marker. A replayed micro-batch rewrites the same paths, so a stop
    at any point neither loses nor double counts rows.
    """

    def __init__(self, spark: SparkSession, root: str, lateness_hours: float = 6.0):
        self.spark = spark
        self.root = root
        self.lateness = timedelta(hours=lateness_hours)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def hourly(self, rows: DataFrame) -> DataFrame:
        """Per-hour counts of raw feed rows, batch or stream; rows without a
        bet time are ignored."""
        typed = rows.select(
            parse_timestamp("bet_datetime").alias("bet_datetime"),
            parse_double("betting_amount").alias("betting_amount"),
            "received_at",
        ).filter(F.col("bet_datetime").isNotNull())
        on_time = F.col("received_at") - F.col("bet_datetime") <= F.lit(self.lateness)
        counted = typed.groupBy(F.window("bet_datetime", "1 hour").alias("hour")).agg(
            F.count_if(on_time).cast("bigint").alias("bets"),
            F.count_if(~on_time).cast("bigint").alias("late_bets"),
            F.sum(F.when(on_time, F.col("betting_amount"))).alias("total_betting_amount"),
            F.max("received_at").alias("latest_arrival"),
        )
        return counted.select(F.col("hour.start").alias("window_start"), *counted.columns[1:])

    def _batch_path(self, kind: str, attempt: str) -> str:
        return self._path(kind, attempt)

    def _markers(self) -> DataFrame | None:
        """Commit markers, one small row per committed micro-batch."""
        try:
            return (
                self.spark.read.schema("epoch BIGINT, attempt STRING")
                .option("recursiveFileLookup", "true")
                .json(self._path("committed"))
            )
        except AnalysisException:
            return None

    def _latest_committed(self, below: int | None = None) -> Row | None:
        """epoch and attempt of the latest committed micro-batch."""
        markers = self._markers()
        if markers is None:
            return None
        if below is not None:
            markers = markers.filter(F.col("epoch") < F.lit(below))
        return markers.agg(F.max(F.struct("epoch", "attempt"))).first()[0]

    def _version(self, attempt: str) -> DataFrame:
        return self.spark.read.parquet(self._batch_path("versions", attempt))

    def _closed_in(self, table: DataFrame) -> DataFrame:
        """Hours of a complete hourly table that no later row can reach on time.

        Rows arrive in received_at order, so a later row arrives no earlier
        than the latest arrival seen; it is late for every hour whose end plus
        the lateness lies at or before that instant.
        """
        latest = table.agg(F.max("latest_arrival").cast("string")).first()[0]
        if latest is None:
            return table.limit(0)
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        return table.filter(F.lit(latest).cast("timestamp_ntz") - end >= F.lit(self.lateness))

    def publish(self, table: DataFrame, epoch: int) -> None:
        """Store the complete hourly table of one micro-batch and emit the
        hours it closed. Files of an attempt that was stopped stay without a
        commit marker, so nobody reads them."""
        done = self._latest_committed(below=epoch + 1)
        if done is not None and done.epoch == epoch:
            return
        previous, attempt = self._latest_committed(below=epoch), f"batch-{epoch:012d}-{uuid.uuid4().hex}"
        table.write.parquet(self._batch_path("versions", attempt))
        closed = self._closed_in(self._version(attempt))
        if previous is not None:
            before = self._closed_in(self._version(previous.attempt)).select("window_start")
            closed = closed.join(before, "window_start", "left_anti")
        closed.select(
            "window_start",
            "bets",
            "total_betting_amount",
            F.lit(epoch).cast("bigint").alias("closed_in_epoch"),
            F.lit(attempt).alias("attempt"),
        ).write.parquet(self._batch_path("closed", attempt))
        self.spark.range(1).select(F.lit(epoch).cast("bigint").alias("epoch"), F.lit(attempt).alias("attempt")).write.json(
            self._batch_path("committed", attempt)
        )

    def totals(self) -> DataFrame | None:
        """Counts per hour as of the latest committed micro-batch."""
        latest = self._latest_committed()
        if latest is None:
            return None
        return self._version(latest.attempt).select("window_start", "bets", "late_bets", "total_betting_amount")

    def closed(self) -> DataFrame | None:
        """Every hour emitted as closed, with its on-time figures and the
        micro-batch that closed it; files of an uncommitted batch are left out."""
        markers = self._markers()
        if markers is None:
            return None
        emitted = self.spark.read.option("recursiveFileLookup", "true").parquet(self._path("closed"))
        return emitted.join(markers, "attempt", "left_semi").drop("attempt")


def start_hourly_stream(
    stream: DataFrame,
    counts: HourlyBetCounts,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep per-hour bet counts current as feed files land."""
    writer = (
        counts.hourly(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda table, epoch: counts.publish(table, epoch))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()
