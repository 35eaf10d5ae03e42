"""A feed replayed as a stream gives the same tables as one batch."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rowgate.functions.parsing import parse_double, parse_timestamp
from rowgate.plans import catalog
from rowgate.plans.outputs import fresh_output_dir
from rowgate.streaming import replay


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _close_rows(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y))):
                return False
        elif x != y:
            return False
    return True


def test_streaming_matches_batch(spark, small):
    got = sorted((tuple(r) for r in replay.streaming_validation(spark, small).collect()), key=str)
    want = sorted((tuple(r) for r in catalog.annotate_bets(spark, small).collect()), key=str)
    assert len(got) == len(want) and all(_close_rows(a, b) for a, b in zip(got, want))
    assert replay.streaming_report(spark, small).first() == catalog.validation_report(spark, small).first()
    f1 = {r.customer_id: tuple(r)[:-1] for r in replay.streaming_customer_features(spark, small).collect()}
    f2 = {r.customer_id: tuple(r)[:-1] for r in catalog.customer_features(spark, small).collect()}
    assert f1.keys() == f2.keys()
    assert all(_close_rows(f1[k], f2[k]) for k in f1)


def test_incremental_merges_match_batch(spark, small):
    v1 = sorted(map(tuple, catalog.incremental_validation_merge(spark, small).collect()), key=str)
    v2 = sorted(map(tuple, catalog.valid_rows(spark, small).collect()), key=str)
    assert v1 == v2
    f1 = {r.customer_id: tuple(r)[:-1] for r in catalog.incremental_feature_merge(spark, small).collect()}
    f2 = {r.customer_id: tuple(r)[:-1] for r in catalog.customer_features(spark, small).collect()}
    assert f1.keys() == f2.keys()
    assert all(_close_rows(f1[k], f2[k]) for k in f1)


def _direct_hourly_counts(spark, folder):
    feed = spark.read.parquet(f"{folder}/bet_feed.parquet").select(
        parse_timestamp("bet_datetime").alias("t"), "received_at", parse_double("betting_amount").alias("a")
    ).filter("t IS NOT NULL")
    late = F.col("received_at") > F.col("t") + F.expr("INTERVAL 6 HOURS")
    return {
        r.w: (r.bets, r.late_bets)
        for r in feed.groupBy(F.date_trunc("hour", "t").alias("w"))
        .agg(F.count_if(~late).alias("bets"), F.count_if(late).alias("late_bets"))
        .collect()
    }


def test_hourly_counts_match_a_direct_count(spark, small):
    got = {r.window_start: (r.bets, r.late_bets) for r in replay.streaming_hourly_bets(spark, small).collect()}
    assert got == _direct_hourly_counts(spark, small)


def test_hourly_stream_resumes_after_a_stop(spark, small):
    root = fresh_output_dir(spark, "hourly_restart")
    landing, feed = f"{root}/landing", spark.read.parquet(f"{small}/bet_feed.parquet")
    quarters = replay.arrival_quarters(feed)
    replay.replay(feed, landing, lambda: replay.run_hourly_stream(spark, landing, root), quarters[:2])
    replay.replay(feed, landing, lambda: None, quarters[2:])
    counts = replay.run_hourly_stream(spark, landing, root)

    got = {r.window_start: (r.bets, r.late_bets) for r in counts.totals().collect()}
    want = _direct_hourly_counts(spark, small)
    assert got == want

    closed = counts.closed().collect()
    hours = [r.window_start for r in closed]
    assert len(hours) == len(set(hours)), "an hour was emitted twice"
    assert set(hours) <= set(want)
    assert all(r.bets == want[r.window_start][0] for r in closed)
    # Every hour but those within the lateness of the last arrival is closed.
    assert len(hours) >= len(want) - 8
    # A replayed micro-batch is skipped: publishing a committed epoch again changes nothing.
    last = counts._latest_committed().epoch
    counts.publish(counts.totals().limit(0), last)
    assert {r.window_start: (r.bets, r.late_bets) for r in counts.totals().collect()} == want
