"""Merged feed files give the same tables as a full validation after every
file, also when files arrive later or a merge is stopped."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rowgate.operators.contract import coerce_bets
from rowgate.operators.features import customer_features
from rowgate.operators.rules import annotate_bets, annotate_with_flags, drop_flags, feature_window
from rowgate.plans.outputs import fresh_output_dir
from rowgate.streaming.incremental import FeedHistory


class Stopped(RuntimeError):
    pass


class StopsBeforeFeatures(FeedHistory):
    """Its process dies in a merge after some tables are written."""

    def _write_features(self, *args):
        raise Stopped()


def _rows(df):
    return sorted(map(str, df.collect()))  # as text, NaN equals NaN


def _same_features(found, wanted):
    found = {r.customer_id: tuple(r)[:-1] for r in found.collect()}
    wanted = {r.customer_id: tuple(r)[:-1] for r in wanted.collect()}
    assert found.keys() == wanted.keys()
    for customer, row in wanted.items():
        for a, b in zip(found[customer], row):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(b, float) else a == b, customer


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merges_match_a_full_validation(spark, data_dir, folder):
    feed = spark.read.parquet(os.path.join(data_dir, folder, "bet_feed.parquet"))
    order = feed.groupBy("feed_file").agg(F.min("received_at").alias("at")).orderBy("at", "feed_file")
    files = [r.feed_file for r in order.collect()]
    half = len(files) // 2
    root = fresh_output_dir(spark, "merge_restart")

    early = feed.filter(F.col("feed_file").isin(files[:half]))
    assert FeedHistory(spark, root).merge(early)
    with pytest.raises(Stopped):
        StopsBeforeFeatures(spark, root).merge(feed)
    history = FeedHistory(spark, root)
    assert {r.feed_file for r in history.merged_files().collect()} == set(files[:half])
    assert history.merge(feed)
    assert not history.merge(feed)
    assert {r.feed_file for r in history.merged_files().collect()} == set(files)

    for last in (0, half // 2, half, len(files) - 2):
        so_far = coerce_bets(feed.filter(F.col("feed_file").isin(files[: last + 1])))
        assert _rows(drop_flags(history.annotated(after=files[last]))) == _rows(annotate_bets(so_far))
    whole = annotate_with_flags(coerce_bets(feed))
    assert _rows(history.annotated()) == _rows(whole)
    _same_features(history.features(), customer_features(feature_window(whole)))


def test_an_empty_feed_gives_empty_tables(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "bet_feed.parquet")).limit(0)
    history = FeedHistory(spark, fresh_output_dir(spark, "merge_empty"))
    history.merge(feed)
    assert history.annotated().count() == 0 and history.features().count() == 0
