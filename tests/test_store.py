"""The bucketed store: what a batch reads and writes, and what is on disk."""

import os
import re

from pyspark.sql import functions as F

from rowgate.operators.contract import coerce_bets
from rowgate.operators.report import validation_report
from rowgate.operators.rules import annotate_with_flags, quarantine_rows, valid_rows
from rowgate.plans import catalog
from rowgate.plans.outputs import fresh_output_dir
from rowgate.streaming.store import BetStore


def _rows(df):
    return sorted(map(str, df.collect()))


def _rewritten(store, table):
    """Buckets that the latest merge wrote."""
    latest = store.merges()[-1]
    return [bucket for (name, bucket), merge in store._versions().items() if name == table and merge == latest]


def test_a_small_batch_touches_few_buckets(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bet_feed.parquet"))
    store = BetStore(spark, fresh_output_dir(spark, "store"), with_features=False, buckets=16)
    assert store.merge_batch(feed, "first")
    assert not store.merge_batch(feed, "first")
    assert len(_rewritten(store, "bets")) >= 14
    known = store.valid().filter("customer_id IS NOT NULL").orderBy("bet_id").first()
    # Made up for the test: a bet of a new customer with the id of an earlier valid bet.
    small = feed.limit(1).withColumns({"bet_id": F.lit(str(known.bet_id)), "customer_id": F.lit("new"), "bet_num": F.lit("1")})
    assert store.merge_batch(small, "second")
    assert len(_rewritten(store, "bets")) <= 2 and len(_rewritten(store, "ids")) == 1 and len(_rewritten(store, "counts")) <= 2

    whole = annotate_with_flags(coerce_bets(feed.unionByName(small)))
    assert _rows(store.valid()) == _rows(valid_rows(whole))
    assert _rows(store.quarantine()) == _rows(quarantine_rows(whole))
    assert store.report().first() == validation_report(whole).first()


def test_a_batch_adds_to_buckets_until_they_have_many_parts(spark, data_dir, monkeypatch):
    monkeypatch.setattr("rowgate.streaming.store.MOST_PARTS", 2)
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "bet_feed.parquet"))
    store, so_far = BetStore(spark, fresh_output_dir(spark, "store"), with_features=False, buckets=2), None
    for i in range(3):
        batch = feed.filter(F.pmod(F.xxhash64("bet_id", "feed_file"), F.lit(3)) == i)
        so_far = batch if so_far is None else so_far.unionByName(batch)
        assert store.merge_batch(batch, f"batch {i}")
        stored = spark.read.parquet(store._path("bets", store.merges()[-1])).count()
        assert stored == (so_far if i == 2 else batch).count()
    whole = annotate_with_flags(coerce_bets(so_far))
    assert _rows(store.annotated()) == _rows(whole)
    assert store.report().first() == validation_report(whole).first()


def test_a_later_call_merges_only_new_files(spark, data_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "bet_feed.parquet"))
    files = sorted(r.feed_file for r in feed.select("feed_file").distinct().collect())
    late, table = F.col("feed_file").isin(files[-2:]), str(tmp_path / "bet_feed.parquet")
    feed.filter(~late).write.parquet(table)
    catalog.incremental_validation_merge(spark, str(tmp_path)).count()
    feed.filter(late).write.mode("append").parquet(table)
    assert _rows(catalog.incremental_validation_merge(spark, str(tmp_path))) == _rows(catalog.valid_rows(spark, str(tmp_path)))
    history = catalog._merged_feed(spark, str(tmp_path), "merged-bets", False)
    assert len(history.merges()) == 2 and history.root.endswith("store-0000")
    # More rows of a merged file cannot be merged, so a new store begins.
    feed.limit(5).write.mode("append").parquet(table)
    assert _rows(catalog.incremental_validation_merge(spark, str(tmp_path))) == _rows(catalog.valid_rows(spark, str(tmp_path)))


def test_the_jvm_compiles_the_typing_and_dealing_of_bets(spark, data_dir, capsys):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bet_feed.parquet"))
    store = BetStore(spark, fresh_output_dir(spark, "store"))
    coerce_bets(feed).withColumn("bucket", store._bet_bucket()).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Methods of more than 8000 bytes are interpreted, which takes several times as long.
    assert sizes and max(sizes) < 8000
