"""From when on each bet is a repeat.

Rows come one batch after another: feed files, or months. Whether a row repeats
another only changes once: with the first batch that brings a second row of its
key. Knowing that place for every row gives the validity of all rows as it was
after any batch, without validating once per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.rules import pair_eligible, valid_from_flags, with_row_flags
from rowgate.operators.sequence import written_copy
from rowgate.operators.uniqueness import (
    DEFAULT_BROADCAST_LIMIT_BYTES,
    RepeatedKeys,
    attach_repeat_flag,
    find_repeated_key_sets,
)

PLACE = "place"
ID_REPEATED = "id_repeated_from"
PAIR_REPEATED = "pair_repeated_from"
INVALID_FROM = "invalid_from"
PAIR = ["customer_id", "bet_num"]
HASH_BYTES = 24
ROW_RULES = tuple(r for r in betting.RULE_NAMES if r not in ("duplicate_bet_id", "duplicate_customer_bet_num"))


def first_two_places(places: str) -> Column:
    """The two earliest places in the lists of a group's rows."""
    return F.slice(F.array_sort(F.flatten(F.collect_list(places))), 1, 2)


def earliest_two(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each key: `places`, those of its first two rows or its only one. Rows are counted
    per place first, so a key's list is as long as there are places, not rows."""
    counted = rows.groupBy(*keys, PLACE).agg(F.least(F.count(F.lit(1)), F.lit(2)).cast("int").alias("_copies"))
    listed = counted.withColumn("places", F.array_repeat(PLACE, F.col("_copies")))
    return listed.groupBy(*keys).agg(first_two_places("places").alias("places"))


def with_repeat_place(rows: DataFrame, keys: list[str], takes_part: Column, column: str) -> DataFrame:
    """Add the place from which a row's key is repeated; null if it never is.

    Copies are counted per key and file before they are compared, and rows that
    take no part stay out of the join.
    """
    counted = written_copy(
        rows.filter(takes_part).groupBy(*keys, PLACE).agg(F.count(F.lit(1)).alias("_copies")), "key-places"
    )
    first = counted.groupBy(*keys).agg(F.min(PLACE).alias("_first"), F.sum("_copies").alias("_all")).filter("_all > 1")
    second = (
        counted.join(first, keys)
        .filter((F.col("_copies") > 1) | (F.col(PLACE) > F.col("_first")))
        .groupBy(*keys)
        .agg(F.min(PLACE).alias("_again"))
    )
    found = rows.filter(takes_part).join(second, keys, "left")
    found = found.withColumn(column, F.when(F.col("_again").isNotNull(), F.greatest(PLACE, "_again"))).drop("_again")
    return found.unionByName(rows.filter(~takes_part), allowMissingColumns=True)


def with_id_repeat_place(rows: DataFrame) -> DataFrame:
    """Add the place from which a row's bet id is repeated; null ids repeat each other."""
    without_id = rows.filter(F.col("bet_id").isNull()).groupBy(PLACE).count().orderBy(PLACE).limit(2).collect()
    again = [r[PLACE] for r in without_id for _ in range(min(r["count"], 2))][1:2]
    known = with_repeat_place(rows, ["bet_id"], F.col("bet_id").isNotNull(), ID_REPEATED)
    if not again:
        return known
    return known.withColumn(
        ID_REPEATED, F.when(F.col("bet_id").isNull(), F.greatest(F.col(PLACE), F.lit(again[0]))).otherwise(F.col(ID_REPEATED))
    )


def _hashed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"_id": F.xxhash64("bet_id"), "_pair": F.xxhash64(*PAIR)})


def _split(rows: DataFrame, by_id: RepeatedKeys, by_pair: RepeatedKeys) -> tuple[DataFrame, DataFrame]:
    takes_part = F.coalesce(pair_eligible(), F.lit(False))
    marked = attach_repeat_flag(attach_repeat_flag(_hashed(rows), by_id), by_pair, takes_part)
    again = F.col("_id_again") | F.col("_pair_again")
    return marked.filter(again).select(*rows.columns), marked.filter(~again).select(*rows.columns)


def split_by_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may share a bet id, or customer and bet number, with another row, and all others.

    Only hashes of the keys are shuffled, and those that occur twice are few enough to be sent to
    the rows. So rows stay where they are, and keys need comparing among the few of the first part.
    """
    takes_part = F.coalesce(pair_eligible(), F.lit(False))
    return _split(rows, *find_repeated_key_sets(_hashed(rows), [(["_id"], "_id_again", None), (["_pair"], "_pair_again", takes_part)]))


def split_by_keys(rows: DataFrame, ids: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may have one of these bet ids, or pairs of customer and bet number, and all others."""

    def hashes(keys: DataFrame, columns: list[str], name: str) -> RepeatedKeys:
        found = keys.select(F.xxhash64(*columns).alias(name)).distinct().withColumn(f"{name}_again", F.lit(True))
        return RepeatedKeys(found, (name,), f"{name}_again", keys.count() * HASH_BYTES, False)

    return _split(rows, hashes(ids, ["bet_id"], "_id"), hashes(pairs, PAIR, "_pair"))


def newly_repeated(known: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that have a second row since `new` came, with its place as `again`."""
    rows = known.select(*keys, F.lit("").alias(PLACE)).unionByName(new.select(*keys, PLACE)).withColumn("_hash", F.xxhash64(*keys))
    counted = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"), F.bool_or(F.col(PLACE) != "").alias("_new"))
    several = written_copy(counted.filter("_rows > 1 AND _new").select("_hash"), "repeated-hashes")
    if several.count() * HASH_BYTES <= DEFAULT_BROADCAST_LIMIT_BYTES:
        several = F.broadcast(several)
    places = earliest_two(rows.join(several, "_hash", "left_semi"), keys)
    return places.filter("size(places) = 2 AND places[1] <> ''").select(*keys, F.col("places")[1].alias("again"))


def with_known_repeats(rows: DataFrame, ids: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the places from which rows are repeats, by the tables of repeated keys that `newly_repeated` gives."""
    alike, alone = split_by_keys(rows, ids, pairs)
    # Bets without an id would all meet in one task; what they share is a single place.
    without_id = ids.filter("bet_id IS NULL").first()
    known = ids.filter("bet_id IS NOT NULL").withColumnRenamed("again", "_by_id")
    found = alike.join(known, "bet_id", "left").join(pairs.withColumnRenamed("again", "_by_pair"), PAIR, "left")
    by_id = F.when(F.col("bet_id").isNull(), F.lit(without_id and without_id.again).cast("string")).otherwise(F.col("_by_id"))
    by_pair = F.when(pair_eligible(), F.col("_by_pair"))
    since = {name: F.when(place.isNotNull(), F.greatest(F.col(PLACE), place)) for name, place in ((ID_REPEATED, by_id), (PAIR_REPEATED, by_pair))}
    return found.withColumns(since).drop("_by_id", "_by_pair").unionByName(alone, allowMissingColumns=True)


def with_repeat_places(rows: DataFrame) -> DataFrame:
    """Add the places from which a row's bet id, and its customer and bet number, are repeated."""
    takes_part = F.coalesce(pair_eligible(), F.lit(False))
    alike, alone = split_by_repeats(rows)
    alike = with_id_repeat_place(written_copy(alike, "repeated-rows"))
    return with_repeat_place(alike, ["customer_id", "bet_num"], takes_part, PAIR_REPEATED).unionByName(
        alone, allowMissingColumns=True
    )


def valid_spans(rows: DataFrame) -> DataFrame:
    """Bets that are valid after at least one batch: from `place` on, and before
    `invalid_from` if that is not null. `invalid_reasons` names the rules that they fail then."""
    return sound_spans(with_row_flags(rows).filter(valid_from_flags(ROW_RULES)))


def sound_spans(sound: DataFrame) -> DataFrame:
    """The same, from rows that fail no rule by themselves."""
    repeated = {"duplicate_bet_id": ID_REPEATED, "duplicate_customer_bet_num": PAIR_REPEATED}
    failed = F.concat_ws(",", *[F.when(F.col(since) == F.col(INVALID_FROM), F.lit(rule)) for rule, since in repeated.items()])
    reasons = F.when(F.col(INVALID_FROM).isNotNull(), failed).alias(betting.INVALID_REASONS)
    return (
        sound.withColumn(INVALID_FROM, F.least(ID_REPEATED, PAIR_REPEATED))
        .filter(F.col(INVALID_FROM).isNull() | (F.col(INVALID_FROM) > F.col(PLACE)))
        .select(*betting.BET_COLUMNS, PLACE, INVALID_FROM, reasons)
    )
