"""A store of validated bets that takes one batch after another.

A new bet can turn an earlier one into a duplicate, so validity depends on all
bets so far. The store keeps its tables in hash buckets. A batch adds its bets
to them and reads only the buckets that it can change:

- `bets` has the typed bets, by customer. Those that fail a rule by themselves are
  quarantined for good, in folders of their own. Bets of one customer and number
  always share a bucket.
- `ids` has each bet's id with its bucket of bets, by bet id.
- `repeated_ids` and `repeated_pairs` have the keys that several bets share, with the
  place of the second bet. They move earlier bets from the valid ones to the
  quarantine, so that no stored bet is written again.
- `counts` has what each batch changed in the counts of its customers, and `features`
  the figures of each bucket's customers. The report and the feature table are put
  together from them.

A customer's bets are dealt in slices of numbers, and bets without a customer by
what they hold, so no bucket grows with one customer. A bucket in many parts is
written as one with the next merge.

Each merge writes to folders of its own. They count once the merge's last file,
the marker, is there: after a stop, the next call does the same merge again.
Nothing is deleted or overwritten; old versions stay until an operator removes
them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rowgate import betting
from rowgate.operators.contract import BET_SCHEMA, coerce_bets
from rowgate.operators.features import customer_features
from rowgate.operators.repeats import (
    ID_REPEATED,
    INVALID_FROM,
    PAIR,
    PAIR_REPEATED,
    PLACE,
    ROW_RULES,
    newly_repeated,
    sound_spans,
    split_by_keys,
    with_known_repeats,
)
from rowgate.operators.report import COUNTS, combined_counts, customer_counts, report_from_counts
from rowgate.operators.rules import (
    feature_window,
    flag_column,
    in_feature_window,
    pair_eligible,
    quarantine_rows,
    valid_from_flags,
    with_expected_values,
    with_outcome,
    with_row_flags,
)
from rowgate.operators.sequence import SLICE_WIDTH, written_copy

LEAST_BUCKETS = 16
BUCKET_BETS = 1_000_000
MOST_PARTS = 8
SOUND = "sound"
PLACED = T.StructType(
    [*BET_SCHEMA.fields, T.StructField(PLACE, T.StringType()), T.StructField("bucket", T.IntegerType()), T.StructField(SOUND, T.BooleanType())]
)
KNOWN_IDS = "bet_id BIGINT, holder INT"
REPEATED_IDS = "bet_id BIGINT, again STRING"
REPEATED_PAIRS = "customer_id STRING, bet_num DOUBLE, again STRING"
Parts = dict[tuple[str, int], list[str]]


def buckets_for(bets: DataFrame) -> int:
    """As many buckets as keep each to about BUCKET_BETS of these bets."""
    return max(LEAST_BUCKETS, bets.count() // BUCKET_BETS)


class BetStore:
    """Valid and quarantined bets, the report and the features, current after each merged batch.

    `buckets` counts for a new store only. A bucket is worked on by one task, so
    choose enough for the bets that the store will hold, see `buckets_for`.
    """

    def __init__(self, spark: SparkSession, root: str, with_features: bool = True, buckets: int = LEAST_BUCKETS):
        self.spark = spark
        self.root = root
        self.with_features = with_features
        self.buckets = buckets

    # ------------------------------------------------------------ versions

    def _path(self, table: str, merge: str) -> str:
        return os.path.join(self.root, table, f"merge={merge}")

    def _marks(self) -> list:
        """merge, batch and buckets of each complete merge, in order: a small row for each."""
        try:
            found = self.spark.read.schema("merge STRING, batch STRING, buckets INT").option("recursiveFileLookup", "true")
            marks = sorted(found.json(os.path.join(self.root, "committed")).collect(), key=lambda r: r.merge)
        except AnalysisException:
            return []
        if marks:
            self.buckets = marks[0].buckets
        return marks

    def merges(self) -> list[str]:
        """Names of the complete merges, in order."""
        return [mark.merge for mark in self._marks()]

    def _parts(self) -> Parts:
        """Which merges wrote the parts of each bucket of each table, in order."""
        merges = self.merges()
        parts: Parts = {}
        if merges:
            state = self.spark.read.schema("table STRING, number INT, written STRING").parquet(self._path("state", merges[-1]))
            for r in sorted(state.collect()):
                parts.setdefault((r.table, r.number), []).append(r.written)
        return parts

    def _versions(self) -> dict[tuple[str, int], str]:
        """Which merge last wrote to each bucket of each table."""
        return {bucket: written[-1] for bucket, written in self._parts().items()}

    @staticmethod
    def _written(table: str, merge: str, parts: Parts) -> set[int]:
        """The buckets of a table that a merge wrote to."""
        return {bucket for (name, bucket), written in parts.items() if name == table and written[-1] == merge}

    def _read(self, table: str, schema: T.StructType | str, parts: Parts, only: Iterable[int] | None = None) -> DataFrame:
        wanted = None if only is None else set(only)
        paths = [
            f"{self._path(table, merge)}/bucket={bucket}"
            for (name, bucket), merges in sorted(parts.items())
            if name == table and (wanted is None or bucket in wanted)
            for merge in merges
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        columns = self.spark.createDataFrame([], schema).columns
        return self.spark.read.schema(schema).option("basePath", os.path.join(self.root, table)).parquet(*paths).select(*columns)

    def _write(self, df: DataFrame, table: str, merge: str, parts: Parts) -> None:
        """Add rows to their buckets, and note the new parts. Buckets in too many parts are written whole."""
        full = {bucket for (name, bucket), merges in parts.items() if name == table and len(merges) >= MOST_PARTS}
        if full:
            df = df.unionByName(self._read(table, df.schema, parts, full))
            df = combined_counts(df, also=["bucket"]) if table == "counts" else df
        dealt, by = df.repartition(self.buckets, "bucket"), ["bucket"]
        if table == "bets":
            # Checked only now: in one step with the typing of text, the generated code is too long for the JVM to compile.
            dealt, by = with_row_flags(dealt).withColumn(SOUND, valid_from_flags(ROW_RULES)).select(*PLACED.names), ["bucket", SOUND]
        dealt.write.partitionBy(*by).parquet(self._path(table, merge))
        there = self.spark.read.schema("bucket INT").parquet(self._path(table, merge)).select("bucket").distinct().collect()
        for bucket in (r.bucket for r in there):
            parts[table, bucket] = [*([] if bucket in full else parts.get((table, bucket), [])), merge]

    # ------------------------------------------------------------ buckets

    def _customer_bucket(self, part: Column) -> Column:
        return F.pmod(F.xxhash64("customer_id", part.cast("bigint")), F.lit(self.buckets)).cast("int")

    def _bet_bucket(self) -> Column:
        number = F.when((F.col("bet_num") >= 0) & (F.col("bet_num") < 2.0**53), F.floor(F.col("bet_num") / float(SLICE_WIDTH)))
        spread = F.pmod(F.xxhash64("bet_id", "bet_datetime", "betting_amount"), F.lit(max(1, self.buckets // 8)))
        return self._customer_bucket(F.when(F.col("customer_id").isNull(), spread).otherwise(F.coalesce(number, F.lit(0))))

    # ------------------------------------------------------------ merge

    def merge_batch(self, raw: DataFrame, batch: str, generated_at: datetime | None = None) -> bool:
        """Merge raw feed rows as one batch; False if a batch of that name was merged before."""
        marks = self._marks()
        if batch in {mark.batch for mark in marks}:
            return False
        self._merge(coerce_bets(raw).withColumn(PLACE, F.lit(f"{len(marks):08d}")), self._new_name(len(marks)), batch, generated_at)
        return True

    @staticmethod
    def _new_name(number: int) -> str:
        return f"{number:08d}-{uuid.uuid4().hex}"

    def _merge(self, bets: DataFrame, merge: str, batch: str, generated_at: datetime | None = None) -> None:
        """Merge typed bets, whose places come after those of all earlier bets."""
        parts = self._parts()
        before = dict(parts)
        self._write(bets.select(*betting.BET_COLUMNS, PLACE).withColumn("bucket", self._bet_bucket()), "bets", merge, parts)
        dealt = self._written("bets", merge, parts)
        new = self._read("bets", PLACED, {("bets", bucket): [merge] for bucket in dealt}).filter(F.col(PLACE) >= F.lit(merge[:8]))

        changed = written_copy(self._merge_keys(new, dealt, merge, parts, before), "changed-bets")
        rows = self._with_repeats(new.unionByName(changed), parts)
        self._write_log(rows, new, merge)
        self._write_counts(rows, self._with_repeats(changed, before), merge, parts)
        if self.with_features:
            self._write_features(rows, merge, parts, generated_at)

        state = [(table, bucket, written) for (table, bucket), merges in parts.items() for written in merges]
        self.spark.createDataFrame(state, "table STRING, number INT, written STRING").coalesce(1).write.parquet(self._path("state", merge))
        mark = self.spark.range(1).select(F.lit(merge).alias("merge"), F.lit(batch).alias("batch"), F.lit(self.buckets).alias("buckets"))
        mark.write.json(self._path("committed", merge))

    def _merge_keys(self, new: DataFrame, dealt: set[int], merge: str, parts: Parts, before: Parts) -> DataFrame:
        """Store the new bets' ids and the keys that are repeated now. Returns the earlier bets that have such a key."""
        by_id = F.pmod(F.xxhash64("bet_id"), F.lit(self.buckets)).cast("int")
        self._write(new.select("bet_id", F.col("bucket").alias("holder"), by_id.alias("bucket")), "ids", merge, parts)
        known = self._read("ids", KNOWN_IDS, before, self._written("ids", merge, parts))
        ids = written_copy(newly_repeated(known, new, ["bet_id"]), "repeated-ids")
        self._write(ids.withColumn("bucket", by_id), "repeated_ids", merge, parts)

        takes_part = F.coalesce(pair_eligible(), F.lit(False))
        earlier = self._read("bets", PLACED, before, dealt)
        pairs = written_copy(newly_repeated(earlier.filter(takes_part), new.filter(takes_part), PAIR), "repeated-pairs")
        self._write(pairs.withColumn("bucket", self._customer_bucket(F.lit(0))), "repeated_pairs", merge, parts)

        holders = known.join(ids, known.bet_id.eqNullSafe(ids.bet_id), "left_semi").select("holder").distinct().collect()
        return split_by_keys(self._read("bets", PLACED, before, dealt | {r.holder for r in holders}), ids, pairs)[0]

    def _with_repeats(self, rows: DataFrame, parts: Parts) -> DataFrame:
        """Add the places from which bets are repeats."""
        ids, pairs = self._read("repeated_ids", REPEATED_IDS, parts), self._read("repeated_pairs", REPEATED_PAIRS, parts)
        return with_known_repeats(rows, ids, pairs)

    def _write_counts(self, rows: DataFrame, earlier: DataFrame, merge: str, parts: Parts) -> None:
        """Add the counts of new and changed bets, less those of the changed bets as they were."""
        now, then = (
            customer_counts(self._outcome(bets, F.col(ID_REPEATED).isNotNull(), F.col(PAIR_REPEATED).isNotNull()), also=["bucket"])
            for bets in (rows, earlier)
        )
        self._write(now.unionByName(then.withColumns({c: -F.col(c) for c in COUNTS})), "counts", merge, parts)

    def _write_features(self, rows: DataFrame, merge: str, parts: Parts, generated_at: datetime | None) -> None:
        """Renew the features in the buckets of customers with new or changed window bets. A window's
        numbers are in one slice, so in one bucket."""
        window = in_feature_window() & F.col("customer_id").isNotNull()
        touched = {r.bucket for r in rows.filter(window).select("bucket").distinct().collect()}
        bets = self._valid_bets(self._read("bets", PLACED, parts, touched).filter(window), parts)
        features = customer_features(bets, generated_at=generated_at).withColumn("bucket", self._customer_bucket(F.lit(0)))
        for bucket in touched:
            parts.pop(("features", bucket), None)
        self._write(features, "features", merge, parts)

    def _write_log(self, rows: DataFrame, new: DataFrame, merge: str) -> None:
        """For each place of this merge: its rows, and by how many the valid bets grew or shrank."""
        turns = F.inline(
            F.array(
                F.struct(F.col(PLACE).alias(PLACE), F.lit(0).alias("came"), F.lit(1).alias("turn")),
                F.struct(F.col(INVALID_FROM).alias(PLACE), F.lit(0).alias("came"), F.lit(-1).alias("turn")),
            )
        )
        turned = sound_spans(rows.filter(SOUND)).select(turns).filter(F.col(PLACE) >= F.lit(merge[:8]))
        came = new.select(PLACE, F.lit(1).alias("came"), F.lit(0).alias("turn"))
        log = came.unionByName(turned).groupBy(PLACE).agg(F.sum("came").alias("rows"), F.sum("turn").alias("_valid"))
        log.write.parquet(self._path("log", merge))

    # ------------------------------------------------------------ tables

    @staticmethod
    def _outcome(rows: DataFrame, id_repeated: Column, pair_repeated: Column) -> DataFrame:
        """Annotate stored bets. The rules for single rows are checked again only where one failed."""
        rows = rows.withColumns({flag_column("duplicate_bet_id"): id_repeated, flag_column("duplicate_customer_bet_num"): pair_repeated})
        sound = with_expected_values(rows.filter(SOUND)).withColumns({flag_column(rule): F.lit(False) for rule in ROW_RULES})
        return with_outcome(sound.unionByName(with_row_flags(rows.filter(~F.col(SOUND)))))

    def annotated(self, last: str | None = None) -> DataFrame:
        """Annotated bets of all merges, or as they stood after the place `last`."""
        parts = self._parts()
        rows = self._with_repeats(self._read("bets", PLACED, parts), parts)

        def repeated(column: str) -> Column:
            return F.col(column).isNotNull() if last is None else F.coalesce(F.col(column) <= F.lit(last), F.lit(False))

        rows = rows if last is None else rows.filter(F.col(PLACE) <= F.lit(last))
        return self._outcome(rows, repeated(ID_REPEATED), repeated(PAIR_REPEATED)).drop(*PLACED.names[-3:], ID_REPEATED, PAIR_REPEATED)

    def _valid_bets(self, bets: DataFrame, parts: Parts) -> DataFrame:
        sound = self._with_repeats(bets.filter(SOUND), parts)
        return sound.filter(F.col(ID_REPEATED).isNull() & F.col(PAIR_REPEATED).isNull()).select(*betting.BET_COLUMNS)

    def valid(self) -> DataFrame:
        """The valid bets: the sound ones, from their own folders, that share no key."""
        parts = self._parts()
        return self._valid_bets(self._read("bets", PLACED, parts), parts)

    def quarantine(self) -> DataFrame:
        """The quarantined bets with their reasons."""
        return quarantine_rows(self.annotated())

    def report(self) -> DataFrame:
        """The quality report, from the stored counts of each customer."""
        schema = customer_counts(self._outcome(self.spark.createDataFrame([], PLACED), F.lit(False), F.lit(False))).schema
        return report_from_counts(combined_counts(self._read("counts", schema, self._parts())))

    def features(self, generated_at: datetime | None = None) -> DataFrame:
        """Features of each customer's first bets. Those of bets without a customer, which
        are in many buckets, are put together now."""
        unknown = self.valid().filter(F.col("customer_id").isNull()).withColumn(betting.IS_VALID, F.lit(True))
        fresh = customer_features(feature_window(unknown), generated_at=generated_at)
        return self._read("features", fresh.schema, self._parts()).unionByName(fresh)
