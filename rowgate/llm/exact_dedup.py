"""Exact deduplication of texts that differ at most in white space.

Texts become digests, and copies meet by digest. Each task keeps a cuckoo
filter over the live digests of its share: a short fingerprint in one of two
buckets of four slots. A miss means that a digest is new; a hit is verified
against the digest stored for the slot. Digests can be removed again, and a
filter with no free slot doubles and is refilled from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.shared import broadcast_if_few, stored

SLOTS = 4
MOST_KICKS = 200
PARTIAL_GROUPS = 64


class CuckooIndex:
    """Live digests with the smallest document id and the number of copies."""

    def __init__(self, buckets: int = 1024):
        self.entries: list[list | None] = []
        self.free: list[int] = []
        self._resize(buckets)

    def _resize(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = [0] * (buckets * SLOTS)
        self.rows = [0] * (buckets * SLOTS)
        for row, entry in enumerate(self.entries):
            if entry is not None and not self._place(self._print(entry[0]), self._bucket(entry[0]), row):
                return self._resize(2 * buckets)

    @staticmethod
    def _print(digest: bytes) -> int:
        return int.from_bytes(digest[:2], "little") or 1

    def _bucket(self, digest: bytes) -> int:
        return int.from_bytes(digest[-8:], "little") & self.mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 & self.mask)

    def _place(self, fingerprint: int, bucket: int, row: int) -> bool:
        """Put an entry into one of its buckets, moving others on if both are full."""
        for turn in range(MOST_KICKS):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.rows[slot] = fingerprint, row
                    return True
            if turn:
                slot = bucket * SLOTS + turn % SLOTS
                fingerprint, self.prints[slot] = self.prints[slot], fingerprint
                row, self.rows[slot] = self.rows[slot], row
            bucket = self._other(bucket, fingerprint)
        return False

    def _slot(self, digest: bytes) -> int | None:
        """The slot of a live digest: fingerprint hits count once the stored digest is the same."""
        fingerprint, bucket = self._print(digest), self._bucket(digest)
        for at in (bucket, self._other(bucket, fingerprint)):
            for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                if self.prints[slot] == fingerprint and self.entries[self.rows[slot]][0] == digest:
                    return slot
        return None

    def insert(self, digest: bytes, keep: int, copies: int = 1) -> None:
        slot = self._slot(digest)
        if slot is not None:
            entry = self.entries[self.rows[slot]]
            entry[1], entry[2] = min(entry[1], keep), entry[2] + copies
            return
        row = self.free.pop() if self.free else len(self.entries)
        if row == len(self.entries):
            self.entries.append(None)
        self.entries[row] = [digest, keep, copies]
        if not self._place(self._print(digest), self._bucket(digest), row):
            self._resize(2 * (self.mask + 1))

    def remove(self, digest: bytes) -> bool:
        """Forget a digest; false if it is not live."""
        slot = self._slot(digest)
        if slot is None:
            return False
        row = self.rows[slot]
        self.prints[slot], self.entries[row] = 0, None
        self.free.append(row)
        return True

    def __contains__(self, digest: bytes) -> bool:
        return self._slot(digest) is not None

    def live(self) -> Iterator[tuple[bytes, int, int]]:
        return (tuple(entry) for entry in self.entries if entry is not None)


def _digest(text: Column) -> Column:
    normal = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(normal, 256))


def text_digests(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, digest): SHA-256 of the text with each run of ASCII white space as one space."""
    return df.select(df[key].alias("key"), _digest(df[text]).alias("digest")).withColumnRenamed("key", key)


def repeated_digests(digests: DataFrame, key: str = "doc_id") -> DataFrame:
    """(digest, keep_id, group_size) of each digest that several rows have.

    Copies are first combined to at most PARTIAL_GROUPS rows a digest, so a
    group of any size costs its index few insertions.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = CuckooIndex()
        for batch in batches:
            for digest, keep, copies in zip(*(batch.column(i).to_pylist() for i in range(3))):
                known.insert(digest, keep, copies)
        found = [entry for entry in known.live() if entry[2] > 1]
        for begin in range(0, len(found), 10_000):
            columns = zip(*found[begin : begin + 10_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))],
                ["digest", "keep_id", "group_size"],
            )

    share = F.pmod(F.xxhash64(key), F.lit(PARTIAL_GROUPS))
    partial = (
        digests.groupBy("digest", share.alias("share"))
        .agg(F.min(key).cast("long").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        .select("digest", "keep_id", "copies")
    )
    return partial.repartition("digest").mapInArrow(index, "digest binary, keep_id long, group_size long")


def deduplicate(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each row of `df`: (key, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are the same after each run of ASCII white space
    became one space; null counts as empty. The row with the smallest integer
    key stays, and only one of the rows that share that key and the text. Other
    columns are left out; an empty table gives an empty result.
    """
    digests = stored(text_digests(df, text, key), "text-digests")
    groups = stored(repeated_digests(digests, key), "repeated-texts")
    keep = F.coalesce("keep_id", F.col(key).cast("long"))
    # Rows with the same key and text are counted, then listed again by number.
    rows = digests.groupBy("digest", key).agg(F.count(F.lit(1)).cast("int").alias("n"))
    return rows.join(groups, "digest", "left").select(
        key,
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col(key) == keep).alias("first"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.explode(F.sequence(F.lit(1), "n")).alias("number"),
    ).select(key, "keep_id", "group_size", (F.col("first") & (F.col("number") == 1)).alias("kept"), "text_sha256")


def without_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of `df` that `deduplicate` keeps, with all their columns.

    Of rows that share a key and a text any one stays. Rows that share only the
    key are told apart by their texts.
    """
    found = deduplicate(df, text, key).filter("not kept").select(
        F.col(key).alias("_key"), "keep_id", F.unhex("text_sha256").alias("_digest")
    )
    dropped = stored(
        found.groupBy("_key", "_digest").agg((F.first("keep_id") == F.col("_key")).alias("_repeated")), "dropped-copies"
    )
    marked = df.withColumn("_text", _digest(df[text])).join(
        broadcast_if_few(dropped, 500_000), (F.col("_key") == df[key]) & (F.col("_digest") == F.col("_text")), "left"
    )
    single = marked.filter("_repeated is null").select(*df.columns)
    return single.unionByName(marked.filter("_repeated").dropDuplicates(["_key", "_digest"]).select(*df.columns))
