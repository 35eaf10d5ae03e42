"""Helpers the corpus operators share: lineage cuts, Arrow batches, size-checked joins."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.plans.outputs import fresh_output_dir

BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to a fresh folder that the cluster shares, and read back.

    It cuts the lineage: a lost executor costs a read of this copy, not the
    work before it.
    """
    path = fresh_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of a few fixed-width columns for broadcast if it has
    at most `rows` rows; beyond that Spark joins it by shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def with_row_keys(df: DataFrame, name: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add a column `name` that tells rows apart which share a key but not their text.

    It is the key itself, but for the other texts of a repeated key, and for null
    keys, a number from 2 ** 62 up that follows from key and text.
    """
    version = F.xxhash64(text)
    number = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(key, text), 2)
    repeated = stored(df.groupBy(F.col(key).alias("_key")).count().filter("count > 1 AND _key IS NOT NULL"), "repeated-keys")
    if repeated.isEmpty():  # as is usual; then no text needs a look
        return df.select(*df.columns, F.coalesce(F.col(key), number).alias(name))
    several = stored(
        df.join(broadcast_if_few(repeated), df[key] == F.col("_key")).groupBy("_key").agg(F.min(version).alias("_first")),
        "keys-of-several-texts",
    )
    other = F.col(key).isNull() | F.coalesce(F.col("_first") != version, F.lit(False))
    joined = df.join(broadcast_if_few(several), df[key] == F.col("_key"), "left")
    return joined.select(*df.columns, F.when(other, number).otherwise(F.col(key)).alias(name))


def release_unused_memory() -> None:
    """Give memory that Arrow and the C library hold free back to the system.

    A Python worker outlives its tasks, and would keep it beside what the next step needs.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):  # only glibc has it
        trim(0)


def row_runs(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `most_bytes` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(edges, edges[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """`row_runs` of a task's batch, so that one of very long texts is not worked on
    at once. Unused memory goes back to the system after the last run."""
    yield from row_runs(batch, column, most_bytes)
    release_unused_memory()


def sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Runs of whole groups from batches that arrive sorted by `keys`.

    A group that continues in the next batch waits for its end; the caller
    bounds the size of a group. Unused memory goes back as in `text_slices`.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.num_rows - 1
        same = np.ones(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key)
            same &= pc.equal(column, column[last]).to_numpy(zero_copy_only=False)
        cut = 0 if same.all() else int(np.flatnonzero(~same)[-1]) + 1
        first_continues = waiting and all(
            waiting[-1].column(k)[-1] == batch.column(k)[0] for k in keys
        )
        if waiting and not first_continues:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
        release_unused_memory()
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each group of equal, neighbouring keys begins, and the number of rows."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.append(np.flatnonzero(new), len(new))
