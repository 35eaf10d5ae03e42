"""Flag rows whose key occurs more than once, without shuffling the rows.

A window count partitioned by the key would send every row to the task owning
its key: a hot key (all unparsable ids are NULL, one customer can hold a large
share of a feed) then lands in one task. Instead the keys are counted with a
grouped aggregate, which combines map-side so a hot key costs one partial row
per input task, and only keys seen more than once are kept. That set is joined
back to the rows: broadcast when its measured size is under a limit, otherwise
as a shuffle join on the key, where adaptive execution splits skewed
partitions. NULL keys never join; their status is one scalar from the same
measuring job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.operators.sequence import written_copy

# Broadcast the repeated-key set only below this estimated size.
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


@dataclass
class RepeatedKeys:
    """Keys seen more than once, with what the join back needs to know."""

    keys: DataFrame
    key_columns: tuple[str, ...]
    flag: str
    estimated_bytes: int
    null_key_repeats: bool


def _key_bytes(columns: Sequence[str], dtypes: dict[str, str]) -> Column:
    parts = []
    for c in columns:
        if dtypes[c] == "string":
            parts.append(F.coalesce(F.length(F.col(c)), F.lit(0)) + F.lit(16))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total + F.lit(16)


def _repeated(df: DataFrame, key_columns: tuple[str, ...], eligible: Column | None) -> DataFrame:
    src = df if eligible is None else df.filter(eligible)
    counted = src.groupBy(*key_columns).agg(F.count(F.lit(1)).alias("_copies"))
    any_null = F.lit(False)
    for c in key_columns:
        any_null = any_null | F.col(c).isNull()
    return counted.filter(F.col("_copies") > 1).withColumn("_null_key", any_null)


def find_repeated_key_sets(
    df: DataFrame, specs: Sequence[tuple[Sequence[str], str, Column | None]]
) -> list[RepeatedKeys]:
    """Repeated keys for several (key columns, flag, eligible) specs at once.

    Each key set is written to a fresh shared folder, and all of them are
    measured in one job, so the joins back neither recompute them nor guess
    their size. Nothing stays cached, so a later call sees rows that arrived
    in between. Rows with a
    NULL in the key are counted together: two or more set `null_key_repeats`.
    """
    sets = []
    stats = None
    for i, (key_columns, flag, eligible) in enumerate(specs):
        key_columns = tuple(key_columns)
        repeated = written_copy(_repeated(df, key_columns, eligible), "repeated-keys")
        dtypes = dict(repeated.dtypes)
        measured = repeated.agg(
            F.lit(i).alias("spec"),
            F.sum(F.when(~F.col("_null_key"), _key_bytes(key_columns, dtypes))).alias("bytes"),
            F.count_if(F.col("_null_key")).alias("null_groups"),
        )
        stats = measured if stats is None else stats.unionByName(measured)
        sets.append((key_columns, flag, repeated))
    by_spec = {r["spec"]: r for r in stats.collect()}
    out = []
    for i, (key_columns, flag, repeated) in enumerate(sets):
        keys = repeated.filter(~F.col("_null_key")).select(*key_columns, F.lit(True).alias(flag))
        out.append(
            RepeatedKeys(
                keys=keys,
                key_columns=key_columns,
                flag=flag,
                estimated_bytes=int(by_spec[i]["bytes"] or 0),
                null_key_repeats=bool(by_spec[i]["null_groups"]),
            )
        )
    return out


def find_repeated_keys(
    df: DataFrame,
    key_columns: Sequence[str],
    flag: str,
    eligible: Column | None = None,
) -> RepeatedKeys:
    """Keys occurring twice or more among eligible rows (see
    `find_repeated_key_sets`)."""
    return find_repeated_key_sets(df, [(key_columns, flag, eligible)])[0]


def attach_repeat_flag(
    df: DataFrame,
    repeated: RepeatedKeys,
    eligible: Column | None = None,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add a boolean column `repeated.flag`: true when the row's key repeats.

    Ineligible rows are never flagged. The flag is never NULL.
    """
    renamed = {c: f"_rk_{i}" for i, c in enumerate(repeated.key_columns)}
    keys = repeated.keys.select(
        *[F.col(c).alias(renamed[c]) for c in repeated.key_columns], F.col(repeated.flag)
    )
    if repeated.estimated_bytes <= broadcast_limit_bytes:
        keys = F.broadcast(keys)
    cond = None
    for c in repeated.key_columns:
        term = df[c] == keys[renamed[c]]
        cond = term if cond is None else cond & term
    joined = df.join(keys, cond, "left")
    has_null = F.lit(False)
    for c in repeated.key_columns:
        has_null = has_null | F.col(c).isNull()
    flag = F.when(has_null, F.lit(repeated.null_key_repeats)).otherwise(
        F.coalesce(F.col(repeated.flag), F.lit(False))
    )
    if eligible is not None:
        flag = F.coalesce(eligible, F.lit(False)) & flag
    return joined.drop(*renamed.values()).withColumn(repeated.flag, flag)


def flag_repeated(
    df: DataFrame,
    key_columns: Sequence[str],
    flag: str,
    eligible: Column | None = None,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Flag every copy of a key that occurs more than once among eligible rows."""
    repeated = find_repeated_keys(df, key_columns, flag, eligible)
    return attach_repeat_flag(df, repeated, eligible, broadcast_limit_bytes)
