"""Running totals and previous rows that stay bounded in every task.

A window over a whole table, or over one customer who holds a large share of
it, would put all those rows in one task. Here rows are first cut into slices
that keep their order; windows run inside slices, and a table of a few figures
for each slice carries results from one slice to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_WIDTH = 100_000


def written_copy(df: DataFrame, job: str = "sequence-input") -> DataFrame:
    """`df` written once as Parquet to a fresh shared folder and read back.

    It cuts the lineage: what reads it more than once sees the same rows, and a
    lost executor costs a read of the copy, not the work before it.
    """
    from rowgate.plans.outputs import fresh_output_dir

    path = fresh_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_totals(df: DataFrame, order_by: Sequence[Column], totals: dict[str, Column]) -> DataFrame:
    """Add, for each entry of `totals`, the sum of its value over all rows up to this one.

    The total of `F.lit(1)` is the row number. Rows that tie in `order_by` count
    one after the other. The range of each row is stored with it, so both reads
    of the ranges agree.
    """
    values = {f"_value_{name}": F.coalesce(value.cast("bigint"), F.lit(0)) for name, value in totals.items()}
    rows = written_copy(df.withColumns(values).withColumn("_tie", F.monotonically_increasing_id()))
    order = [*order_by, F.col("_tie")]
    ranges = written_copy(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranges.groupBy("_range")
        .agg(*[F.sum(f"_value_{name}").alias(f"_sum_{name}") for name in totals])
        .select("_range", *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_carried_{name}") for name in totals])
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumns({f"_inside_{name}": F.sum(f"_value_{name}").over(inside) for name in totals})
    # One row for each range, so never more than there are shuffle partitions.
    return summed.join(F.broadcast(carried), "_range").select(
        *df.columns, *[(F.col(f"_carried_{name}") + F.col(f"_inside_{name}")).alias(name) for name in totals]
    )


def previous_in_groups(
    df: DataFrame,
    group: str,
    order_col: str,
    value_cols: Sequence[str],
    prefix: str = "prev_",
    slice_width: float = SLICE_WIDTH,
) -> DataFrame:
    """Add `prefix + c` for each value column: its value on the group's previous
    row by `order_col`; NULL on the first.

    `order_col` is a sequence number: distinct within a group, so a slice of it
    holds a bounded number of rows. The last row of each slice is also put into
    the group's next one, where it only serves as the row before the first.
    """
    rows = written_copy(df).withColumn("_slice", F.floor(F.col(order_col) / F.lit(float(slice_width))))
    last = rows.groupBy(group, "_slice").agg(
        F.max_by(F.struct(order_col, *[F.col(c).alias(f"_value_{c}") for c in value_cols]), order_col).alias("_last")
    )
    following = F.lead("_slice").over(Window.partitionBy(group).orderBy("_slice"))
    carried = (
        last.withColumn("_slice", following)
        .filter(F.col("_slice").isNotNull())
        .select(group, "_slice", "_last.*", F.lit(True).alias("_carried"))
    )
    own = rows.withColumns({f"_value_{c}": F.col(c) for c in value_cols}).withColumn("_carried", F.lit(False))
    order = Window.partitionBy(group, "_slice").orderBy(order_col)
    found = own.unionByName(carried, allowMissingColumns=True).withColumns(
        {prefix + c: F.lag(f"_value_{c}").over(order) for c in value_cols}
    )
    return found.filter(~F.col("_carried")).select(*df.columns, *[prefix + c for c in value_cols])
