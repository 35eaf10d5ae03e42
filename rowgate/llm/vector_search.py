"""Exact top-k search by inner product: a Voronoi kNN join.

Every vector belongs to the cell of its nearest pivot. A summary of each cell
(rows, largest distance from the pivot) bounds the score that a query can get
there: at most q.p + |q| r, at least q.p - |q| r. The lower bounds give each
query a score that k rows are sure to reach; the query is sent only to cells
whose upper bound is not below it, and solved there in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rowgate.llm.shared import group_bounds, sorted_groups, stored

MOST_PIVOTS = 256
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048


def whole_components(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """Replace each component x by floor(scale * x) and drop vectors that are
    null, empty or hold a null or non-finite component."""
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * scale))
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound).withColumn(vector, x)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(np.float64)


def top_scores(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k best rows of `vectors` for each row of `queries`, never the query itself.

    Both hold an integer key and integer components, small enough that scores are
    exact in a double. A shorter vector counts as filled up with zeros. Returns (query_id, rank, vec_id, score),
    ranks from 1, ties by smaller key. Fewer candidates give fewer rows; an empty
    side gives an empty result; extra columns are left out.
    """
    data = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    asked = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    size = F.size("v").alias("size")
    shortest, longest = data.select(size).union(asked.select(size)).agg(F.min("size"), F.max("size")).first()
    if shortest != longest:
        filled = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - F.size("v")))
        data, asked = data.withColumn("v", filled), asked.withColumn("v", filled)
    count = data.count()
    wanted = int(max(1, min(MOST_PIVOTS, count**0.5 / 2)))
    # Pivots only steer the work: any choice gives the same result.
    some = data.select("v").filter(F.pmod(F.xxhash64("v"), F.lit(max(1, count // (8 * wanted)))) == 0)
    picked = some.distinct().orderBy(F.xxhash64("v")).limit(wanted).collect() or data.select("v").limit(1).collect()
    if not picked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.array([row.v for row in picked], np.float64)
    lengths = (pivots**2).sum(1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("v"))
                distance = np.maximum((x**2).sum(1)[:, None] - 2 * x @ pivots.T + lengths, 0)
                cell = distance.argmin(1)
                radius = np.sqrt(distance[np.arange(len(x)), cell])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("v"), pa.array(cell.astype(np.int32)), pa.array(radius)],
                    ["id", "v", "cell", "radius"],
                )

    cells = stored(data.mapInArrow(assign, "id long, v array<bigint>, cell int, radius double"), "vector-cells")
    summary = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("radius").alias("r")).collect()
    used = np.array([row.cell for row in summary])
    rows, radius = np.array([row.n for row in summary]), np.array([row.r for row in summary]) * (1 + 1e-9) + 1e-6
    # A cell of many rows is dealt to several blocks.
    blocks = {row.cell: -(-row.n // BLOCK_VECTORS) for row in summary}
    dealt = np.zeros(len(pivots), np.int32)
    dealt[list(blocks)] = list(blocks.values())

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            q = _matrix(batch.column("v"))
            center, reach = q @ pivots[used].T, np.sqrt((q**2).sum(1))[:, None] * radius
            order = np.argsort(reach - center, axis=1)
            # k + 1 rows: one of them may be the query itself.
            enough = (np.cumsum(rows[order], axis=1) > k).argmax(1)
            sure = np.take_along_axis(center - reach, order, 1)[np.arange(len(q)), enough]
            if rows.sum() <= k:
                sure[:] = -np.inf
            query, cell = np.nonzero(center + reach >= sure[:, None])
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).take(pa.array(query)) for i in (0, 1)] + [pa.array(used[cell].astype(np.int32))],
                ["id", "v", "cell"],
            )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in sorted_groups(batches, ["cell", "block", "part"]):
            bounds = group_bounds(*(run.column(c).to_numpy() for c in ("cell", "block", "part"))).tolist()
            for begin, end in zip(bounds, bounds[1:]):
                group = run.slice(begin, end - begin)
                asks = group.column("is_query").to_numpy() == 1
                if asks.all() or not asks.any():
                    continue
                ids, x = group.column("id").to_numpy(), _matrix(group.column("v"))
                by_id = np.argsort(ids[~asks])
                data_ids, y = ids[~asks][by_id], x[~asks][by_id]
                for at in range(0, int(asks.sum()), 256):
                    own = ids[asks][at : at + 256]
                    score = x[asks][at : at + 256] @ y.T
                    score[own[:, None] == data_ids] = -np.inf
                    best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                    value = np.take_along_axis(score, best, 1)
                    query, rank = np.nonzero(value > -np.inf)
                    found = own[query], data_ids[best[query, rank]], value[query, rank].astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    in_blocks = F.element_at(F.lit(dealt.tolist()), F.col("cell") + 1)
    routed = stored(asked.mapInArrow(route, "id long, v array<bigint>, cell int"), "query-cells")
    # So are its queries; each part of them needs the cell's rows, and a cell without queries none.
    asked_there = {row["cell"]: -(-row["count"] // BLOCK_QUERIES) for row in routed.groupBy("cell").count().collect()}
    parts = F.element_at(F.lit([asked_there.get(cell, 0) for cell in range(len(pivots))]), F.col("cell") + 1)
    part = F.pmod(F.xxhash64("id", F.lit(1)), parts).cast("int")
    spread = F.pmod(F.xxhash64("id"), in_blocks).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    shares = cells.filter(parts > 0).select(
        "id", "v", "cell", spread.alias("block"), every(parts).alias("part"), F.lit(0).alias("is_query")
    )
    searches = routed.select("id", "v", "cell", every(in_blocks).alias("block"), part.alias("part"), F.lit(1).alias("is_query"))
    found = (
        shares.unionByName(searches)
        .repartition("cell", "block", "part")
        .sortWithinPartitions("cell", "block", "part")
        .mapInArrow(solve, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
