"""Exact top-k search by inner product, as a Voronoi join.

Queries and rows are both grouped by their nearest pivot. A summary of each group (how
many vectors, how far from the pivot, and the rows with the largest products with it)
bounds the products between groups, so a group of rows that cannot hold any of the best k
of a group of queries is never compared with it, and of the others only the rows that may
matter are sent (after Lu et al., "Efficient Processing of k Nearest Neighbor Joins using
MapReduce", 2012, with inner products in place of distances).

For a query q at most R from its pivot p, and a row x at distance a from its pivot s, the
product q.x lies within R|x| of p.x, and p.x within |p|a of p.s.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.session import materialize

#: Queries and rows that one task compares, and pivots at most.
QUERIES, ROWS, PIVOTS = 2_048, 65_536, 256
#: Share of a vector's size by which computed distances and products may be off.
ROUNDING = 1e-7


def quantized(vectors: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id, v`` with integer components ``floor(scale * x)``; vectors that are null or hold a null, NaN or infinity are left out."""
    whole = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & whole).select("vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, which add nothing to a product."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    width = max(width or 0, int(sizes.max(initial=0)))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` and ``b``."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, width)
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if most < 2 ** 53 else a @ b.T


def best_by_id(ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest scores of each column that belong to different ids, and these ids.

    ``ids`` has the shape of ``scores``. Columns with fewer ids end in minus infinity.
    """
    code = np.unique(ids, return_inverse=True)[1].reshape(ids.shape)
    order = np.lexsort((-scores, code), axis=0)
    code, ids, scores = (np.take_along_axis(x, order, 0) for x in (code, ids, scores))
    scores[1:][code[1:] == code[:-1]] = -np.inf
    order = np.argsort(-scores, axis=0, kind="stable")[:n]
    return np.take_along_axis(ids, order, 0), np.take_along_axis(scores, order, 0)


def dealt(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vec_id, v`` with the nearest pivot (``cell``), the distance to it (``away``, rounded up) and the vector's ``size``."""
    lengths = np.sqrt((pivots * pivots).sum(1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), pivots.shape[1]).astype(float)
            size = np.sqrt((v * v).sum(1))
            away = np.sqrt(np.maximum((size * size)[:, None] - 2 * v @ _wide(pivots, v).T + lengths ** 2, 0))
            cell = away.argmin(1)
            away = away[np.arange(len(v)), cell] + ROUNDING * (size + lengths[cell])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(cell, pa.int32()), pa.array(away), pa.array(size)], names=["vec_id", "v", "cell", "away", "size"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "v").mapInArrow(deal, f"vec_id {kind}, v array<bigint>, cell int, away double, size double")


def _wide(pivots: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.pad(pivots, ((0, 0), (0, v.shape[1] - pivots.shape[1])))


def summary(vectors: DataFrame, pivots: int) -> np.ndarray:
    """For each pivot's group of ``dealt`` vectors: how many, the largest distance and the largest size."""
    out = np.zeros((3, pivots))
    for r in vectors.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("away"), F.max("size").alias("size")).collect():  # one row a pivot
        out[:, r.cell] = r.n, r.away, r.size
    return out


def leading(rows: DataFrame, n: int) -> list:
    """The ``n`` rows of each group with the largest products with its pivot, without their vectors."""
    product = F.col("size") * F.col("size") - F.col("away") * F.col("away")  # twice the product, but for the pivot's own size
    place = F.row_number().over(Window.partitionBy("cell").orderBy(product.desc()))
    return rows.select("vec_id", "cell", "away", "size").withColumn("place", place).where(F.col("place") <= n).collect()


def reach(pivots: np.ndarray, asked: np.ndarray, held: np.ndarray, leaders: list, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores that all queries of each group are sure to reach, and which groups of rows may reach them.

    ``asked`` and ``held`` are the summaries of queries and rows. The first result has one
    score for each group of queries: ``k + 1`` different ids have at least this product with
    each of its queries, so ``k`` do besides the query's own. The second is true at [i, j]
    where a row of group i may matter to a query of group j.
    """
    between, lengths, radius = pivots @ pivots.T, np.sqrt((pivots * pivots).sum(1)), asked[1]
    floors = np.full(len(pivots), -np.inf)
    if len(leaders) > k:
        cell = np.array([r.cell for r in leaders])
        away, size = (np.array([r[c] for r in leaders])[:, None] for c in ("away", "size"))
        middle = between[cell] - lengths * away
        own = (np.arange(len(cell)), cell)
        middle[own] = np.maximum(middle[own], ((size * size - away * away)[:, 0] + lengths[cell] ** 2) / 2)
        least = middle - radius * size - 1e-3 - ROUNDING * size * (lengths + size)
        ids = np.broadcast_to(np.array([r.vec_id for r in leaders])[:, None], least.shape)
        best = best_by_id(ids, least, k + 1)[1]
        floors = best[k]
    most = between + lengths * held[1][:, None] + (radius + ROUNDING * lengths) * held[2][:, None] + 1e-3
    return floors, (most >= floors) & (asked[0] > 0) & (held[0] > 0)[:, None]


def top_products(queries: DataFrame, rows: DataFrame, k: int = 10, per_task: tuple[int, int] = (QUERIES, ROWS)) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` rows of the largest inner product, ties to the smaller id.

    Both frames hold ``vec_id, v`` with integer vectors. A row with the query's own id is
    no candidate. Queries with fewer candidates get them all. Queries that repeat an id are
    answered once; rows that repeat one are candidates each.
    """
    kind = rows.schema["vec_id"].dataType.simpleString()
    queries = materialize(queries.dropDuplicates(["vec_id"]))
    groups = int(min(PIVOTS, max(1, (queries.count() / 32) ** 0.5)))  # tighter groups prune more, but each is sent its own rows
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(groups).collect()  # at most PIVOTS rows
    if not sample:
        return rows.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score bigint")
    width = max(len(r.v) for r in sample)
    pivots = np.array([r.v + [0] * (width - len(r.v)) for r in sample], float).reshape(len(sample), width)

    queries, rows = materialize(dealt(queries, pivots)), materialize(dealt(rows, pivots))
    asked, held = summary(queries, len(pivots)), summary(rows, len(pivots))
    floors, near = reach(pivots, asked, held, leading(rows, k + 1), k)
    lengths, radius = np.sqrt((pivots * pivots).sum(1)), asked[1]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, v = batch.column(0), batch.column(1)
            cell, size = (batch.column(i).to_numpy() for i in (2, 3))
            x = _matrix(v, width).astype(float)
            for c in np.unique(cell):
                own, to = np.flatnonzero(cell == c), np.flatnonzero(near[c])
                most = x[own] @ _wide(pivots[to], x).T + size[own, None] * (radius[to] + ROUNDING * lengths[to]) + 1e-3
                row, group = np.nonzero(most >= floors[to])
                for at in range(0, len(row), 20_000):
                    take = pa.array(own[row[at:at + 20_000]])
                    yield pa.record_batch([ids.take(take), v.take(take), pa.array(to[group[at:at + 20_000]], pa.int32())], names=["vec_id", "v", "g"])

    def blocks(sizes: np.ndarray, most: int) -> Column:
        """How many tasks share each group's vectors."""
        return F.element_at(F.array(*[F.lit(max(1, -(-int(n) // most))) for n in sizes]), F.col("g") + 1)

    q_blocks, r_blocks = blocks(asked[0], per_task[0]), blocks(held[0] @ near, per_task[1])
    part = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(7)), n).cast("int")
    left = queries.select("vec_id", "v", F.col("cell").alias("g")).select("vec_id", "v", "g", part(q_blocks).alias("q"), F.explode(F.sequence(F.lit(0), r_blocks - 1)).alias("r"))
    wanted = rows.where(F.col("cell").isin(np.flatnonzero(near.any(1)).tolist())).select("vec_id", "v", "cell", "size")
    right = wanted.mapInArrow(send, f"vec_id {kind}, v array<bigint>, g int").select("vec_id", "v", "g", F.explode(F.sequence(F.lit(0), q_blocks - 1)).alias("q"), part(r_blocks).alias("r"))

    def solve(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if a.num_rows and b.num_rows:
            mine, ids = (t.column("vec_id").combine_chunks().to_numpy(zero_copy_only=False) for t in (a, b))
            order = np.argsort(ids, kind="stable")
            x, ids = _matrix(_joined(b))[order], ids[order]
            v = _matrix(_joined(a))
            for at in range(0, len(v), 256):
                scores = products(v[at:at + 256], x)
                for i, own in enumerate(scores, at):
                    other = np.flatnonzero(ids != mine[i])
                    s = own[other]
                    if len(s) > k:
                        keep = s >= np.partition(s, len(s) - k)[len(s) - k]
                        other, s = other[keep], s[keep]
                    first = np.argsort(-s, kind="stable")[:k]
                    found.append((np.full(len(first), mine[i]), ids[other[first]], s[first]))
        q, i, s = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
        types = a.schema.field("vec_id").type
        return pa.table([pa.array(q, types), pa.array(i, types), pa.array(s, pa.int64())], names=["query_id", "vec_id", "score"])

    near_ones = left.groupBy("g", "q", "r").cogroup(right.groupBy("g", "q", "r")).applyInArrow(solve, f"query_id {kind}, vec_id {kind}, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near_ones.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _joined(table: pa.Table) -> pa.Array:
    column = table.column("v").combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def nearest_embeddings(spark: SparkSession, tables: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ten stored embeddings with the largest inner product for every hundredth one."""
    rows = quantized(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return top_products(rows.where(F.col("vec_id") % every == 0), rows, k)
