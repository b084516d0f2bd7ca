"""Exact top-k search by inner product, as a join of Voronoi cells.

Queries are grouped by their nearest pivot.  Each group is summarised by its
radius and by the smallest score that already ranks k-th for one of its queries
against a few landmark vectors.  A data vector is sent to a group only if its
score could reach that bound for some query of the group, and every group solves
its part in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Queries of a group, and data vectors of a block, on average.
GROUP_QUERIES = 4096
BLOCK_VECTORS = 30_000
# The fewest pivots, so that queries that lie together are told apart.
LEAST_PIVOTS = 4
LANDMARKS = 2_000
_NO_SCORE = np.iinfo(np.int64).min


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.int64).reshape(-1, width)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; float arithmetic where it is exact, as it is faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2.0**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def scaled(vectors: DataFrame, vector: str, width: int, scale: float) -> DataFrame:
    """``vec_id`` and ``v``: the vector as 64-bit integers ``floor(scale * x)``."""

    def apply(column: pa.Array) -> pa.Array:
        lengths = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(column), width), np.int64)
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        out[np.arange(width) < lengths[:, None]] = np.floor(scale * values)
        return pa.array([row.tobytes() for row in out], pa.binary())

    return vectors.select("vec_id", F.arrow_udf(apply, "binary")(vector).alias("v"))


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components."""
    bad = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf))
    )
    return vector.isNotNull() & ~bad & F.col("vec_id").isNotNull()


def top_k(vectors: DataFrame, is_query: Column, k: int, vector: str = "embedding", scale: float = 256.0) -> DataFrame:
    """The ``k`` best partners of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and an array column; ``is_query`` chooses the queries.  A
    score is the inner product of the components after ``floor(scale * x)``, equal
    scores rank by ``vec_id``, and a query isn't its own partner.  With fewer than
    ``k`` partners all are returned.  Vectors that are null or hold a null or
    non-finite component take no part, shorter ones count as filled up with
    zeros, and of rows with the same ``vec_id`` one counts.  Scores beyond 64 bits
    wrap around.
    """
    vectors = vectors.where(usable(F.col(vector)))
    size = vectors.agg(F.max(F.size(vector)).alias("width"), F.count_if(is_query).alias("queries")).first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not size.queries:
        return empty
    width = max(size.width, 1)

    def single(rows: DataFrame) -> DataFrame:
        return scaled(rows, vector, width, scale).groupBy("vec_id").agg(F.min("v").alias("v"))

    # Copies of a vector must not pass for several partners, so they go first.
    data = single(vectors).checkpoint()
    queries = single(vectors.where(is_query))

    # Pivots are queries, landmarks any vectors: those with the smallest hashes.
    def some(rows: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
        table = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toArrow()
        return table["vec_id"].to_numpy(), _matrix(table["v"], width)

    _, pivots = some(queries, LEAST_PIVOTS + size.queries // GROUP_QUERIES)
    known_ids, known = some(data, LANDMARKS)

    def place(ids: pa.Array, column: pa.Array) -> pa.Array:
        """Nearest pivot, distance to it, and the k-th best score among landmarks."""
        q = _matrix(column, width)
        ids = ids.to_numpy(zero_copy_only=False)
        apart = np.stack([((q - p).astype(np.float64) ** 2).sum(1) for p in pivots], 1)
        cell = apart.argmin(1)
        bound = np.full(len(q), -math.inf)
        if len(known) > k:
            scores = _scores(q, known)
            scores[ids[:, None] == known_ids] = _NO_SCORE
            bound = np.partition(scores, -k, axis=1)[:, -k].astype(np.float64)
        return pa.StructArray.from_arrays(
            [pa.array(cell), pa.array(np.sqrt(apart[np.arange(len(q)), cell])), pa.array(bound)],
            ["cell", "distance", "bound"],
        )

    placed = F.arrow_udf(place, "struct<cell: bigint, distance: double, bound: double>")
    queries = queries.withColumn("at", placed("vec_id", "v")).select("vec_id", "v", "at.*").checkpoint()
    cells = queries.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("distance").alias("radius"), F.min("bound").alias("bound")
    ).collect()

    # A crowded cell is dealt out to several groups.
    groups = [(c, part) for c in cells for part in range(-(-c.n // GROUP_QUERIES))]
    first = {c.cell: i for i, (c, part) in reversed(list(enumerate(groups))) if part == 0}
    parts = F.create_map(*[F.lit(x) for c in cells for x in (c.cell, -(-c.n // GROUP_QUERIES))])
    firsts = F.create_map(*[F.lit(x) for c in cells for x in (c.cell, first[c.cell])])
    group = firsts[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), parts[F.col("cell")])

    def wanted(column: pa.Array) -> pa.Array:
        """Groups in which the vector could be among the k best of some query."""
        x = _matrix(column, width).astype(np.float64)
        reach = np.array([c.radius for c in cells]) * np.sqrt((x * x).sum(1))[:, None]
        best = x @ pivots[[c.cell for c in cells]].T.astype(np.float64) + reach
        bounds = np.array([c.bound for c in cells])
        needed = best * (1 + 1e-9 * np.sign(best)) + 1 >= bounds  # rounding must not lose a vector
        in_cell = [[i for i, (g, _) in enumerate(groups) if g.cell == c.cell] for c in cells]
        return pa.array([[g for j in np.flatnonzero(row) for g in in_cell[j]] for row in needed], pa.list_(pa.int32()))

    blocks = -(-data.count() // BLOCK_VECTORS)
    sent = data.select(
        F.explode(F.arrow_udf(wanted, "array<int>")("v")).alias("group"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
        "vec_id",
        "v",
    )
    asked = queries.select(
        group.cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        "vec_id",
        "v",
    )

    def solve(asked: pa.Table, sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("vec_id")
        ids, x = sent["vec_id"].to_numpy(), _matrix(sent["v"], width)
        query_ids, q = asked["vec_id"].to_numpy(), _matrix(asked["v"], width)
        found: list[tuple[np.ndarray, ...]] = []
        for i in range(0, len(q) if len(ids) else 0, 64):
            scores = _scores(q[i : i + 64], x)
            own = query_ids[i : i + 64, None] == ids
            for row, mine, query_id in zip(scores, own, query_ids[i : i + 64], strict=True):
                usable = np.flatnonzero(~mine)
                if len(usable) > k:
                    least = np.partition(row[usable], -k)[-k]
                    above = usable[row[usable] > least]
                    # Vectors are in the order of their ids: the first of equals win.
                    ties = usable[row[usable] == least][: k - len(above)]
                    usable = np.concatenate([above, ties])
                found.append((np.full(len(usable), query_id), ids[usable], row[usable]))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found, strict=True)]
        columns = columns or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["group", "block"]
    partial = asked.groupBy(keys).cogroup(sent.groupBy(keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
