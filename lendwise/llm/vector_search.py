"""Exact top-k search by integer inner product, as a Voronoi join.

A few data vectors serve as pivots.  Every data vector belongs to the cell of
its nearest pivot, and a cell's size and radius bound the scores it can hold
for a query.  A query goes only to cells that may hold one of its k best, and
each cell is solved in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.vectors import matrices, packed, unpacked

PIVOTS = 64
#: Data vectors and queries that meet in one task, at most about.
DATA_BLOCK, QUERY_BLOCK = 8192, 2048


def top_inner_products(
    data: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score) of each query's ``k`` best data vectors.

    Components count as floor(``scale`` * x); the score is their integer inner
    product, ties go to the smaller id, and a query never finds its own id.
    Vectors that are null, empty or hold null or non-finite components take no
    part, and vectors of another length than a query's are not compared with
    it.  A query with fewer than ``k`` candidates returns them all.  Exactly
    repeated rows count once.  Scores are exact below 2**53.
    """
    points = _integers(data.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")), scale)
    asked = _integers(queries.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")), scale)
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    first = F.struct(F.xxhash64("id").alias("order"), "id", "vector")
    chosen = points.select(first.alias("p")).orderBy("p").limit(PIVOTS).select("p.*").collect()  # PIVOTS rows at most
    lengths = sorted({len(row["vector"]) for row in chosen})
    rarer = points.where(~F.length("vector").isin(lengths)).groupBy(F.length("vector")).agg(F.min(first).alias("p"))
    chosen += rarer.select("p.*").collect()  # one pivot for each length that has none
    if not chosen:
        return data.sparkSession.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score bigint")
    pivots = {}
    for row in chosen:
        pivots.setdefault(len(row["vector"]), []).append((row["id"], np.frombuffer(row["vector"], "<f8")))
    cells = _cells(points, {size: np.stack([v for _, v in own]) for size, own in pivots.items()})
    summary = cells.groupBy("size", "cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()  # a row per pivot
    bounds = {}
    for size, own in pivots.items():
        known = {r["cell"]: r for r in summary if r["size"] == size}
        bounds[size] = (
            np.array([i for i, _ in own]), np.stack([v for _, v in own]),
            np.array([known[c]["n"] if c in known else 0 for c in range(len(own))]),
            np.array([known[c]["radius"] if c in known else 0.0 for c in range(len(own))]),
        )
    parts = {(r["size"], r["cell"]): -(-r["n"] // DATA_BLOCK) for r in summary}
    n_queries = -(-asked.count() // QUERY_BLOCK) or 1
    split = F.create_map(*[x for key, n in parts.items() for x in (F.lit(f"{key[0]}:{key[1]}"), F.lit(n))])
    unit = ["size", "cell", "part", "query_part"]
    stored = (
        cells.withColumn("part", F.pmod(F.xxhash64("id", "vector"), split[F.concat_ws(":", "size", "cell")]).cast("int"))
        .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
        .select(*unit, "id", "vector")
    )
    sent = (
        _destinations(asked, bounds, k)
        .withColumn("part", F.explode(F.sequence(F.lit(0), (split[F.concat_ws(":", "size", "cell")] - 1).cast("int"))))
        .withColumn("query_part", F.pmod(F.xxhash64("id"), F.lit(n_queries)).cast("int"))
        .select(*unit, "id", "vector", "floor")
    )

    def solve(_key: tuple, near: pa.Table, wanted: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if near.num_rows and wanted.num_rows:
            columns = _best(near, wanted, k)
        return pa.table([pa.array(c) for c in columns], names=["query_id", id_col, "score"])

    found = stored.groupBy(*unit).cogroup(sent.groupBy(*unit)).applyInArrow(solve, f"query_id bigint, {id_col} bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def _best(near: pa.Table, wanted: pa.Table, k: int) -> list[np.ndarray]:
    """The k best of one block of data for each of one block of queries."""
    ids = near.column("id").to_numpy()
    queries, floors = wanted.column("id").to_numpy(), wanted.column("floor").to_numpy()
    scores = unpacked(wanted.column("vector")) @ unpacked(near.column("vector")).T
    keep = (scores >= floors[:, None]) & (ids[None, :] != queries[:, None])
    found: list[list[np.ndarray]] = [[], [], []]
    for row, query in enumerate(queries.tolist()):
        own = np.flatnonzero(keep[row])
        own = own[np.lexsort((ids[own], -scores[row, own]))[:k]]
        for column, values in zip(found, (np.full(len(own), query), ids[own], scores[row, own].astype(np.int64)), strict=True):
            column.append(values)
    return [np.concatenate(column).astype(np.int64) for column in found]


def _integers(vectors: DataFrame, scale: int) -> DataFrame:
    """(id, vector) of the usable rows, components as whole numbers."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column("vector")):
                ids = batch.column("id").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, packed(np.floor(scale * matrix) + 0.0)], names=["id", "vector"])

    return vectors.where("id IS NOT NULL").mapInArrow(work, "id bigint, vector binary").distinct()


def _cells(points: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Adds each vector's length in bytes, nearest pivot and distance to it."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("vector").to_pylist()])
            for size, centres in pivots.items():
                rows = pa.array(np.flatnonzero(sizes == size))
                if not len(rows):
                    continue
                own = batch.take(rows)
                matrix = unpacked(own.column("vector"))
                squared = (matrix**2).sum(axis=1)[:, None] - 2 * matrix @ centres.T + (centres**2).sum(axis=1)[None, :]
                cell = squared.argmin(axis=1)
                distance = np.linalg.norm(matrix - centres[cell], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(np.full(len(cell), size)), pa.array(cell), pa.array(distance)],
                    names=["id", "vector", "size", "cell", "distance"],
                )

    return points.mapInArrow(work, "id bigint, vector binary, size bigint, cell bigint, distance double")


def _destinations(queries: DataFrame, bounds: dict[int, tuple], k: int) -> DataFrame:
    """Each query once for every cell that may hold one of its k best.

    ``floor`` is a score that at least k candidates are known to reach: from
    the pivots' own scores, and from what cells hold at their outer edge.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, value in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                if len(value) not in bounds:
                    continue
                ids, centres, counts, radii = bounds[len(value)]
                vector = np.frombuffer(value, "<f8")
                middle, reach = centres @ vector, np.linalg.norm(vector) * radii * (1 + 1e-9) + 1e-6
                known = np.sort(middle[np.unique(ids, return_index=True)[1]][np.unique(ids) != query])[::-1]
                floor = known[k - 1] if len(known) >= k else -np.inf
                edge = middle - reach
                order = np.argsort(-edge)
                enough = np.flatnonzero(np.cumsum(counts[order]) >= k + 1)
                if len(enough):
                    floor = max(floor, edge[order[enough[0]]])
                cells = np.flatnonzero((middle + reach >= floor) & (counts > 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(cells), query, np.int64)), pa.array([value] * len(cells), pa.binary()),
                        pa.array(np.full(len(cells), len(value), np.int64)), pa.array(cells), pa.array(np.full(len(cells), floor)),
                    ],
                    names=["id", "vector", "size", "cell", "floor"],
                )

    return queries.mapInArrow(work, "id bigint, vector binary, size bigint, cell bigint, floor double")
