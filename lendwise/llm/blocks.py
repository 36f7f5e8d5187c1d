"""Comparing the members of groups, however large a group is.

A group is cut into blocks of bounded size, and each pair of its blocks (a
block with itself included) is one unit of work, so no task ever holds a whole
group and every pair of members meets in exactly one unit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a block; a unit of work holds at most about twice as many.
BLOCK = 256


def shared_groups(members: DataFrame, key: str, node: str) -> DataFrame:
    """Members of groups of two or more, once for each unit they belong to.

    Adds ``block`` (the member's own), ``low`` and ``high`` (the unit's two
    blocks).  Members are distinct by (``key``, ``node``).
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("group_size")).where("group_size > 1")
    n = F.ceil(F.col("group_size") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    return (
        members.join(sizes, key)
        .withColumn("n_blocks", n)
        .withColumn("block", F.pmod(F.xxhash64(node, key), F.col("n_blocks")).cast("int"))
        .select(*members.columns, "block", other)
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other")
    )


def map_units(units: DataFrame, key: str, compare: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each (``key``, ``low``, ``high``)."""
    by = [key, "low", "high"]

    def units_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cuts = [0, *_changes(batch, by).tolist(), batch.num_rows]
            if rest and not _same(rest[-1], batch, by):
                yield pa.Table.from_batches(rest)
                rest = []
            for start, end in zip(cuts, cuts[1:]):
                rest.append(batch.slice(start, end - start))
                if end < batch.num_rows:
                    yield pa.Table.from_batches(rest)
                    rest = []
        if rest:
            yield pa.Table.from_batches(rest)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[pa.RecordBatch] = []
        for unit in units_of(batches):
            if (result := compare(unit)) is not None:
                made.append(result)
            if len(made) == 1000:
                yield from pa.Table.from_batches(made).combine_chunks().to_batches()
                made = []
        if made:
            yield from pa.Table.from_batches(made).combine_chunks().to_batches()

    return units.repartition(*by).sortWithinPartitions(*by).mapInArrow(work, schema)


def _changes(batch: pa.RecordBatch, by: list[str]) -> np.ndarray:
    """Rows at which the key differs from the row before."""
    differs = np.zeros(max(batch.num_rows - 1, 0), bool)
    for name in by:
        values = batch.column(name).to_numpy(zero_copy_only=False)
        differs |= values[1:] != values[:-1]
    return np.flatnonzero(differs) + 1


def _same(a: pa.RecordBatch, b: pa.RecordBatch, by: list[str]) -> bool:
    return all(a.column(c)[a.num_rows - 1].as_py() == b.column(c)[0].as_py() for c in by)


def unit_pairs(table: pa.Table) -> np.ndarray:
    """Which pairs of rows belong to this unit, as a symmetric matrix."""
    block = table.column("block").to_numpy()
    same = block[:, None] == block[None, :]
    pairs = same if table.column("low")[0].as_py() == table.column("high")[0].as_py() else ~same
    np.fill_diagonal(pairs, False)
    return pairs


def local_stars(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id it reaches) for each row that reaches a smaller id.

    ``linked`` is the symmetric matrix of links.  The pairs connect exactly
    what the links connect, and there are fewer of them than rows.
    """
    labels = ids.copy()
    rows, cols = np.nonzero(linked)
    while len(rows):
        lower = labels.copy()
        np.minimum.at(lower, rows, labels[cols])
        if np.array_equal(lower, labels):
            break
        labels = lower
    moved = labels < ids
    return ids[moved], labels[moved]
