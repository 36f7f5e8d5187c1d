"""Rising maps fitted to outcomes (isotonic regression) for scores of any number.

The best rising map is found by merging neighbours whose means fall.  In which
order they merge does not matter, so every task first merges within the range
of scores that it holds; what is left of a scorecard, its blocks of equal value,
is then merged once more.  Blocks are few: their means rise from one to the
next, and their row and good-loan counts are whole numbers, which leaves room
for about n^(2/3) of them among n rows, and among real outcomes for n^(1/3).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.joins import join_on_groups
from lendwise.session import written


def merged_blocks(counts: list[int], goods: list[int]) -> list[int]:
    """How many neighbours each block of the best rising map takes in."""
    sizes: list[int] = []
    rows: list[int] = []
    good: list[int] = []
    for n, g in zip(counts, goods, strict=True):
        size = 1
        while rows and good[-1] * n >= g * rows[-1]:
            size, n, g = size + sizes.pop(), n + rows.pop(), g + good.pop()
        sizes.append(size)
        rows.append(n)
        good.append(g)
    return sizes


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (model_id, p, n_rows, n_good), sorted, with the first ``p`` of their
    block and the block's counts.  Blocks lie within a model's run."""
    def merged(run: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(run).combine_chunks().to_batches()[0]
        p, counts, goods = (rows.column(name).to_pylist() for name in ("p", "n_rows", "n_good"))
        first, block_rows, block_good, at = [], [], [], 0
        for size in merged_blocks(counts, goods):
            first += [p[at]] * size
            block_rows += [sum(counts[at : at + size])] * size
            block_good += [sum(goods[at : at + size])] * size
            at += size
        added = [pa.array(first, pa.float64()), pa.array(block_rows, pa.int64()), pa.array(block_good, pa.int64())]
        return pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, "block", "block_rows", "block_good"])

    run: list[pa.RecordBatch] = []
    own = None
    for batch in batches:
        models = batch.column("model_id").to_pylist()
        cuts = [i for i in range(1, len(models)) if models[i] != models[i - 1]]
        for start, stop in zip([0, *cuts], [*cuts, len(models)], strict=True):
            if start == stop:
                continue
            if run and models[start] != own:
                yield merged(run)
                run = []
            own = models[start]
            run.append(batch.slice(start, stop - start))
    if run:
        yield merged(run)


def rising_map(usable: DataFrame) -> DataFrame:
    """Each scorecard's best rising map from score to good-loan rate.

    ``usable`` has model_id, p and label (0 or 1).  One row per scorecard and
    distinct score: n_rows, good_rate and calibrated_p.
    """
    per_score = usable.groupBy("model_id", "p").agg(F.count("*").alias("n_rows"), F.sum("label").cast("bigint").alias("n_good"))
    schema = "model_id bigint, p double, n_rows bigint, n_good bigint, block double, block_rows bigint, block_good bigint"
    ranges = per_score.repartitionByRange("model_id", "p").sortWithinPartitions("model_id", "p")
    # Written, as the ranges may be cut elsewhere when computed again.
    in_ranges = written(ranges.mapInArrow(_merge_runs, schema), "rising-map")
    blocks = in_ranges.where(F.col("p") == F.col("block")).select("model_id", "p", F.col("block_rows").alias("n_rows"), F.col("block_good").alias("n_good"))
    across = blocks.repartition("model_id").sortWithinPartitions("model_id", "p").mapInArrow(_merge_runs, schema)
    values = across.select("model_id", F.col("p").alias("block"), (F.col("block_good") / F.col("block_rows")).alias("calibrated_p"))
    return join_on_groups(in_ranges, values, ["model_id", "block"]).select(
        "model_id", "p", "n_rows", (F.col("n_good") / F.col("n_rows")).alias("good_rate"), "calibrated_p"
    )
