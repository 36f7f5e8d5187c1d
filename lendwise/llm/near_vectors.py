"""Near-duplicate vectors within a label, by cosine.

Cross-polytope hashing proposes: a fast Hadamard rotation turns the vector,
and the axis it then lies closest to is its hash.  Every vector also enters
the buckets of its next-best axes.  Pairs that share a bucket are verified in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm import blocks
from lendwise.llm.components import connected_components
from lendwise.llm.shingles import mix
from lendwise.llm.storage import settle
from lendwise.llm.vectors import matrices, packed, unpacked

TABLES = 10
SEED = 20_240_601


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per row of ``vectors``: id, n_links, component_id and kept.

    Vectors of one label and length are linked at a cosine of at least
    ``cosine``; equal vectors always are.  ``n_links`` counts the other rows a
    vector is linked with, ``component_id`` is the smallest id reachable over
    links and ``kept`` marks that row.  A vector that is null, empty or zero,
    holds null or non-finite components or has no label links with nothing.
    """
    columns = [F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector")]
    directed = settle(_directions(vectors.select(*columns)), "near-vectors")
    nodes = (
        directed.where("direction IS NOT NULL AND label IS NOT NULL AND id IS NOT NULL")
        .groupBy("label", "direction")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    nodes = settle(_buckets(nodes), "near-vectors")

    def linked(unit: pa.Table) -> np.ndarray:
        matrix = unpacked(unit.column("direction"))
        return (matrix @ matrix.T >= cosine) & blocks.unit_pairs(unit)

    def edges(unit: pa.Table) -> pa.RecordBatch | None:
        a, b = blocks.local_stars(unit.column("id").to_numpy(), linked(unit))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"]) if len(a) else None

    def counts(unit: pa.Table) -> pa.RecordBatch:
        links = linked(unit) @ unit.column("copies").to_numpy()
        return pa.RecordBatch.from_arrays([unit.column("id").combine_chunks(), pa.array(links)], names=["id", "links"])

    units = blocks.shared_groups(nodes.select("id", F.explode("buckets").alias("bucket")), "bucket", "id")
    units = units.join(nodes.select("id", "direction"), "id")
    components = connected_components(blocks.map_units(units, "bucket", edges, "a bigint, b bigint"))
    components = settle(
        components.select(F.col("node").alias("id"), "component").unionByName(
            components.select(F.col("component").alias("id"), "component").distinct()
        ),
        "near-vectors",
    )
    units = blocks.shared_groups(components, "component", "id").join(nodes.select("id", "direction", "copies"), "id")
    links = blocks.map_units(units, "component", counts, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))
    resolved = nodes.select("label", "direction", "copies", "id").join(components, "id", "left").join(links, "id", "left")
    resolved = resolved.select("label", "direction", "copies", "links", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return directed.join(resolved, ["label", "direction"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))).cast("bigint").alias("n_links"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _directions(vectors: DataFrame) -> DataFrame:
    """The vector scaled to length one, as bytes; null where it has none."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[bytes | None] = [None] * batch.num_rows
            for rows, matrix in matrices(batch.column("vector")):
                largest = np.abs(matrix).max(axis=1, initial=0)
                rows, matrix = rows[largest > 0], matrix[largest > 0] / largest[largest > 0, None]
                matrix = matrix / np.linalg.norm(matrix, axis=1)[:, None] + 0.0  # no negative zeros
                for row, value in zip(rows.tolist(), packed(matrix).to_pylist(), strict=True):
                    out[row] = value
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(out, pa.binary())], names=["id", "label", "direction"])

    return vectors.mapInArrow(work, "id bigint, label string, direction binary")


def _buckets(nodes: DataFrame) -> DataFrame:
    """Adds the vector's buckets, with its label and length in every key."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[np.ndarray | None] = [None] * batch.num_rows
            sizes = np.array([len(x) for x in batch.column("direction").to_pylist()])
            labels = batch.column("label_key").to_numpy().view(np.uint64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                matrix = unpacked(batch.column("direction").take(pa.array(rows)))
                own = mix(polytope_keys(matrix) + mix(labels[rows] + np.uint64(size))[:, None]).view(np.int64)
                for row, key in zip(rows.tolist(), own, strict=True):
                    keys[row] = key
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("label", "direction", "id", "copies")), pa.array(keys, pa.list_(pa.int64()))],
                names=["label", "direction", "id", "copies", "buckets"],
            )

    schema = "label string, direction binary, id bigint, copies bigint, buckets array<bigint>"
    return nodes.withColumn("label_key", F.xxhash64("label")).mapInArrow(work, schema)


def polytope_keys(matrix: np.ndarray) -> np.ndarray:
    """Per vector and table: the key of its two closest axes in two rotations,
    and the two keys that take the runner-up in one of them."""
    n, keys = len(matrix), []
    rng = np.random.default_rng(SEED)
    for table in range(TABLES):
        best, second = [], []
        for _ in range(2):
            turned = rotate(matrix, rng)
            strength = np.abs(turned)
            order = np.argpartition(-strength, 1, axis=1)[:, :2] if strength.shape[1] > 1 else np.zeros((n, 2), int)
            top = np.take_along_axis(strength, order, axis=1)
            order = np.where((top[:, :1] >= top[:, 1:]), order, order[:, ::-1])
            signed = 2 * order + (np.take_along_axis(turned, order, axis=1) < 0)
            best.append(signed[:, 0])
            second.append(signed[:, 1])
        width = 4 * matrix.shape[1] + 4
        for a, b in ((best[0], best[1]), (second[0], best[1]), (best[0], second[1])):
            keys.append((table * width + a) * width + b)
    return np.stack(keys, axis=1).astype(np.uint64)


def rotate(matrix: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform (unscaled)."""
    n, size = matrix.shape
    width = 1 << max(size - 1, 0).bit_length()
    turned = np.zeros((n, width))
    turned[:, :size] = matrix
    for _ in range(3):
        turned = turned * rng.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            halves = turned.reshape(n, -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(n, width)
            step *= 2
    return turned
