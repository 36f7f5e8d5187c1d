"""Near-duplicate documents by word shingles.

SetSketch bands propose, the sketches' likelihood narrows down, and the full
shingle sets decide.  Equal sets are one node throughout, so a text copied any
number of times costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm import blocks, setsketch
from lendwise.llm.components import connected_components
from lendwise.llm.shingles import mix, shingle_sets
from lendwise.llm.storage import settle, small_side

REGISTERS = 252
#: Registers in a band: 36 bands miss a pair at similarity 0.8 once in 5,000.
BAND_ROWS = 7


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id and kept.

    Two documents are linked if their sets of distinct ``width``-word shingles
    share at least ``percent`` hundredths of their union.  ``component_id`` is
    the smallest id reachable over links and ``kept`` marks that document.
    A null or blank text has no shingles, links with nothing and is kept; so
    is a row without an id, whose ``component_id`` is null.  Rows that repeat
    an id count as one document, linked by the text of any of them.
    """
    signed = settle(_signatures(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), width), "near-texts")
    prints = ["n_shingles", "print_a", "print_b"]
    firsts = settle(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*prints).agg(F.min("id").alias("id")), "near-texts")
    sets = signed.join(small_side(firsts), [*prints, "id"])
    clusters = settle(connected_components(_proposals(sets, percent / 100)), "near-texts")
    links = _verified(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), clusters, width, percent)
    found = connected_components(links)
    resolved = firsts.withColumnRenamed("id", "node").join(found, "node", "left").select(*prints, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        signed.select("id", *prints)
        .join(resolved, prints, "left")
        .select(
            F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )


def keep_first_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates.

    The document with the group's smallest id stays.  Rows that repeat an id
    count as one document, of which one row stays; rows without an id all do.
    """
    judged = settle(near_duplicates(docs, width, percent, id_col, text_col), "near-texts")
    dropped = judged.where("NOT kept").select(F.col(id_col).alias("dropped_id")).distinct()
    dropped = small_side(settle(dropped, "near-texts"))
    left = docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
    if judged.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").isEmpty():
        return left
    named = left.where(F.col(id_col).isNotNull())
    return named.dropDuplicates([id_col]).unionByName(left.where(F.col(id_col).isNull()))


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: set size, a 128-bit print of the whole set, sketch and bands."""
    schema = "id bigint, n_shingles bigint, print_a bigint, print_b bigint, sketch binary, bands array<bigint>"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").cast(pa.int64())
            for first, hashes, sizes in shingle_sets(batch.column("text"), width):
                sketches = setsketch.registers(hashes, sizes, REGISTERS)
                keys = setsketch.band_keys(sketches, BAND_ROWS)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                prints = []
                for salt in (np.uint64(1), np.uint64(2)):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes * salt + salt), dtype=np.uint64)])
                    prints.append(pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(first, len(sizes)), pa.array(sizes), *prints,
                        pa.array([row.tobytes() for row in sketches], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.reshape(-1))),
                    ],
                    names=["id", "n_shingles", "print_a", "print_b", "sketch", "bands"],
                )

    return docs.mapInArrow(work, schema)


def _proposals(sets: DataFrame, similarity: float) -> DataFrame:
    """Edges that connect every two sets which share a band and look similar."""

    def compare(unit: pa.Table) -> pa.RecordBatch | None:
        sketches = np.frombuffer(b"".join(unit.column("sketch").to_pylist()), np.uint8).reshape(unit.num_rows, -1)
        sizes = unit.column("n_shingles").to_numpy()
        similar = setsketch.likely_similar(sketches, sizes, blocks.unit_pairs(unit), similarity)
        return _edges(unit, similar)

    members = sets.select("id", F.explode("bands").alias("band"))
    units = blocks.shared_groups(members, "band", "id")
    with_sketch = units.join(sets.select("id", "n_shingles", "sketch"), "id")
    return blocks.map_units(with_sketch, "band", compare, "a bigint, b bigint")


def _verified(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges that connect every two sets of a cluster which are truly similar."""
    members = clusters.select(F.col("node").alias("id"), "component").unionByName(
        clusters.select(F.col("component").alias("id"), "component").distinct()
    )
    schema = "id bigint, component bigint, shingles binary"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, sizes in shingle_sets(batch.column("text"), width):
                ends = np.cumsum(sizes)
                own = [hashes[e - n : e].tobytes() for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                part = batch.slice(first, len(sizes))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("component"), pa.array(own, pa.binary())], names=["id", "component", "shingles"])

    def compare(unit: pa.Table) -> pa.RecordBatch | None:
        own = [np.frombuffer(x, np.uint64) for x in unit.column("shingles").to_pylist()]
        return _edges(unit, similar_sets(own, percent) & blocks.unit_pairs(unit))

    sets = docs.withColumn("id", F.col("id").cast("bigint")).join(small_side(members), "id").mapInArrow(work, schema)
    sets = settle(sets, "near-texts")
    units = blocks.shared_groups(sets.select("id", "component").distinct(), "component", "id")
    return blocks.map_units(units.join(sets.drop("component"), "id"), "component", compare, "a bigint, b bigint")


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The exact matrix of 100 * |A and B| >= percent * |A or B|."""
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts > 1
    keep = shared[column]
    row, column = row[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    step = 4096
    for start in range(0, int(shared.sum()), step):
        low, high = np.searchsorted(column, [start, start + step])
        holds = np.zeros((len(sets), step), np.float32)
        holds[row[low:high], column[low:high] - start] = 1
        both += holds @ holds.T
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def _edges(unit: pa.Table, linked: np.ndarray) -> pa.RecordBatch | None:
    a, b = blocks.local_stars(unit.column("id").to_numpy(), linked)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"]) if len(a) else None
