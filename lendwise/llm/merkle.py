"""A Merkle manifest of a dataset: a proof for every row that it belongs there.

Each group's rows are the leaves of a tree with 16 children a node; the groups'
roots, in order of the groups, are the leaves of one more tree.  Every leaf has
a rank, whose hexadecimal digits say where it hangs.  Within blocks of 4,096
leaves the digits are grouped away one after another, which nests each node's
children in it; unfolding a block then gives every leaf the hashes beside its
way up.  The blocks' own hashes are leaves again, until one is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.storage import settle
from lendwise.operators.joins import join_on_groups

#: Hexadecimal digits of a rank that one block covers.
BLOCK_DIGITS = 3
_PATH = "array<struct<place:int,hashes:array<string>>>"


def hash_of(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the texts one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_hash(*columns: str | Column) -> Column:
    """A row's leaf hash: each value as ``length:value`` (length in UTF-8 bytes),
    a null as ``-``, so that no two rows read the same."""
    def shown(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return hash_of(*map(shown, columns))


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, from 0 within each ``tree`` by ``order``.

    Rows are dealt out by range, so a large tree spreads over many tasks; a row
    counts those before it in its own part and adds the parts before.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = settle(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftrightunsigned("_at", 33)
    runs = placed.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("tree", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_start"))
    joined = join_on_groups(placed.withColumn("_part", part), starts, ["tree", "_part"])
    return joined.withColumn("rank", F.col("_at") + F.col("_start")).drop("_at", "_part", "_start")


def _blocks(nodes: DataFrame) -> DataFrame:
    """The tables' nodes (tree, rank, hash, item) nested by the digits of their ranks.

    One row per block: tree, rank, ``below`` (its nested nodes), ``depth``, the
    levels that it has, and the hash on top of them.  Where a tree ends in its
    first block, the levels above its only node don't count.
    """
    block = F.shiftright("rank", 4 * BLOCK_DIGITS).alias("block")
    nested = nodes.select("tree", block, "rank", "hash", F.col("item").alias("below")).repartition("tree", "block")
    for _ in range(BLOCK_DIGITS):
        node = F.struct(F.col("rank").bitwiseAND(F.lit(15)).cast("int").alias("place"), "hash", "below")
        runs = nested.groupBy("tree", "block", F.shiftright("rank", 4).alias("rank")).agg(F.array_sort(F.collect_list(node)).alias("below"))
        nested = runs.withColumn("hash", hash_of(F.array_join("below.hash", "")))
    depth, top, level = F.lit(0), F.col("hash"), F.col("below")
    tops = []
    for at in range(BLOCK_DIGITS, 0, -1):
        tops.append((at, (F.col("block") > 0) | (F.size(level) > 1), top))
        top, level = level[0]["hash"], level[0]["below"]
    for at, several, own in reversed(tops):
        depth, top = F.when(several, at).otherwise(depth), F.when(several, own).otherwise(top)
    return nested.select("tree", F.col("block").alias("rank"), "below", depth.alias("depth"), top.alias("hash"))


def _climb(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every node with its ``path`` up, the tree's ``subroot`` and the ``root``.

    ``crown`` says how the trees (tree, hash) go on above their own roots.
    """
    blocks = settle(_blocks(nodes), "merkle-blocks")
    found = ["path", "subroot", "root"]
    if not blocks.where("rank > 0").isEmpty():
        above = _climb(blocks.select("tree", "rank", "hash", F.lit(0).alias("item")), crown)
    elif crown is not None:
        above = crown(blocks.select("tree", "hash")).withColumn("rank", F.lit(0).cast("bigint"))
    else:
        above = blocks.select("tree", "rank", F.array().cast(_PATH).alias("path"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    # A block and its way up meet as rows of one group.
    own = blocks.select("tree", "rank", F.struct("depth", "below").alias("own"))
    met = own.unionByName(above.select("tree", "rank", F.struct(*found).alias("above")), allowMissingColumns=True)
    rows = met.groupBy("tree", "rank").agg(F.first("own", ignorenulls=True).alias("own"), F.first("above", ignorenulls=True).alias("above"))
    rows = rows.select("tree", "rank", "own.*", "above.*")
    for at in range(BLOCK_DIGITS, 0, -1):
        inner = rows.select("tree", "rank", "depth", *found, F.col("below.hash").alias("hashes"), F.inline("below"))
        step = F.array(F.struct("place", "hashes"))
        path = F.when(F.col("depth") >= at, F.concat(step, "path")).otherwise(F.col("path"))
        rows = inner.select("tree", (F.shiftleft("rank", 4) + F.col("place")).alias("rank"), "depth", path.alias("path"), "subroot", "root", "hash", "below")
    return rows.withColumnRenamed("below", "item").drop("depth")


def merkle_proofs(rows: DataFrame, leaf: str | Column, group: str | Column, order: str | Column, keep: list[str]) -> DataFrame:
    """Every row with the proof that its leaf hash belongs to the root.

    ``leaf`` is the row's hash (see ``row_hash``); ``group`` names its tree
    (as text; null is a tree of its own and the first) and ``order`` its place
    there, equal ones by their hashes.  The result holds the columns ``keep``,
    which may not be maps, and ``leaf``, ``subroot`` (its tree's root), ``root``
    and ``proof``: per level from the leaf up, the hashes of the whole run and
    the row's place among them.  An empty table gives an empty one.
    """
    named = {"leaf": leaf, "group": group, "order": order}
    leaf_of, group_of, order_of = (F.col(c) if isinstance(c, str) else c for c in named.values())
    leaves = rows.select(group_of.cast("string").alias("tree"), order_of.alias("order"), leaf_of.alias("hash"), F.struct(*keep).alias("item"))

    def crown(trees: DataFrame) -> DataFrame:
        roots = trees.select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("own")).alias("item"), "hash")
        return _climb(_ranked(roots, ["item"])).select(F.col("item.own").alias("tree"), "path", F.col("hash").alias("subroot"), "root")

    found = _climb(_ranked(leaves, ["order", "hash"]), crown)
    return found.select("item.*", F.col("hash").alias("leaf"), "subroot", "root", F.col("path").alias("proof"))


def siblings(proof: str | Column) -> Column:
    """The other hashes of each level's run, from the leaf up, left to right."""
    return F.flatten(F.transform(proof, lambda level: F.concat(F.slice(level["hashes"], 1, level["place"]), F.slice(level["hashes"], level["place"] + 2, 16))))


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf hash and the siblings in its proof."""
    def up(own: Column, level: Column) -> Column:
        run = F.concat(F.slice(level["hashes"], 1, level["place"]), F.array(own), F.slice(level["hashes"], level["place"] + 2, 16))
        return hash_of(F.array_join(run, ""))

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)
