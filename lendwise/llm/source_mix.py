"""Mixing sources of documents to target weights.

Every source's words, its documents in a seeded order, are cut into blocks of
equal size.  Sainte-Laguë apportionment gives each source a whole number of
blocks by highest quotients; sources of few such blocks have finer ones of
their own.  A source takes all of its words as often as its blocks allow, and
the rest as blocks that shards of its order choose by seed.
Column expressions and joins only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.storage import settle, small_side

#: Common blocks that the whole mix is made of, at most.
BLOCKS = 20_000
#: A source whose target is fewer common blocks is cut into about so many of its own.
OWN_BLOCKS = 128
#: Blocks of a shard, within which chosen blocks are drawn.
SHARD_BLOCKS = 64
#: Parts in which a source's order is summed up.
PARTS = 1024
#: Units that a fraction of a document is counted in.
WHOLE = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRule:
    """Sources by code point, null last, weigh ``weights``, repeating; the mix
    has ``share`` times the words there are, and no source or document gives
    more than ``most`` times its own."""

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most: int = 2
    seed: int = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_sources(docs: DataFrame, rule: MixRule = MixRule(), id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(id, size, source_size, target, taken) per row of ``docs``, in words.

    ``target`` is what the row's source should give and ``taken`` what the mix
    takes of the document, repeats counted.  A source whose share is above its
    limit stops there and the others share the excess by weight.  A null or
    blank text has size 0.  Reruns agree; equal rows may swap their ``taken``.
    """
    plan = _planned(docs, rule, id_col, source_col, text_col)
    return plan.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")


def _planned(docs: DataFrame, rule: MixRule, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """What :func:`mix_sources` says of each row, with its source's place and
    its own in the source's order."""
    measured = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("name"), word_count(F.col(text_col)).alias("size"))
    measured = settle(measured, "source-mix")
    sources = settle(source_targets(measured, rule), "source-mix")
    width = max(1, -(-int(sources.agg(F.sum("target")).first()[0] or 0) // BLOCKS))
    own_width = F.greatest(F.lit(1), F.least(F.lit(width), F.ceil(F.col("target") / OWN_BLOCKS))).cast("bigint")
    sources = sources.withColumn("width", own_width)
    chosen = settle(_chosen_blocks(_apportioned(sources, width), rule), "source-mix")
    placed = _in_order(measured, sources, rule)

    def until(position: Column, side: str) -> Column:
        """Words of the chosen blocks before ``position`` in the source."""
        return F.col(f"{side}_before") + F.when(F.col(f"{side}_taken"), position - F.col(f"{side}_block") * F.col("width")).otherwise(0)

    blocks = small_side(chosen)
    for side, position in (("first", F.col("start")), ("last", F.greatest(F.col("start") + F.col("size") - 1, "start"))):
        own = blocks.select(
            F.col("place").alias(f"{side}_place"), F.col("block").alias(f"{side}_block"), F.col("taken").alias(f"{side}_taken"),
            F.col("before").alias(f"{side}_before"), F.col("repeats").alias(f"{side}_repeats"),
        )
        at = F.floor(position / F.col("width"))
        placed = placed.join(own, (F.col("place") == F.col(f"{side}_place")) & (at == F.col(f"{side}_block")), "left")
    part = until(F.col("start") + F.col("size"), "last") - until(F.col("start"), "first")
    taken = F.when(F.col("size") > 0, F.col("size") * F.col("first_repeats") + part).otherwise(0)
    return placed.select("id", "place", "order", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, rule: MixRule = MixRule(), id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` as the mix has them: each whole document none, one or more times.

    How often is what :func:`mix_sources` takes of it, in whole documents,
    rounded so that a source's documents of each length keep their sum.  Rows
    that share an id are taken equally often, and documents without words or
    id are left out.
    """
    plan = settle(_planned(docs, rule, id_col, source_col, text_col).where("size > 0 AND id IS NOT NULL"), "source-mix")
    times = _whole_times(plan, rule).groupBy("id").agg(F.max("times").alias("times")).where("times > 0")
    times = small_side(settle(times.select(F.col("id").alias("mixed_id"), "times"), "source-mix"))
    columns = [docs[c] for c in docs.columns]
    repeated = docs.join(times, docs[id_col] == times["mixed_id"]).select(*columns, F.explode(F.sequence(F.lit(1), times["times"])).alias("__copy"))
    return repeated.drop("__copy")


def _whole_times(plan: DataFrame, rule: MixRule) -> DataFrame:
    """Adds ``times``: ``taken / size`` rounded up or down.

    The fractions of a source are added up along its documents, those of
    similar length together, and each document in which the sum reaches the
    next whole number is rounded up.  Sums are kept per length and part of the
    order, so no task holds a whole source.
    """
    plan = plan.withColumn("fraction", F.round(F.pmod("taken", "size") / F.col("size") * WHOLE).cast("bigint"))
    plan = plan.withColumn("length", F.floor(8 * F.log2("size"))).withColumn("part", F.pmod("order", F.lit(PARTS)))
    totals = plan.groupBy("place", "length", "part").agg(F.sum("fraction").alias("total"))
    earlier = Window.partitionBy("place").orderBy("length", "part").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.pmod(F.xxhash64("place", F.lit(rule.seed)), F.lit(WHOLE))
    totals = totals.select("place", "length", "part", (begin + F.coalesce(F.sum("total").over(earlier), F.lit(0))).alias("offset"))
    within = Window.partitionBy("place", "length", "part").orderBy("order", "id", "size", "taken").rowsBetween(Window.unboundedPreceding, 0)
    plan = plan.withColumn("inner", F.sum("fraction").over(within)).join(totals, ["place", "length", "part"])
    after = F.col("offset") + F.col("inner")
    up = F.floor(after / WHOLE) - F.floor((after - F.col("fraction")) / WHOLE)
    return plan.withColumn("times", (F.floor(F.col("taken") / F.col("size")) + up).cast("int"))


def source_targets(measured: DataFrame, rule: MixRule) -> DataFrame:
    """A row per source: its place by code point, size, weight and target.

    The level L solves sum(min(weight * L, limit)) = words of the mix: with
    sources in order of limit / weight, those before a row at their limit, the
    rest share what is left by weight, and the highest such level that leaves
    its row below the limit is L.
    """
    sizes = measured.groupBy("name").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("name").asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in rule.weights])
    sources = sizes.withColumn("place", F.row_number().over(order)).withColumn(
        "weight", F.element_at(weights, (F.pmod(F.col("place") - 1, F.lit(len(rule.weights))) + 1).cast("int"))
    )
    sources = sources.withColumn("limit", rule.most * F.col("source_size"))
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = Window.partitionBy()
    stopped = F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (rule.share * F.sum("source_size").over(everything) - stopped) / sharing
    sources = sources.withColumn("level", level)
    final = F.max(F.when(F.col("weight") * F.col("level") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.coalesce(final, F.col("level")))
    return sources.withColumn("target", target).select("name", "place", "source_size", "target")


def _apportioned(sources: DataFrame, width: int) -> DataFrame:
    """Adds ``blocks``: the seats that highest quotients t / (2k + 1) give to
    sources in common blocks, and the nearest whole number to the others."""
    common = sources.where(F.col("width") == width)
    seats = int((common.agg(F.sum("target")).first()[0] or 0) / width + 0.5)
    claims = F.explode(F.sequence(F.lit(0), F.ceil(F.col("target") / width).cast("int") + 1)).alias("k")
    quotients = common.select("place", "target", claims).withColumn("quotient", F.col("target") / (2 * F.col("k") + 1))
    won = quotients.orderBy(F.desc("quotient"), "place").limit(seats).groupBy("place").agg(F.count("*").alias("won"))
    nearest = F.floor(F.col("target") / F.col("width") + 0.5)
    blocks = F.when(F.col("width") == width, F.coalesce("won", F.lit(0))).otherwise(nearest)
    return sources.join(won, "place", "left").withColumn("blocks", blocks).drop("won")


def _chosen_blocks(sources: DataFrame, rule: MixRule) -> DataFrame:
    """A row per block of each source: whether it is taken once more, the
    words of such blocks before it, and how often the source repeats whole."""
    width = F.col("width")
    words = F.col("blocks") * width
    whole = F.when(F.col("target") >= rule.most * F.col("source_size"), rule.most).otherwise(F.floor(words / F.col("source_size")))
    repeats = F.when(F.col("source_size") > 0, F.least(F.lit(rule.most), whole)).otherwise(0)
    sources = sources.withColumn("repeats", repeats).withColumn("own", F.ceil(F.col("source_size") / width))
    left = F.when(F.col("repeats") < rule.most, words - F.col("repeats") * F.col("source_size")).otherwise(0)
    sources = sources.withColumn("more", F.least(F.col("own"), F.floor(left / width + 0.5))).where("own > 0")
    blocks = sources.select("place", "width", "repeats", "own", "more", F.explode(F.sequence(F.lit(0), (F.col("own") - 1).cast("int"))).alias("block"))
    blocks = blocks.withColumn("shard", F.floor(F.col("block") / SHARD_BLOCKS))
    first, end = F.col("shard") * SHARD_BLOCKS, F.least((F.col("shard") + 1) * SHARD_BLOCKS, F.col("own"))
    quota = F.floor(end * F.col("more") / F.col("own") + 0.5) - F.floor(first * F.col("more") / F.col("own") + 0.5)
    drawn = F.row_number().over(Window.partitionBy("place", "shard").orderBy(F.xxhash64("place", "block", F.lit(rule.seed)), "block"))
    blocks = blocks.withColumn("taken", drawn <= quota)
    before = F.sum(F.when(F.col("taken"), width).otherwise(0)).over(Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return blocks.select("place", "block", "taken", "repeats", F.coalesce(before, F.lit(0)).alias("before"))


def _in_order(measured: DataFrame, sources: DataFrame, rule: MixRule) -> DataFrame:
    """Adds each document's first word's position in its source's order.

    The order goes by a hash of the id; a source is summed up in parts of that
    order, so no task holds a whole source.
    """
    known = small_side(sources).withColumnRenamed("name", "source_name")
    docs = measured.join(known, measured["name"].eqNullSafe(known["source_name"]))
    docs = docs.withColumn("order", F.xxhash64("id", F.lit(rule.seed))).withColumn("part", F.pmod("order", F.lit(PARTS)))
    totals = docs.groupBy("place", "part").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("place", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("place", "part").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return docs.join(totals, ["place", "part"]).withColumn("start", F.col("offset") + F.col("inner"))
