"""Predecessor lookup and running totals within a key without one task per key.

A window over a whole key would send every row of a hot key to one task.
Rows are instead cut into chunks that follow the order (a month of events,
say); a window runs within each (key, chunk), and a chunk's first row takes
the last row of the key's chunk before it from a table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_chunk(df: DataFrame, key: str, chunk: Column) -> DataFrame:
    """``df`` with its key and chunk in one column, ``_group``.

    Nulls in a struct are equal, so rows without a key are a group as well, and
    a plain join on it finds the rows where the windows by it have put them.
    """
    return df.withColumn("_group", F.struct(F.col(key).alias("key"), chunk.alias("chunk")))


def _columns(df: DataFrame, key: str) -> list[Column]:
    """The columns of ``df``, the key taken from its group, so that it is shuffled once."""
    return [F.col("_group.key").alias(c) if c == key else F.col(c) for c in df.columns]


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], chunk: Column) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value of the row just
    before this one among rows with the same key, ordered by ``order``
    (which must make rows of a key distinct).  Null for a key's first row and
    for rows without a key.  ``chunk`` must never fall along the order.
    """
    within, chunks = Window.partitionBy("_group").orderBy(*order), Window.partitionBy("_group.key").orderBy("_group.chunk")
    inner = F.when(F.lag(F.lit(True)).over(within), F.struct(*[F.lag(v).over(within).alias(v) for v in values]))
    local = _by_chunk(df, key, chunk).select("*", inner.alias("_inner"), F.lead(F.lit(True)).over(within).alias("_more"))
    last = local.where("_more is null").select("_group", F.struct(*values).alias("_held"))
    carry = last.select("_group", F.lag("_held").over(chunks).alias("_carried")).where("_carried is not null")
    previous = F.when(F.col("_group.key").isNotNull(), F.coalesce("_inner", "_carried"))
    joined = local.join(carry, "_group", "left").withColumn("_previous", previous)
    return joined.select(*_columns(df, key), *[F.col(f"_previous.{v}").alias(f"prev_{v}") for v in values], F.col("_previous").isNotNull().alias("has_prev"))


def running_in_order(df: DataFrame, key: str, order: Sequence[str], totals: Mapping[str, tuple[str, str]], chunk: Column) -> DataFrame:
    """Add running totals over the rows with the same key up to each row by
    ``order``, ties included: per name, "sum" or "max" and the column.

    ``chunk`` must never fall along the order.
    """
    functions = {"sum": F.sum, "max": F.max}
    within, chunks = Window.partitionBy("_group").orderBy(*order), Window.partitionBy("_group.key").orderBy("_group.chunk")
    inner = F.struct(*[functions[how](c).over(within).alias(name) for name, (how, c) in totals.items()])
    local = _by_chunk(df, key, chunk).select("*", inner.alias("_inner"), F.lead(F.lit(True)).over(within).alias("_more"))
    # The running totals of a chunk's last row are those of the chunk.
    last = local.where("_more is null").select("_group", F.col("_inner").alias("_chunk"))
    earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
    before = [functions[how](f"_chunk.{name}").over(earlier).alias(f"_{name}") for name, (how, _) in totals.items()]
    carry = last.select("_group", *before, F.row_number().over(chunks).alias("_n")).where("_n > 1")

    def whole(name: str, how: str) -> Column:
        inner, before = F.col(f"_inner.{name}"), F.col(f"_{name}")
        return inner + F.coalesce(before, F.lit(0)) if how == "sum" else F.greatest(inner, before)

    joined = local.join(carry, "_group", "left")
    return joined.select(*_columns(df, key), *[whole(name, how).alias(name) for name, (how, _) in totals.items()])
