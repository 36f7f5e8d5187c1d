"""Tables written on the way, and bounds on what is broadcast or sent to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.session import new_output_dir

#: A table of ids is broadcast up to this many rows (16 to 40 bytes each, so
#: at most about 40 MB); beyond it the join shuffles both sides.
BROADCAST_ROWS = 1_000_000
#: Bytes of texts that a task hands to Python at a time.
BATCH_BYTES = 2 << 20


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what stands
    before, and later steps do not run it again.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` (a settled table of ids) marked for broadcast if it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def bound_batches(spark: SparkSession) -> None:
    """Cut the session's Arrow batches by their bytes.

    By default they are cut by rows, and ten thousand long texts, with what is
    made of them, take a large part of an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
