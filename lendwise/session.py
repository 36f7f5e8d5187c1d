"""Where jobs write their tables when the caller gives no folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for job state.

    ``spark.checkpoint.dir`` when set, else the SparkContext's checkpoint
    folder, else the session's table warehouse.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    try:
        sc_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        sc_dir = None
    if sc_dir:
        return str(sc_dir).rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under :func:`shared_root`."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/lendwise/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that all later steps
    see the same rows and a lost executor repeats nothing before them."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
