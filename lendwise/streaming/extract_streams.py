"""Incremental ingest and scoring of arriving extract files.

An extract (one ``source_file`` value) may arrive as one file or in several
parts, in any batches.  The sink records a digest of every part it stored, and
a batch skips parts with a digest recorded before, so a part offered again is
ignored and no other is lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators.joins import join_on_groups
from lendwise.operators.scoring import one_per_file, score_all
from lendwise.operators.validation import drop_header_rows, rejected_rows, tag_parse_outcome, valid_rows
from lendwise.session import shared_root
from lendwise.spec import FEATURES, FILE, KEY, RAW_COLUMNS
from lendwise.streaming.sinks import read_appended, read_batches, write_batch

EXTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def read_extract_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving extract files (Parquet, all-text columns) as a stream; ``_part``
    is the path that a row came from."""
    return (
        spark.readStream.schema(EXTRACT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .withColumn("_part", F.col("_metadata.file_path"))
    )


def _new_parts(batch: DataFrame, files_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Rows of parts that no earlier batch recorded, and the list of these parts."""
    digest = F.sum(F.xxhash64(*RAW_COLUMNS).cast("decimal(20,0)")).alias("digest")
    parts = batch.groupBy(FILE, "_part").agg(F.count("*").alias("n_rows"), digest)
    known = [FILE, "n_rows", "digest"]
    parts = parts.groupBy(*known).agg(F.min("_part").alias("_part"))
    done = read_batches(batch.sparkSession, files_dir, f"{FILE} string, n_rows bigint, digest decimal(30,0)", before=batch_id)
    fresh = join_on_groups(parts, done.select(*known), known, "left_anti")
    return join_on_groups(batch, fresh.select(FILE, "_part"), [FILE, "_part"], "left_semi").drop("_part"), fresh.select(*known)


def _checkpoint(spark: SparkSession, checkpoint_dir: str | None, name: str) -> str:
    return checkpoint_dir or f"{shared_root(spark)}/lendwise/streams/{name}/checkpoint"


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Validate arriving files into ``out_dir/features`` and ``out_dir/quarantine``.

    Returns the started streaming query; with ``available_now`` it stops
    after every file present at start is processed.
    """
    features_dir, quarantine_dir, files_dir = (f"{out_dir}/features", f"{out_dir}/quarantine", f"{out_dir}/_files")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh, files = _new_parts(batch, files_dir, batch_id)
        tagged = tag_parse_outcome(drop_header_rows(fresh)).persist()
        try:
            write_batch(valid_rows(tagged), features_dir, batch_id)
            write_batch(rejected_rows(tagged), quarantine_dir, batch_id)
            # The file list is written last: a batch is recorded only once
            # its rows are stored.
            write_batch(files, files_dir, batch_id)
        finally:
            tagged.unpersist()

    writer = (
        read_extract_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", _checkpoint(spark, checkpoint_dir, "ingest"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feature table and the quarantine written by :func:`start_ingest`."""
    feature_schema = f"{KEY} string, {FILE} string, label double, " + ", ".join(f"{f} double" for f in FEATURES)
    return (
        read_appended(spark, f"{out_dir}/features", feature_schema),
        read_appended(spark, f"{out_dir}/quarantine", f"{KEY} string, {FILE} string, reject_reason string, reject_column string"),
    )


def start_scoring(
    spark: SparkSession,
    source_dir: str,
    cards: Mapping[int, Sequence[float]],
    out_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Score the valid rows of arriving files with every scorecard into
    ``out_dir/scores``; each (listing, file, scorecard) is written once."""
    scores_dir, files_dir = f"{out_dir}/scores", f"{out_dir}/_files"

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh, files = _new_parts(batch, files_dir, batch_id)
        examples = one_per_file(valid_rows(tag_parse_outcome(drop_header_rows(fresh))))
        write_batch(score_all(examples, cards, keep=[KEY, FILE]), scores_dir, batch_id)
        write_batch(files, files_dir, batch_id)

    writer = (
        read_extract_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", _checkpoint(spark, checkpoint_dir, "scoring"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/scores", f"{KEY} string, {FILE} string, model_id bigint, p double")
