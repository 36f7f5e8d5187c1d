"""Named inputs of the jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators.split import assign_split
from lendwise.operators.validation import drop_header_rows, tag_parse_outcome, valid_rows
from lendwise.sources.tables import read_table
from lendwise.spec import DEFAULT_SEED, FILE


def extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_extracts")


def status_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_status_events")


def score_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_outcomes")


def scorecard_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scorecard_weights")


def tuning_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tuning_grid")


def data_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_header_rows(extracts(spark, base_dir))


def tagged(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = (FILE,)) -> DataFrame:
    return tag_parse_outcome(data_rows(spark, base_dir), keep=keep)


def valid(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = (FILE,)) -> DataFrame:
    return valid_rows(tagged(spark, base_dir, keep))


def valid_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid examples with bucket and split."""
    return assign_split(valid(spark, base_dir), seed)
