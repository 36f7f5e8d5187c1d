"""The ingest job: raw extracts to a feature table and a quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators.validation import drop_header_rows, header_condition, rejected_rows, require_columns, tag_parse_outcome, valid_rows
from lendwise.plans import inputs
from lendwise.session import new_output_dir
from lendwise.spec import DEFAULT_SPEC, FILE


@dataclass(frozen=True)
class IngestResult:
    out_dir: str
    data_rows: int
    header_rows: int
    valid_rows: int
    rejected_rows: int

    @property
    def features_dir(self) -> str:
        return f"{self.out_dir}/features"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.out_dir}/quarantine"


def run_ingest(raw: DataFrame, out_dir: str) -> IngestResult:
    """Validate every data row; write valid rows to ``out_dir/features``,
    rejected rows to ``out_dir/quarantine`` and the data, header, valid and
    rejected counts to ``out_dir/counts``; return the counts.

    Fails at once, naming them, when required input columns are absent.
    Each write re-reads the column-pruned scan and re-runs the parse, which
    is built-in column expressions; that costs less than holding the whole
    parsed table on executor disks between the writes, and a lost executor
    costs only its own tasks.
    """
    spark = raw.sparkSession
    require_columns(raw, (*DEFAULT_SPEC.input_columns, FILE))
    tagged = tag_parse_outcome(drop_header_rows(raw))
    valid_rows(tagged).write.mode("errorifexists").parquet(f"{out_dir}/features")
    rejected_rows(tagged).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    headers = raw.select(DEFAULT_SPEC.key).filter(header_condition()).count()
    n_valid = spark.read.parquet(f"{out_dir}/features").count()
    n_rejected = spark.read.parquet(f"{out_dir}/quarantine").count()
    result = IngestResult(out_dir, n_valid + n_rejected, headers, n_valid, n_rejected)
    spark.createDataFrame([tuple(ingest_counts(result).values())], "data_rows bigint, header_rows bigint, valid_rows bigint, rejected_rows bigint").coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/counts")
    return result


def loan_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest over ``base_dir``'s extracts and return the feature table."""
    result = run_ingest(inputs.extracts(spark, base_dir), out_dir or new_output_dir(spark, "loan_ingest"))
    return spark.read.parquet(result.features_dir)


def ingest_counts(result: IngestResult) -> dict[str, int]:
    return {
        "data_rows": result.data_rows,
        "header_rows": result.header_rows,
        "valid_rows": result.valid_rows,
        "rejected_rows": result.rejected_rows,
    }


__all__ = ["IngestResult", "ingest_counts", "loan_ingest", "run_ingest"]
