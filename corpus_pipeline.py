"""From raw documents to token ids: judge, deduplicate, mask, mix, encode.

Each stage takes (spark, docs, base_dir) and works on all that the stage
before kept; ``run`` writes every stage's result as Parquet in the shared work
folder and reads it back, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.byte_bpe import encode_texts
from lendwise.llm.near_texts import keep_first_copies
from lendwise.llm.quality import fit_classifier, score_quality
from lendwise.llm.secret_scan import mask_secrets
from lendwise.llm.source_mix import mixed_documents
from lendwise.llm.storage import bound_batches, settle
from lendwise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    A null or blank text goes unless most of its source's are good."""
    bound_batches(spark)
    classifier = fit_classifier(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, classifier, "source", "lang", into="judged").where("judged.keep").drop("judged")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    bound_batches(spark)
    return keep_first_copies(docs, width=5, percent=80)


def mask_credentials(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count their characters anew."""
    bound_batches(spark)
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their targets."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    bound_batches(spark)
    return encode_texts(docs).select("doc_id", "source", "lang", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_credentials),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, base_dir), "corpus")
    return docs
