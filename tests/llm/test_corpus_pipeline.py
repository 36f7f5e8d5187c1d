import pytest
from plain import base_dir, similar_texts
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from lendwise.sources.tables import read_table


def test_stages_keep_the_columns_of_documents(spark):
    docs = read_table(spark, base_dir("sf0.001"), "documents")
    columns = docs.columns
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base_dir("sf0.001"))
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.count() > 0


def test_one_document_of_each_group_stays(spark):
    docs = read_table(spark, base_dir("sf0.001"), "documents")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    left = pipeline.drop_near_copies(spark, docs, base_dir("sf0.001"))
    assert {r["doc_id"] for r in left.collect()} == set(similar_texts(texts, 5, 80).values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_run(spark, scale):
    tokens = pipeline.run(spark, base_dir(scale))
    assert tokens.count() > 0
    assert tokens.where(F.size("token_ids") != F.col("n_tokens")).isEmpty()
