import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_empty_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data).count() == 0
