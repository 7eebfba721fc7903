"""Clean and pack a corpus: toxic and low-quality documents go, one of each group of near copies stays, and
what is left is packed into training sequences.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage before it kept. ``run`` writes
every stage's result to the shared folder and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import ngram_join, packing, quality, toxicity
from rosterflow.session import new_work_dir


def _with_row(docs: DataFrame) -> DataFrame:
    """What classifiers read, and the whole row in one column that no result can clash with."""
    return docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are below their language's toxicity threshold."""
    scored = toxicity.score_toxicity(_with_row(docs), toxicity.training_labels(spark, data_dir), ["row"])
    return scored.where(~F.col("toxic")).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.3."""
    scored = quality.score_quality(_with_row(docs), quality.trusted_labels(spark, data_dir), ["row"])
    return scored.where(F.col("score") >= 0.3).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares at least 80 % of its five-word shingles.

    Rows that repeat an id count as copies. Documents without an id aren't compared, and stay.
    """
    groups = ngram_join.jaccard_components(docs, words=5, percent=80)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    with_id = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return with_id.select(docs.columns).union(docs.where("doc_id is null"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
