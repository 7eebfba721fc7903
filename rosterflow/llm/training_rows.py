"""Labelled documents for training classifiers."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.bloom import filter_of


def fold(col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(col).cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, shard_texts: int) -> DataFrame:
    """(shard, doc_id, text, lang, label) of every document with a label, dealt by id into shards of about ``shard_texts``.

    A document with both labels comes with each. Only texts that a filter takes for labelled ones are shuffled, and only
    once: they meet their labels in their shard, which is whole in one partition.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).distinct()
    count = known.count()
    ids = filter_of(known.select(F.xxhash64("doc_id").alias("hash")), count)

    @F.pandas_udf("boolean")
    def labelled(hashes: pd.Series) -> pd.Series:
        return pd.Series(ids.has(hashes.to_numpy().view(np.uint64)))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").where(labelled(F.xxhash64("doc_id")))
    shards = 1 + count // shard_texts
    # More partitions than shards, as some get none and others several.
    dealt = (texts.unionByName(known, allowMissingColumns=True)
             .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")).repartition(4 * shards, "shard"))
    own = F.collect_set("label").over(Window.partitionBy("shard", "doc_id"))
    return (dealt.withColumn("labels", own).where(F.col("label").isNull())
            .select("shard", "doc_id", "text", "lang", F.explode("labels").alias("label")))
