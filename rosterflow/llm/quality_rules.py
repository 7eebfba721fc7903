"""Quality rules with an importance score from hashed n-grams, in DataFrame functions only.

Two multinomials over hashed words and word pairs are counted: one over trusted target documents, one
over the whole corpus. A document's score is the log-likelihood ratio of its n-grams between the two,
divided by their number. N-grams that the corpus repeats but the target never has pull it down.
Both counts get the same pseudo-count, so rare n-grams say little. Every document whose score is
below one fixed threshold is dropped, as is every one that breaks a plain rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 16
PSEUDO_COUNT = 5.0
LEAST_SCORE = -0.1


def _words(docs: DataFrame, text: Column, keep: list[Column]) -> DataFrame:
    """``keep``, the words and their hashes."""
    return (docs.select(*keep, text.alias("_text"))
            .withColumn("_words", F.filter(F.split("_text", SPACES), lambda w: w != ""))
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))


def _pair(hashes: str):
    """Hash of the word at a place and the one after it; the last word stands alone."""
    return lambda x, i: F.xxhash64(x, F.get(hashes, i + 1))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Each bucket's log-ratio of target to corpus frequency, over all trusted documents and all of ``docs``.

    Texts are dealt out by id to meet their marks, so the number of trusted documents has no bound. Rows
    without an id are dealt out by text.
    """
    trusted = trusted.select(F.col("doc_id").alias("_trusted")).where("_trusted is not null").distinct()
    trusted = trusted.withColumn("_place", F.xxhash64(F.col("_trusted").cast("string"))).hint("shuffle_hash")
    place = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text"))
    rows = docs.select("doc_id", "text").join(
        trusted, (F.col("doc_id") == F.col("_trusted")) & (place == F.col("_place")), "left")
    grams = _words(rows, F.coalesce("text", F.lit("")), [F.col("_trusted").isNotNull().cast("int").alias("target")])
    counts = (grams.select("target", F.explode(F.concat("_hashes", F.transform("_hashes", _pair("_hashes")))).alias("gram"))
              .groupBy(F.pmod("gram", F.lit(BUCKETS)).cast("int").alias("bucket"))
              .agg(F.count(F.lit(1)).alias("all"), F.sum("target").alias("target"))).collect()  # a row for each bucket
    share = sum(r["target"] for r in counts) / max(sum(r["all"] for r in counts), 1)
    out = [0.0] * BUCKETS
    for r in counts:
        out[r["bucket"]] = round(math.log((r["target"] + PSEUDO_COUNT) / (r["all"] * share + PSEUDO_COUNT)), 3)
    return out


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Words in three-word windows that the text has twice or more. Each window's hash and place share a
    number; in sorted order equal windows stand together, and their places give the words covered."""
    bits = F.ceil(F.log2(F.size("_hashes") + 2)).cast("int")
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    rows = (rows.withColumn("_bits", bits).withColumn("_mask", place)
            .withColumn("_windows", F.sort_array(F.slice(F.transform("_hashes", lambda x, i: F.call_function(
                "shiftleft", F.xxhash64(x, F.get("_hashes", i + 1), F.get("_hashes", i + 2)), F.col("_bits"))
                .bitwiseOR(i.cast("long"))), 1, F.greatest(F.size("_hashes") - 2, F.lit(0))))))
    same = lambda x, y: x.bitwiseXOR(y).bitwiseAND(F.bitwise_not("_mask")) == 0
    rows = rows.withColumn("_places", F.sort_array(F.transform(F.filter("_windows", lambda x, i: F.coalesce(
        same(x, F.get("_windows", i + 1)), F.lit(False)) | F.coalesce(same(x, F.get("_windows", i - 1)), F.lit(False))),
        lambda x: x.bitwiseAND(F.col("_mask")))))
    return rows.withColumn("n_repeat_words", F.when(F.size("_places") > 0, F.aggregate(
        "_places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(p - a["last"], F.lit(3))).alias("n"), p.alias("last")),
        lambda a: a["n"])).otherwise(F.lit(0)).cast("long"))


def quality_rules(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text); ``trusted`` (doc_id) names the target documents.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    score. Null and empty texts have zeros and fail. Repeated rows are judged like others, and rows with
    a null id are never trusted. Without trusted documents all scores are 0 or above, so only the plain
    rules count.
    """
    # A bounded table, sent along as a constant.
    ratios = F.from_json(F.lit(str(log_ratios(docs, trusted))), "array<float>")
    weight = lambda h: F.get(ratios, F.pmod(h, F.lit(BUCKETS)).cast("int"))
    rows = _repeat_words(_words(docs, F.coalesce("text", F.lit("")), [F.col("doc_id")]))
    rows = rows.withColumn("_pairs", F.transform("_hashes", _pair("_hashes")))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, h: a + weight(h))
    rows = rows.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"), "n_repeat_words",
        ((total("_hashes") + total("_pairs")) / F.greatest(2 * F.size("_hashes"), F.lit(1))).alias("score"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rows.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all ``documents``, with those labelled as good as the target."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return quality_rules(docs, labels)
