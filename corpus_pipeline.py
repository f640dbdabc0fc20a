"""Preparation of a corpus of documents for training: quality, near duplicates, benchmark leaks, secrets, tokens.

STAGES lists the steps. Each takes the documents that the step before has kept and stored; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import byte_bpe, decontamination, jobs, quality_rules, secret_scan, similarity_join
from tripmart.sources.tables import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # Columns go by their place while they are judged, so that none is taken for a measure.
    places = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    rows = docs.toDF(*places.values())
    columns = {"text": places["text"], "language": places["lang"]}
    judged = quality_rules.judge(rows, quality_rules.fit(rows, **columns), **columns).where("kept")
    return judged.select(*(F.col(place).alias(c) for c, place in places.items()))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity_join.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    return secret_scan.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids; the text is what the ids decode to."""
    coded = byte_bpe.round_trip(docs, jobs.ranks(spark), decoded="text")
    return coded.withColumn("text", coded["text"].cast("string")).select(*(c for c in docs.columns if c.lower() != "ids"), "ids")


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_each), ("benchmark leaks", drop_leaks),
          ("secrets", redact_secrets), ("tokens", tokenize)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; every stage's result is stored below the checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{new_work_dir(spark, 'corpus')}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
