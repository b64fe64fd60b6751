"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. All but the last
return documents with their original columns; the last returns the pieces of the
packed sequences.

Ids may be null or repeated. A stage therefore numbers its rows in a written table
first, and decides and drops by these numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import block_naming, mixing, packing, simhash, toxicity
from adlens.llm.common import drop_ids, settle
from adlens.llm.queries import tokenizer_path

ROW = "_row"


def number_rows(docs: DataFrame, job: str, by_id: bool = False) -> DataFrame:
    """``docs`` with a unique number in each row; with ``by_id`` a smaller id has a smaller number, and null ids come last."""
    if by_id:
        order = [F.col("doc_id").asc_nulls_last(), F.xxhash64(*docs.columns)]
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return settle(docs.withColumn(ROW, F.monotonically_increasing_id()), job)


def drop_rows(docs: DataFrame, dropped: DataFrame, job: str) -> DataFrame:
    """Numbered ``docs`` without the rows whose numbers are in ``dropped.doc_id``, and without numbers."""
    return drop_ids(docs, settle(dropped.select(F.col("doc_id").alias(ROW)), job), ROW).drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs = number_rows(docs, "toxicity_rows")
    scores = toxicity.score_toxicity(docs, model, ROW)
    return drop_rows(docs, scores.where(toxicity.is_toxic(F.col("score"))), "toxic_rows")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    docs = number_rows(docs, "exact_dedup_rows", by_id=True)
    return drop_rows(docs, block_naming.identify_texts(docs, ROW).where("not kept"), "copied_rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    docs = number_rows(docs, "near_dedup_rows", by_id=True)
    return drop_rows(docs, simhash.near_duplicates(docs, ROW).where("doc_id <> component_id"), "near_copied_rows")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares; documents of sources that are repeated appear again."""
    docs = number_rows(docs, "mixing_rows")
    mix = settle(mixing.mix_sources(docs, ROW, drawn_by=("doc_id", "text")), "mix")
    return mixing.mixed_documents(docs, mix, ROW).drop(ROW)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of sequences of a fixed length."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each over the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
