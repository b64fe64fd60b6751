"""Corpus jobs over a data folder: each applies one operator to a whole table.

A job takes ``(spark, data_dir)`` and returns the operator's decisions, one row per
document, page, piece, passage or neighbour, with digests in place of texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    block_naming,
    decontamination,
    hilbert,
    infill,
    katz,
    mixing,
    neighbours,
    packing,
    passages,
    simhash,
    toxicity,
    url_rules,
    vector_codes,
)

SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
LM_FOLDS, LM_HELD_OUT = 7, 2
TOXIC_FOLDS, TOXIC_HELD_OUT = 5, 0


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a Katz model, which learns from six of seven folds."""
    docs = _table(spark, data_dir, "documents")
    scores = katz.score_texts(docs, _fold("doc_id", LM_FOLDS) != LM_HELD_OUT)
    held_out = (_fold("doc_id", LM_FOLDS) == LM_HELD_OUT).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL, allowed or blocked by site rules and spam patterns."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), url_rules.rules_table(spark, SITE_RULES))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all equal texts."""
    return block_naming.identify_texts(_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot along a Hilbert curve through its metadata."""
    placed = hilbert.assign_shards(_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages that an earlier document has as well."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; one of five folds is held out from learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(_fold("doc_id", TOXIC_FOLDS) != TOXIC_HELD_OUT))
    held_out = (_fold("doc_id", TOXIC_FOLDS) == TOXIC_HELD_OUT).alias("held_out")
    predicted = toxicity.is_toxic(F.col("score")).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and reordered for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    made = infill.fill_in_middle(_table(spark, data_dir, "documents"))
    restored = F.sha2(infill.restored_text("output", "form"), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), restored)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that stand in passages of benchmark items."""
    found = decontamination.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and its error, with a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return codes.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
