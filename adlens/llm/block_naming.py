"""Exact deduplication by naming blocks of text with integers.

Each text is cut into blocks of a fixed number of characters. Blocks that occur
more than once are sorted and named with integers; then adjacent pairs of names
are named in the same way, over and over, until one name stands for each text.
Equal names mean equal texts: names are given to contents, not to hashes, so
nothing can collide. A block or pair that occurs only once proves that its text
has no copy, and that text leaves the recursion at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import SPACES, settle, text_of

BLOCK_CHARS = 8192
NO_NAME = -1  # stands to the right of a last name without a partner

ROW = ["doc_id", "text_sha256"]


def _blocks(text: Column, block_chars: int) -> Column:
    """The text in blocks; the empty text is one empty block."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(blocks)


def _name(parts: DataFrame, content: list[str], job: str) -> DataFrame:
    """Integer names, in sort order, of the contents that occur more than once."""
    repeated = parts.groupBy(*content).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return settle(repeated.orderBy(*content).withColumn("name", F.monotonically_increasing_id()), job)


def _named_rows(parts: DataFrame, names: DataFrame, content: list[str]) -> DataFrame:
    """One row per text with its names in order; ``alone`` if a part of it occurs nowhere else."""
    named = parts.join(names, content, "left").groupBy(*ROW, "blocks")
    return named.agg(
        F.max(F.col("name").isNull()).alias("alone"),
        F.array_sort(F.collect_set(F.struct("pos", "name"))).alias("_parts"),
    ).select(*ROW, "blocks", "alone", F.col("_parts.name").alias("names"))


def identify_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are equal once white space is normalised.

    Returns one row per distinct document: ``doc_id``, ``keep_id`` (the
    smallest id with this text), ``group_size``, ``kept`` and ``text_sha256``.

    - A null text counts as empty, and all empty texts are one group.
    - Rows that repeat an id and its text count once.
    - A null id can be in a group but is never the one kept, unless all are null.
    - Other columns are ignored, whatever their names.
    """
    normal = F.regexp_replace(text_of(text), SPACES, " ")
    texts = docs.select(F.col(key).alias("doc_id"), normal.alias("_text"))
    parts = texts.select(
        "doc_id", F.sha2("_text", 256).alias("text_sha256"), _blocks(F.col("_text"), block_chars).alias("_blocks")
    ).select(*ROW, F.size("_blocks").alias("blocks"), F.posexplode("_blocks").alias("pos", "block"))

    contents = texts.select(F.explode(_blocks(F.col("_text"), block_chars)).alias("block"))
    level = settle(_named_rows(parts, _name(contents, ["block"], "block_names"), ["block"]), "named_texts")
    longest = level.agg(F.max("blocks")).first()[0] or 1

    alone, whole = [], []
    while True:
        alone.append(level.where("alone").select(*ROW))
        whole.append(level.where("not alone and size(names) = 1").select(*ROW, "blocks", F.col("names")[0].alias("name")))
        if longest == 1:
            break
        longest = (longest + 1) // 2
        pair = F.expr(
            "transform(sequence(0, size(names) - 1, 2), "
            f"i -> struct(names[i] as left, coalesce(get(names, i + 1), {NO_NAME}L) as right))"
        )
        pairs = level.where("not alone and size(names) > 1").select(*ROW, "blocks", F.posexplode(pair).alias("pos", "pair"))
        pairs = pairs.select(*ROW, "blocks", "pos", "pair.left", "pair.right")
        names = _name(pairs, ["left", "right"], "pair_names")
        level = settle(_named_rows(pairs, names, ["left", "right"]), "named_texts")

    unique = _union(alone).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    identified = _union(whole)
    groups = identified.groupBy("blocks", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    copies = identified.join(groups, ["blocks", "name"]).select("doc_id", "keep_id", "group_size", "text_sha256")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return unique.unionByName(copies).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
