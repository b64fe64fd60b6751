"""Mixing sources to target weights, with exact word budgets.

Every document gets a random key from a hash of its id, or of other columns. The documents are
range-sorted by source and key, running word counts are summed over the sorted
ranges, and each source is cut where its budget ends. A source whose budget
exceeds its size is repeated in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import SPACES, WORD, settle, text_of

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (one row per source: ``source``, ``source_size``).

    The sources share ``share`` times all words by weight. No target exceeds
    ``max_epochs`` times its source; what a full source leaves over is shared by
    weight among the others. Filled in the order of room per weight, the level
    that the open sources reach is the highest one met on the way.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    s = sizes.withColumn("_w", F.array(*[F.lit(float(w)) for w in weights])[F.pmod(turn, F.lit(len(weights)))])
    s = s.withColumn("_room", F.col("source_size") * F.lit(float(max_epochs)))
    fill = Window.orderBy(F.col("_room") / F.col("_w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_room").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_w").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    s = s.withColumn("_level", (F.sum("source_size").over(everything) * share - before) / open_weight)
    level = F.max("_level").over(everything)
    return s.withColumn("target", F.least("_room", level * F.col("_w"))).drop("_w", "_room", "_level")


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights=WEIGHTS,
    share: float = SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    drawn_by: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, size, source_size, target, taken``, one row per row of
    ``docs``. ``taken`` counts repeats: a document taken twice has twice its size.

    - The taken words of a source add up to its target, rounded to whole words.
    - A null text has no words, and a null source is a source of its own.
    - Rows that repeat an id are documents of their own.
    - The same documents give the same mix, however they are stored. Where ``key``
      depends on how they are stored, ``drawn_by`` names columns to draw them by instead.
    """
    size = F.regexp_count(text_of(text), F.lit(WORD)).cast("long")
    rows = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), size.alias("size"), F.xxhash64(F.lit(seed), *(drawn_by or (key,))).alias("_key"))
    order = ["_key", "doc_id", "size"]
    runs = settle(rows.repartitionByRange("source", *order).withColumn("_run", F.spark_partition_id()), "mix_order")

    run_sizes = runs.groupBy("source", "_run").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    run_sizes = run_sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    sizes = run_sizes.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_epochs)
    starts = _by_source(run_sizes.drop("_size"), targets)

    within = Window.partitionBy("source", "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_in_run", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = _by_source(runs, starts, "_run")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    left = budget - epochs * F.col("source_size") - F.col("_before") - F.col("_in_run")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _by_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Join on ``source``, where null equals null, and on the columns in ``more``."""
    other = right.withColumnsRenamed({c: f"_other_{c}" for c in ("source", *more)})
    same = F.col("source").eqNullSafe(F.col("_other_source"))
    for c in more:
        same = same & (F.col(c) == F.col(f"_other_{c}"))
    return left.join(other, same).drop("_other_source", *[f"_other_{c}" for c in more])


def mixed_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``mix`` takes it.

    Where a budget ends inside a document, its last copy holds only the words
    taken, with single spaces. Ids must be unique and not null in ``docs``.
    """
    taken = mix.where("taken > 0").select(F.col("doc_id").alias("_id"), F.col("taken").alias("_taken"), F.col("size").alias("_size"))
    copies = F.expr("transform(sequence(1L, cast(ceil(_taken / _size) as bigint)), i -> least(_size, _taken - (i - 1) * _size))")
    rows = docs.join(taken, docs[key] == taken["_id"]).withColumn("_words", F.explode(copies))
    return rows.withColumn(text, _first_words(F.col(text))).drop("_id", "_taken", "_size", "_words")


def _first_words(text: Column) -> Column:
    single_spaced = F.ltrim(F.regexp_replace(text, SPACES, " "))
    cut = F.call_function("substring_index", single_spaced, F.lit(" "), F.col("_words").cast("int"))
    return F.when(F.col("_words") < F.col("_size"), cut).otherwise(text)
