"""Finding benchmark passages in documents, by winnowing.

A window is a run of words that counts as a leak if a benchmark item has it. Of the
shorter word runs (grams) inside a window, the one with the least hash stands for the
window, so neighbouring windows mostly share one fingerprint. Equal windows have equal
fingerprints, wherever they lie: no shared window is missed. A fingerprint that some
item has as well is extended to all the windows it stands for, and these are compared
with the items' windows.

The benchmark's windows are broadcast in blocks of a fixed size, each joined to the
documents in one pass, so texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import lower_ascii, settle, text_of
from adlens.operators.joins import lookup_join

WINDOW = 10
GRAM = 5
BLOCK_WINDOWS = 500_000

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and other characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")


def digest_of(words: Column) -> Column:
    """What identifies a window: equal digests are taken for equal words."""
    return F.unhex(F.sha2(F.array_join(words, " "), 256))


def with_fingerprints(rows: DataFrame, gram: int = GRAM) -> DataFrame:
    """Add ``prints``: the fingerprint of each window of ``size`` of the ``words``, in order of the windows.

    Each step refers to the one before it more than once, and arrays are exploded by
    outer generators; both keep Spark from computing a step anew for every word.
    """
    of_gram = F.least(F.lit(gram), "size")
    rows = rows.withColumn("_grams", F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, of_gram))))
    windows = F.slice("_grams", 1, F.greatest(F.size("_grams") - F.col("size") + 1, F.lit(0)))
    least = F.transform(windows, lambda _, i: F.array_min(F.slice("_grams", i + 1, F.col("size") - of_gram + 1)))
    return rows.withColumn("prints", least).drop("_grams")


def item_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """The windows of all items: ``item_id, size, fingerprint, digest``.

    An item with fewer words than a window is one window of its own size.
    """
    words = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("item_id"), words_of(text_of(text)).alias("words"))
    sized = words.withColumn("size", F.least(F.lit(window), F.greatest(F.size("words"), F.lit(1))))
    cut = with_fingerprints(sized).select("item_id", "words", "size", F.posexplode_outer("prints").alias("start", "fingerprint"))
    found = cut.where("fingerprint is not null")
    return found.select("item_id", "size", "fingerprint", digest_of(F.slice("words", F.col("start") + 1, F.col("size"))).alias("digest")).distinct()


def shared_windows(texts: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Where ``texts`` (``text_digest, words``) have one of ``windows``: ``text_digest, start, size, digest``.

    ``windows`` is small enough to broadcast.
    """
    rows = with_fingerprints(texts.withColumn("size", F.lit(size)))
    # One entry for each run of windows with the same fingerprint: where it begins and ends.
    changes = F.transform("prints", lambda p, i: F.when((i == 0) | (p != F.get("prints", i - 1)), i))
    rows = rows.withColumn("begins", F.array_compact(changes))
    runs = rows.select("text_digest", "words", "prints", "begins", F.posexplode_outer("begins").alias("_n", "begin"))
    runs = runs.select(
        "text_digest",
        "words",
        "begin",
        F.coalesce(F.get("begins", F.col("_n") + 1), F.size("prints")).alias("end"),
        F.get("prints", F.col("begin")).alias("fingerprint"),
    )
    hits = runs.join(F.broadcast(windows.select("fingerprint").distinct()), "fingerprint")
    extended = hits.select("text_digest", "words", F.explode_outer(F.sequence("begin", F.col("end") - 1)).alias("start"))
    extended = extended.select("text_digest", "start", F.lit(size).alias("size"), digest_of(F.slice("words", F.col("start") + 1, size)).alias("digest"))
    return extended.join(F.broadcast(windows.select("digest").distinct()), "digest").select("text_digest", "start", "size", "digest")


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the spans, an array of (start, size)."""
    nothing = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("words"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        more = F.greatest(end - F.greatest(span["start"], seen["until"]), F.lit(0))
        return F.struct(F.greatest(end, seen["until"]).alias("until"), (seen["words"] + more).alias("words"))

    return F.aggregate(F.array_sort(spans), nothing, add, lambda seen: seen["words"])


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """How much of each document stands in benchmark items, and in which.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any passage of ``window`` words that an item has too) and ``items``, the sorted ids
    (as text) of the items with such a passage.

    - An item of fewer words, but not none, counts as one passage.
    - Null and empty texts have no words and no hits. With no items there are no hits.
    - Items without an id count as one item with an empty id. Repeated items count once;
      repeated documents each get their own row.
    - Other columns play no part, whatever their names.
    """
    known = settle(item_windows(items, item_key, item_text, window), "benchmark_windows")
    sizes = {r["size"]: r["n"] for r in known.groupBy("size").agg(F.count_distinct("digest").alias("n")).collect()}  # ten rows at most
    digest = F.unhex(F.sha2(text_of(text), 256)).alias("text_digest")
    texts = docs.select(digest, words_of(text_of(text)).alias("words"))
    passes = []
    for size, n in sorted(sizes.items()):
        blocks = -(-n // block_windows)
        for block in range(blocks):
            part = known.where((F.col("size") == size) & (F.pmod(F.xxhash64("digest"), F.lit(blocks)) == block))
            passes.append(shared_windows(texts, part, size))
    per_doc = docs.select(F.col(key).alias("doc_id"), F.size(words_of(text_of(text))).cast("long").alias("n_words"), digest)
    if not passes:
        return per_doc.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    found = settle(reduce(DataFrame.unionByName, passes).distinct(), "leaked_windows")
    hit = found.groupBy("text_digest").agg(_covered(F.collect_set(F.struct("start", "size"))).alias("n_hit"))
    members = known.select(F.col("digest").alias("_digest"), "item_id")
    of_items = lookup_join(found.select("text_digest", "digest").distinct(), members, [("digest", "_digest", False)])
    of_items = of_items.select("text_digest", "item_id").distinct()
    leaks = hit.join(of_items.groupBy("text_digest").agg(F.array_sort(F.collect_list("item_id")).alias("items")), "text_digest")
    joined = lookup_join(per_doc, leaks.withColumnRenamed("text_digest", "_text"), [("text_digest", "_text", False)], how="left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
