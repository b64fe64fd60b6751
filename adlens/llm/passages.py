"""Removing passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of each text. A chunk begins at a word whose hash is
the least among ten neighbouring words, so boundaries depend on nearby text alone: an
insertion moves the chunks around it, and all later ones stay as they are. Every
chunk's digest is looked up among all documents, which gives the first document that
has it and where.

Chunks are short, and ordinary phrases fill some by chance. So chunks only tell which
two texts to compare, and at which shift. The words around them are then compared one
by one, and what counts is a run of equal words that is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import MAX_BROADCAST_IDS, settle, text_of
from adlens.operators.joins import fits_broadcast

NEIGHBOURHOOD = 10
MIN_WORDS = 51
LEAST_IN_CHUNKS = 10  # words in shared chunks that make two texts worth comparing

GEAR = np.random.default_rng(0).integers(0, 1 << 16, 256, np.uint16)
GEAR_BYTES = 16
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash behind each byte: every byte's number, shifted once for each byte since.

    After 16 bytes a number has left the 16-bit hash, so the sums over 1, 2, 4 and
    8 bytes give all hashes at once.
    """
    h, covered = GEAR[data], 1
    while covered < GEAR_BYTES:
        h[covered:] += h[:-covered] << np.uint16(covered)
        covered *= 2
    return h


def chunks_of(text: str, neighbourhood: int = NEIGHBOURHOOD) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """First word, number of words and digest of each chunk; white space between words plays no part."""
    raw = b" ".join(text.encode("utf-8", "replace").split())
    if not raw:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), []
    data = np.frombuffer(raw, np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(raw))
    starts = np.append(0, ends[:-1] + 1)
    h = gear_hashes(data)[ends - 1]
    least = np.lib.stride_tricks.sliding_window_view(h, min(neighbourhood, len(h)))[:, ::-1].argmin(1)  # of equals, the last
    first = np.unique(np.append(0, np.arange(len(least)) + min(neighbourhood, len(h)) - 1 - least))
    last = np.append(first[1:], len(h)) - 1
    digest = xxhash.xxh3_64_intdigest
    return first, last - first + 1, [digest(raw[a:b]) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]


def text_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per chunk: ``digest, doc_id, first_word, words``. Rows without an id are left out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                chunks = [chunks_of(t) for t in part.column(1).to_pylist()]
                ids = np.repeat(part.column(0).to_numpy(), [len(c[2]) for c in chunks])
                digests = np.array([d for c in chunks for d in c[2]], np.uint64).view(np.int64)
                columns = [digests, ids, np.concatenate([c[0] for c in chunks]), np.concatenate([c[1] for c in chunks])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["digest", "doc_id", "first_word", "words"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), text_of(text).alias("text")).where("doc_id is not null")
    return rows.mapInArrow(cut, "digest long, doc_id long, first_word long, words long")


def comparisons(chunks: DataFrame) -> DataFrame:
    """Which texts to compare: ``doc_id, first_doc_id, shift`` and the words ``low`` to ``high`` of ``doc_id`` between which they share chunks.

    Word ``i`` of ``doc_id`` is compared with word ``i - shift`` of ``first_doc_id``, the
    smallest id with one of the chunks.
    """
    owners = chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "first_word")).alias("first"), F.max("doc_id").alias("last"))
    shared = owners.where("first.doc_id < last").select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.first_word").alias("_at"))
    copied = chunks.join(shared, "digest").where("doc_id > first_doc_id")
    found = copied.groupBy("doc_id", "first_doc_id", (F.col("first_word") - F.col("_at")).alias("shift")).agg(
        F.min("first_word").alias("low"), F.max(F.col("first_word") + F.col("words")).alias("high"), F.sum("words").alias("_words")
    )
    return found.where(F.col("_words") >= LEAST_IN_CHUNKS).drop("_words")


def _excerpts(texts: DataFrame, wanted: DataFrame, by: str, low: Column, high: Column, name: str) -> DataFrame:
    """The words ``low`` to ``high`` of the texts that ``by`` names, for each comparison."""

    @F.pandas_udf("array<string>")
    def words_between(text: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        words = [t.encode("utf-8", "replace").split()[a:b] for t, a, b in zip(text, low, high, strict=True)]
        return pd.Series([[w.decode() for w in some] for some in words], dtype=object)

    small = wanted.withColumnRenamed(by, "_by")
    if fits_broadcast(small, MAX_BROADCAST_IDS):
        small = F.broadcast(small)
    joined = texts.join(small, F.col("_id") == F.col("_by")).withColumnRenamed("_by", by)
    return joined.select("doc_id", "first_doc_id", "shift", "low", words_between("_text", low, high).alias(name))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` words and more that a document with a smaller id has as well.

    Returns ``doc_id``, ``first_word`` (from 0), ``words`` and ``first_doc_id``, the
    smallest id that was found with some of the passage. Overlapping passages of a
    document are given as one; each word lies in a run of ``min_words`` words that some
    earlier document has too.

    - In text that repeats one phrase over and over, the part given may be shorter
      than what is shared.
    - The document with the smallest id keeps its passage and has no row for it.
    - Null, empty and short texts have no passages. Rows without an id are left out.
    - Rows that repeat an id and its text count once.
    - Other columns play no part, whatever their names.
    """
    wanted = settle(comparisons(settle(text_chunks(docs, key, text), "text_chunks")), "text_comparisons")
    texts = docs.select(F.col(key).cast("long").alias("_id"), text_of(text).alias("_text"))
    start, end = F.greatest(F.col("low") - min_words, F.col("shift"), F.lit(0)), F.col("high") + min_words
    later = _excerpts(texts, wanted, "doc_id", start, end, "later")
    earlier = _excerpts(texts, wanted, "first_doc_id", start - F.col("shift"), end - F.col("shift"), "earlier")

    @F.pandas_udf("array<struct<at: long, words: long>>")
    def equal_runs(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([_equal_runs(a, b, min_words) for a, b in zip(one, other, strict=True)], dtype=object)

    compared = later.join(earlier.drop("low"), ["doc_id", "first_doc_id", "shift"])
    runs = compared.select("doc_id", "first_doc_id", start.alias("start"), F.explode(equal_runs("later", "earlier")).alias("run"))
    spans = runs.select("doc_id", "first_doc_id", (F.col("start") + F.col("run.at")).alias("first_word"), "run.words")

    in_text = Window.partitionBy("doc_id").orderBy("first_word", "words")
    reached = F.max(F.col("first_word") + F.col("words")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_new", F.coalesce(F.col("first_word") >= reached, F.lit(True)).cast("int"))
    spans = spans.withColumn("_passage", F.sum("_new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.max(F.col("first_word") + F.col("words"))
    merged = spans.groupBy("doc_id", "_passage").agg(
        F.min("first_word").alias("first_word"), (end - F.min("first_word")).alias("words"), F.min("first_doc_id").alias("first_doc_id")
    )
    return merged.drop("_passage")


def _equal_runs(one, other, min_words: int) -> list[dict]:
    """Runs of at least ``min_words`` equal words at equal places."""
    same = np.array([False, *(a == b for a, b in zip(one, other)), False])
    edges = np.flatnonzero(same[1:] != same[:-1])
    return [{"at": a, "words": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True) if b - a >= min_words]


def remove_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the given ``passages`` cut out of their texts; the white space before a passage stays."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None else _without(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("first_word", "words"))).alias("_spans"))
    joined = docs.join(spans, docs[key] == spans["_id"], "left")
    return joined.withColumn(text, cut(F.col(text), F.col("_spans"))).drop("_id", "_spans")


def _without(text: str, spans) -> str:
    raw = text.encode("utf-8", "replace")
    space = np.concatenate(([True], SPACE[np.frombuffer(raw, np.uint8)], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    kept, at = [], 0
    for span in spans:
        first, words = span["first_word"], span["words"]
        kept.append(raw[at : edges[2 * first]])
        at = edges[2 * (first + words) - 1]
    return b"".join([*kept, raw[at:]]).decode("utf-8")
