"""Sharding along a Hilbert curve, so that metadata filters can skip files.

Several metadata dimensions are quantised at their own quantiles. Each document
gets the index of its cell on a Hilbert curve through all dimensions. Sorted by
that index, documents with similar metadata are neighbours, and the sorted order
is cut into runs of equal length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import settle, text_of

BITS = 5
SHARDS = 40
DIMENSIONS = ("source", "lang", "n_chars")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Index on the Hilbert curve of each row of ``cells``, whose values are below ``2 ** bits``.

    Skilling's transform ("Programming the Hilbert curve", 2004), on all rows at once.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(dims):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def _sort_key(df: DataFrame, column: str) -> Column:
    """The column's values in their own order, whole texts included; null is lowest."""
    if dict(df.dtypes)[column] == "string":
        return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))
    return F.coalesce(F.col(column).cast("double"), F.lit(-1.0))


def _text_cuts(rows: DataFrame, column: str, total: int, cells: int) -> list[str]:
    """The last text of each cell but the highest, where cells hold about equally many rows."""
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(column)
    counts = settle(counts.withColumn("_run", F.spark_partition_id()), "text_ranks")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    runs = counts.groupBy("_run").agg(F.sum("n").alias("_n"))
    starts = runs.select("_run", F.coalesce(F.sum("_n").over(before.orderBy("_run")), F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum("n").over(before.partitionBy("_run").orderBy(column)), F.lit(0))
    ranks = counts.withColumn("_within", within).join(starts, "_run")
    cell = F.floor((F.col("_start") + F.col("_within")) * cells / max(total, 1)).alias("cell")
    return sorted(r["last"] for r in ranks.groupBy(cell).agg(F.max(column).alias("last")).collect())[:-1]


def assign_shards(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    dimensions=DIMENSIONS,
    shards: int = SHARDS,
    bits: int = BITS,
) -> DataFrame:
    """Place every document in a shard and in a slot of that shard.

    Returns ``doc_id, size, text_crc32, curve, shard, slot``, one row per row of
    ``docs``. ``size`` is the text's UTF-8 bytes plus 16 for the row itself.
    Shards differ by one row at most, and slots count from 0 without gaps.

    - A null text has no bytes. Null metadata sorts before all other values.
    - Equal texts with equal metadata are neighbours on the curve.
    - With fewer rows than shards, some shards stay empty.
    """
    n = len(dimensions)
    content = text_of(text)
    rows = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        *[_sort_key(docs, c).alias(f"_d{i}") for i, c in enumerate(dimensions)],
    )
    rows = settle(rows, "shard_rows")
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    texts = [i for i in range(n) if dict(rows.dtypes)[f"_d{i}"] == "string"]
    numbers = [i for i in range(n) if i not in texts]
    total, *bounds = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(f"_d{i}", steps, 10_000) for i in numbers]).first()
    cuts = {i: sorted(set(b or [])) for i, b in zip(numbers, bounds, strict=True)}
    cuts |= {i: _text_cuts(rows, f"_d{i}", total, 1 << bits) for i in texts}

    def cell(i: int) -> Column:
        """How many cuts of a dimension lie below its value."""
        return F.size(F.filter(F.array(*map(F.lit, cuts[i])), lambda cut: cut < F.col(f"_d{i}"))) if cuts[i] else F.lit(0)

    @F.pandas_udf("long")
    def curve(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    order = ["curve", "text_crc32", "doc_id", "size"]
    rows = rows.select("doc_id", "size", "text_crc32", curve(*map(cell, range(n))).alias("curve"))
    runs = settle(rows.repartitionByRange(*order).withColumn("_run", F.spark_partition_id()), "shard_order")
    counts = runs.groupBy("_run").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_run", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_run").orderBy(*order)) - 1
    ranked = runs.withColumn("_place", place).join(starts, "_run").withColumn("_rank", F.col("_start") + F.col("_place"))
    total = max(total, 1)
    ranked = ranked.withColumn("shard", F.expr(f"cast(_rank * {shards} div {total} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ranked.select("doc_id", "size", "text_crc32", "curve", "shard", (F.col("_rank") - first).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` to ``path`` with one folder per shard, in slot order within each file.

    Ids must be unique and not null in ``docs``.
    """
    where = placed.select(F.col("doc_id").alias("_id"), "shard", "slot")
    rows = docs.drop("shard", "slot").join(where, docs[key] == where["_id"]).drop("_id")
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
