"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

All arithmetic is on whole numbers, so every run and every cluster gives the same codes.
Components are scaled and rounded down. Parts and entries are padded with zeros to a power
of two and put through a Walsh-Hadamard transform, which multiplies all squared distances
by its size and gathers most of a difference in its first coefficients. Distances are added
up coefficient by coefficient, slowest changes first, and an entry is dropped as soon as
its sum exceeds the distance of an entry already known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import settle
from adlens.operators.joins import lookup_join

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LIMIT = 1 << 22  # keeps all sums within 64 bits
ROWS_AT_ONCE = 2000


def hadamard(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, zero-padded to a power of two, by number of sign changes."""
    size = 1 << max(values.shape[-1] - 1, 0).bit_length()
    out = np.zeros((*values.shape[:-1], size), np.int64)
    out[..., : values.shape[-1]] = values
    half = 1
    while half < size:
        pairs = out.reshape(*out.shape[:-1], size // (2 * half), 2, half)
        out = np.stack((pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]), -2).reshape(out.shape)
        half *= 2
    return out[..., sequency_order(size)]


def sequency_order(size: int) -> list[int]:
    """The rows of a Hadamard matrix by how often their sign changes."""
    signs = [[(i & j).bit_count() & 1 for j in range(size)] for i in range(size)]
    return sorted(range(size), key=lambda i: sum(a != b for a, b in zip(signs[i], signs[i][1:])))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ties go to the first entry."""
    x, e = hadamard(parts), hadamard(entries)
    size = x.shape[-1]
    sums = (x[:, None, 0] - e[None, :, 0]) ** 2
    guess = sums.argmin(1)
    known = ((x - e[guess]) ** 2).sum(1)  # an upper bound of the least distance
    row, entry = np.nonzero(sums <= known[:, None])
    left = sums[row, entry]
    for c in range(1, size):
        left = left + (x[row, c] - e[entry, c]) ** 2
        stays = left <= known[row]
        row, entry, left = row[stays], entry[stays], left[stays]
    distances = np.full(sums.shape, np.iinfo(np.int64).max)
    distances[row, entry] = left
    best = distances.argmin(1)
    return best, distances[np.arange(len(x)), best] // size


def scaled_parts(vectors, width: int, parts: int = PARTS) -> np.ndarray:
    """Vectors as whole numbers, cut into equal parts: an array by vector, part and component."""
    out = np.zeros((len(vectors), parts * width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = np.clip(np.floor(np.asarray(v, np.float64) * SCALE), -LIMIT, LIMIT)
    return out.reshape(len(vectors), parts, width)


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            block = batch.slice(i, ROWS_AT_ONCE)
            yield block, block.column(column).to_numpy(zero_copy_only=False)


def retrained(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of the parts nearest to it, rounded down.

    Every task adds up its own parts, so what is shuffled and returned depends on the
    size of the codebooks alone.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for _, vectors in _blocks(batches, 0):
            cut = scaled_parts(vectors, width, parts)
            for p in range(parts):
                best, _ = nearest_entries(cut[:, p], codebooks[p])
                np.add.at(totals[p], best, np.pad(cut[:, p], ((0, 0), (0, 1)), constant_values=1))
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.reshape(-1)[places])], names=["place", "total"])

    sums = rows.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    found = sums.toPandas()
    totals = np.zeros((parts, entries, width + 1), np.int64)
    totals.reshape(-1)[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    used = totals[..., -1] > 0
    out = codebooks.copy()
    out[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return out


def usable_vectors(table: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Rows whose vector and all its components are there and finite."""
    rows = table.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    return rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def train_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for each part position, from the vectors with the smallest ids: an array by part, entry and component."""
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = rows.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = scaled_parts([r["vector"] for r in first], width, parts).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        codebooks = retrained(rows, codebooks)
    return codebooks


def compress_vectors(
    table: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """A code for every vector, and the codebooks to read the codes with.

    Returns rows of ``vec_id``, ``label``, ``codes`` (one byte per part), ``error`` (the
    squared distance between the scaled vector and what its code stands for) and
    ``label_error``, its sum over all vectors with that label.

    - Vectors that are null or hold null or non-finite components are left out.
    - Vectors count as padded with zeros up to the longest one, and that one up to
      a multiple of ``parts``. Scaled components beyond 2^22 count as 2^22.
    - Repeated rows count as often as they occur. Null labels are one label.
    - An empty table has no codes and empty codebooks.
    - Other columns play no part, whatever their names.
    """
    if entries > 256:
        raise ValueError("a code is one byte, so a codebook has at most 256 entries")
    rows = usable_vectors(table, key, vector, label)
    codebooks = train_codebooks(rows, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, vectors in _blocks(batches, 1):
            cut = scaled_parts(vectors, codebooks.shape[2], parts)
            found = [nearest_entries(cut[:, p], codebooks[p]) for p in range(parts)]
            codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
            errors = sum(distance for _, distance in found)
            columns = [block.column(0), block.column(2), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "codes", "error"])

    kinds = rows.schema
    schema = f"vec_id {kinds['vec_id'].dataType.simpleString()}, label {kinds['label'].dataType.simpleString()}, codes binary, error long"
    encoded = settle(rows.mapInArrow(encode, schema), "vector_codes")
    totals = encoded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return lookup_join(encoded, totals, [("label", "_label", True)]).drop("_label"), codebooks


def decoded_vectors(codes: pd.Series, codebooks: np.ndarray) -> np.ndarray:
    """The scaled vectors that codes stand for, padding included."""
    numbers = np.stack([np.frombuffer(c, np.uint8) for c in codes])
    return codebooks[np.arange(codebooks.shape[0]), numbers].reshape(len(numbers), -1)
