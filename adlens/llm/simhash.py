"""Near-duplicate detection: SimHash fingerprints, searched with vantage-point trees.

Two fingerprints that differ in at most three of their 64 bits differ in at most
one bit of one half. So each half is searched for neighbours at distance one,
which lets the triangle inequality prune far more than it could over all 64 bits.

A vantage-point tree splits fingerprints by their distance from a vantage point:
near ones go left, the others right. A fingerprint right behind the boundary goes
left as well, so that any two neighbours meet in some leaf. The upper levels of
the tree deal the fingerprints out to shards; each shard builds the levels below
and compares whole fingerprints in its leaves. Only the links that hold a group
together leave a shard, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import settle, text_of
from adlens.llm.components import component_roots

SHINGLE = 3
MAX_BITS = 3
SEED = 42

HALF_BITS = 32
HALF_RADIUS = 1
SHARD_SIZE = 8192
LEAF_SIZE = 256


def fingerprint(text: str, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """SimHash of the text's word shingles, with A-Z in lower case; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], seed) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)], np.uint64
    )
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit integer) of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), text_of(text).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def _vantage_point(half: int, node: int) -> int:
    """The vantage point of a node in the upper levels, the same in every task."""
    return xxhash.xxh32_intdigest(f"{half} {node}".encode())


def shards_of(halves: np.ndarray, half: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that each 32-bit half belongs to, as row numbers and shard numbers.

    Any two halves at distance ``HALF_RADIUS`` share a shard.
    """
    rows, nodes = np.arange(len(halves)), np.ones(len(halves), np.int64)
    near = HALF_BITS // 2 - 1  # the median distance from a random point, so that both sides fill up
    for _ in range(depth):
        points = {n: _vantage_point(half, n) for n in np.unique(nodes).tolist()}
        distance = np.bitwise_count(halves[rows] ^ np.fromiter(map(points.__getitem__, nodes.tolist()), np.uint32, len(nodes)))
        left, right = distance <= near + HALF_RADIUS, distance > near
        rows = np.concatenate((rows[left], rows[right]))
        nodes = np.concatenate((nodes[left] * 2, nodes[right] * 2 + 1))
    return rows, nodes


def _leaf_links(values: np.ndarray, rows: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all neighbours among ``rows``, at most one per row.

    Each group is walked from neighbour to neighbour, and what has been reached is
    not compared again, so a dense group costs about one pass.
    """
    links, rest = [], rows
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            found = np.bitwise_count(values[rest] ^ values[at]) <= max_bits
            if found.any():
                links += [(at, b) for b in rest[found]]
                queue += rest[found].tolist()
                rest = rest[~found]
    return links


def near_links(values: np.ndarray, half: int, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links between the fingerprints of one shard, through a vantage-point tree over one half."""
    halves = (values >> np.uint64(HALF_BITS * half)).astype(np.uint32)
    links, stack = [], [np.arange(len(values))]
    while stack:
        rows = stack.pop()
        if len(rows) > LEAF_SIZE:
            distance = np.bitwise_count(halves[rows] ^ halves[rows[len(rows) // 2]])
            near = np.sort(distance)[(len(rows) - 1) // 2]
            left, right = rows[distance <= near + HALF_RADIUS], rows[distance > near]
            if len(left) < len(rows):
                stack += [left, right]
                continue
        links += _leaf_links(values, rows, max_bits)
    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits (3 at most).

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that can be
    reached. One row per row of ``docs``.

    - Null and empty texts have fingerprint 0, which is linked like any other.
    - A document without neighbours has its own id as ``component_id``.
    - A null id takes its group's smallest id, or null if the group has no other.
    """
    if not 0 <= max_bits <= 2 * HALF_RADIUS + 1:
        raise ValueError(f"max_bits must be from 0 to {2 * HALF_RADIUS + 1}")
    prints = settle(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    depth = max(0, math.ceil(math.log2(max(distinct.count(), 1) / SHARD_SIZE)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for half in (0, 1):
                rows, nodes = shards_of((values >> np.uint64(HALF_BITS * half)).astype(np.uint32), half, depth)
                columns = [pa.array(nodes * 2 + half), batch.column(0).take(pa.array(rows))]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "fingerprint"])

    def link(shard: tuple, members: pd.DataFrame) -> pd.DataFrame:
        values = members["fingerprint"].to_numpy().view(np.uint64)
        found = np.array(near_links(values, int(shard[0]) % 2, max_bits), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": values[found[:, 0]].view(np.int64), "b": values[found[:, 1]].view(np.int64)})

    sharded = distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    links = sharded.groupBy("shard").applyInPandas(link, "a long, b long")
    roots = component_roots(links)  # node, root: both fingerprints
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    rooted = rooted.select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = settle(rooted.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
