"""Approximate nearest neighbours through a few random projections and a kd-tree.

Vectors are projected to a few dimensions by Gaussian random directions. A query
walks through the projected vectors from near to far and checks each one's true
distance. Given a true distance, the projected one follows a chi-square law, so the
walk can stop once it is improbable that anything closer lies beyond (Sun et al.,
"SRS", 2014).

A kd-tree over the projections deals the vectors out to shards. A query first
searches the shard it lies in. The distance found there and the stopping test give
the radius within which projections still matter, and the query then visits the
other shards that this ball touches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import settle

NEIGHBOURS = 10
DIMENSIONS = 8
CONFIDENCE = 0.95
SHARD_SIZE = 20_000
SPLIT_SAMPLE = 50_000
LEAF = 64


def chi_square_quantile(p: float, dims: int) -> float:
    """The value below which a chi-square variable with an even number ``dims`` of degrees lies with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))
        low, high = (x, high) if 1 - above < p else (low, x)
    return high


def directions(dims: int, size: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, dims))


class KdTree:
    """Splits of a space into boxes with about as many of the given points each.

    ``splits`` holds dimension and value of each inner node, with the children of
    node i at 2i and 2i + 1.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.splits = depth, {}
        cells = {1: points}
        for level in range(depth):
            for node in range(1 << level, 2 << level):
                inside = cells.pop(node)
                dim = int(np.argmax(inside.max(0) - inside.min(0))) if len(inside) else 0
                value = float(np.median(inside[:, dim])) if len(inside) else 0.0
                self.splits[node] = (dim, value)
                cells[2 * node], cells[2 * node + 1] = inside[inside[:, dim] < value], inside[inside[:, dim] >= value]

    def home(self, points: np.ndarray) -> np.ndarray:
        """The box that each point lies in."""
        nodes = np.ones(len(points), np.int64)
        for level in range(self.depth):
            for node in range(1 << level, 2 << level):
                dim, value = self.splits[node]
                here = nodes == node
                nodes[here] = 2 * node + (points[here, dim] >= value)
        return nodes

    def touched(self, point: np.ndarray, radius: float) -> list[int]:
        """The boxes that a ball around ``point`` touches."""
        found, stack = [], [(1, np.zeros(len(point)))]
        while stack:
            node, gap = stack.pop()
            if node >= 1 << self.depth:
                found.append(node)
                continue
            dim, value = self.splits[node]
            right = int(point[dim] >= value)
            stack.append((2 * node + right, gap))
            beyond = gap.copy()
            beyond[dim] = max(beyond[dim], abs(point[dim] - value))
            if (beyond**2).sum() <= radius**2:
                stack.append((2 * node + 1 - right, beyond))
        return found


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def closest(
    query: np.ndarray, bound: float, vectors: np.ndarray, gaps: np.ndarray, ids: list, most: int, reach: float
) -> list[tuple[float, int]]:
    """The ``most`` nearest ids within ``bound``, as (distance, id), from one shard.

    ``gaps`` are the projected distances. They are taken from near to far, until
    the next one exceeds ``reach`` times the distance of the last id still wanted.
    """
    found: list[tuple[float, int]] = []
    order, at, step = np.argsort(gaps, kind="stable"), 0, 4 * most
    while at < len(order) and gaps[order[at]] <= reach * bound:
        block = order[at : at + step]
        distances = np.sqrt(((vectors[block] - query) ** 2).sum(1))
        found += [(d, i) for d, row in zip(distances.tolist(), block, strict=True) if d <= bound for i in ids[row]]
        found = sorted(found)[:most]
        if len(found) == most:
            bound = found[-1][0]
        at, step = at + step, 2 * step
    return found


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Ids and vectors without null, zero and non-finite ones; of several lengths, the most common counts."""
    v = F.col(vector).cast("array<double>")
    rows = table.select(F.col(key).cast("long").alias("vec_id"), v.alias("vector")).where("vec_id is not null")
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(fine)
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), "size").first()
    return rows.where(F.size("vector") == (common["size"] if common else 0))


def nearest(
    table: DataFrame,
    is_query: str,
    key: str = "vec_id",
    vector: str = "embedding",
    neighbours: int = NEIGHBOURS,
    dims: int = DIMENSIONS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """The nearest other vectors of each query, by Euclidean distance.

    ``is_query`` is a condition on ``vec_id`` that picks the queries out of ``table``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance;
    ties go to the smaller id. Each neighbour is found with a probability of at least
    ``confidence``.

    - Vectors that are null, zero, of an odd length or not finite take no part.
    - Equal vectors are neighbours at distance 0. Rows that repeat an id and its
      vector count once.
    - With fewer candidates than ``neighbours``, all are returned.
    """
    if dims % 2:
        raise ValueError("dims must be even")
    most = neighbours + 1  # a query finds itself
    rows = usable_vectors(table, key, vector).distinct()
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("_n", smallest).where(F.col("_n") <= most)
    distinct = settle(few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    queries = rows.where(is_query)

    total = distinct.count()
    u = F.xxhash64("vector").bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))
    sample = distinct.where(u < SPLIT_SAMPLE / max(total, 1)).select("vector").toPandas()["vector"]
    size = len(sample[0]) if len(sample) else 1
    project = directions(dims, size)
    points = _matrix(sample) @ project if len(sample) else np.zeros((0, dims))
    tree = KdTree(points, max(0, min(math.ceil(math.log2(max(total, 1) / SHARD_SIZE)), int(math.log2(max(len(points), 1) / LEAF)))))
    reach = math.sqrt(chi_square_quantile(confidence, dims))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(shard=tree.home(_matrix(frame["vector"]) @ project))

    def search(wanted: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(wanted) and len(members):
            vectors, ids = _matrix(members["vector"]), [list(i) for i in members["ids"]]
            places = vectors @ project
            for query, bound in zip(_matrix(wanted["vector"]), wanted["bound"], strict=True):
                gaps = np.sqrt(((places - query @ project) ** 2).sum(1))
                out.append((query, [{"score": d, "vec_id": i} for d, i in closest(query, bound, vectors, gaps, ids, most, reach)]))
        return pd.DataFrame(out, columns=["vector", "found"])

    def elsewhere(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The other shards that each query still has to visit."""
        for frame in frames:
            out = []
            for vector, found in zip(frame["vector"], frame["found"], strict=True):
                bound = found[-1]["score"] if len(found) == most else math.inf
                place = np.asarray(vector, np.float64) @ project
                home = int(tree.home(place[None])[0])
                out += [(vector, bound, s) for s in tree.touched(place, reach * bound) if s != home]
            yield pd.DataFrame(out, columns=["vector", "bound", "shard"])

    hits = "vector array<double>, found array<struct<score: double, vec_id: long>>"
    visits = "vector array<double>, bound double, shard long"
    members = settle(distinct.mapInPandas(deal, "vector array<double>, ids array<long>, shard long"), "vector_shards").groupBy("shard")
    asked = queries.select("vector").distinct().withColumn("bound", F.lit(float("inf")))
    asked = asked.mapInPandas(deal, visits)
    near_home = settle(asked.groupBy("shard").cogroup(members).applyInPandas(search, hits), "near_home")
    further = near_home.mapInPandas(elsewhere, visits).groupBy("shard").cogroup(members).applyInPandas(search, hits)

    found = near_home.unionByName(further).select("vector", F.explode("found").alias("hit"))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("hit.score", "hit.vec_id"))
    best = found.withColumn("_n", place).where(F.col("_n") <= most).groupBy("vector").agg(F.array_sort(F.collect_list("hit")).alias("hits"))
    answers = queries.join(best, "vector").select(F.col("vec_id").alias("query_id"), "hits")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, neighbours)
    answers = answers.select("query_id", F.posexplode(others).alias("pos", "hit"))
    return answers.select("query_id", (F.col("pos") + 1).alias("rank"), "hit.vec_id", "hit.score")
