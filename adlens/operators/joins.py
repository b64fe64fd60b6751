"""Lookup joins that broadcast only a side of checked size.

The lookup side (rules, ads, partners) is broadcast when a count shows it holds at most ``spark.adlens.broadcastMaxRows`` rows and about
``spark.adlens.broadcastMaxBytes`` bytes (measured as JSON text), so the large
side (pings, matches) is never shuffled. Beyond that bound the join shuffles on its
keys, with the large side salted and the lookup side replicated per salt, so a
hot key (an ad targeted by many rules, the wildcard place bucket) is spread
over many tasks instead of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_SALTS = 64


def max_broadcast_rows(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.adlens.broadcastMaxRows", None)
    return int(conf) if conf else DEFAULT_MAX_BROADCAST_ROWS


def max_broadcast_bytes(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.adlens.broadcastMaxBytes", None)
    return int(conf) if conf else DEFAULT_MAX_BROADCAST_BYTES


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of JSON text.

    Every task measures its own rows, so the check stays cheap however large ``df`` is.
    """
    limit_bytes = max_broadcast_bytes(df) if max_bytes is None else max_bytes
    size = F.coalesce(F.sum(F.length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))), F.lit(0))
    rows, nbytes = df.agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and nbytes <= limit_bytes


def settle(df: DataFrame) -> DataFrame:
    """Compute a small lookup side once into the shared checkpoint folder.

    The size check and the broadcast then read the same written rows instead
    of computing the side twice, and its lineage is cut.
    """
    from adlens.session import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def in_order(df: DataFrame, column: str) -> DataFrame:
    """The rows of each partition in the order of ``column``, also after a lookup.

    Rows that look up the same long values then lie side by side, so files of them
    compress well. Spark drops a sort below a join unless something depends on the
    order, hence the row numbers.
    """
    ordered = df.sortWithinPartitions(column).withColumn("_place", F.monotonically_increasing_id())
    return ordered.where("_place >= 0").drop("_place")


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[tuple[str, str, bool]],
    residual: Column | None = None,
    how: str = "inner",
    max_rows: int | None = None,
    salts: int = DEFAULT_SALTS,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys`` plus a ``residual`` condition.

    ``keys`` holds ``(big_column, small_column, null_safe)`` triples; column
    names must be distinct across the two sides. ``salt_by`` names the big
    side's columns hashed into the salt when the join has to shuffle; by default all of them.
    """
    limit = max_broadcast_rows(small) if max_rows is None else max_rows
    small = settle(small)

    def condition(extra: list[Column]) -> Column:
        eqs = [F.col(b).eqNullSafe(F.col(s)) if ns else (F.col(b) == F.col(s)) for b, s, ns in keys]
        parts = eqs + extra + ([residual] if residual is not None else [])
        return reduce(lambda a, c: a & c, parts) if parts else F.lit(True)

    if fits_broadcast(small, limit):
        return big.join(F.broadcast(small), condition([]), how)

    salt_cols = salt_by or big.columns
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts)))
    salt_range = F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    salted_small = small.withColumn("_small_salt", F.explode(salt_range))
    joined = salted_big.join(salted_small, condition([F.col("_salt") == F.col("_small_salt")]), how)
    return joined.drop("_salt", "_small_salt")
