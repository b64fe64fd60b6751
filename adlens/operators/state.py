"""Table state from changelogs: latest record per key, and version history.

Latest-per-key is an aggregation (``max`` over a ``(ts, seq, ...)`` struct),
so it pre-aggregates map-side and a key holding a large share of the log is
reduced before the shuffle. Tombstones take part in the ranking and are only
dropped afterwards, so a deleted key never falls back to an older record.

Version history needs each record's successor within its key. A plain window
over the key would put a hot key into one task, so the successor is found in
two levels: within ``(key, time bucket)`` windows, and for the last record of
a bucket from a small per-bucket summary of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
BUCKET_RECORDS = 1_000_000


def latest_per_key(clean: DataFrame, key: str, payload: list[str], keep_deleted: bool = False) -> DataFrame:
    """Latest record of each key by ``(ts, seq)``; deleted keys dropped unless ``keep_deleted``.

    Repeated rows do not change the result, so ``clean`` need not be
    deduplicated by ``seq``.
    """
    latest = F.max(F.struct("ts", "seq", "deleted", *payload)).alias("_latest")
    out = clean.groupBy(key).agg(latest).select(key, "_latest.*")
    if not keep_deleted:
        out = out.where(~F.col("deleted")).drop("deleted")
    return out


def state_at(clean: DataFrame, key: str, payload: list[str], instant) -> DataFrame:
    """The version of each key in force at ``instant`` (records with ``ts <= instant``), deleted keys dropped."""
    at = instant if isinstance(instant, Column) else F.lit(instant).cast("timestamp")
    return latest_per_key(clean.where(F.col("ts") <= at), key, payload)


def _bucket(bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000)).cast("long")


def bucket_seconds_for(records: DataFrame, key: str, most: int = BUCKET_RECORDS) -> int:
    """A bucket width at which even the busiest key has about ``most`` records in a bucket.

    An hour, or less in proportion to the busiest hour of any key. One
    aggregation with map-side combining finds that hour.
    """
    per_hour = records.groupBy(key, _bucket(DEFAULT_BUCKET_SECONDS)).count()
    busiest = per_hour.agg(F.max("count")).first()[0] or 0
    return max(1, DEFAULT_BUCKET_SECONDS * most // max(busiest, most))


def with_validity(
    clean: DataFrame,
    key: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    count_writes: bool = False,
) -> DataFrame:
    """Add ``valid_from`` and ``valid_to`` to every record, keeping one row per ``seq``.

    ``valid_to`` is the ``ts`` of the next record of the same key by
    ``(ts, seq)``, or null for the last. With ``count_writes``, ``writes``
    counts the key's non-tombstone records up to and including this one.
    ``clean`` may still hold copies: they sit next to each other in the
    window's order and are dropped there, so removing them costs no shuffle
    of its own.
    """
    order = ["ts", "seq"]
    live = (~F.col("deleted")).cast("long")
    d = clean.withColumn("_bucket", _bucket(bucket_seconds))
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    d = d.withColumn("_prev_seq", F.lag("seq").over(w_in))
    d = d.where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq"))).drop("_prev_seq")
    d = d.withColumn("_next_in", F.lead("ts").over(w_in))
    if count_writes:
        d = d.withColumn("_writes_in", F.sum(live).over(w_in.rowsBetween(Window.unboundedPreceding, 0)))

    per_bucket = d.groupBy(key, "_bucket").agg(F.min("ts").alias("_first_ts"), F.sum(live).alias("_live"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    per_bucket = per_bucket.select(
        key,
        "_bucket",
        F.lead("_first_ts").over(w_b).alias("_next_bucket_ts"),
        F.coalesce(F.sum("_live").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_writes_before"
        ),
    )
    d = d.join(per_bucket, [key, "_bucket"], "left")
    d = d.withColumn("valid_from", F.col("ts")).withColumn(
        "valid_to", F.coalesce(F.col("_next_in"), F.col("_next_bucket_ts"))
    )
    if count_writes:
        d = d.withColumn("writes", F.col("_writes_in") + F.col("_writes_before"))
    return d.drop("_bucket", "_next_in", "_writes_in", "_next_bucket_ts", "_writes_before")


def in_force(valid_from: Column, valid_to: Column, at: Column) -> Column:
    """Whether a version with validity ``[valid_from, valid_to)`` is in force at ``at``."""
    return (valid_from <= at) & (valid_to.isNull() | (at < valid_to))


def latest_envelope(valid_raw: DataFrame, keep_deleted: bool = True) -> DataFrame:
    """Latest record per key in the envelope columns ``key, ts, seq, value``, value unchanged.

    With ``keep_deleted`` a key whose latest record is a tombstone keeps it,
    which is what log compaction needs.
    """
    latest = valid_raw.groupBy("key").agg(F.max(F.struct("ts", "seq", "value")).alias("_latest"))
    out = latest.select("key", "_latest.ts", "_latest.seq", "_latest.value")
    return out if keep_deleted else out.where(F.col("value").isNotNull())


def with_previous(records: DataFrame, key: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_seq``: the ``seq`` of the key's previous record by ``(ts, seq)`` (null for the first).

    As for validity intervals, the work is split by ``(key, time bucket)``; the
    first record of a bucket takes the last record of the key's previous
    non-empty bucket from a one-row-per-bucket summary.
    """
    d = records.withColumn("_bucket", _bucket(bucket_seconds))
    w_in = Window.partitionBy(key, "_bucket").orderBy("ts", "seq")
    d = d.withColumn("_prev_in", F.lag("seq").over(w_in))
    last = d.groupBy(key, "_bucket").agg(F.max(F.struct("ts", "seq")).alias("_last"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    last = last.select(key, "_bucket", F.lag(F.col("_last.seq")).over(w_b).alias("_prev_bucket_seq"))
    d = d.join(last, [key, "_bucket"], "left")
    return d.withColumn("prev_seq", F.coalesce("_prev_in", "_prev_bucket_seq")).drop(
        "_bucket", "_prev_in", "_prev_bucket_seq"
    )
