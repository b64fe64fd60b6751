"""Validation of raw changelog records: clean records once each, rejects with a reason.

A record is valid when its key is not null and, unless it is a tombstone, its
``value.id`` is not null and equals the key exactly (case and white space
count), and it holds no unknown field. Rows with an equal ``seq`` are one record, so each clean or rejected
record is kept once.

Copies are identical in every column, so removing them is a ``distinct`` over
whatever columns a job needs (always including ``seq``). That is a hash
aggregation with map-side partial aggregation: a large group of copies
collapses before the shuffle, and columns a job does not use are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.sources.changelog import corrupt_flag, original_value, unknown_field_flag

# Reject reasons, in the order they are tested.
REASONS = ("unreadable", "null_key", "null_id", "key_mismatch", "unknown_field")


def reject_reason(df: DataFrame) -> Column:
    """First failing reason of a raw record, or null when it is valid."""
    key, value = F.col("key"), F.col("value")
    return (
        F.when(corrupt_flag(df), F.lit("unreadable"))
        .when(key.isNull(), F.lit("null_key"))
        .when(value.isNotNull() & value["id"].isNull(), F.lit("null_id"))
        .when(value.isNotNull() & (value["id"] != key), F.lit("key_mismatch"))
        .when(unknown_field_flag(df), F.lit("unknown_field"))
    )


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``; rows sharing a ``seq`` are identical copies of one record."""
    return df.distinct()


def _flatten(log: str, df: DataFrame) -> DataFrame:
    v = F.col("value")
    deleted = v.isNull()
    base = [F.col("key"), F.col("ts"), F.col("seq")]
    if log == "client":
        d = v["client_details"]
        return df.select(
            *base,
            F.coalesce(v["id"], F.col("key")).alias("client_id"),
            deleted.alias("deleted"),
            (~deleted & d.isNotNull()).alias("has_details"),
            d["name"].alias("name"),
            d["sex"].alias("sex"),
            d["age"].alias("age"),
            d["country"].alias("country"),
            d["city"].alias("city"),
        )
    if log == "rule":
        r = v["rule"]
        return df.select(
            *base,
            F.coalesce(v["id"], F.col("key")).alias("rule_id"),
            deleted.alias("deleted"),
            v["name"].alias("name"),
            v["ad_announcement_id"].alias("ad_announcement_id"),
            (~deleted & r.isNotNull()).alias("has_rule"),
            r["sex_constraint"].alias("sex_constraint"),
            r["age_constraint"].alias("age_constraint"),
            r["country_constraint"].alias("country_constraint"),
            r["city_constraint"].alias("city_constraint"),
        )
    if log == "ad":
        d = v["announcement_details"]
        return df.select(
            *base,
            F.coalesce(v["id"], F.col("key")).alias("ad_id"),
            deleted.alias("deleted"),
            (~deleted & d.isNotNull()).alias("has_details"),
            d["name"].alias("announcement_name"),
            d["text"].alias("announcement_text"),
            d["category"].alias("announcement_category"),
            d["ad_partner_id"].alias("ad_partner_id"),
        )
    if log == "partner":
        return df.select(
            *base,
            F.coalesce(v["id"], F.col("key")).alias("partner_id"),
            deleted.alias("deleted"),
            v["name"].alias("name"),
            v["url"].alias("url"),
        )
    raise ValueError(f"unknown changelog: {log}")


def valid_raw(raw: DataFrame) -> DataFrame:
    """Raw valid rows in the envelope columns, copies not yet removed."""
    return raw.where(reject_reason(raw).isNull()).select("key", "ts", "seq", "value")


def clean_records(log: str, raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid records of a raw changelog, flattened, one row per ``seq``.

    ``dedupe=False`` skips removing copies, for callers whose own grouping
    is already insensitive to repeated rows.
    """
    flat = _flatten(log, valid_raw(raw))
    return one_per_seq(flat) if dedupe else flat


def rejected_records(log: str, raw: DataFrame, keep_value: bool = False) -> DataFrame:
    """Invalid records of a raw changelog with their first failing reason, one per ``seq``."""
    cols = [F.lit(log).alias("log"), "seq", "key", "ts", F.col("_reason").alias("reason")]
    if keep_value:
        cols.append(original_value(raw).alias("value"))
    flagged = raw.withColumn("_reason", reject_reason(raw)).where(F.col("_reason").isNotNull())
    return one_per_seq(flagged.select(*cols))


def all_rejects(raws: dict[str, DataFrame], keep_value: bool = False) -> DataFrame:
    """Rejected records of several changelogs in one table keyed by ``(log, seq)``.

    With ``keep_value`` the original record is kept as JSON text, since the
    four logs have different value types.
    """
    return reduce(DataFrame.unionByName, [rejected_records(log, raw, keep_value) for log, raw in raws.items()])
