"""From when to when each client was eligible for each ad."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators.joins import lookup_join
from adlens.operators.matching import POINT_COLUMNS, ad_side, rule_side, satisfied_pairs
from adlens.plans import inputs

STILL_OPEN = 2**63 - 1
HOUR = 3_600_000_000


def _merged(spans: DataFrame, keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("_from")
    reached = F.max("_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("_from") > reached)).cast("long")
    numbered = spans.withColumn("_begins", begins)
    numbered = numbered.withColumn("_period", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_period").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to")).drop("_period")


def merge_periods(periods: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The longest unbroken periods ``[start, end)`` of each key; an open period has a null ``end``.

    Periods that overlap or touch become one, and empty ones don't count. Periods
    that begin in the same hour are merged first, so that a key with very many
    short periods is spread over tasks and reaches the last step much reduced.
    """
    spans = periods.select(
        *keys, F.unix_micros(start).alias("_from"), F.coalesce(F.unix_micros(end), F.lit(STILL_OPEN)).alias("_to")
    ).where("_from < _to")
    hourly = _merged(spans.withColumn("_hour", F.floor(F.col("_from") / HOUR)), [*keys, "_hour"]).drop("_hour")
    return _merged(hourly, keys).select(
        *keys,
        F.timestamp_micros("_from").alias(start),
        F.when(F.col("_to") < STILL_OPEN, F.timestamp_micros("_to")).alias(end),
    )


def _overlap(from_1: str, to_1: str, from_2: str, to_2: str) -> Column:
    """Whether two periods share an instant; a null end is open."""
    first = F.col(to_2).isNull() | (F.col(from_1) < F.col(to_2))
    return first & (F.col(to_1).isNull() | (F.col(from_2) < F.col(to_1)))


def eligible_periods(client_versions: DataFrame, rule_versions: DataFrame, ad_versions: DataFrame) -> DataFrame:
    """Longest unbroken periods in which client, ad and a satisfied rule for it were all in force.

    Clients write a record with every ping, mostly with an unchanged profile, so
    unchanged profiles are merged before they meet any rule.
    """
    live = client_versions.where("not deleted").withColumnsRenamed({"valid_from": "c_from", "valid_to": "c_to"})
    profiles = merge_periods(live, POINT_COLUMNS, "c_from", "c_to")
    pairs = satisfied_pairs(profiles, rule_side(rule_versions, timed=True)).where(_overlap("c_from", "c_to", "r_from", "r_to"))
    pairs = pairs.select(
        "client_id",
        "ad_announcement_id",
        F.greatest("c_from", "r_from").alias("p_from"),
        F.least("c_to", "r_to").alias("p_to"),  # a null, open end loses
    )
    ads = ad_side(ad_versions, timed=True).select("a_id", "a_from", "a_to")
    shown = lookup_join(
        pairs,
        ads,
        [("ad_announcement_id", "a_id", False)],
        _overlap("p_from", "p_to", "a_from", "a_to"),
        salt_by=["client_id", "p_from"],
    )
    periods = shown.select(
        "client_id",
        "ad_announcement_id",
        F.greatest("p_from", "a_from").alias("eligible_from"),
        F.least("p_to", "a_to").alias("eligible_to"),
    )
    return merge_periods(periods, ["client_id", "ad_announcement_id"], "eligible_from", "eligible_to")


def eligibility_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of eligibility per client and ad, over every change of client, rule or ad."""
    return eligible_periods(*[inputs.versions(spark, data_dir, log) for log in ("client", "rule", "ad")])
