"""Forecasting how many pings each ad will match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.keys import utc_day
from adlens.operators.matching import ad_side, attach_ads, rule_side, satisfied_pairs
from adlens.operators.state import latest_per_key
from adlens.plans import inputs
from adlens.plans.reports import profiles

HISTORY_DAYS = 14
FORECAST_DAYS = 7


def forecast_matches(logs: dict[str, DataFrame], start: Column, history_days: int = HISTORY_DAYS, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected pings per live ad in the ``days`` from ``start``, from clean records before it.

    Who pings changes little from week to week, but rules do change. So the pings of the
    last ``history_days`` are matched with the rules and ads in force at ``start``, not
    with those of their own time. Pings are first counted by profile, so each distinct
    profile is matched once.
    """
    past = {log: records.where(F.col("ts") < start) for log, records in logs.items()}
    rules, ads = [latest_per_key(past[log], inputs.KEY[log], inputs.PAYLOAD[log]) for log in ("rule", "ad")]
    recent = past["client"].where(F.col("ts") >= start - F.make_dt_interval(F.lit(history_days)))
    pings = inputs.pings_of(recent)
    covered = pings.agg(F.greatest(F.ceil((F.unix_micros(start) - F.unix_micros(F.min("ts"))) / 86_400_000_000), F.lit(1))).first()[0]
    pairs = satisfied_pairs(profiles(pings), rule_side(rules, timed=False))
    matched = attach_ads(pairs, ad_side(ads, timed=False).select("a_id")).select("client_id", "ad_announcement_id", "n").distinct()
    per_ad = matched.groupBy(F.col("ad_announcement_id").alias("_ad")).agg(F.sum("n").alias("_n"))
    joined = ads.join(per_ad, F.col("ad_id") == F.col("_ad"), "left")
    expected = F.coalesce("_n", F.lit(0)) * F.lit(days / (covered or 1))
    return joined.select(F.col("ad_id").alias("ad_announcement_id"), expected.cast("double").alias("pings"))


def ad_week_forecast(spark: SparkSession, data_dir: str, start: Column | None = None) -> DataFrame:
    """Expected pings per ad in the week from ``start``; by default the last week in the log, to compare with what came."""
    logs = {log: inputs.clean(spark, data_dir, log, dedupe=False) for log in ("client", "rule", "ad")}
    if start is None:
        last = logs["client"].where(~F.col("deleted")).agg(F.unix_date(utc_day(F.max("ts")))).first()[0] or 0
        start = F.timestamp_micros(F.lit((last - FORECAST_DAYS + 1) * 86_400_000_000).cast("long"))
    return forecast_matches(logs, start)
