"""Distinct-count estimates against exact counts."""

from pyspark.sql import functions as F

from adlens.functions.keys import utc_day
from adlens.plans import matching, reports


def _within(estimate: float, exact: int) -> bool:
    if exact < 100:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def test_ad_audience_estimates(spark, sf0001):
    est = reports.ad_audience_size_approx(spark, sf0001)
    exact = matching.match_pings(spark, sf0001).groupBy("ad_announcement_id").agg(
        F.count("*").alias("m"), F.countDistinct("client_id").alias("n")
    )
    rows = est.join(exact, "ad_announcement_id", "full").collect()
    assert rows
    for r in rows:
        assert r.matches == r.m
        assert _within(r.clients_estimate, r.n), r


def test_partner_reach_estimates(spark, sf0001):
    est = reports.partner_reach_approx(spark, sf0001)
    exact = (
        matching.match_pings(spark, sf0001)
        .groupBy("ad_partner_id", utc_day("ts").alias("day"))
        .agg(F.count("*").alias("m"), F.countDistinct("client_id").alias("n"))
    )
    joined = est.join(exact, [est.ad_partner_id.eqNullSafe(exact.ad_partner_id), est.day == exact.day], "full")
    rows = joined.select("matches", "clients_estimate", "m", "n").collect()
    assert rows
    for r in rows:
        assert r.matches == r.m
        assert _within(r.clients_estimate, r.n), r
