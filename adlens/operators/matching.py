"""Matching client profiles against targeting rules, then looking up the rules' ads.

A naive match compares every client record with every rule. Instead each rule
version is indexed by its lower-cased (country, city) values, with NULL as a
wildcard for a missing list or a null rule, and each client probes at most
four keys: its own country and city, each or both replaced by the wildcard.
A satisfied pair meets on exactly one key, so no deduplication is needed. The key
proves that country and city fit; sex, age and the validity interval are checked
as the residual of a hash join. The rule index and the ad versions are small and broadcast after a
size check (see ``joins.lookup_join``), so client records are never shuffled
by the matching itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.constraints import lower_list, rule_satisfied
from adlens.functions.keys import match_key
from adlens.operators.joins import lookup_join
from adlens.operators.state import in_force
from adlens.schemas import MATCH_COLUMNS

POINT_COLUMNS = ["client_id", "has_details", "sex", "age", "country", "city"]

def _null_str() -> Column:
    return F.lit(None).cast("string")


def rule_side(rules: DataFrame, timed: bool, with_writes: bool = False) -> DataFrame:
    """Live rule versions prepared for matching, lists lower-cased once.

    ``rules`` is a rule table (``timed=False``) or rule versions with
    ``valid_from``/``valid_to``/``deleted`` (``timed=True``); versions that are
    deleted or never in force (an empty interval) are dropped.
    """
    cols = [
        F.col("rule_id"),
        F.col("seq").alias("rule_seq"),
        F.col("ad_announcement_id"),
        F.col("has_rule"),
        lower_list("sex_constraint").alias("r_sex"),
        F.col("age_constraint").alias("r_age"),
        lower_list("country_constraint").alias("r_country"),
        lower_list("city_constraint").alias("r_city"),
    ]
    if timed:
        rules = rules.where(~F.col("deleted") & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))))
        cols += [F.col("valid_from").alias("r_from"), F.col("valid_to").alias("r_to")]
        if with_writes:
            cols.append(F.col("writes"))
    return rules.select(*cols)


def _index_values(has_rule: Column, xs: Column) -> Column:
    # A null rule or a null list is a wildcard; an empty list yields no entry.
    values = F.array_distinct(F.filter(xs, lambda x: x.isNotNull()))
    return F.when(~has_rule | xs.isNull(), F.array(_null_str())).otherwise(values)


def index_rules(rules: DataFrame) -> DataFrame:
    """One row per rule version and (country, city) index key, which takes the place of both lists."""
    by_country = rules.withColumn("rk_country", F.explode(_index_values(F.col("has_rule"), F.col("r_country")))).drop("r_country")
    return by_country.withColumn("rk_city", F.explode(_index_values(F.col("has_rule"), F.col("r_city")))).drop("r_city")


def probe_points(points: DataFrame) -> DataFrame:
    """Client records with lower-cased attributes and their (at most four) probe keys."""
    p = (
        points.withColumn("p_sex", F.lower("sex"))
        .withColumn("p_country", F.lower("country"))
        .withColumn("p_city", F.lower("city"))
    )
    return p.withColumn("pk_country", F.explode(F.array_distinct(F.array(F.col("p_country"), _null_str())))).withColumn(
        "pk_city", F.explode(F.array_distinct(F.array(F.col("p_city"), _null_str())))
    )


def verdict(place_fits: bool = False) -> Column:
    """The predicate between a probed point and a rule-side row; with ``place_fits`` country and city need no check."""
    no_list = F.lit(None).cast("array<string>")
    return rule_satisfied(
        F.col("has_rule"),
        F.col("has_details"),
        F.col("r_sex"),
        F.col("r_age"),
        no_list if place_fits else F.col("r_country"),
        no_list if place_fits else F.col("r_city"),
        F.col("p_sex"),
        F.col("age"),
        F.col("p_country"),
        F.col("p_city"),
    )


STRATEGIES = ("indexed", "nested")


def satisfied_pairs(points: DataFrame, rules: DataFrame, at: str | None = None, strategy: str = "indexed") -> DataFrame:
    """Every (point, rule) pair whose verdict is true.

    ``points`` carries the client columns (and ``at`` when timed); ``rules``
    comes from ``rule_side``. With ``at`` a rule version counts only while in
    force at the point's ``at`` time. ``strategy="nested"`` compares every
    point with every rule row (a broadcast nested loop), which gives the same
    rows and serves as the plain baseline of the indexed join.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy: {strategy}")
    residual = verdict(place_fits=strategy == "indexed")
    if at is not None:
        residual = in_force(F.col("r_from"), F.col("r_to"), F.col(at)) & residual
    if strategy == "nested":
        lowered = (
            points.withColumn("p_sex", F.lower("sex"))
            .withColumn("p_country", F.lower("country"))
            .withColumn("p_city", F.lower("city"))
        )
        joined = lookup_join(lowered, rules, [], residual, salt_by=["client_id"] + ([at] if at else []))
        return joined.drop("p_sex", "p_country", "p_city")
    joined = lookup_join(
        probe_points(points),
        index_rules(rules),
        [("pk_country", "rk_country", True), ("pk_city", "rk_city", True)],
        residual,
        salt_by=["client_id", "pk_country", "pk_city"] + ([at] if at else []),
    )
    return joined.drop("pk_country", "pk_city", "rk_country", "rk_city", "p_sex", "p_country", "p_city")


def ad_side(ads: DataFrame, timed: bool) -> DataFrame:
    """Live ad versions (or current ads) prepared for the lookup."""
    cols = [
        F.col("ad_id").alias("a_id"),
        "announcement_name",
        "announcement_text",
        "announcement_category",
        "ad_partner_id",
    ]
    if timed:
        ads = ads.where(~F.col("deleted") & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))))
        cols += [F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to")]
    return ads.select(*cols)


def attach_ads(pairs: DataFrame, ads: DataFrame, at: str | None = None) -> DataFrame:
    """Inner lookup of each pair's ad (the one in force at ``at`` when timed)."""
    residual = in_force(F.col("a_from"), F.col("a_to"), F.col(at)) if at is not None else None
    routed = pairs.where(F.col("ad_announcement_id").isNotNull())
    joined = lookup_join(
        routed,
        ads,
        [("ad_announcement_id", "a_id", False)],
        residual,
        salt_by=["client_id", "rule_id"] + ([at] if at else []),
    )
    return joined.withColumn("ad_announcement_id", F.col("a_id")).drop("a_id", "a_from", "a_to")


def as_match_rows(joined: DataFrame, timed: bool = True, ts_from: str = "ts") -> DataFrame:
    """Project joined pairs to the match columns (with the ping's time and ``seq`` when timed).

    ``ts_from`` names the column reported as the ping's ``ts``.
    """
    with_key = joined.withColumn("match_key", match_key())
    if not timed:
        return with_key.select(*MATCH_COLUMNS[:-2])
    return with_key.select(*MATCH_COLUMNS[:-2], F.col(ts_from).alias("ts"), "seq")


def match_at_time(
    pings: DataFrame, rule_versions: DataFrame, ad_versions: DataFrame, strategy: str = "indexed"
) -> DataFrame:
    """Match rows for each ping against rule and ad versions in force at its ``ts``."""
    pairs = satisfied_pairs(pings, rule_side(rule_versions, timed=True), at="ts", strategy=strategy)
    return as_match_rows(attach_ads(pairs, ad_side(ad_versions, timed=True), at="ts"))


def match_current(clients: DataFrame, rules: DataFrame, ads: DataFrame) -> DataFrame:
    """Match rows of current clients against current rules and ads (no time)."""
    pairs = satisfied_pairs(clients, rule_side(rules, timed=False))
    return as_match_rows(attach_ads(pairs, ad_side(ads, timed=False)), timed=False)
