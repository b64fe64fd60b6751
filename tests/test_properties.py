"""Properties that must hold whatever the data: strategies agree, laws between queries hold."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.operators.matching import rule_side, satisfied_pairs
from adlens.plans import inputs, matching, reports
from adlens.schemas import MATCH_COLUMNS

# Small alphabets so that generated values collide often; all values are made up.
PLACES = st.sampled_from(["Paris", "paris", "PARIS", "Paris ", "Berlin", "İzmir", "ΚΑΛΑΡΟΣ", "καλαρος", ""])
SEXES = st.sampled_from(["female", "Male", "MALE", "f", " male", ""])
LISTS = st.one_of(st.none(), st.lists(PLACES, max_size=3))
SEX_LISTS = st.one_of(st.none(), st.lists(SEXES, max_size=3))
AGES = st.one_of(st.none(), st.lists(st.integers(min_value=-1, max_value=130), max_size=3))
ATTR = st.one_of(st.none(), PLACES)

CLIENTS = st.lists(
    st.tuples(st.booleans(), st.one_of(st.none(), SEXES), st.one_of(st.none(), st.integers(-1, 130)), ATTR, ATTR),
    min_size=1,
    max_size=12,
)
RULES = st.lists(st.tuples(st.booleans(), SEX_LISTS, AGES, LISTS, LISTS), min_size=1, max_size=8)

POINT_SCHEMA = "client_id string, has_details boolean, sex string, age int, country string, city string"
RULE_SCHEMA = (
    "rule_id string, seq long, ad_announcement_id string, has_rule boolean, sex_constraint array<string>, "
    "age_constraint array<int>, country_constraint array<string>, city_constraint array<string>"
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(clients=CLIENTS, rules=RULES)
def test_indexed_equals_nested_loop(spark, clients, rules):
    points = spark.createDataFrame(
        [(f"c{i}", d, s if d else None, a if d else None, co if d else None, ci if d else None) for i, (d, s, a, co, ci) in enumerate(clients)],
        POINT_SCHEMA,
    )
    rule_rows = spark.createDataFrame(
        [
            (f"r{i}", i, "a", h, sx if h else None, ag if h else None, co if h else None, ci if h else None)
            for i, (h, sx, ag, co, ci) in enumerate(rules)
        ],
        RULE_SCHEMA,
    )
    side = rule_side(rule_rows, timed=False)
    indexed = {(r.client_id, r.rule_id) for r in satisfied_pairs(points, side).collect()}
    nested = {(r.client_id, r.rule_id) for r in satisfied_pairs(points, side, strategy="nested").collect()}
    assert indexed == nested


def test_replay_strategies_agree(spark, sf0001):
    indexed = matching.match_pings(spark, sf0001)
    nested = matching.match_pings(spark, sf0001, strategy="nested")
    assert indexed.exceptAll(nested).count() == 0
    assert nested.exceptAll(indexed).count() == 0


def test_repeated_rows_reduce_to_replay(spark, sf0001):
    repeated = matching.ad_matches_repeated(spark, sf0001).distinct()
    replay = matching.match_pings(spark, sf0001).select(*MATCH_COLUMNS)
    assert repeated.exceptAll(replay).count() == 0
    assert replay.exceptAll(repeated).count() == 0


def test_all_rules_pairs_are_snapshot_pairs(spark, sf0001):
    strict = matching.ads_all_rules(spark, sf0001).select("client_id", "ad_announcement_id")
    snap = matching.snapshot_matches(spark, sf0001).select("client_id", "ad_announcement_id")
    assert strict.subtract(snap).count() == 0


def test_as_of_late_instant_equals_snapshot_and_early_is_empty(spark, sf0001):
    late = matching.matches_as_of(spark, sf0001, dt.datetime(2100, 1, 1))
    snap = matching.snapshot_matches(spark, sf0001)
    assert late.exceptAll(snap).count() == 0 and snap.exceptAll(late).count() == 0
    assert matching.matches_as_of(spark, sf0001, dt.datetime(2000, 1, 1)).count() == 0


def test_clients_without_ads_complete_the_live_clients(spark, sf0001):
    live = inputs.current(spark, sf0001, "client").count()
    without = reports.clients_without_ads(spark, sf0001).count()
    with_ads = matching.snapshot_matches(spark, sf0001).select("client_id").distinct().count()
    assert without + with_ads == live


def test_funnel_laws(spark, sf0001):
    f = reports.rule_funnel(spark, sf0001)
    for c in ("pass_city", "pass_country", "pass_sex", "pass_age"):
        assert f.where((F.col("pass_all") > F.col(c)) | (F.col(c) > F.col("clients"))).count() == 0


def test_change_impact_law(spark, sf0001):
    imp = reports.rule_change_impact(spark, sf0001)
    law = (F.col("clients_after") - F.col("clients_before")) != (F.col("gained") - F.col("lost"))
    assert imp.where(law).count() == 0


def test_daily_activity_new_clients_sum_to_keys(spark, sf0001):
    total = reports.daily_activity(spark, sf0001).agg(F.sum("new_clients")).first()[0]
    keys = inputs.clean(spark, sf0001, "client").select("key").distinct().count()
    assert total == keys


def test_reach_preview_of_a_candidate_rule(spark, sf0001):
    candidate = reports.candidate_rule(sexes=["FEMALE"], ages=[18, 40], countries=None, cities=None)
    row = reports.rule_reach_preview(spark, sf0001, candidate).first()

    def ok(r):
        return r.has_details and r.sex is not None and r.sex.lower() == "female" and r.age is not None and 18 <= r.age <= 40

    clients = inputs.current(spark, sf0001, "client").collect()
    pings = inputs.pings(spark, sf0001).collect()
    assert row.reach_clients == sum(1 for r in clients if ok(r))
    assert row.reach_pings == sum(1 for r in pings if ok(r))
