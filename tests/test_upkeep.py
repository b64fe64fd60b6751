"""Deliveries, completed profiles, trimmed logs and forecasts, on made-up records with stated outcomes."""

import pytest
from pyspark.sql import functions as F

from adlens.plans import changelogs, completion, delivery, forecast, inputs, matching, retention
from adlens.schemas import LOGS
from adlens.sources.changelog import log_path
from tests.builders import ad, at, client, partner, rule, write_logs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_partner_gets_its_own_matches(spark, scratch):
    folder = write_logs(
        spark,
        scratch,
        client=[("c", at(5), 1, client("c")), ("c", at(5), 2, client("c")), ("c", at(5), 2, client("c"))],
        rule=[(f"r{i}", at(0), i, rule(f"r{i}", f"a{i}")) for i in range(5)],
        ad=[(f"a{i}", at(0), i, ad(f"a{i}", partner=p)) for i, p in enumerate(["p1", "p 1/é", "P1", None, "gone"])],
        partner=[(p, at(0), i, partner(p)) for i, p in enumerate(["p1", "p 1/é", "idle", "gone"])] + [("gone", at(1), 9, None)],
    )
    matches, partners = matching.ad_matches(spark, folder), inputs.current(spark, folder, "partner")
    for run in range(2):  # a second run takes the place of the first
        assert delivery.deliver_matches(matches.union(matches), partners, f"{scratch}/out") == run
        records = delivery.read_deliveries(spark, f"{scratch}/out")
        assert sorted((r.adPartnerId, r.ruleId) for r in records.collect()) == [("p 1/é", "r1")] * 2 + [("p1", "r0")] * 2
        assert {(r.partner == "p1", r.adPartnerId == "p1") for r in records.collect()} == {(True, True), (False, False)}
        aside = spark.read.parquet(f"{scratch}/out/set_aside/batch_id={run}")
        assert sorted(r.rule_id for r in aside.collect()) == ["r2", "r2", "r3", "r3", "r4", "r4"]
    idle = spark.read.format(delivery.AVRO).load(f"{scratch}/out/deliveries/batch_id=1/partner=idle")
    assert idle.count() == 0 and "ruleId" in idle.columns


def test_deliveries_move_matches_without_their_texts(spark, scratch, monkeypatch):
    text = "made up for the test " * 100
    folder = write_logs(
        spark,
        scratch,
        client=[(f"c{i}", at(5), i, client(f"c{i}")) for i in range(400)],
        rule=[("r", at(0), 1, rule("r", "a"))],
        ad=[("a", at(0), 1, ad("a", text=text, partner="p"))],
        partner=[("p", at(0), 1, partner("p"))],
    )
    monkeypatch.setattr(delivery, "MATCHES_PER_FILE", 100)
    matches, partners = matching.ad_matches(spark, folder), inputs.current(spark, folder, "partner")
    delivery.deliver_matches(matches.union(matches), partners, f"{scratch}/out")
    records = delivery.read_deliveries(spark, f"{scratch}/out")
    assert records.where(F.col("announcementText") == text).select("clientId").distinct().count() == records.count() == 400
    assert len(records.inputFiles()) > 1  # a partner with many matches is not left to one task
    moved = delivery.matches_once(matches, delivery.shown_ads(matches, partners), delivered=True)
    assert "announcement_text" not in moved.columns
    assert moved._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_profiles_are_completed_since_the_last_deletion(spark, scratch):
    folder = write_logs(
        spark,
        scratch,
        client=[
            ("a", at(1), 1, client("a", "f", 20, "Finland", "Turku", name="Ann")),
            ("a", at(2), 2, client("a", None, 21, None, "", name=None)),
            ("b", at(1), 3, client("b", "m", 40, "Peru", "Lima")),
            ("b", at(2), 4, None),
            ("b", at(3), 5, client("b", None, None, None, None, name=None)),
            ("c", at(1), 6, client("c", "m", 30)),
            ("c", at(2), 7, client("c", details=False)),
            ("d", at(1), 8, client("d", "m")),
            ("d", at(2), 9, None),
            ("e", at(1), 10, client("e", details=False)),
        ],
        rule=[("r1", at(0), 1, rule("r1", "x", countries=["finland"])), ("r2", at(0), 2, rule("r2", "x", sexes=["f"])), ("r3", at(0), 3, rule("r3", "y"))],
        ad=[("x", at(0), 1, ad("x")), ("y", at(0), 2, ad("y"))],
    )
    assert _rows(completion.complete_profiles(spark, folder)) == [
        ("a", "Ann", "f", 21, "Finland", "", 1, 2),
        ("b", None, None, None, None, None, 1, 1),
        ("c", "n", "m", 30, None, None, 0, 1),
        ("e", None, None, None, None, None, 0, 0),
    ]


def test_trimmed_logs_answer_as_before(spark, odd, scratch):
    kept = retention.trim_logs(spark, {log: log_path(odd, log) for log in LOGS}, f"{scratch}/new")
    for job in (changelogs.client_table, changelogs.rule_table, changelogs.ad_table, changelogs.partner_table):
        assert _rows(job(spark, f"{scratch}/new")) == _rows(job(spark, odd))
    tops = [inputs.clean(spark, odd, log).agg(F.unix_micros(F.max("ts"))).first()[0] for log in LOGS]
    recent = F.unix_micros("ts") >= max(tops) - 7 * 86_400_000_000
    before, after = [matching.match_pings(spark, folder).where(recent) for folder in (odd, f"{scratch}/new")]
    assert _rows(before) == _rows(after) and not before.isEmpty()
    assert kept["client"].count() < inputs.clean(spark, odd, "client").count()
    again = retention.trim_logs(spark, {log: log_path(f"{scratch}/new", log) for log in LOGS}, f"{scratch}/again")
    assert all(_rows(again[log]) == _rows(kept[log]) for log in LOGS)


@pytest.mark.parametrize("repeats", [1, 2])
def test_forecast_uses_the_rules_to_come(spark, scratch, repeats):
    # Two pings a day for ten days; a rule changed yesterday and another one ended.
    pings = [("c", at(12 * i), i, client("c", "f" if i % 2 else "m")) for i in range(20)] * repeats
    folder = write_logs(
        spark,
        scratch,
        client=[*pings, ("c", at(300), 99, client("c", "f"))],
        rule=[
            ("r1", at(0), 1, rule("r1", "x", sexes=["nobody"])),
            ("r1", at(230), 2, rule("r1", "x", sexes=["f"])),
            ("r2", at(0), 3, rule("r2", "y")),
            ("r2", at(230), 4, None),
            ("r3", at(290), 5, rule("r3", "y")),
        ],
        ad=[("x", at(0), 1, ad("x")), ("y", at(0), 2, ad("y")), ("z", at(250), 3, ad("z"))],
    )
    assert _rows(forecast.ad_week_forecast(spark, folder, F.timestamp_seconds(F.lit(int((at(240) - at(0)).total_seconds()) + 1772323200)))) == [("x", 7.0), ("y", 0.0)]
