"""Physical plans: matching stays in the JVM, broadcasts what is small, and shuffles pings once."""

import re

from pyspark.sql import functions as F

from adlens.plans import inputs, matching, reports
from adlens.plans.matching import pair_outcomes
from tests.builders import at, client, rule, write_logs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_plan(spark, sf0001):
    df = pair_outcomes(
        inputs.pings(spark, sf0001), inputs.versions(spark, sf0001, "rule"), inputs.versions(spark, sf0001, "ad")
    )
    plan = _plan(df)
    for node in PYTHON_NODES + ("CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert node not in plan, node
    assert plan.count("BroadcastHashJoin") >= 2
    client_scans = [m.start() for m in re.finditer(r"client_log", plan)]
    assert client_scans
    # The pings are shuffled once, to remove copies; the joins broadcast the rules and ads.
    ping_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "client_id" in line]
    assert len(ping_exchanges) == 1, ping_exchanges


def test_ping_scan_prunes_and_pushes_down(spark, sf0001):
    df = inputs.pings(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(value)" in text
    assert "name:string" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_salted_shuffle_when_lookup_side_is_large(spark, sf0001):
    broadcast_rows = matching.match_pings(spark, sf0001)
    spark.conf.set("spark.adlens.broadcastMaxRows", "10")
    try:
        salted = matching.match_pings(spark, sf0001)
        plan = _plan(salted)
        assert "BroadcastHashJoin" not in plan or "_salt" in plan
        assert "_salt" in plan
        assert salted.exceptAll(broadcast_rows).count() == 0
        assert broadcast_rows.exceptAll(salted).count() == 0
    finally:
        spark.conf.unset("spark.adlens.broadcastMaxRows")


def test_byte_bound_also_forces_the_salted_join(spark, sf0001):
    spark.conf.set("spark.adlens.broadcastMaxBytes", "100")
    try:
        assert "_salt" in _plan(matching.match_pings(spark, sf0001))
    finally:
        spark.conf.unset("spark.adlens.broadcastMaxBytes")


def test_a_long_client_log_is_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    before = inputs.pings(spark, sf0001)
    monkeypatch.setattr(inputs, "PINGS_PER_TASK", 50)
    dealt = inputs.pings(spark, sf0001)
    assert _plan(dealt).count("Exchange hashpartitioning") == 1
    assert dealt.rdd.getNumPartitions() >= before.count() // 50
    assert dealt.exceptAll(before).count() == 0
    assert before.exceptAll(dealt).count() == 0


def test_matches_are_written_without_sorting_their_texts(spark, sf0001):
    sides = [inputs.pings(spark, sf0001), inputs.versions(spark, sf0001, "rule"), inputs.versions(spark, sf0001, "ad")]
    parts = [matching.outcome_rows(*sides, outcome) for outcome in ("match", "unroutable")]
    assert all("Sort [" not in _plan(part) for part in parts)
    whole = pair_outcomes(*sides)
    assert whole.exceptAll(parts[0].union(parts[1])).count() == 0
    assert whole.count() == sum(part.count() for part in parts)


def test_log_lines_of_an_ad_lie_side_by_side(spark, sf0001):
    lines = matching.match_log_lines(spark, sf0001)
    assert all(path.endswith(".gz") for path in lines.inputFiles())
    ads = [re.search(r'"ad_announcement_id":"([^"]*)"', row["line"]).group(1) for row in spark.read.text(lines.inputFiles()[0]).withColumnRenamed("value", "line").collect()]
    assert ads == sorted(ads)


def test_match_logs_are_packed_closely(spark, sf0001):
    files = matching.ad_matches(spark, sf0001).inputFiles()
    assert files and all(path.endswith(".zstd.parquet") for path in files)


def test_frequencies_move_each_match_once(spark, sf0001, monkeypatch):
    monkeypatch.setattr(inputs, "PINGS_PER_TASK", 50)
    plan = _plan(reports.client_ad_frequency(spark, sf0001))
    assert "Expand" not in plan
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ad_announcement_id" in line]
    assert len(moved) == 1, moved


def test_match_keys_are_made_once_for_each_triple(spark, sf0001):
    plan = _plan(reports.match_key_collisions(spark, sf0001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("match_key" in line and "client_id" in line for line in exchanges), exchanges


def test_verdicts_are_spread_over_all_cores(spark, scratch):
    clients = [(f"c{i}", at(0), i, client(f"c{i}", city="Oslo")) for i in range(200)]
    logs = write_logs(spark, scratch, client=clients, rule=[("r", at(0), 1, rule("r", "a", cities=["oslo"]))])
    verdicts = reports.constraint_verdicts(spark, logs)
    assert verdicts.where("satisfied").count() == 200
    assert verdicts.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
