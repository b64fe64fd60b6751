"""Jobs with side effects: incremental runs, publishing, compaction and typed ingest."""

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from adlens.plans import changelogs, lint, matching, replay
from adlens.schemas import MATCH_COLUMNS
from adlens.sources.changelog import log_path, read_log
from adlens.sources.ingest import clean_records
from adlens.sources.sinks import claim_offsets
from adlens.plans.inputs import CLEAN_COLUMNS, table_of
from tests.builders import at, write_logs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_runs_cover_the_replay(spark, sf0001, scratch):
    raw = spark.read.parquet(log_path(sf0001, "client"))
    bounds = raw.selectExpr(
        "percentile_disc(0.3) WITHIN GROUP (ORDER BY seq) AS a", "percentile_disc(0.7) WITHIN GROUP (ORDER BY seq) AS b"
    ).first()
    growing = f"{scratch}/client_log"
    state = f"{scratch}/state"
    rules, ads = log_path(sf0001, "rule"), log_path(sf0001, "ad")
    raw.where(F.col("seq") <= bounds.a).write.parquet(growing)
    replay.run_increment(spark, growing, rules, ads, state)
    raw.where((F.col("seq") > bounds.a) & (F.col("seq") <= bounds.b)).write.mode("append").parquet(growing)
    replay.run_increment(spark, growing, rules, ads, state)
    replay.run_increment(spark, growing, rules, ads, state)
    raw.where(F.col("seq") > bounds.b).write.mode("append").parquet(growing)
    out = replay.run_increment(spark, growing, rules, ads, state)
    assert out.count() == out.select("seq", "rule_id").distinct().count()
    assert _same(out, matching.match_pings(spark, sf0001).select(*MATCH_COLUMNS))
    assert replay.read_mark(spark, state) == raw.agg(F.max("seq")).first()[0]


def test_publish_round_trip(spark, sf0001, scratch):
    target = f"{scratch}/rules"
    first = changelogs.publish_current(spark, log_path(sf0001, "rule"), "rule", target, "2026-04-01 00:00:00")
    n = first.count()
    assert n == changelogs.rule_table(spark, sf0001).count()
    assert first.agg(F.min("seq")).first()[0] >= 0
    second = changelogs.publish_current(spark, log_path(sf0001, "rule"), "rule", target, "2026-04-02 00:00:00")
    assert second.agg(F.min("seq")).first()[0] > first.agg(F.max("seq")).first()[0]
    all_records = read_log(spark, target, "rule")
    assert all_records.count() == 2 * n
    assert all_records.select("seq").distinct().count() == 2 * n
    republished = table_of("rule", clean_records("rule", all_records)).drop("ts", "seq")
    original = changelogs.rule_table(spark, sf0001).drop("ts", "seq")
    assert _same(republished, original)


def test_publishers_at_once_share_no_offset(spark, sf0001, scratch):
    target, source = f"{scratch}/rules", log_path(sf0001, "rule")
    with ThreadPoolExecutor(4) as pool:
        starts = list(pool.map(lambda n: (claim_offsets(spark, f"{scratch}/claimed", 5, n), n), range(1, 13)))
        parts = list(pool.map(lambda day: changelogs.publish_current(spark, source, "rule", target, f"2026-04-0{day} 00:00:00"), range(1, 5)))
    ends = sorted((start, start + n) for start, n in starts)
    assert ends[0][0] == 5 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    live = changelogs.rule_table(spark, sf0001).count()
    assert [(p.count(), p.select("ts").distinct().count()) for p in parts] == [(live, 1)] * 4
    assert read_log(spark, target, "rule").select("seq").distinct().count() == 4 * live


def test_compaction_is_idempotent_and_keeps_state(spark, sf0001, scratch):
    once = changelogs.compact_log(spark, log_path(sf0001, "client"), "client", f"{scratch}/once")
    twice = changelogs.compact_log(spark, f"{scratch}/once", "client", f"{scratch}/twice")
    assert _same(once, twice)
    state = table_of("client", clean_records("client", once))
    assert _same(state, changelogs.client_table(spark, sf0001))


def test_json_ingest_rejects_wrongly_typed_lists(spark, scratch):
    # Made-up records: the second one carries a constraint list of the wrong type.
    records = [
        {"key": "r1", "ts": "2026-03-01T00:00:00Z", "seq": 1, "value": {"id": "r1", "name": "ok", "ad_announcement_id": "a1",
         "rule": {"sex_constraint": [], "age_constraint": None, "country_constraint": ["X"], "city_constraint": None}}},
        {"key": "r2", "ts": "2026-03-01T00:00:00Z", "seq": 2, "value": {"id": "r2", "name": "bad", "ad_announcement_id": "a1",
         "rule": {"sex_constraint": "female", "age_constraint": [1, 2], "country_constraint": None, "city_constraint": None}}},
        {"key": "r3", "ts": "2026-03-01T00:00:00Z", "seq": 3, "value": None},
    ]
    path = f"{scratch}/rules.json"
    with open(path, "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records))
    clean = changelogs.ingest_log(spark, path, "rule", f"{scratch}/out", fmt="json")
    rows = {r.seq: r for r in clean.collect()}
    assert set(rows) == {1, 3}
    assert rows[1].sex_constraint == [] and rows[1].age_constraint is None
    assert rows[3].deleted and not rows[3].has_rule
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(r.seq, r.reason) for r in quarantine] == [(2, "unreadable")]
    assert list(clean.columns) == CLEAN_COLUMNS["rule"]


def test_arrival_order_counts_rule_writes(spark, sf0001):
    rows = replay.ad_matches_arrival_order(spark, sf0001)
    assert rows.columns == MATCH_COLUMNS
    assert rows.count() > 0
    assert rows.where(F.col("match_key").isNull()).count() == 0


def test_avro_round_trip_keeps_null_and_empty_lists_apart(spark, sf0001, scratch):
    source = read_log(spark, log_path(sf0001, "rule"), "rule")
    target = f"{scratch}/rules_avro"
    source.write.format("org.apache.spark.sql.avro.AvroFileFormat").save(target)
    back = read_log(spark, target, "rule", fmt="avro")
    assert _same(back.select(*source.columns), source)
    via_avro = changelogs.ingest_log(spark, target, "rule", f"{scratch}/out", fmt="avro")
    assert _same(via_avro, changelogs.ingest_rule_log(spark, sf0001))
    lists = via_avro.select(
        F.sum(F.when(F.col("city_constraint").isNull(), 1).otherwise(0)).alias("null_lists"),
        F.sum(F.when(F.size("city_constraint") == 0, 1).otherwise(0)).alias("empty_lists"),
    ).first()
    assert lists.null_lists > 0 and lists.empty_lists > 0


def test_a_new_environment_starts_from_the_current_state(spark, odd):
    published = changelogs.publish_environment(spark, odd)
    for log in ("partner", "ad", "rule", "client"):
        mine = published.where(F.col("log") == log)
        assert mine.select("seq").distinct().count() == mine.count()
        state = table_of(log, clean_records(log, mine.select("key", "ts", "seq", F.col(log).alias("value")))).drop("ts", "seq")
        assert _same(state, getattr(changelogs, f"{log}_table")(spark, odd).drop("ts", "seq"))


def test_republished_rules_follow_the_copied_log(spark, sf0001):
    last = read_log(spark, log_path(sf0001, "rule"), "rule").agg(F.max("seq"), F.max("ts")).first()
    new = changelogs.publish_records(spark, sf0001).agg(F.min("seq"), F.min("ts"), F.max("ts")).first()
    assert new[0] > last[0] and new[1] == new[2] == last[1]


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    from adlens.session import work_root

    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(session)


def test_copies_and_late_records_count_microseconds(spark, scratch):
    # Made up: copies whose times differ by a microsecond, and a record an hour and half a millisecond late.
    moment = dt.timedelta(microseconds=1)
    rows = [("c", at(2), 1, None), ("c", at(2) + moment, 1, None), ("c", at(3), 2, None), ("c", at(3), 2, None)]
    rows += [("d", at(2) - 500 * moment, 5, None), ("d", at(2), 6, None)]
    folder = write_logs(spark, scratch, client=rows)
    assert {(r.seq, r.copies, r.identical) for r in lint.duplicate_records(spark, folder).collect()} == {(1, 2, False), (2, 2, True)}
    assert [(r.seq, r.lag_ms) for r in lint.late_records(spark, folder).collect()] == [(5, 3_600_000)]
