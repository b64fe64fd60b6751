"""Late records, deleted clients and periods of eligibility. All records are made up for the tests."""

from adlens.operators.matching import match_at_time
from adlens.plans import corrections, inputs, matching, periods
from adlens.schemas import MATCH_COLUMNS
from adlens.sources.changelog import log_path
from tests.builders import ad, at, client, rule, write_logs


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def C(h, seq, cid="c1", city="Turku"):
    return (cid, at(h), seq, client(cid, city=city))


def test_late_records_are_worked_into_the_match_log(spark, scratch):
    folder = write_logs(
        spark,
        scratch,
        client=[C(3, 1), C(6, 2), C(8, 3)],
        rule=[("r1", at(0), 1, rule("r1", "a1")), ("r2", at(7), 2, rule("r2", "a2")), ("r1", at(5), 3, None)],
        ad=[("a1", at(0), 1, ad("a1")), ("a2", at(0), 2, ad("a2")), ("a3", at(9), 3, ad("a3")), ("a2", at(7.5), 4, ad("a2", text="new"))],
    )
    clean = {log: inputs.clean(spark, folder, log) for log in ("rule", "ad")}
    late = {log: [r.seq for r in corrections.flag_late(clean[log]).where("late").collect()] for log in clean}
    assert late == {"rule": [3], "ad": [4]}
    rules, ads = [inputs.versions_of(log, clean[log].where(f"seq <> {late[log][0]}")) for log in clean]
    stored = match_at_time(inputs.pings(spark, folder), rules, ads).select(*MATCH_COLUMNS)
    fixes = corrections.repair_matches(spark, folder, stored, f"{scratch}/fixed").collect()
    assert sorted((r.action, r.seq, r.rule_id, r.announcement_text) for r in fixes) == [
        ("add", 3, "r2", "new"),
        ("remove", 2, "r1", "some text"),
        ("remove", 3, "r1", "some text"),
        ("remove", 3, "r2", "some text"),
    ]
    fixed = spark.read.parquet(f"{scratch}/fixed/match_log")
    assert _same(fixed, matching.ad_matches(spark, folder))
    assert corrections.repair_matches(spark, folder, fixed, f"{scratch}/again").isEmpty()


def test_matches_of_untouched_rules_are_not_moved(spark, scratch):
    row = "client_id string, rule_id string, seq long"
    spark.createDataFrame([("c1", "r1", 1), ("c1", "r2", 1), ("c2", "r1", 2), ("c3", None, 3)], row).write.parquet(f"{scratch}/log")
    stored, removed = spark.read.parquet(f"{scratch}/log"), spark.createDataFrame([("c1", "r1", 1)], row)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corrections.kept_matches(stored, spark.createDataFrame([("r1",)], "_touched string"), removed)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.client_id, r.seq) for r in kept.collect()) == [("c1", 1), ("c2", 2), ("c3", 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    untouched = plan[plan.rindex("LeftAnti") :]
    assert "Exchange hashpartitioning" in plan and "Exchange hashpartitioning" not in untouched


def test_a_deleted_client_leaves_no_profile_and_no_match(spark, scratch):
    gone = [C(1, 1, "gone"), C(1, 1, "gone"), C(2, 2, "gone"), ("gone", at(3), 3, None)]
    back = [C(1, 4, "back"), ("back", at(2), 5, None), C(3, 6, "back")]
    never = [("never", at(1), 7, None), ("other", at(1), 8, client("gone"))]
    folder = write_logs(
        spark, scratch, client=gone + back + never, rule=[("r1", at(0), 1, rule("r1", "a1"))], ad=[("a1", at(0), 1, ad("a1"))]
    )
    matches = matching.ad_matches(spark, folder)
    receipt = corrections.erase_clients(spark, log_path(folder, "client"), matches, f"{scratch}/out")
    assert sorted(tuple(r) for r in receipt.collect()) == [("gone", at(3), 2, 2), ("never", at(1), 0, 0)]
    left = spark.read.parquet(log_path(f"{scratch}/out", "client"))
    assert sorted(r.seq for r in left.collect()) == [3, 4, 5, 6, 7]
    assert {r.client_id for r in spark.read.parquet(f"{scratch}/out/match_log").collect()} == {"back"}


def test_periods_follow_every_change(spark, scratch):
    folder = write_logs(
        spark,
        scratch,
        client=[C(1, 1), C(2, 2), C(6, 3, city="Oulu"), C(8, 4), C(1, 5, "c2", "Oulu"), ("c2", at(9), 6, None)],
        rule=[
            ("r1", at(0), 1, rule("r1", "a1", cities=["Turku"])),
            ("r2", at(4), 2, rule("r2", "a1", cities=["turku", "oulu"])),
            ("r2", at(7), 3, None),
        ],
        ad=[("a1", at(0), 1, ad("a1")), ("a1", at(3), 2, ad("a1", text="new")), ("a1", at(10), 3, None), ("a1", at(11), 4, ad("a1"))],
    )
    found = sorted(tuple(r) for r in periods.eligibility_periods(spark, folder).where("eligible_to is not null").collect())
    assert found == [("c1", "a1", at(1), at(7)), ("c1", "a1", at(8), at(10)), ("c2", "a1", at(4), at(7))]
    still = periods.eligibility_periods(spark, folder).where("eligible_to is null").collect()
    assert [tuple(r) for r in still] == [("c1", "a1", at(11), None)]


def test_periods_agree_with_the_snapshot(spark, odd):
    still = periods.eligibility_periods(spark, odd).where("eligible_to is null").select("client_id", "ad_announcement_id")
    assert _same(still, matching.ad_matches_snapshot(spark, odd).select("client_id", "ad_announcement_id").distinct())
