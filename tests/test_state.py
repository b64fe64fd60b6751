"""Version history of a busy key, split into time buckets by record count."""

import datetime as dt

from adlens.operators.matching import index_rules
from adlens.operators.state import bucket_seconds_for, with_previous, with_validity

START = dt.datetime(2026, 3, 2, tzinfo=dt.UTC)


def _records(spark):
    """One client writes every 9 seconds for two hours, another once an hour; made up for the test."""
    busy = [("busy", START + dt.timedelta(seconds=9 * i), i, False) for i in range(800)]
    calm = [("calm", START + dt.timedelta(hours=i), 1000 + i, False) for i in range(3)]
    return spark.createDataFrame(busy + calm, "client_id string, ts timestamp, seq long, deleted boolean")


def test_bucket_width_follows_the_busiest_hour(spark):
    records = _records(spark)
    assert bucket_seconds_for(records, "client_id") == 3600
    assert bucket_seconds_for(records, "client_id", most=100) == 900
    assert bucket_seconds_for(records.limit(0), "client_id") == 3600


def test_bucket_width_does_not_change_the_history(spark):
    records = _records(spark)
    for history in (lambda w: with_validity(records, "client_id", w, count_writes=True), lambda w: with_previous(records, "client_id", w)):
        wide, narrow = (sorted(history(w).collect(), key=lambda r: r["seq"]) for w in (3600, 20))
        assert len(wide) == 803
        assert wide == narrow


def test_index_rows_carry_one_place_each(spark):
    rows = [("a", True, ["no", "se"], ["oslo", None]), ("b", True, None, []), ("c", False, None, None), ("d", True, None, ["rome"])]
    rules = spark.createDataFrame(rows, "rule_id string, has_rule boolean, r_country array<string>, r_city array<string>")
    index = index_rules(rules)
    assert index.columns == ["rule_id", "has_rule", "rk_country", "rk_city"]
    found = {(r["rule_id"], r["rk_country"], r["rk_city"]) for r in index.collect()}
    assert found == {("a", "no", "oslo"), ("a", "se", "oslo"), ("c", None, None), ("d", None, "rome")}
