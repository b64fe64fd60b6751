"""The replay against a plain Python reading of the definitions, on generated changelogs.

All records are made up by the generator.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlens.plans import matching
from tests.builders import ad, at, client, rule, write_logs

CITIES = st.sampled_from(["Paris", "paris", "Berlin", "Σπάρτη", "ΣΠΆΡΤΗ"])
HOURS = st.integers(min_value=0, max_value=12)


def _in_list(xs, v):
    return xs is None or (v is not None and v.lower() in [x.lower() for x in xs])


def _in_range(xs, v):
    return xs is None or len(xs) != 2 or (v is not None and xs[0] <= v <= xs[1])


def _satisfied(r, d):
    if r is None:
        return True
    if d is None:
        return False
    return (
        _in_list(r["city_constraint"], d["city"])
        and _in_list(r["sex_constraint"], d["sex"])
        and _in_list(r["country_constraint"], d["country"])
        and _in_range(r["age_constraint"], d["age"])
    )


def _in_force(records, key, t):
    best = None
    for k, ts, seq, value in records:
        if k == key and ts <= t and (best is None or (ts, seq) > (best[1], best[2])):
            best = (k, ts, seq, value)
    return None if best is None else best[3]


def _expected(clients, rules, ads):
    out = set()
    for key, ts, seq, value in clients:
        if value is None:
            continue
        for rid in {r[0] for r in rules}:
            rv = _in_force(rules, rid, ts)
            if rv is None or not _satisfied(rv["rule"], value["client_details"]) or rv["ad_announcement_id"] is None:
                continue
            av = _in_force(ads, rv["ad_announcement_id"], ts)
            if av is not None:
                out.add((seq, rid, rv["ad_announcement_id"]))
    return out


client_records = st.lists(
    st.tuples(st.sampled_from(["c1", "c2"]), HOURS, st.one_of(st.none(), st.tuples(CITIES, st.integers(10, 60)))),
    min_size=1,
    max_size=8,
)
rule_records = st.lists(
    st.tuples(
        st.sampled_from(["r1", "r2", "r3"]),
        HOURS,
        st.one_of(
            st.none(),
            st.tuples(
                st.sampled_from(["a1", "a2", None]),
                st.one_of(st.none(), st.lists(CITIES, max_size=2)),
                st.one_of(st.none(), st.lists(st.integers(10, 60), min_size=2, max_size=2)),
            ),
        ),
    ),
    min_size=1,
    max_size=6,
)
ad_records = st.lists(st.tuples(st.sampled_from(["a1", "a2"]), HOURS, st.booleans()), min_size=1, max_size=4)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cs=client_records, rs=rule_records, ads_=ad_records)
def test_replay_matches_definition(spark, scratch, cs, rs, ads_):
    clients = [
        (cid, at(h), i, None if v is None else client(cid, "female", v[1], "X", v[0])) for i, (cid, h, v) in enumerate(cs)
    ]
    rules = [
        (rid, at(h), i, None if v is None else rule(rid, v[0], cities=v[1], ages=v[2])) for i, (rid, h, v) in enumerate(rs)
    ]
    ads = [(aid, at(h), i, ad(aid) if live else None) for i, (aid, h, live) in enumerate(ads_)]
    folder = write_logs(spark, f"{scratch}/{abs(hash((tuple(cs), tuple(map(str, rs)), tuple(ads_))))}", client=clients, rule=rules, ad=ads)
    got = {(r.seq, r.rule_id, r.ad_announcement_id) for r in matching.match_pings(spark, folder).collect()}
    assert got == _expected(clients, rules, ads)


def _arrivals(records):
    """Each record with ts replaced by the greatest ts written to its log up to its seq."""
    out = []
    for k, ts, seq, value in records:
        clock = max(t for _, t, s, _ in records if s <= seq)
        out.append((k, clock, seq, value))
    return out


def _expected_arrival(clients, rules, ads):
    from collections import Counter

    rules_a, ads_a = _arrivals(rules), _arrivals(ads)
    out = Counter()
    for key, arrived, seq, value in _arrivals(clients):
        if value is None:
            continue
        writes = Counter(k for k, t, s, v in rules_a if v is not None and t <= arrived)
        for rid, n in writes.items():
            rv = _in_force(rules_a, rid, arrived)
            if rv is None or not _satisfied(rv["rule"], value["client_details"]) or rv["ad_announcement_id"] is None:
                continue
            if _in_force(ads_a, rv["ad_announcement_id"], arrived) is not None:
                out[(seq, rid, rv["ad_announcement_id"])] += n
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cs=client_records, rs=rule_records, ads_=ad_records)
def test_arrival_order_matches_definition(spark, scratch, cs, rs, ads_):
    from collections import Counter

    from adlens.plans import replay

    clients = [
        (cid, at(h), i, None if v is None else client(cid, "female", v[1], "X", v[0])) for i, (cid, h, v) in enumerate(cs)
    ]
    rules = [
        (rid, at(h), i, None if v is None else rule(rid, v[0], cities=v[1], ages=v[2])) for i, (rid, h, v) in enumerate(rs)
    ]
    ads = [(aid, at(h), i, ad(aid) if live else None) for i, (aid, h, live) in enumerate(ads_)]
    folder = write_logs(spark, f"{scratch}/{abs(hash((tuple(cs), tuple(map(str, rs)), tuple(ads_))))}", client=clients, rule=rules, ad=ads)
    rows = replay.ad_matches_arrival_order(spark, folder).collect()
    got = Counter((r.seq, r.rule_id, r.ad_announcement_id) for r in rows)
    assert got == _expected_arrival(clients, rules, ads)
