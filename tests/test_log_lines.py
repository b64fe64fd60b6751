"""The text log line of each match parses back to the match it was written from."""

import json

from adlens.plans import matching
from adlens.schemas import MATCH_RECORD_FIELDS


def test_lines_round_trip(spark, sf0001):
    lines = [r.line for r in matching.match_log_lines(spark, sf0001).collect()]
    expected = []
    for r in matching.match_pings(spark, sf0001).collect():
        record = {f: getattr(r, f) for f in MATCH_RECORD_FIELDS if getattr(r, f) is not None}
        expected.append((r.match_key, json.dumps(record, sort_keys=True, ensure_ascii=False)))
    parsed = []
    for line in lines:
        assert line.startswith("id = ")
        key, body = line[len("id = ") :].split(" match = ", 1)
        record = json.loads(body)
        assert list(record) == [f for f in MATCH_RECORD_FIELDS if f in record]
        assert body == json.dumps(record, separators=(",", ":"), ensure_ascii=False)
        parsed.append((key, json.dumps(record, sort_keys=True, ensure_ascii=False)))
    assert sorted(parsed) == sorted(expected)
