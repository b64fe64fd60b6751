"""Each job against DuckDB SQL stating what it returns, on the smallest tables and the odd copy."""

import pytest

from adlens.plans import  matching
from tests.compare import assert_same


def test_as_of_a_past_instant(spark, odd):
    import datetime as dt

    instant = "TIMESTAMPTZ '2026-03-15 12:00:00+00'"
    sql = matching.AD_MATCHES_AS_OF_SQL.replace(matching._LAST_TS, instant)
    got = matching.matches_as_of(spark, odd, dt.datetime(2026, 3, 15, 12, 0, 0))
    assert assert_same(got, odd, sql) > 0
