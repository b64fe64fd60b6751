"""Column expressions: constraint checks, match keys and log lines."""

from adlens.functions.constraints import (
    age_ok,
    city_ok,
    country_ok,
    in_list,
    in_range,
    lower_list,
    rule_satisfied,
    sex_ok,
)
from adlens.functions.keys import match_key, match_log_line, utc_day

__all__ = [
    "age_ok",
    "city_ok",
    "country_ok",
    "in_list",
    "in_range",
    "lower_list",
    "rule_satisfied",
    "sex_ok",
    "match_key",
    "match_log_line",
    "utc_day",
]
