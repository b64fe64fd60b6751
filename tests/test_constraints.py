"""The targeting predicate: the basic cases and the edge cases of each branch."""

import pytest
from pyspark.sql import functions as F

from adlens.functions.constraints import lower_list, rule_satisfied
from adlens.plans import reports

ALL_FOUR = {"city": ["Oslo", "Turku"], "country": ["Norway", "Finland"], "sex": ["female"], "age": [30, 44]}

# (rule, client details, expected); None stands for a null struct. Made up for the tests.
CASES = [
    (ALL_FOUR, {"city": "turku", "country": "FINLAND", "sex": "Female", "age": 44}, True),
    (ALL_FOUR, {"city": "Bergen", "country": "Norway", "sex": "female", "age": 31}, False),
    (ALL_FOUR, {"city": "Oslo", "country": "Sweden", "sex": "female", "age": 31}, False),
    (ALL_FOUR, {"city": "Oslo", "country": "Norway", "sex": "f", "age": 31}, False),
    (ALL_FOUR, {"city": "Oslo", "country": "Norway", "sex": "female", "age": 45}, False),
    ({"age": [18, 99]}, {"city": "Oslo"}, False),
    (None, None, True),
    ({}, None, False),
    ({}, {}, True),
    ({"city": ["PARIS"]}, {"city": "paris"}, True),
    ({"city": ["Paris"]}, {"city": "Paris "}, False),
    ({"city": []}, {"city": "Paris"}, False),
    ({"country": ["France"]}, {}, False),
    ({"sex": ["female"]}, {"sex": "male"}, False),
    ({"sex": ["male", "MALE"]}, {"sex": "Male"}, True),
    ({"age": [15, 50]}, {"age": 14}, False),
    ({"age": [15, 50]}, {"age": 15}, True),
    ({"age": [15, 50]}, {"age": 50}, True),
    ({"age": [15, 50]}, {"age": 51}, False),
    ({"age": [50, 15]}, {"age": 30}, False),
    ({"age": []}, {}, True),
    ({"age": [30]}, {"age": 5}, True),
    ({"age": [1, 2, 3]}, {"age": 99}, True),
    # Unicode lower-casing: dotted capital I and a word-final capital sigma.
    ({"city": ["i̇stanbul"]}, {"city": "İSTANBUL"}, True),
    ({"city": ["καλαρος"]}, {"city": "ΚΑΛΑΡΟΣ"}, True),
    ({"city": ["καλαροσ"]}, {"city": "ΚΑΛΑΡΟΣ"}, False),
]

SCHEMA = (
    "has_rule boolean, r_sex array<string>, r_age array<int>, r_country array<string>, r_city array<string>, "
    "has_details boolean, sex string, age int, country string, city string, expected boolean"
)


def _row(rule, details, expected):
    r = rule or {}
    d = details or {}
    return (
        rule is not None,
        r.get("sex"),
        r.get("age"),
        r.get("country"),
        r.get("city"),
        details is not None,
        d.get("sex"),
        d.get("age"),
        d.get("country"),
        d.get("city"),
        expected,
    )


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame([_row(*c) for c in CASES], SCHEMA)


def test_verdicts(cases):
    verdict = rule_satisfied(
        F.col("has_rule"),
        F.col("has_details"),
        lower_list("r_sex"),
        F.col("r_age"),
        lower_list("r_country"),
        lower_list("r_city"),
        F.lower("sex"),
        F.col("age"),
        F.lower("country"),
        F.lower("city"),
    )
    got = cases.select(verdict.alias("v"), "expected").collect()
    assert [r.v for r in got] == [r.expected for r in got]


def test_checks_never_null(cases):
    prepared = cases.select(
        "has_rule",
        "has_details",
        "sex",
        "age",
        "country",
        "city",
        lower_list("r_sex").alias("r_sex"),
        "r_age",
        lower_list("r_country").alias("r_country"),
        lower_list("r_city").alias("r_city"),
    )
    for row in prepared.select(*reports.verdict_columns()).collect():
        assert None not in tuple(row)
