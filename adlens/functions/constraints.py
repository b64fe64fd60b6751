"""The targeting predicate as Spark Column expressions.

A rule holds four optional lists. City, country and sex lists test
membership of the client's attribute after lower-casing both sides (Unicode
default mapping, no trimming), so an empty list matches nobody and a null list
is no constraint. The age list is an inclusive ``[low, high]`` range; a list
whose length is not two is ignored, and reversed bounds match nobody. A null
rule struct lets everyone through, even a client without details; otherwise a
client without details never qualifies. No expression here ever yields NULL.

The list arguments are expected already lower-cased (see ``lower_list``), so
that a rule's lists are lower-cased once, not once per client.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_list(xs) -> Column:
    """Lower-case every element of a string list; a null list stays null."""
    return F.transform(F.col(xs) if isinstance(xs, str) else xs, lambda x: F.lower(x))


def in_list(xs_lower: Column, value_lower: Column) -> Column:
    """True if the list is null, else whether the (lower-cased) value is in it."""
    return xs_lower.isNull() | F.coalesce(F.array_contains(xs_lower, value_lower), F.lit(False))


def in_range(bounds: Column, value: Column) -> Column:
    """True if the list is null or not of length 2, else ``bounds[0] <= value <= bounds[1]``."""
    return (
        bounds.isNull()
        | (F.size(bounds) != 2)
        | F.coalesce(value.between(F.get(bounds, 0), F.get(bounds, 1)), F.lit(False))
    )


def _guard(has_rule: Column, check: Column) -> Column:
    # A null rule struct counts as four null lists.
    return ~has_rule | check


def city_ok(has_rule: Column, city_lists_lower: Column, city_lower: Column) -> Column:
    return _guard(has_rule, in_list(city_lists_lower, city_lower))


def country_ok(has_rule: Column, country_lists_lower: Column, country_lower: Column) -> Column:
    return _guard(has_rule, in_list(country_lists_lower, country_lower))


def sex_ok(has_rule: Column, sex_lists_lower: Column, sex_lower: Column) -> Column:
    return _guard(has_rule, in_list(sex_lists_lower, sex_lower))


def age_ok(has_rule: Column, age_list: Column, age: Column) -> Column:
    return _guard(has_rule, in_range(age_list, age))


def rule_satisfied(
    has_rule: Column,
    has_details: Column,
    sex_lower_list: Column,
    age_list: Column,
    country_lower_list: Column,
    city_lower_list: Column,
    sex_lower: Column,
    age: Column,
    country_lower: Column,
    city_lower: Column,
) -> Column:
    """The verdict for one client and one rule."""
    return ~has_rule | (
        has_details
        & in_list(city_lower_list, city_lower)
        & in_list(country_lower_list, country_lower)
        & in_list(sex_lower_list, sex_lower)
        & in_range(age_list, age)
    )
