"""Validation rules for raw trip records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Predicates on the raw columns and trip_duration_min. A rule that evaluates to null also fails.
RULES = {
    "fare": "fare_amount > 0",
    "total": "total_amount > 0",
    "distance_low": "trip_distance > 0",
    "distance_high": "trip_distance < 100",
    "passengers": "passenger_count BETWEEN 1 AND 6",
    "time_order": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "duration": "trip_duration_min BETWEEN 1 AND 1440",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


def is_valid() -> Column:
    """Return true if every rule passes, otherwise false or null. Supports predicate pushdown."""
    return expr(" AND ".join(f"({condition})" for condition in RULES.values()))


def failed_rule_names() -> Column:
    """Return the failed rule names, comma-separated in rule order; empty for a valid row."""
    name_exprs = (
        f"IF({condition}, NULL, '{name}')" for name, condition in RULES.items()
    )
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def failed_rule_mask() -> Column:
    """Return a :data:`RULE_BITS` bitmask of the failed rules, for use as a cheap grouping key."""
    return _build_rule_mask("IS NOT TRUE")


def null_rule_mask() -> Column:
    """Return a :data:`RULE_BITS` bitmask of the rules that failed by evaluating to null."""
    return _build_rule_mask("IS NULL")


def _build_rule_mask(predicate: str) -> Column:
    terms = (
        f"IF(({RULES[name]}) {predicate}, {bit}, 0)" for name, bit in RULE_BITS.items()
    )
    return expr(" + ".join(terms))
