"""Discover the built-in queries and test analyses and models with no SQL version on empty input."""

from __future__ import annotations

import inspect

import pytest

from faremill.queries import (
    analyses,
    layers,
    models,
    profiles,
    quality,
    steps,
    streams,
    updates,
)
from faremill.queries.sql import has_statement, load_statement


def discover_query_params(*modules, with_sql: bool = True) -> list:
    return [
        pytest.param(function, id=name)
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and has_statement(name) == with_sql
    ]


JOB_QUERIES = discover_query_params(layers, quality, updates, streams)
ANALYSIS_QUERIES = discover_query_params(profiles, analyses)


@pytest.mark.parametrize(
    "question", discover_query_params(analyses, models, with_sql=False)
)
def test_estimates_and_models_handle_empty_input(spark, empty_archive, question):
    expected_counts = {"fee_effect_regression": 2, "synthetic_control_demand": 182}
    assert len(question(spark, empty_archive).collect()) == expected_counts.get(
        question.__name__, 0
    )
