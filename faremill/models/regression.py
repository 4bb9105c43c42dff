"""Exact least-squares regressions computed in a single pass over the trips."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct

from faremill.columns import ERA, ROUTE_COLUMNS
from faremill.functions.clock import HOURS_PER_WEEK, hour_of_week
from faremill.operators.reports import in_fee_borough
from faremill.session import create_small_df
from faremill.settings import DEFAULTS, Settings

OUTCOMES = ("trip_duration_min", "fare_amount")
# Regressors with a squared correlation this close to 1 are collinear at double precision.
COLLINEARITY_TOLERANCE = 1e-12


def fit_fare_regression(trips: DataFrame) -> DataFrame:
    """Regress log fare on log distance and log duration for each era.

    A shift in the coefficients indicates a price change rather than a change in trip length.
    Coefficients are null when they are not identifiable from the data.
    """
    log_values = trips.selectExpr(
        ERA,
        "ln(trip_distance) AS x",
        "ln(trip_duration_min) AS t",
        "ln(fare_amount) AS y",
    )
    pairs = combinations_with_replacement("xty", 2)
    moments = log_values.groupBy(ERA).agg(
        count("*").alias("trips"),
        *(expr(f"avg({name}) AS {name}") for name in "xty"),
        *(expr(f"min({name}) < max({name}) AS {name}_varies") for name in "xty"),
        *(expr(f"covar_pop({a}, {b}) AS {a}{b}") for a, b in pairs),
    )
    full_rank = f"x_varies AND t_varies AND xx * tt - xt * xt > {COLLINEARITY_TOLERANCE} * xx * tt"
    slopes = moments.withColumn(
        "determinant", expr(f"IF({full_rank}, xx * tt - xt * xt, NULL)")
    )
    slopes = slopes.selectExpr(
        "*",
        "(xy * tt - ty * xt) / determinant AS distance_slope",
        "(ty * xx - xy * xt) / determinant AS duration_slope",
    )
    explained_variance = "distance_slope * xy + duration_slope * ty"
    return slopes.selectExpr(
        ERA,
        "trips",
        "y - distance_slope * x - duration_slope * t AS intercept",
        "distance_slope",
        "duration_slope",
        f"IF(y_varies, try_divide({explained_variance}, yy), NULL) AS r_squared",
    )


def estimate_fee_effect(silver: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate the fee's effect on duration and fare, controlling for route and hour of week.

    Each log outcome is regressed on route and hour-of-week fixed effects and a post-fee indicator
    with coefficient b. ``after_factor`` is exp(b), or null if the indicator is collinear with the
    fixed effects. Route effects are absorbed by demeaning within routes (Frisch-Waugh-Lovell),
    which leaves 169 equations regardless of the number of routes.
    """
    trips = silver.filter(in_fee_borough(settings)).filter(
        "dropoff_location_id IS NOT NULL"
    )
    cells = trips.groupBy(
        *ROUTE_COLUMNS,
        hour_of_week("pickup_datetime").alias("hour"),
        expr(f"int({ERA} = 'after') AS after"),
    ).agg(
        count("*").alias("trips"),
        *(expr(f"sum(ln({name})) AS {name}") for name in OUTCOMES),
    )
    # The collected list is bounded at 336 cells per route: 168 hours of the week x 2 eras.
    cell = struct("hour", "after", "trips", *OUTCOMES)
    routes = (
        cells.groupBy(*ROUTE_COLUMNS)
        .agg(collect_list(cell).alias("cells"))
        .select("cells")
    )
    equations, trip_count, route_count = _within_route_equations(routes)
    effects = _solve_last_coefficients(equations, noise=max(1e-8, 1e-13 * trip_count))
    rows = [
        (
            name,
            trip_count,
            route_count,
            None if effects is None else float(np.exp(effects[index])),
        )
        for index, name in enumerate(OUTCOMES)
    ]
    schema = "outcome string, trips bigint, routes bigint, after_factor double"
    return create_small_df(silver.sparkSession, rows, schema)


def _within_route_equations(routes: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return the demeaned hour/era normal equations [X'X | X'Y], trip count and route count."""
    era_idx, outcomes = HOURS_PER_WEEK, OUTCOMES
    shape = (era_idx + 1, era_idx + 1 + len(outcomes))
    routes_per_chunk = 4096

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        equations = np.zeros(shape)
        trip_count = 0
        route_count = 0
        for batch in batches:
            for start in range(0, batch.num_rows, routes_per_chunk):
                chunk = batch.column("cells").slice(start, routes_per_chunk)
                route_idx = np.repeat(
                    np.arange(len(chunk)), chunk.value_lengths().to_numpy()
                )
                fields = chunk.flatten().flatten()
                hour, is_after, trips, *log_sums = (
                    field.to_numpy() for field in fields
                )
                dense_cols = np.column_stack([trips * is_after, *log_sums])

                np.add.at(equations, (hour, hour), trips)
                np.add.at(equations[:, era_idx:], hour, dense_cols)
                np.add.at(equations[era_idx], hour, trips * is_after)
                equations[era_idx, era_idx:] += is_after @ dense_cols

                totals = np.zeros((len(chunk), shape[1]))
                np.add.at(totals, (route_idx, hour), trips)
                np.add.at(totals[:, era_idx:], route_idx, dense_cols)
                equations -= (
                    totals[:, : era_idx + 1].T / np.bincount(route_idx, trips)
                ) @ totals
                trip_count += trips.sum()
                route_count += len(chunk)
        flat = np.append(equations, [trip_count, route_count])
        nonzero_idx = np.flatnonzero(flat)
        yield pa.record_batch({"entry": nonzero_idx, "value": flat[nonzero_idx]})

    partial_sums = routes.mapInArrow(accumulate_partition, "entry bigint, value double")
    summed = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    flat = np.zeros(shape[0] * shape[1] + 2)
    flat[summed["entry"].to_numpy()] = summed["value"].to_numpy()
    return flat[:-2].reshape(shape), int(flat[-2]), int(flat[-1])


def _solve_last_coefficients(equations: np.ndarray, noise: float) -> np.ndarray | None:
    """Return the last regressor's coefficient for each outcome, or ``None`` if it is collinear.

    The other regressors are rank-deficient by design, so only eigenvectors whose eigenvalues
    exceed the rounding tolerance ``noise`` are projected out.
    """
    last = len(equations) - 1
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:last, :last])
    above_tol = eigenvalues > noise
    projected = eigenvectors[:, above_tol].T @ equations[:last, last:]
    residual = (
        equations[last, last:] - (projected[:, 0] / eigenvalues[above_tol]) @ projected
    )
    return residual[1:] / residual[0] if residual[0] > noise else None
