"""Synthetic control estimate of the fee borough's counterfactual daily trips.

Following Abadie, Diamond and Hainmueller (2010), the borough is approximated by a weighted mean of
untreated *donor* series. The weights are non-negative, sum to 1 and are fitted on the pre-fee
period, then applied to the post-fee period. Each donor is much smaller than the borough, so donors
are scaled to the borough's pre-fee mean.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    lower,
    sequence,
    to_date,
    trim,
    when,
)

from faremill.columns import ERA
from faremill.functions.clock import get_era, picked_up_between, year_before
from faremill.operators.ranks import top_k
from faremill.operators.reports import in_fee_borough
from faremill.session import create_small_df
from faremill.settings import DEFAULTS, Settings
from faremill.sources.scratch import materialize

TARGET = "target"
PRIOR_YEAR = "prior year"
OTHER_LOCATIONS = "other locations"
SOLVER_STEPS = 1000


@dataclass(frozen=True)
class SyntheticControl:
    """A fitted synthetic control model.

    Attributes:
        panel: The ``trips`` of each ``series`` on each ``pickup_date``.
        donors: One row per ``donor`` with its ``weight``, its pre-fee total (``trips_before``) and
            the ``scale`` factor that matches it to the borough's volume.
        settings: The settings that define the study period of the fit.
    """

    panel: DataFrame
    donors: DataFrame
    settings: Settings

    def daily_gaps(self) -> DataFrame:
        """Return actual and synthetic trip counts for every day of the study period.

        ``gap_trips`` is the fit residual before the fee and the estimated effect from then on.
        ``cumulative_gap`` is its running total within each era. If there are no donors, both
        columns and ``synthetic_trips`` are null.
        """
        first_day = self.settings.study_start
        last_day = self.settings.study_end - timedelta(days=1)
        date_spine = self.panel.sparkSession.range(1).select(
            explode(sequence(lit(first_day), lit(last_day))).alias("pickup_date")
        )
        weighted = self.panel.join(self.donors, expr("series = donor"), "left")
        fill_value = "NULL" if self.donors.isEmpty() else "0"
        era = get_era(col("pickup_date").cast("timestamp_ntz"), self.settings.fee_start)
        by_day = date_spine.join(weighted, "pickup_date", "left").groupBy(
            "pickup_date", era.alias(ERA)
        )
        gaps = by_day.agg(
            expr(f"sum(IF(series = '{TARGET}', trips, 0)) AS actual_trips"),
            expr(
                f"coalesce(sum(trips * scale * weight), {fill_value}) AS synthetic_trips"
            ),
        ).withColumn("gap_trips", expr("actual_trips - synthetic_trips"))
        cumulative_window = Window.partitionBy(ERA).orderBy("pickup_date")
        return gaps.withColumn(
            "cumulative_gap", F.sum("gap_trips").over(cumulative_window)
        )


def fit_synthetic_control(
    silver: DataFrame, settings: Settings = DEFAULTS, separate_locations: int = 20
) -> SyntheticControl:
    """Fit the model on Silver data covering the study period and the same months a year earlier.

    Donors are the borough's own series lagged by 52 weeks, and trips that start and end outside it.
    The top ``separate_locations`` pickup locations are individual donors. The rest are too sparse
    to use individually and are pooled, which bounds the panel size without dropping trips.
    """
    panel = materialize(_build_panel(silver, settings, separate_locations))
    pre_fee_pdf = panel.where(col("pickup_date") < settings.fee_start).toPandas()
    wide_pdf = pre_fee_pdf.pivot(
        index="pickup_date", columns="series", values="trips"
    ).fillna(0)
    rows = []
    if TARGET in wide_pdf and len(wide_pdf.columns) > 1:
        target = wide_pdf.pop(TARGET).to_numpy(float)
        totals = wide_pdf.sum()
        scales = target.sum() / totals
        weights = simplex_least_squares((wide_pdf * scales).to_numpy(float), target)
        rows = zip(wide_pdf.columns, weights, totals.astype(int), scales, strict=True)
    schema = "donor string, weight double, trips_before bigint, scale double"
    return SyntheticControl(
        panel, create_small_df(silver.sparkSession, rows, schema), settings
    )


def simplex_least_squares(donors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to 1 and minimize ``||donors @ weights - target||``.

    Uses Wolfe's method: add the donor with the smallest gradient to the active set, solve exactly
    on that set, and drop donors whose weights would become negative. It terminates in finitely many
    steps, even for collinear donors. Raises ``RuntimeError`` if rounding prevents convergence.
    """
    residuals = donors - target[:, None]
    weights = np.eye(residuals.shape[1])[np.square(residuals).sum(axis=0).argmin()]
    for _ in range(SOLVER_STEPS):
        gradient = residuals.T @ (residuals @ weights)
        if gradient @ weights - gradient.min() <= 1e-12 * np.square(residuals).sum():
            return weights
        active = np.union1d(np.flatnonzero(weights), gradient.argmin())
        while (candidate := _affine_least_squares(residuals[:, active])).min() < 0:
            negative_idx = active[candidate < 0]
            negative_weights = candidate[candidate < 0]
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - negative_weights
            )
            weights[active] += step_sizes.min() * (candidate - weights[active])
            weights[negative_idx[step_sizes.argmin()]] = 0
            active = active[active != negative_idx[step_sizes.argmin()]]
        weights[active] = candidate
    raise RuntimeError(f"the donor weights did not settle within {SOLVER_STEPS} steps")


def _affine_least_squares(residuals: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize ``||residuals @ weights||``."""
    free_weights = np.linalg.lstsq(
        residuals[:, 1:] - residuals[:, :1], -residuals[:, 0]
    )[0]
    return np.append(1 - free_weights.sum(), free_weights)


def _build_panel(
    silver: DataFrame, settings: Settings, separate_locations: int
) -> DataFrame:
    def outside_fee_borough(borough_col: str) -> Column:
        # Exclude case/whitespace variants and null boroughs, which may be inside the fee area.
        return lower(trim(borough_col)) != settings.fee_borough.lower()

    start = settings.study_start
    end = settings.study_end
    treated = in_fee_borough(settings)
    untreated = outside_fee_borough("pickup_borough") & outside_fee_borough(
        "dropoff_borough"
    )
    trips = silver.where(
        picked_up_between(year_before(start), end) & (treated | untreated)
    )
    daily = materialize(
        trips.groupBy(
            to_date("pickup_datetime").alias("pickup_date"),
            when(~treated, col("pickup_location_id")).alias("location"),
        ).agg(count("*").alias("trips"))
    )

    day = col("pickup_date")
    target = daily.where("location IS NULL")
    controls = daily.where("location IS NOT NULL")
    by_location = controls.where((day >= start) & (day < settings.fee_start)).groupBy(
        "location"
    )
    busiest = top_k(
        by_location.agg(F.sum("trips").alias("n")),
        "n",
        ["location"],
        separate_locations,
    )
    labels = busiest.selectExpr("location", "concat('location ', location) AS series")
    locations = controls.join(broadcast(labels), "location", "left").fillna(
        OTHER_LOCATIONS
    )

    # A 52-week lag aligns weekdays but is shorter than a year, so the final days use 53 weeks.
    prior_end = year_before(end)
    in_last_week = day >= prior_end - timedelta(weeks=1)
    lags = when(in_last_week, lit([364, 371])).otherwise(lit([364]))
    prior_year = target.where(day < prior_end).withColumn("lag", explode(lags))
    prior_year = prior_year.withColumn("pickup_date", date_add(day, "lag")).drop("lag")

    series = (
        target.withColumn("series", lit(TARGET))
        .unionByName(prior_year.withColumn("series", lit(PRIOR_YEAR)))
        .unionByName(locations)
    )
    study_series = series.where((day >= start) & (day < end))
    return study_series.groupBy("series", "pickup_date").agg(
        F.sum("trips").alias("trips")
    )
