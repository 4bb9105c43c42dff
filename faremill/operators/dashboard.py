"""Format reports for dashboard display. Every input has at most a few dozen rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct, when

from faremill.columns import ERA, ERAS
from faremill.functions.numbers import percent_change, format_signed_percent
from faremill.operators.reports import REPORTS, ROUTES_REPORT

# Column name -> display label in the routes report.
ROUTE_LABELS = {
    "pickup_zone": "From",
    "dropoff_zone": "To",
    "trips": "Trips",
    "avg_fare": "Avg fare ($)",
}
# Headline metric -> whether percent change is meaningful (the fee has a zero baseline).
HEADLINE_METRICS = {
    "trips": True,
    "avg_fare": True,
    "avg_duration_min": True,
    "avg_congestion_fee": False,
}


def sort_report(name: str, report: DataFrame) -> DataFrame:
    """Sort a report in display order, without relying on the stored row order."""
    return report.orderBy(REPORTS[name].order())


def format_for_display(name: str, report: DataFrame) -> DataFrame:
    """Sort a report, add a 1-based ``row_no`` and rename columns to their display labels."""
    row_number = F.row_number().over(Window.orderBy(REPORTS[name].order()))
    numbered = report.select(row_number.alias("row_no"), "*").orderBy("row_no")
    return numbered.withColumnsRenamed(_get_display_labels(name))


def list_report_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union formatted reports into one DataFrame of row numbers, labels and trip counts."""

    def project_rows(name: str, report: DataFrame) -> DataFrame:
        display_names = _get_display_labels(name)
        labels = [
            *(report[display_names.get(key, key)] for key in REPORTS[name].keys),
            lit(None),
        ]
        return report.select(
            lit(name).alias("table_name"),
            "row_no",
            labels[0].cast("string").alias("label_1"),
            labels[1].cast("string").alias("label_2"),
            report[display_names.get("trips", "trips")].alias("trips"),
        )

    return reduce(
        DataFrame.union,
        (project_rows(name, report) for name, report in reports.items()),
    )


def compare_eras(impact: DataFrame) -> DataFrame:
    """Return the published before and after values of each headline metric, with percent change.

    Always returns four rows. Values for a missing era are null.
    """
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            *(
                expr(f"max(IF({ERA} = '{era}', double({metric}), NULL)) AS {era}_value")
                for era in ERAS
            ),
            lit(comparable).alias("comparable"),
        )
        for metric, comparable in HEADLINE_METRICS.items()
    ]
    metrics = impact.agg(array(metric_structs).alias("rows")).select(inline("rows"))
    change = when(
        metrics.comparable, percent_change(metrics.before_value, metrics.after_value)
    )
    change_cols = {"pct_change": change, "change_text": format_signed_percent(change)}
    return metrics.withColumns(change_cols).drop("comparable")


def _get_display_labels(name: str) -> dict[str, str]:
    return ROUTE_LABELS if name == ROUTES_REPORT else {}
