"""Late-arriving and reissued files. A delivery is identified by file name and ``delivered_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from faremill.columns import DELIVERED_AT, SOURCE_FILE, quoted, get_record_columns
from faremill.functions.file_names import is_monthly_file
from faremill.functions.numbers import share
from faremill.functions.validity import is_valid
from faremill.operators.cleaning import with_duration
from faremill.operators.joins import materialize_lookup, build_pushdown_filter
from faremill.settings import DEFAULTS, Settings
from faremill.sources.parquet import union_with_type_widening

DELIVERY_KEY = [SOURCE_FILE, DELIVERED_AT]


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery timestamp for each file name."""
    return deliveries.groupBy(SOURCE_FILE).agg(F.max(DELIVERED_AT).alias(DELIVERED_AT))


def get_delivery_rows(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rows of the deliveries listed in ``versions``."""
    matched = deliveries.join(versions, DELIVERY_KEY, "left_semi")
    return matched.select(*map(quoted, deliveries.columns))


def apply_deliveries(
    raw: DataFrame, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each monthly file's latest delivery into ``raw``, replacing all rows of that file."""
    monthly = deliveries.filter(is_monthly_file(SOURCE_FILE, settings.file_prefix))
    latest = materialize_lookup(get_latest_versions(monthly))
    return union_with_type_widening(
        [get_delivery_rows(monthly, latest), raw.join(latest, SOURCE_FILE, "left_anti")]
    )


def find_changed_records(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return records whose occurrence count differs between a file and its latest reissue.

    Trips have no primary key, so an update appears as a delete and an insert. Only the rows of
    reissued files are read in full, and they are shuffled once.
    """
    existing_files = raw.select(SOURCE_FILE).distinct()
    reissued = materialize_lookup(
        get_latest_versions(deliveries).join(existing_files, SOURCE_FILE)
    )
    file_filter = build_pushdown_filter(reissued, SOURCE_FILE)
    new_rows = get_delivery_rows(deliveries.filter(file_filter), reissued)
    old_rows = raw.filter(file_filter).join(reissued, SOURCE_FILE, "left_semi")
    combined = union_with_type_widening(
        [
            new_rows.withColumn("_is_new", lit(True)),
            old_rows.withColumn("_is_new", lit(False)),
        ]
    )
    record_cols = map(quoted, get_record_columns(combined.drop("_is_new")))
    counts = combined.groupBy(col(SOURCE_FILE).alias("source_file"), *record_cols).agg(
        expr("count_if(NOT _is_new) AS old_copies"),
        expr("count_if(_is_new) AS new_copies"),
    )
    return counts.filter("old_copies != new_copies")


def compute_cleaning_metrics(
    raw: DataFrame, zones: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's share of rows removed by cleaning and of valid rows with no borough.

    A refresh applies thresholds to these two rates.
    """
    return with_cleaning_rates(
        compute_cleaning_counts(raw, get_resolved_locations(zones), keys)
    )


def get_resolved_locations(zones: DataFrame) -> DataFrame:
    """Return a materialized lookup of the distinct location IDs that have a borough."""
    return materialize_lookup(
        zones.filter("borough IS NOT NULL").select("locationid").distinct()
    )


def compute_cleaning_counts(
    raw: DataFrame, resolved_ids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count raw rows, valid rows and valid rows with an unmatched pickup location, per group."""
    flagged = with_duration(raw).withColumn("valid", is_valid())
    joined = flagged.join(resolved_ids, expr("pulocationid = locationid"), "left")
    return joined.groupBy(*keys).agg(
        expr("count(*) AS raw_rows"),
        expr("count_if(valid) AS valid_rows"),
        expr("count_if(valid AND locationid IS NULL) AS unmatched"),
    )


def merge_cleaning_counts(
    counts: DataFrame, prior_metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``counts`` to the counts underlying a prior :func:`compute_cleaning_metrics` result."""
    unmatched = expr("bigint(rint(unmatched_share * valid_rows))")
    prior_counts = prior_metrics.withColumn("unmatched", unmatched).select(
        counts.columns
    )
    sum_exprs = (F.sum(name).alias(name) for name in counts.columns if name not in keys)
    return (
        union_with_type_widening([counts, prior_counts]).groupBy(*keys).agg(*sum_exprs)
    )


def with_cleaning_rates(counts: DataFrame) -> DataFrame:
    """Derive the removed and unmatched shares from a :func:`compute_cleaning_counts` result."""
    rate_cols = {
        "removed_share": share(expr("raw_rows - valid_rows"), "raw_rows"),
        "unmatched_share": share("unmatched", "valid_rows"),
    }
    return counts.withColumns(rate_cols).drop("unmatched")


def quality_status(settings: Settings, fail_status: str, pass_status: str) -> Column:
    """Classify a :func:`compute_cleaning_metrics` row. A high unmatched share is a ``warning``."""
    return (
        when(col("removed_share") > settings.max_removed_share, fail_status)
        .when(col("unmatched_share") > settings.max_unmatched_share, "warning")
        .otherwise(pass_status)
    )


def evaluate_quality_gate(
    deliveries: DataFrame, zones: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each delivery separately, so that overall totals cannot mask a bad month.

    ``to_load`` marks each file's latest delivery that is neither ``ignored`` nor ``blocked``.
    """
    is_monthly = is_monthly_file(SOURCE_FILE, settings.file_prefix)
    status = when(is_monthly, quality_status(settings, "blocked", "passed")).otherwise(
        "ignored"
    )
    evaluated = compute_cleaning_metrics(deliveries, zones, DELIVERY_KEY).withColumn(
        "verdict", status
    )
    accepted_ts = when(col("verdict").isin("passed", "warning"), col(DELIVERED_AT))
    latest_accepted_ts = F.max(accepted_ts).over(Window.partitionBy(SOURCE_FILE))
    flagged = evaluated.withColumn(
        "to_load", latest_accepted_ts.eqNullSafe(col(DELIVERED_AT))
    )
    return flagged.withColumnRenamed(SOURCE_FILE, "source_file")


def get_accepted_rows(deliveries: DataFrame, gate_results: DataFrame) -> DataFrame:
    """Return the rows of the deliveries that :func:`evaluate_quality_gate` marked for loading."""
    versions = gate_results.filter("to_load").selectExpr(
        f"source_file AS {SOURCE_FILE}", DELIVERED_AT
    )
    return get_delivery_rows(deliveries, materialize_lookup(versions))
