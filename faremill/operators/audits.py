"""Audits of rows rejected by cleaning and of remaining data issues that distort the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from faremill.columns import ERA, ROUTE_COLUMNS, SOURCE_FILE, quoted, get_record_columns
from faremill.functions import clock, validity
from faremill.functions.file_names import file_month
from faremill.operators import checks, cleaning
from faremill.operators.joins import flag_bloom_matches
from faremill.operators.reports import in_fee_borough
from faremill.settings import DEFAULTS, Settings
from faremill.sources.scratch import materialize


def count_rule_failures(raw: DataFrame) -> DataFrame:
    """Count rows per file and vendor that fail each rule, fail it on a null, or fail only it.

    Rows are pre-aggregated by failure bitmask, so only the counts are exploded into one row per
    rule.
    """
    by_mask = cleaning.with_duration(raw).groupBy(
        SOURCE_FILE,
        col("vendorid").cast("bigint").alias("vendorid"),
        validity.failed_rule_mask().alias("broken"),
        validity.null_rule_mask().alias("undecided"),
    )
    per_rule = by_mask.count().selectExpr(
        "*", _explode_bits_sql(validity.RULE_BITS, "rule_name")
    )
    return per_rule.groupBy(SOURCE_FILE, "vendorid", "rule_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(IF(broken & bit > 0, count, 0)) AS failed"),
        expr("sum(IF(undecided & bit > 0, count, 0)) AS failed_on_null"),
        expr("sum(IF(broken = bit, count, 0)) AS failed_alone"),
    )


def cleaning_sensitivity(
    raw: DataFrame, zones: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the headline metrics with each rule waived in turn, plus a ``none`` baseline.

    Each variant is the valid trips plus the rows that fail only its rule, so all share one scan.
    """
    avg_cols = {
        "avg_fare": "fare_amount",
        "avg_distance": "trip_distance",
        "avg_duration_min": "trip_duration_min",
    }
    trips = cleaning.unfiltered_trips(raw, zones, settings).filter(
        in_fee_borough(settings)
    )
    mask_totals = trips.groupBy(ERA, "broken_rules").agg(
        count("*").alias("trips"),
        *(
            expr(f"sum(double({column})) AS {column}_sum")
            for column in avg_cols.values()
        ),
        *(expr(f"count({column}) AS {column}_count") for column in avg_cols.values()),
    )
    variants_sql = _explode_bits_sql({"none": 0, **validity.RULE_BITS}, "waived_rule")
    variant_totals = mask_totals.selectExpr("*", variants_sql).filter(
        "broken_rules IN (0, bit)"
    )
    return variant_totals.groupBy("waived_rule", ERA).agg(
        F.sum("trips").alias("trips"),
        *(
            expr(f"try_divide(sum({column}_sum), sum({column}_count)) AS {metric}")
            for metric, column in avg_cols.items()
        ),
    )


def find_duplicate_records(raw: DataFrame) -> DataFrame:
    """Return duplicate records with their occurrence count, file count and first file.

    Nearly all records are unique, so their 8-byte hashes are counted first. A Bloom filter of the
    duplicate hashes then drops other rows at the scan. Candidates are grouped by the full record,
    with partial aggregation before the shuffle, which removes hash collisions and false positives.
    """
    record_cols = list(map(quoted, get_record_columns(raw)))
    record_hash = xxhash64(*record_cols)
    duplicate_hashes = (
        raw.groupBy(record_hash.alias("fingerprint")).count().filter("count > 1")
    )
    flagged = flag_bloom_matches(
        raw, record_hash, duplicate_hashes.drop("count"), "_suspect"
    )
    by_record = flagged.filter("_suspect").groupBy(*record_cols)
    return by_record.agg(
        count("*").alias("copies"),
        size(collect_set(SOURCE_FILE)).cast("bigint").alias("file_count"),
        F.min(SOURCE_FILE).alias("first_file"),
    ).filter("copies > 1")


def count_trips_by_month_offset(
    silver: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each file's trips by the offset of the pickup month from the month in the file name."""
    counts = silver.groupBy(SOURCE_FILE, "pickup_month", ERA).count()
    dated = counts.withColumn("named", file_month(SOURCE_FILE).cast("timestamp_ntz"))
    month_offset = (
        "(year(pickup_month) - year(named)) * 12 + month(pickup_month) - month(named)"
    )
    era_mismatch = isnotnull("named") & (
        dated[ERA] != clock.get_era(dated.named, settings.fee_start)
    )
    offset_counts = dated.groupBy(
        SOURCE_FILE, expr(month_offset).alias("months_off")
    ).agg(
        F.sum("count").alias("trips"),
        F.sum(when(era_mismatch, col("count")).otherwise(0)).alias("other_era_trips"),
    )
    return offset_counts.selectExpr(
        SOURCE_FILE,
        "months_off",
        "trips",
        f"trips / sum(trips) OVER (PARTITION BY {SOURCE_FILE}) AS share_of_file",
        "other_era_trips",
    )


def find_unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff location IDs that do not resolve to a borough, with the reason."""
    trip_ends = trips.unpivot(
        "pickup_datetime",
        [col(f"{end}_location_id").alias(end) for end in cleaning.TRIP_ENDS],
        "trip_end",
        "location_id",
    )
    location_stats = materialize(
        trip_ends.groupBy("trip_end", "location_id").agg(
            count("*").alias("trips"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    trip_totals = location_stats.groupBy("trip_end").agg(
        F.sum("trips").alias("all_trips")
    )
    joined = location_stats.join(zones, expr("location_id = locationid"), "left")
    unmatched = joined.filter("borough IS NULL").join(trip_totals, "trip_end")
    return unmatched.selectExpr(
        "trip_end",
        "location_id",
        """CASE WHEN location_id IS NULL THEN 'null_id'
                WHEN locationid IS NULL THEN 'not_listed'
                ELSE 'no_borough' END AS reason""",
        "trips",
        "trips / all_trips AS share_of_trips",
        "first_pickup",
        "last_pickup",
    )


def voided_revenue(
    silver: DataFrame, raw: DataFrame, zones: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the trips and revenue voided by reversal records, per era and borough.

    A reversal has a trip's vendor, timestamps and locations with the total negated. Instead of
    joining them, one aggregation counts trips and reversals per key; the smaller count is the
    number voided. Trips that miss a Bloom filter of the reversals get a null key, so partial
    aggregation combines them before the shuffle.
    """
    group_cols = [ERA, "pickup_borough"]
    key = struct(
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
        "total_amount",
    )
    negative_trips = cleaning.unfiltered_trips(
        raw.filter("total_amount < 0"), zones, settings
    )
    negated = negative_trips.withColumn("total_amount", -col("total_amount"))
    reversals = materialize(negated.select(*group_cols, key.alias("key")))

    reversal_hashes = reversals.select(xxhash64("key").alias("fingerprint"))
    trips = flag_bloom_matches(
        silver, xxhash64(key), reversal_hashes, "_suspect"
    ).select(
        *group_cols,
        when(col("_suspect"), key).alias("key"),
        col("total_amount").alias("paid"),
    )
    combined = trips.unionByName(reversals, allowMissingColumns=True)
    counts = combined.groupBy(*group_cols, "key").agg(
        count("paid").alias("trips"),
        F.sum("paid").alias("revenue"),
        expr("least(count(paid), count_if(paid IS NULL)) AS voided"),
    )
    grouped = counts.filter("trips > 0").groupBy(group_cols)
    return grouped.agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("gross_revenue"),
        F.sum("voided").alias("voided_trips"),
        expr("sum(IF(voided > 0, voided * key.total_amount, 0)) AS voided_revenue"),
    )


def zone_revision_effect(
    raw: DataFrame,
    old_zones: DataFrame,
    new_zones: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare trips and revenue per pickup borough under the current and revised zone lookups.

    ``reconciles`` indicates whether Silver would still pass its row-count check, since duplicate
    IDs in the revision fan out the join. Both lookups are joined to route totals instead of trips.
    """
    routes = cleaning.clean_trips(raw, settings).groupBy(*ROUTE_COLUMNS)
    routes = materialize(
        routes.agg(count("*").alias("n"), F.sum("total_amount").alias("paid"))
    )
    old_routes = cleaning.with_zones(routes, old_zones).withColumn(
        "revised", lit(False)
    )
    new_routes = cleaning.with_zones(routes, new_zones).withColumn("revised", lit(True))
    reconciles = checks.row_counts_reconcile(
        new_routes.selectExpr("coalesce(sum(n), 0) AS silver_rows"), raw, settings
    )
    by_borough = old_routes.unionByName(new_routes).groupBy("pickup_borough")
    return by_borough.agg(
        expr("sum(IF(revised, 0, n)) AS old_trips"),
        expr("sum(IF(revised, n, 0)) AS new_trips"),
        expr("sum(IF(revised, 0, paid)) AS old_revenue"),
        expr("sum(IF(revised, paid, 0)) AS new_revenue"),
        lit(reconciles).alias("reconciles"),
    )


def _explode_bits_sql(bits: dict[str, int], label_col: str) -> str:
    entries = ", ".join(f"'{label}', {bit}" for label, bit in bits.items())
    return f"explode(map({entries})) AS ({label_col}, bit)"
