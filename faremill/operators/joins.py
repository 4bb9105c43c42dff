"""Join helpers that avoid shuffling the large side, using size-checked broadcasts and filters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
)

from faremill.columns import ERA, quoted
from faremill.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
# Skip the job that measures uncompressed size for files this many times smaller than the limit.
MAX_COMPRESSION_RATIO = 100
MAX_LISTED_KEYS = 200
# Maximum number of 64-bit words (one per row) in a Bloom filter, and the bits a key sets in one word.
BLOOM_FILTER_WORDS = 2**21
BITS_PER_KEY = 3


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a flat, materialized table if it fits :data:`MAX_BROADCAST_BYTES`.

    Larger tables get no hint and fall back to a shuffle join, where adaptive query execution splits
    skewed partitions.
    """
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def fits_broadcast(materialized_df: DataFrame, share: float = 1.0) -> bool:
    """Check whether a flat, materialized table fits in ``share`` of :data:`MAX_BROADCAST_BYTES`."""
    max_bytes = MAX_BROADCAST_BYTES * share
    disk_bytes = int(
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if disk_bytes > max_bytes:
        return False
    return (
        disk_bytes * MAX_COMPRESSION_RATIO <= max_bytes
        or _estimate_uncompressed_bytes(materialized_df) <= max_bytes
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join so that its actual size determines the join strategy.

    Adaptive query execution alone would shuffle the large side before that size is known.
    """
    return broadcast_if_small(materialize(lookup))


def build_pushdown_filter(lookup: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that skips rows an equi-join with ``lookup`` would drop.

    Returns an IN filter on the lookup's keys, or a literal true above :data:`MAX_LISTED_KEYS` keys.
    """
    keys = [row[0] for row in lookup.select(key).take(MAX_LISTED_KEYS + 1)]
    return col(key).isin(keys) if len(keys) <= MAX_LISTED_KEYS else lit(True)


def flag_bloom_matches(
    rows: DataFrame, fingerprint: Column, fingerprints: DataFrame, name: str
) -> DataFrame:
    """Flag rows whose 64-bit hash may be in the single-column ``fingerprints`` DataFrame.

    Uses a broadcast Bloom filter of bounded size, so ``rows`` is never shuffled. There are no false
    negatives. The false positive rate is about 1% at ten million fingerprints and approaches 100%
    beyond a hundred million.
    """

    def get_word_index(hash_col: Column) -> Column:
        return pmod(hash_col, lit(BLOOM_FILTER_WORDS))

    def build_bitmask(hash_col: Column) -> Column:
        positions = (
            shiftright(hash_col, 58 - 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
        )
        masks = (
            call_function("shiftleft", expr("1L"), position.cast("int"))
            for position in positions
        )
        return reduce(lambda a, b: a.bitwiseOR(b), masks)

    by_word = fingerprints.groupBy(get_word_index(fingerprints[0]).alias("_word"))
    bloom_filter = broadcast(
        materialize(by_word.agg(bit_or(build_bitmask(fingerprints[0])).alias("_bits")))
    )
    row_hash = col("_fingerprint")
    joined = rows.withColumn("_fingerprint", fingerprint).join(
        bloom_filter, get_word_index(row_hash) == col("_word"), "left"
    )
    all_bits_set = (
        col("_bits")
        .bitwiseAND(build_bitmask(row_hash))
        .eqNullSafe(build_bitmask(row_hash))
    )
    return joined.withColumn(name, all_bits_set).drop("_fingerprint", "_word", "_bits")


def join_by_era(rows: DataFrame, era_totals: DataFrame) -> DataFrame:
    """Broadcast join a per-era aggregate, which has at most two rows and so needs no size check."""
    return rows.join(broadcast(era_totals), ERA)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping only the left side's keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    fixed_row_bytes = 8 * (len(df.columns) + 2)
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    length_terms = "".join(
        f" + coalesce(octet_length({quoted(name)}), 0)" for name in variable_width_cols
    )
    return df.selectExpr(f"coalesce(sum({fixed_row_bytes}L{length_terms}), 0)").first()[
        0
    ]
