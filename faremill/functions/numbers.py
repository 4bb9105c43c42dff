"""Rounding, ratios, and order-independent sums."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, format_string, lit, try_divide, when


def doubles(values: Iterable[float]) -> str:
    """Build a SQL array literal of finite doubles, avoiding one ``lit`` call to Spark per value."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def round_binary(value: Column, decimals: int) -> Column:
    """Round the binary value rather than its decimal representation: the double 1.005 gives 1.0."""
    scale = 10**decimals
    return F.round(value * scale) / scale


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent_change(old: Column, new: Column) -> Column:
    """Return the percent change from ``old`` to ``new``, or null if ``old`` is 0."""
    return try_divide(new - old, old) * 100


def format_signed_percent(percent: Column) -> Column:
    """Format a percentage with a sign and one decimal place, such as ``-4.2%``."""
    return when(percent.isNotNull(), format_string("%+.1f%%", percent))


def exact_sum_and_count(amount: str) -> Column:
    """Aggregate an amount into a partial sum and count that can be stored and merged exactly.

    The low-order bits of a floating-point sum depend on row order, enough to change how a mean on
    a half-cent boundary rounds. Whole units and millionths are therefore summed as integers, which
    is several times faster than decimals and cannot overflow below nine trillion rows. Magnitudes
    of a million or more, NaN and infinity are summed separately as doubles, so none is dropped.
    """
    in_range = f"abs({amount}) < 1e6"
    return expr(f"""named_struct(
            'units', sum(IF({in_range}, bigint({amount}), 0L)),
            'micros', sum(IF({in_range}, bigint(rint(({amount} - bigint({amount})) * 1e6)), 0L)),
            'rest', sum(IF({in_range}, 0D, {amount})),
            'n', count({amount}))""")


def merge_sums_and_counts(name: str) -> Column:
    """Merge a column of :func:`exact_sum_and_count` partial aggregates into one."""
    field_exprs = ", ".join(
        f"'{field}', sum({name}.{field})" for field in ("units", "micros", "rest", "n")
    )
    return expr(f"named_struct({field_exprs})")


def tally_sum(name: str) -> Column:
    """Compute the total from a column of :func:`exact_sum_and_count` partial aggregates."""
    return expr(
        f"double(sum({name}.units) + sum({name}.micros) * 0.000001BD) + sum({name}.rest)"
    )


def tally_mean(name: str) -> Column:
    """Compute the mean of non-null amounts from :func:`exact_sum_and_count` partial aggregates."""
    return try_divide(tally_sum(name), expr(f"sum({name}.n)"))
