"""Column expressions for matching and parsing raw file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, right, substring, when

FILE_SUFFIX = ".parquet"


def is_monthly_file(file_col: str, prefix: str) -> Column:
    """Check whether the file name matches ``<prefix>*.parquet`` (case- and whitespace-sensitive)."""
    return col(file_col).startswith(prefix) & col(file_col).endswith(FILE_SUFFIX)


def file_month(file_col: str) -> Column:
    """Parse a ``YYYY-MM.parquet`` suffix into the first day of that month; null if there is no match."""
    suffix = right(file_col, lit(len("YYYY-MM" + FILE_SUFFIX)))
    is_month = suffix.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\.parquet")
    return when(is_month, substring(suffix, 1, 7).cast("date"))
