"""Small numeric expressions shared by the operators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, try_sum, when


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null, preserving the column type."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def is_positive_amount(col_name: str) -> Column:
    """Check that the column is finite and positive. Spark orders NaN above infinity, so NaN also fails."""
    value = col(col_name)
    return (value > 0) & (value < math.inf)


def floor_shares(amount: Column) -> Column:
    """Round down and return a double. Spark's `floor` saturates at 2^63; doubles >= 2^52 are already integers."""
    return when(F.abs(amount) < 2.0**52, floor(amount).cast("double")).otherwise(amount)


def share_count(shares: Column) -> Column:
    """Cast whole shares to bigint, or null on overflow. For output only, never for monetary calculations."""
    return when(F.abs(shares) < 2.0**63, shares.try_cast("long"))


def total_share_count(shares: Column) -> Column:
    """Aggregate non-negative share counts into an exact sum, or null on overflow."""
    return when(F.max(shares) < 2.0**63, try_sum(share_count(shares)))


def percent_change(start: Column, end: Column) -> Column:
    """Return the percentage change from `start` to `end`."""
    return (end - start) * 100 / start


def nearest_rank(count: Column, percent: int) -> Column:
    """Return the 1-based rank of a percentile among `count` sorted values, without interpolation."""
    return ceil(count.cast("long") * percent / 100)
