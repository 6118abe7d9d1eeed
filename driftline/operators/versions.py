"""Deduplication of versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the row with the greatest `order_cols`. Nulls sort lowest.

    Uses an aggregate instead of a window so that partial aggregation deduplicates within each task
    before the shuffle, no matter how many duplicates a key has.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max(
        struct(*order_cols, *(name for name in value_cols if name not in order_cols))
    ).alias("latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, *(f"latest.{name}" for name in value_cols))
    )
