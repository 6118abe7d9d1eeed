"""Normalization of user-entered ticker symbols."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    split,
    transform,
    trim,
    upper,
)


def clean_symbol(symbol: Column | str) -> Column:
    """Trim spaces from the symbol and convert it to uppercase."""
    return upper(trim(symbol))


def parse_symbol_list(text: Column | str) -> Column:
    """Parse a comma-separated list into an array of distinct, non-blank, normalized symbols in first-seen order."""
    return array_distinct(array_remove(transform(split(text, ","), clean_symbol), ""))
