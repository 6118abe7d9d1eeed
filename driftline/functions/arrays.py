"""Expressions over array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, element_at, expr, get, lit, size, when

from driftline.functions.numeric import nearest_rank

_BINARY_SEARCH_STEPS = "array({})".format(
    ", ".join(str(1 << bit) for bit in range(29, -1, -1))
)


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def sorted_percentile(sorted_array: Column | str, percent: int) -> Column:
    """Return the nearest-rank percentile of a non-empty array sorted in ascending order."""
    return element_at(
        sorted_array, nearest_rank(size(sorted_array), percent).cast("int")
    )


def count_at_most(sorted_array: str, upper_bound: Column) -> Column:
    """Count the elements <= `upper_bound` using binary search. The array must be sorted in ascending order."""

    def search_step(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= upper_bound, count + step
        ).otherwise(count)

    return aggregate(expr(_BINARY_SEARCH_STEPS), lit(0), search_step)
