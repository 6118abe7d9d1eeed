"""Price paths in packed form: one row per path, with its `days` and `prices` as two arrays in day order.

A path is no longer than its horizon, so it always fits in a row, while a symbol may have any number
of paths. Packing once lets joins and shuffles move one row per path instead of one per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    expr,
    size,
    sort_array,
    struct,
    when,
)

from driftline.functions.arrays import count_at_most
from driftline.functions.numeric import is_positive_amount


def pack_paths(
    df: DataFrame, key_cols: Sequence[str], has_repeats: bool = False
) -> DataFrame:
    """Pack `day_no, price` rows into one row per `key_cols`. Set `has_repeats` to deduplicate identical rows."""
    collect_fn = collect_set if has_repeats else collect_list
    points = df.groupBy(*key_cols).agg(
        sort_array(collect_fn(struct("day_no", "price"))).alias("points")
    )
    return points.selectExpr(
        *key_cols, "points.day_no AS days", "points.price AS prices"
    )


def unpack_paths(paths: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode packed paths into one row per day, with `passthrough_cols`, `day_no` and `price`."""
    return paths.selectExpr(
        *passthrough_cols, "inline(arrays_zip(days, prices)) AS (day_no, price)"
    )


def pack_valid_paths(df: DataFrame, id_cols: Sequence[str] = ("path_id",)) -> DataFrame:
    """Deduplicate rows with a finite, positive price and pack them by `symbol` and the path's `id_cols`."""
    return pack_paths(
        df.filter(is_positive_amount("price")), ["symbol", *id_cols], has_repeats=True
    )


def build_historical_paths(closes: DataFrame) -> DataFrame:
    """Pack each symbol's positive closing prices into one path, with days counted from 1970-01-01."""
    valid_closes = closes.filter("close_price > 0")
    return pack_paths(
        valid_closes.selectExpr(
            "symbol", "unix_date(trade_date) AS day_no", "double(close_price) AS price"
        ),
        ["symbol"],
    )


def slice_by_day_range(
    paths: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Slice each path to an inclusive day range; a null bound leaves that end unbounded.

    Paths with no days in the range are kept, with empty arrays.
    """
    bounds = {
        "_before": count_at_most("days", first_day.cast("long") - 1),
        "_through": when(last_day.isNull(), size("days")).otherwise(
            count_at_most("days", last_day)
        ),
    }
    slices = {
        name: expr(f"slice({name}, _before + 1, greatest(_through - _before, 0))")
        for name in ("days", "prices")
    }
    return paths.withColumns(bounds).withColumns(slices).drop(*bounds)
