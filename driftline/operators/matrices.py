"""Scenarios in matrix form: one row per day with one value per path, as an array or as `c_N` columns."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    product,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from driftline.functions.distributions import Quantile, probability_or_null
from driftline.operators.simulation import growth_factor, with_growth_factor
from driftline.operators.skew import salted_join, repartition_for_compute

MATRIX_ROW_KEY = ("matrix_id", "day_no")

_PATH_COLUMN = re.compile(r"c_([0-9]+)")


def deduplicate_draws(draws: DataFrame) -> DataFrame:
    """Deduplicate redelivered draw rows by matrix and day."""
    return draws.dropDuplicates(list(MATRIX_ROW_KEY))


def with_models(draws: DataFrame, models: DataFrame) -> DataFrame:
    """Inner-join deduplicated matrix rows to their symbol's model, adding `drift`, `stddev` and `last_close`."""
    lookup = models.select("symbol", "drift", "stddev", "last_close")
    return salted_join(
        deduplicate_draws(draws), lookup, ["symbol"], "matrix_id, day_no", demand=draws
    )


def explode_to_cells(df: DataFrame, array_col: str, value_col: str) -> DataFrame:
    """Explode `array_col` into rows of `path_no` (1-based), `n_paths` and `value_col`, keeping null elements."""
    return (
        df.withColumn("n_paths", size(array_col))
        .selectExpr("*", f"posexplode({array_col}) AS (path_no, {value_col})")
        .withColumn("path_no", expr("path_no + 1"))
        .drop(array_col)
    )


def collect_to_arrays(
    cells: DataFrame,
    value_col: str,
    array_col: str,
    key_cols: Sequence[str] = (*MATRIX_ROW_KEY, "symbol"),
) -> DataFrame:
    """Collect values in path order per `key_cols`, which identify a matrix and day. Inverse of `explode_to_cells`."""
    ordered_values = expr(
        f"sort_array(collect_list(struct(path_no, {value_col}))).{value_col} AS {array_col}"
    )
    return cells.groupBy(*key_cols).agg(ordered_values)


def factor_matrices(df: DataFrame, quantile: Quantile | None = None) -> DataFrame:
    """Convert the `draws` of `with_models` rows to growth `factors`. Rows without any draws are dropped."""
    cells = explode_to_cells(repartition_for_compute(df, *MATRIX_ROW_KEY), "draws", "u")
    return collect_to_arrays(with_growth_factor(cells, quantile), "factor", "factors")


def price_matrices(
    draws: DataFrame, models: DataFrame, quantile: Quantile | None = None
) -> DataFrame:
    """Compound each draw matrix whose symbol has a model into `prices`, as wide as its longest `draws` array.

    Prices start at the last close, and each row's factors produce the next row's prices. A missing factor makes
    all later prices on that path null. Paths are compounded separately, so a matrix may be any size.
    """
    matrix_key = ("matrix_id", "symbol")
    widths = (
        draws.groupBy(*matrix_key)
        .agg(expr("max(size(draws)) AS width"))
        .filter("width > 0")
    )
    cells = (
        salted_join(
            with_models(draws, models), widths, matrix_key, "day_no", demand=draws
        )
        .withColumn("path_no", expr("explode(sequence(1, width))"))
        .withColumn("u", expr("get(draws, path_no - 1)"))
    )
    path_window = Window.partitionBy(*matrix_key, "path_no").orderBy("day_no")
    running_window = path_window.rowsBetween(Window.unboundedPreceding, 0)
    step = when(row_number().over(path_window) == 1, col("last_close")).otherwise(
        lag("factor").over(path_window)
    )
    has_all_steps = bool_and(isnotnull("step")).over(running_window)
    prices = (
        with_growth_factor(
            repartition_for_compute(cells.drop("draws"), "matrix_id", "path_no"),
            quantile,
        )
        .withColumn("step", step)
        .withColumn("price", when(has_all_steps, product("step").over(running_window)))
    )
    return collect_to_arrays(prices, "price", "prices")


def compute_factors_by_distribution(
    df: DataFrame, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute the `shock` and growth `factor` for each draw of `with_models` rows under each named distribution."""
    u = probability_or_null()
    shocks = [
        struct(
            lit(name).alias("distribution"),
            when(u.isNotNull(), quantile(u)).alias("shock"),
        )
        for name, quantile in quantiles.items()
    ]
    cells = explode_to_cells(df, "draws", "u").withColumn("shocks", array(*shocks))
    return cells.selectExpr("*", "inline_outer(shocks)").withColumn(
        "factor", growth_factor(col("shock"))
    )


def array_to_columns(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """Replace `array_col` with columns `c_1` to `c_<width>`, padding shorter arrays with nulls."""
    columns = [f"get({array_col}, {index}) AS c_{index + 1}" for index in range(width)]
    return df.selectExpr("*", *columns).drop(array_col)


def to_sheets(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """Like `array_to_columns`, but split long arrays across rows to keep every path; `c_1` is path `first_path_no`."""
    sheets = df.withColumn(
        "first_path_no", explode(sequence(lit(1), size(array_col), lit(width)))
    )
    return array_to_columns(
        sheets.withColumn(array_col, F.slice(array_col, col("first_path_no"), width)),
        array_col,
        width,
    )


def unpivot_sheets(sheets: DataFrame) -> DataFrame:
    """Unpivot the `c_N` columns of `array_to_columns` into `path_no` and `price` rows, dropping null prices."""
    path_cols = {
        name: match[1]
        for name in sheets.columns
        if (match := _PATH_COLUMN.fullmatch(name))
    }
    if not path_cols:
        raise ValueError(f"no c_N column among {sheets.columns}")
    id_cols = [name for name in sheets.columns if name not in path_cols]
    stack_args = ", ".join(f"{path_no}, {name}" for name, path_no in path_cols.items())
    stacked = sheets.selectExpr(
        *id_cols, f"stack({len(path_cols)}, {stack_args}) AS (path_no, price)"
    )
    return stacked.filter("price IS NOT NULL")
