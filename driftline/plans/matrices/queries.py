"""Compute factors and prices from the `random_draws` matrices, and unpivot wide sheets into long-format paths."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from driftline.functions.distributions import (
    Quantile,
    laplace_quantile,
    logistic_quantile,
    with_shock,
)
from driftline.operators import matrices
from driftline.plans import inputs
from driftline.sources.catalog import read_sheets, read_table
from driftline.sources.warehouse import Warehouse

HEAVY_TAILED_QUANTILES = MappingProxyType(
    {"logistic": logistic_quantile, "laplace": laplace_quantile}
)

_CELL_KEY = (*matrices.MATRIX_ROW_KEY, "path_no")


def normal_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input probability `u` with its standard normal quantile `z`, which is null where undefined."""
    cells = matrices.explode_to_cells(
        matrices.deduplicate_draws(read_table(spark, data_dir, "random_draws")),
        "draws",
        "u",
    )
    return with_shock(cells).selectExpr(*_CELL_KEY, "u", "shock AS z")


def factor_arrays(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute daily growth factors from the input draws, write `factor_matrices` and return one row per cell."""
    factors = matrices.factor_matrices(_load_draws_with_models(spark, data_dir))
    published = Warehouse(spark, out_dir).publish("factor_matrices", factors)
    return matrices.explode_to_cells(published, "factors", "factor").select(
        *_CELL_KEY, "symbol", "n_paths", "factor"
    )


def price_arrays(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute compounded prices from the input draws, write `price_matrices` and return one row per cell."""
    prices = _build_price_matrices(spark, data_dir)
    published = Warehouse(spark, out_dir).publish("price_matrices", prices)
    return matrices.explode_to_cells(published, "prices", "price").select(
        *_CELL_KEY, "symbol", "n_paths", "price"
    )


def paths_wide(spark: SparkSession, data_dir: str, *, width: int = 10) -> DataFrame:
    """Return the price matrices with one column for each of the first `width` paths, for charts and spreadsheets."""
    prices = _build_price_matrices(spark, data_dir)
    return matrices.array_to_columns(
        prices.withColumn("n_paths", size("prices")), "prices", width
    )


def custom_distribution_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    quantiles: Mapping[str, Quantile] = HEAVY_TAILED_QUANTILES
) -> DataFrame:
    """Compute shocks and growth factors per distribution. `quantiles` maps each name to its quantile function."""
    factors = matrices.compute_factors_by_distribution(
        _load_draws_with_models(spark, data_dir), quantiles
    )
    return factors.select("distribution", *_CELL_KEY, "symbol", "shock", "factor")


def stack_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and unpivot `scenario_sheets` into a long-format table of price paths for backtesting."""
    sheets = read_sheets(spark, data_dir).dropDuplicates(
        ["sheet_id", "day_no", "symbol"]
    )
    return matrices.unpivot_sheets(sheets).select(
        "sheet_id", "day_no", "path_no", "symbol", "price"
    )


def _build_price_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.price_matrices(
        read_table(spark, data_dir, "random_draws"), inputs.load_models(spark, data_dir)
    )


def _load_draws_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.with_models(
        read_table(spark, data_dir, "random_draws"), inputs.load_models(spark, data_dir)
    )
