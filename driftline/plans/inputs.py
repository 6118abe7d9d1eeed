"""Loaders for the cleaned inputs shared by most jobs.

Pass `held=True` when only symbols held in a portfolio are needed; other symbols may then be filtered out.
"""

from pyspark.sql import DataFrame, SparkSession

from driftline.operators import history, paths, portfolios
from driftline.operators.calibration import calibrate
from driftline.operators.skew import prefilter_by_keys, repartition_for_compute
from driftline.sources.catalog import read_table


def load_closes(spark: SparkSession, data_dir: str, held: bool = False) -> DataFrame:
    """Load one closing price per symbol and date, using the latest version of each bar."""
    return history.get_closing_prices(
        _read_symbol_table(spark, data_dir, "daily_prices", held)
    )


def returns(spark: SparkSession, data_dir: str, held: bool = False) -> DataFrame:
    """Return the output of `load_closes` with each day's change, fractional change and log return."""
    return history.with_returns(
        repartition_for_compute(load_closes(spark, data_dir, held), "symbol")
    )


def load_models(spark: SparkSession, data_dir: str, held: bool = False) -> DataFrame:
    """Return the calibrated model for each forecastable symbol."""
    return calibrate(returns(spark, data_dir, held)).filter("forecastable")


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ordered members of every funded portfolio."""
    return portfolios.members(read_table(spark, data_dir, "portfolios"))


def scenario_paths(spark: SparkSession, data_dir: str, held: bool = False) -> DataFrame:
    """Load the input scenario paths as packed arrays, dropping duplicate rows and invalid prices."""
    return paths.pack_valid_paths(
        _read_symbol_table(spark, data_dir, "scenario_paths", held)
    )


def _read_symbol_table(
    spark: SparkSession, data_dir: str, table_name: str, held: bool
) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    return prefilter_by_keys(df, members(spark, data_dir), "symbol") if held else df
