"""Models trained on the log returns of `daily_prices`."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from driftline.functions.draws import DEFAULT_SEED
from driftline.models import (
    clipping,
    clusters,
    direction,
    factors,
    garch,
    regimes,
    student_t,
    volatility,
)
from driftline.models.holdout import split_latest
from driftline.operators.calibration import calibrate
from driftline.operators.simulation import DEFAULT_DAYS
from driftline.plans import inputs
from driftline.sources.warehouse import Warehouse
from driftline.sources.workspace import materialize


def clipped_calibration(
    spark: SparkSession, data_dir: str, *, limit: float = 4.0
) -> DataFrame:
    """Estimate drift and volatility after sigma-clipping returns at `limit` standard deviations until convergence."""
    return clipping.calibrate_clipped(inputs.returns(spark, data_dir), limit)


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) volatility model for each symbol with at least a year of returns."""
    return garch.fit_garch(inputs.returns(spark, data_dir))


def student_t_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Student's t-distribution for each symbol with at least 60 returns."""
    return student_t.fit_student_t(inputs.returns(spark, data_dir))


def next_day_direction(
    spark: SparkSession,
    data_dir: str,
    *,
    test_dates: int = 20,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each close in the last `test_dates` dates exceeds the previous close.

    The model is trained on earlier dates only, saved as `direction_model` and reloaded for scoring.
    """
    examples = materialize(
        direction.direction_examples(inputs.returns(spark, data_dir))
    )
    train_df, test_df = split_latest(examples, "trade_date", test_dates)
    if train_df is None:
        return spark.createDataFrame([], direction.SCORE_SCHEMA)
    model_path = Warehouse(spark, out_dir).new_path("direction_model")
    direction.train_direction(train_df).save(model_path)
    return direction.score_direction(LogisticRegressionModel.load(model_path), test_df)


def volatility_forecast(
    spark: SparkSession, data_dir: str, *, test_months: int = 3
) -> DataFrame:
    """Return predicted and realized volatility per symbol for the last `test_months`, training on earlier months."""
    examples = materialize(
        volatility.volatility_examples(inputs.returns(spark, data_dir))
    )
    train_df, test_df = split_latest(examples, "month_start", test_months)
    if train_df is None:
        return spark.createDataFrame([], volatility.SCORE_SCHEMA)
    return volatility.score_volatility(volatility.train_volatility(train_df), test_df)


def risk_clusters(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Group symbols into `count` clusters by return and volatility to support portfolio diversification."""
    return clusters.cluster_by_risk(calibrate(inputs.returns(spark, data_dir)), count)


def return_factors(
    spark: SparkSession, data_dir: str, *, count: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the top `count` principal factors of market returns and each symbol's exposure to them."""
    return factors.principal_factors(inputs.returns(spark, data_dir), count, seed=seed)


def regime_switching_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = DEFAULT_DAYS,
    paths: int = 2000,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast each symbol's price range after `days` days, switching between low- and high-volatility regimes.

    Writes `market_regimes` with the probability of the high-volatility regime on each historical date.
    """
    returns = materialize(inputs.returns(spark, data_dir).drop("change", "pct_change"))
    model = regimes.fit_regimes(regimes.market_turbulence(returns))
    Warehouse(spark, out_dir).publish("market_regimes", model.dates)
    return regimes.forecast_with_regimes(
        regimes.calibrate_by_regime(returns, model), model, days, paths, seed
    )
