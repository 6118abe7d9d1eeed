"""Market-wide linear regression that predicts a symbol's volatility for the next month.

Features exclude each month's two largest absolute returns, so that stock splits and bad prices don't carry
into the forecast, and combine short and long lookback windows as in Corsi's HAR model (2009). The model is
fitted in log space, so that such outliers in the target don't dominate the fit.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, greatest, lag, lit, log, sqrt, trunc

from driftline.functions.arrays import array_sum

MIN_MONTH_RETURNS = 10
MIN_VOLATILITY = 1e-6  # floor that avoids log(0)

SCORE_SCHEMA = "symbol string, month_start date, previous double, realized double, predicted double"

_RIDGE = 0.01


def volatility_examples(returns: DataFrame) -> DataFrame:
    """Build an example per symbol and month that has both its own `realized` volatility and the `previous` month's.

    `level` (the baseline log volatility) and `features` are computed from earlier months only.
    """
    trimmed_mean = array_sum(expr("slice(squares, 1, n_returns - 2)")) / expr(
        "n_returns - 2"
    )
    monthly_stats = (
        returns.groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            expr("count(log_returns) AS n_returns"),
            expr("sqrt(avg(log_returns * log_returns)) AS realized"),
            expr("sort_array(collect_list(log_returns * log_returns)) AS squares"),
        )
        .filter(col("n_returns") >= MIN_MONTH_RETURNS)
        .withColumn("typical", log(greatest(sqrt(trimmed_mean), lit(MIN_VOLATILITY))))
    )
    month_window = Window.partitionBy("symbol").orderBy("month_start")
    lagged_cols = {
        "previous_month": lag("month_start").over(month_window),
        "previous": lag("realized").over(month_window),
        "last_month": lag("typical").over(month_window),
        "last_quarter": avg("typical").over(month_window.rowsBetween(-3, -1)),
        "level": avg("typical").over(month_window.rowsBetween(-12, -1)),
    }
    features_sql = "array(last_month - level, last_quarter - level) AS features"
    consecutive_months = monthly_stats.withColumns(lagged_cols).filter(
        "add_months(previous_month, 1) = month_start"
    )
    return consecutive_months.selectExpr(
        "symbol", "month_start", "previous", "realized", "level", features_sql
    )


def train_volatility(examples: DataFrame) -> LinearRegressionModel:
    """Fit the deviation of monthly log volatility from `level`. Zero-volatility months get negligible weight."""
    training_data = _with_vectors(examples).selectExpr(
        "features",
        f"ln(greatest(realized, {MIN_VOLATILITY})) - level AS label",
        f"IF(least(realized, previous) > {MIN_VOLATILITY}, 1D, 1e-9) AS weight",
    )
    return LinearRegression(solver="normal", regParam=_RIDGE, weightCol="weight").fit(
        training_data
    )


def score_volatility(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Return each example with its `predicted` volatility."""
    return model.transform(_with_vectors(examples)).selectExpr(
        "symbol",
        "month_start",
        "previous",
        "realized",
        "exp(level + least(prediction, 20)) AS predicted",
    )


def _with_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("features")))
