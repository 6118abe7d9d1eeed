"""Market-wide logistic regression that predicts whether the next close is higher."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lag

from driftline.operators.history import date_window
from driftline.sources.workspace import materialize

# Sign and magnitude of the previous return, bounded by tanh so that stock splits and bad prices can't dominate.
FEATURES = ("double(previous > 0)", "double(previous = 0)", "tanh(previous / 0.05D)")

SCORE_SCHEMA = "symbol string, trade_date date, went_up boolean, up_probability double, outlook string"

_RIDGE_EXAMPLES = (
    50  # L2 regularisation strength, as an equivalent number of uninformative examples
)


def direction_examples(returns: DataFrame) -> DataFrame:
    """Build an example per log return, except each symbol's first: the `went_up` label and `previous` return."""
    previous_return = lag("log_returns").over(date_window()).alias("previous")
    non_null_returns = returns.filter("log_returns IS NOT NULL")
    examples = non_null_returns.select(
        "symbol", "trade_date", expr("log_returns > 0 AS went_up"), previous_return
    )
    return examples.filter("previous IS NOT NULL")


def train_direction(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the price direction classifier.

    Examples are pre-aggregated by rounded features and label, so each optimiser iteration reads a few
    hundred weighted rows regardless of history length. One up and one down pseudo-observation are added
    for each sign of the previous return, which keeps every probability strictly between 0 and 1.
    """
    prior = examples.sparkSession.sql(
        "SELECT explode(array(true, false)) AS went_up, previous FROM VALUES (-0.01D), (0D), (0.01D) AS t(previous)"
    )
    counts = (
        _with_features(examples.select("went_up", "previous").unionByName(prior))
        .groupBy("features", col("went_up").cast("double").alias("label"))
        .count()
    )
    weighted_examples = materialize(counts).withColumn(
        "features", array_to_vector(col("features"))
    )
    n_examples = weighted_examples.agg(F.sum("count")).first()[0]
    return LogisticRegression(
        weightCol="count", regParam=_RIDGE_EXAMPLES / 4 / n_examples
    ).fit(weighted_examples)


def score_direction(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict each example's `up_probability` and derive its BUY or SELL `outlook`."""
    scored = model.transform(
        _with_features(examples).withColumn(
            "features", array_to_vector(col("features"))
        )
    )
    up_probability = vector_to_array(col("probability"))[1].alias("up_probability")
    outlook = expr("IF(up_probability >= 0.5D, 'BUY', 'SELL')")
    return scored.select("symbol", "trade_date", "went_up", up_probability).withColumn(
        "outlook", outlook
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", array(*(expr(f"rint(100 * {sql}) / 100") for sql in FEATURES))
    )
