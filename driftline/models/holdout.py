"""Time-based train/test split, so that a model is never evaluated on periods it was trained on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc


def split_latest(
    examples: DataFrame, period_col: str, n_test_periods: int
) -> tuple[DataFrame | None, DataFrame]:
    """Split examples into (train, test), holding out the latest `n_test_periods` distinct values of `period_col`.

    The training set is None if no earlier periods remain.
    """
    latest_periods = (
        examples.select(period_col)
        .distinct()
        .orderBy(desc(period_col))
        .take(n_test_periods + 1)
    )
    if len(latest_periods) <= n_test_periods:
        return None, examples
    is_training = col(period_col) <= latest_periods[-1][period_col]
    return examples.filter(is_training), examples.filter(~is_training)
