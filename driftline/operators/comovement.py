"""Co-movement of the symbols in a portfolio, which independent per-symbol simulation ignores.

Returns are stored as one vector per symbol and calendar quarter, indexed by day of quarter. Symbols can
then be aligned by joining on the quarter, with sixty times fewer rows than a join on the date. Only the
quarters common to all the symbols involved are joined, so one long history adds no extra cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    expr,
    forall,
    isnotnull,
    size,
    sort_array,
)

from driftline.functions.arrays import array_sum
from driftline.functions.numeric import nearest_rank
from driftline.operators.history import with_quarter
from driftline.operators.portfolios import match
from driftline.operators.skew import salted_join, repartition_for_compute

QUARTER_DAYS = 92
MIN_SHARED_DATES = 30


def quarter_vectors(returns: DataFrame, column: str = "log_returns") -> DataFrame:
    """Collect `column` into one `vector` per symbol and `quarter`, indexed by calendar day.

    Days without a log return are null.
    """
    daily_values = with_quarter(returns.filter("log_returns IS NOT NULL")).selectExpr(
        "symbol",
        "quarter",
        "datediff(trade_date, trunc(trade_date, 'quarter')) AS day",
        f"{column} AS value",
    )
    quarterly_entries = daily_values.groupBy("symbol", "quarter").agg(
        expr("collect_list(struct(day, value)) AS entries")
    )
    # Wrap the map in a one-element array so that it is built once instead of once per day.
    vector_sql = f"""transform(
        array(map_from_entries(entries)), known -> transform(sequence(0, {QUARTER_DAYS - 1}), day -> known[day])
    )[0] AS vector"""
    return quarterly_entries.selectExpr("symbol", "quarter", vector_sql)


def quarter_spans(vectors: DataFrame) -> DataFrame:
    """Return each symbol's `first_quarter` and `last_quarter`."""
    return vectors.groupBy("symbol").agg(
        expr("min(quarter) AS first_quarter"), expr("max(quarter) AS last_quarter")
    )


def quarters_in_span() -> Column:
    """Return the quarters from `first_quarter` to `last_quarter` inclusive, or null if the range is empty."""
    return expr(
        "IF(first_quarter <= last_quarter, sequence(first_quarter, last_quarter), NULL)"
    )


def shared_dates(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return one row per portfolio and date on which every member has a return, with `returns` in slot order."""
    portfolio_window = Window.partitionBy("portfolio_id")
    overlap_bounds = {
        "first_quarter": F.max("first_quarter").over(portfolio_window),
        "last_quarter": F.min("last_quarter").over(portfolio_window),
    }
    member_quarters = (
        match(members, quarter_spans(vectors))
        .withColumns(overlap_bounds)
        .withColumn("quarter", explode(quarters_in_span()))
    )
    member_vectors = salted_join(
        member_quarters, vectors, ["symbol", "quarter"], "portfolio_id", demand=members
    )
    daily_returns_sql = f"transform(sequence(0, {QUARTER_DAYS - 1}), day -> transform(slots, member -> member.vector[day]))"
    return (
        repartition_for_compute(member_vectors, "portfolio_id")
        .groupBy("portfolio_id", "funds", "n_symbols", "quarter")
        .agg(expr("sort_array(collect_list(struct(slot, vector))) AS slots"))
        .filter("size(slots) = n_symbols")
        .selectExpr(
            "portfolio_id",
            "funds",
            "quarter",
            f"posexplode({daily_returns_sql}) AS (day, returns)",
        )
        .filter(forall("returns", isnotnull))
    )


def return_matrices(aligned_returns: DataFrame) -> DataFrame:
    """Return `n_dates` and the `returns` flattened in date order for each portfolio with enough `shared_dates`."""
    matrices = aligned_returns.groupBy("portfolio_id", "funds").agg(
        expr("count(*) AS n_dates"),
        expr(
            "flatten(sort_array(collect_list(struct(quarter, day, returns))).returns) AS returns"
        ),
    )
    return matrices.filter(col("n_dates") >= MIN_SHARED_DATES)


def historical_tail_risk(
    aligned_returns: DataFrame, tail_percent: int = 5
) -> DataFrame:
    """Compute value at risk, expected shortfall and the worst one-day loss over each portfolio's `shared_dates`.

    Expects simple (fractional) returns. Portfolios are equally weighted, and gains are negative losses.
    """
    loss = -col("funds") * (array_sum("returns") / size("returns"))
    losses = aligned_returns.groupBy("portfolio_id").agg(
        expr("count(*) AS n_dates"),
        sort_array(collect_list(loss), asc=False).alias("greatest_first"),
    )
    tail_size = nearest_rank(col("n_dates"), tail_percent).cast("int")
    return losses.filter(col("n_dates") >= MIN_SHARED_DATES).select(
        "portfolio_id",
        "n_dates",
        element_at("greatest_first", tail_size).alias("value_at_risk"),
        (array_sum(F.slice("greatest_first", 1, tail_size)) / tail_size).alias(
            "expected_shortfall"
        ),
        expr("greatest_first[0] AS worst_loss"),
    )
