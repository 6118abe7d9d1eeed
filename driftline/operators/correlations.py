"""Pairwise correlations of symbols held in the same portfolio.

Pairs are generated from each portfolio's symbol list rather than the whole market, and deduplicated across
portfolios. Moments are computed per quarter from the vectors of `driftline.operators.comovement`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode_outer, expr, try_divide

from driftline.functions.ragged import list_values
from driftline.operators.comovement import (
    MIN_SHARED_DATES,
    QUARTER_DAYS,
    quarter_spans,
    quarters_in_span,
)
from driftline.operators.skew import salted_join, repartition_for_compute

PART_SIZE = 64

_PAIR_KEYS = ("symbol_a", "symbol_b")
_MOMENTS_SCHEMA = (
    "n bigint, mean_a double, low_a double, high_a double, squares_a double, "
    "mean_b double, low_b double, high_b double, squares_b double, products double"
)


def held_pair_correlations(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of returns for each pair of symbols that share a portfolio.

    The correlation is null if there are too few shared dates, or if either symbol's returns are constant on them.
    """

    def join_vectors(df: DataFrame, side: str, other_side: str) -> DataFrame:
        symbol_expr = f"symbol AS symbol_{side}"
        lookup = vectors.selectExpr(symbol_expr, "quarter", f"vector AS vector_{side}")
        member_symbols = members.selectExpr(symbol_expr)
        return salted_join(
            df,
            lookup,
            [f"symbol_{side}", "quarter"],
            f"symbol_{other_side}",
            "left",
            member_symbols,
        )

    pair_quarters = repartition_for_compute(
        _held_pairs(members, vectors), *_PAIR_KEYS
    ).withColumn("quarter", explode_outer(quarters_in_span()))
    pair_vectors = join_vectors(join_vectors(pair_quarters, "a", "b"), "b", "a")
    moments = arrow_udf(_joint_moments, _MOMENTS_SCHEMA)("vector_a", "vector_b")
    return _merge_moments(
        pair_vectors.withColumn("moments", moments).select(
            *_PAIR_KEYS, "n_portfolios", "moments.*"
        )
    )


def _held_pairs(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the distinct pairs sharing a portfolio, with `n_portfolios` and their overlapping quarter range.

    Long symbol lists are split into chunks so that each chunk pair can be expanded in a separate task.
    """
    spans = salted_join(
        members, quarter_spans(vectors), ["symbol"], "portfolio_id", "left"
    )
    chunk_pairs = (
        spans.fillna({"first_quarter": 0, "last_quarter": -1})
        .groupBy("portfolio_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(symbol, first_quarter, last_quarter))) AS held"
            )
        )
        .withColumn("start_b", expr(f"explode(sequence(1, size(held), {PART_SIZE}))"))
        .withColumn("start_a", expr(f"explode(sequence(1, start_b, {PART_SIZE}))"))
        .withColumns(
            {
                f"part_{side}": F.slice("held", f"start_{side}", PART_SIZE)
                for side in "ab"
            }
        )
        .drop("held")
    )
    return (
        repartition_for_compute(chunk_pairs, "portfolio_id", "start_a", "start_b")
        .selectExpr("explode(part_a) AS a", "part_b")
        .selectExpr("a", "explode(part_b) AS b")
        .filter("a.symbol < b.symbol")
        .selectExpr(
            "a.symbol AS symbol_a",
            "b.symbol AS symbol_b",
            "greatest(a.first_quarter, b.first_quarter) AS first_quarter",
            "least(a.last_quarter, b.last_quarter) AS last_quarter",
        )
        .groupBy(*_PAIR_KEYS, "first_quarter", "last_quarter")
        .agg(expr("count(*) AS n_portfolios"))
    )


def _joint_moments(vectors_a: pa.Array, vectors_b: pa.Array) -> pa.Array:
    """Compute each vector pair's count, means, ranges and centred sums of squares and products over shared dates."""
    null_vector = pa.scalar([None] * QUARTER_DAYS, vectors_a.type)
    a, b = (
        list_values(vectors.fill_null(null_vector)).reshape(-1, QUARTER_DAYS)
        for vectors in (vectors_a, vectors_b)
    )
    shared_mask = ~np.isnan(a + b)
    moments = {"n": shared_mask.sum(axis=1)}
    centred = {}
    for side, values in (("a", a), ("b", b)):
        mean = np.where(shared_mask, values, 0).sum(axis=1) / np.maximum(
            moments["n"], 1
        )
        masked, centred[side] = np.where(shared_mask, values, np.nan), np.where(
            shared_mask, values - mean[:, None], 0
        )
        moments[f"mean_{side}"] = mean
        moments[f"low_{side}"] = np.fmin.reduce(masked, axis=1, initial=np.inf)
        moments[f"high_{side}"] = np.fmax.reduce(masked, axis=1, initial=-np.inf)
        moments[f"squares_{side}"] = np.vecdot(centred[side], centred[side])
    moments["products"] = np.vecdot(centred["a"], centred["b"])
    return pa.record_batch(moments).to_struct_array()


def _merge_moments(quarterly_moments: DataFrame) -> DataFrame:
    """Compute each pair's correlation by combining within-quarter and between-quarter sums of squares and products."""
    pair_window = Window.partitionBy(*_PAIR_KEYS)

    def offset_from_pooled_mean(mean: Column) -> Column:
        return mean - try_divide(
            F.sum(col("n") * mean).over(pair_window), F.sum("n").over(pair_window)
        )

    is_valid = f"sum(n) >= {MIN_SHARED_DATES} AND min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    pearson = """try_divide(
        sum(products + n * offset_a * offset_b),
        sqrt(sum(squares_a + n * offset_a * offset_a) * sum(squares_b + n * offset_b * offset_b))
    )"""
    return (
        quarterly_moments.withColumns(
            {
                f"offset_{side}": offset_from_pooled_mean(col(f"mean_{side}"))
                for side in "ab"
            }
        )
        .groupBy(*_PAIR_KEYS, "n_portfolios")
        .agg(
            expr("sum(n) AS n_dates"),
            expr(f"IF({is_valid}, {pearson}, NULL) AS correlation"),
        )
    )
