"""Test fitted models against brute-force results, known parameters and held-out periods."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from driftline.models import clipping, clusters, factors, regimes, student_t
from driftline.plans.learning import queries
from driftline.sources.catalog import read_table
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    run_reference_sql,
    create_df,
    create_returns_df,
    collect_sorted_rows,
)

BOTH_MARKETS = pytest.mark.parametrize(
    "data_dir", ["market", "awkward_market"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_non_null_returns(data_dir):
    returns = run_reference_sql(data_dir, "daily_returns").to_pandas(
        date_as_object=False
    )
    return returns.dropna(subset="log_returns").sort_values("trade_date")


def load_returns_by_symbol(data_dir):
    return {
        symbol: returns.to_numpy()
        for symbol, returns in load_non_null_returns(data_dir)
        .groupby("symbol")
        .log_returns
    }


def garch_log_likelihood(returns, alpha, beta):
    """Iteratively compute the GARCH(1,1) log-likelihood and next-step volatility; alpha and beta may be arrays."""
    variance = returns.var(ddof=1)
    conditional_var, log_likelihood = variance, 0.0
    for residual in returns - returns.mean():
        log_likelihood = log_likelihood - 0.5 * (
            np.log(2 * math.pi * conditional_var) + residual**2 / conditional_var
        )
        conditional_var = (
            variance * (1 - alpha - beta) + alpha * residual**2 + beta * conditional_var
        )
    return log_likelihood, np.sqrt(conditional_var)


def student_t_log_likelihood(returns, location, scale, dof):
    norm_const = math.gamma((dof + 1) / 2) / (
        math.gamma(dof / 2) * math.sqrt(dof * math.pi) * scale
    )
    return np.log(
        norm_const * (1 + ((returns - location) / scale) ** 2 / dof) ** (-(dof + 1) / 2)
    ).sum()


def assert_cluster_quality(pdf):
    points = pdf[["x", "y"]].apply(
        lambda c: (c - c.mean()) / c.std(ddof=0) if c.nunique() > 1 else 0 * c
    )
    centroids = points.groupby(pdf.cluster_no).mean()
    assert list(centroids.sort_values(["y", "x"]).index) == list(
        range(1, min(5, len(points.drop_duplicates())) + 1)
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(pdf.distance) == pytest.approx(
        distances[np.arange(len(pdf)), pdf.cluster_no - 1], abs=1e-9
    )
    assert (pdf.distance - distances.min(axis=1)).max() <= 0.05
    bands = np.array_split(
        points.loc[pdf.sort_values(["y", "symbol"]).index].to_numpy(), min(5, len(pdf))
    )
    assert (pdf.distance**2).sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in bands
    ) + 1e-9


def assert_factor_quality(factors_pdf, returns):
    matrix = returns.pivot(index="trade_date", columns="symbol", values="log_returns")
    matrix = matrix.loc[:, (matrix.count() >= 60) & (matrix.std() > 1e-9)]
    matrix = ((matrix - matrix.mean()) / matrix.std()).fillna(0)
    loadings = factors_pdf.pivot(index="symbol", columns="factor_no", values="loading")
    assert (loadings.T @ loadings).to_numpy() == pytest.approx(np.eye(3), abs=1e-7)
    eigenvalues = np.linalg.svd(matrix, compute_uv=False) ** 2
    explained = ((matrix @ loadings) ** 2).sum() / eigenvalues.sum()
    assert list(factors_pdf.explained) == pytest.approx(
        list(explained[factors_pdf.factor_no]), rel=1e-9, abs=1e-12
    )
    assert factors_pdf.sort_values("factor_no").explained.is_monotonic_decreasing
    assert explained.sum() >= 0.995 * eigenvalues[:3].sum() / eigenvalues.sum()


def test_iterative_clipping_removes_masked_outliers(spark):
    inliers = [0.01, -0.01] * 30
    clipped = clipping.calibrate_clipped(
        create_returns_df(
            spark, {"A": [*inliers, 0.1, 2.3], "FLAT": [0.1] * 30, "ONE": [1]}
        )
    )
    assert collect_sorted_rows(
        clipped, "symbol", "n_rounds", "n_kept", "n_dropped"
    ) == [("A", 2, 60, 2), ("FLAT", 0, 30, 0)]


def test_student_t_recovers_known_parameters_and_skips_half_constant_symbols(spark):
    samples = 0.001 + 0.02 * np.random.default_rng(1).standard_t(4, 8000)
    (fit,) = student_t.fit_student_t(
        create_returns_df(spark, {"A": samples, "STUCK": [0] * 30 + list(samples[:30])})
    ).collect()
    assert (fit.scale, fit.dof) == pytest.approx((0.02, 4), rel=0.1)
    assert fit.location == pytest.approx(0.001, abs=0.001)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.next_day_direction, ["symbol", "trade_date", "up_probability"]),
        (
            partial(queries.volatility_forecast, test_months=1),
            ["symbol", "month_start", "predicted"],
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, awkward_market, tmp_path, query, columns
):
    bars = read_table(spark, awkward_market, "daily_prices")
    last_date = bars.agg(F.max("trade_date")).first()[0]
    shocked_close = when(
        col("trade_date") == last_date, col("close_price") / 3
    ).otherwise(col("close_price"))
    append_parquet_file(
        tmp_path,
        "daily_prices",
        bars.withColumn("close_price", shocked_close.cast("float")).toArrow(),
    )
    assert_same_rows(
        query(spark, tmp_path).select(columns),
        query(spark, awkward_market).select(columns),
    )


def test_predictions_are_empty_without_training_data(spark, awkward_market):
    assert queries.next_day_direction(spark, awkward_market, test_dates=999).isEmpty()
    assert queries.volatility_forecast(spark, awkward_market, test_months=99).isEmpty()


@BOTH_MARKETS
def test_risk_clusters_converge_and_outperform_volatility_bands(spark, data_dir):
    models = (
        run_reference_sql(data_dir, "calibration")
        .to_pandas()
        .query("n_returns >= 30 and stddev > 1e-9")
        .set_index("symbol")
    )
    clusters_pdf = queries.risk_clusters(spark, data_dir).toPandas()
    assert sorted(clusters_pdf.symbol) == sorted(models.index)
    assert list(clusters_pdf.x) == pytest.approx(
        list((models["mean"] / models.stddev)[clusters_pdf.symbol])
    )
    assert list(clusters_pdf.y) == pytest.approx(
        list(np.log(models.stddev[clusters_pdf.symbol]))
    )
    assert_cluster_quality(clusters_pdf)


@pytest.mark.parametrize(
    "means",
    [[0.001], [0.001] * 20 + [0.002] * 3, [0.0] * 30 + [n / 1000 for n in range(1, 7)]],
)
def test_duplicate_points_do_not_create_empty_clusters(spark, means):
    models = [(f"S{n}", 50, mean, 0.02) for n, mean in enumerate(means)]
    calibration = create_df(
        spark, models, "symbol string, n_returns bigint, mean double, stddev double"
    )
    assert_cluster_quality(clusters.cluster_by_risk(calibration).toPandas())


@pytest.mark.parametrize("distinct", [1, 150])
def test_principal_factors_handle_identical_series_and_pure_noise(spark, distinct):
    noise = np.random.default_rng(8).standard_normal((distinct, 120))
    returns = create_returns_df(
        spark, {f"S{n}": noise[n % distinct] for n in range(150)}
    )
    assert_factor_quality(
        factors.principal_factors(returns).toPandas(), returns.toPandas()
    )


def test_recovers_known_regimes_and_high_volatility_widens_forecast(spark):
    is_high_vol = np.repeat([False, True, False, True], [120, 40, 100, 30])
    log_returns = np.random.default_rng(9).standard_normal(
        (30, len(is_high_vol))
    ) * np.where(is_high_vol, 0.03, 0.01)
    returns_df = create_returns_df(
        spark, {f"S{n}": row for n, row in enumerate(log_returns)} | {"FLAT": [0] * 9}
    )

    regime_model = regimes.fit_regimes(regimes.market_turbulence(returns_df))
    high_vol_probs = np.array(
        [
            probability
            for _, probability in collect_sorted_rows(
                regime_model.dates, "trade_date", "stormy"
            )
        ]
    )
    assert np.mean((high_vol_probs > 0.5) == is_high_vol) > 0.98
    assert min(regime_model.stay) > 0.9

    models = regimes.calibrate_by_regime(returns_df, regime_model)
    forecasts = (
        regimes.forecast_with_regimes(models, regime_model)
        .toPandas()
        .set_index("symbol")
    )
    assert list(forecasts.loc["FLAT", ["p05", "p50", "p95"]]) == [100, 100, 100]
    medians = forecasts.drop("FLAT").median()
    assert (medians.calm_stddev, medians.stormy_stddev) == pytest.approx(
        (0.01, 0.03), rel=0.1
    )
    assert medians.stormy_probability > 0.9
    assert (
        math.log(medians.p95 / medians.p05)
        > 1.3 * 2 * 1.645 * math.sqrt(19) * log_returns.std()
    )


@BOTH_MARKETS
def test_every_forecastable_symbol_gets_a_regime_forecast(spark, data_dir):
    forecasts = queries.regime_switching_forecast(spark, data_dir).collect()
    models = run_reference_sql(data_dir, "calibration").to_pylist()
    assert sorted(row.symbol for row in forecasts) == sorted(
        row["symbol"] for row in models if row["forecastable"]
    )
    assert all(0 < row.p05 <= row.p50 <= row.p95 < math.inf for row in forecasts)
