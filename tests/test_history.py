"""Tests for price history cleaning, returns and calibration."""

import math
from datetime import datetime

import numpy as np
import pytest

from driftline.operators import history
from driftline.operators.calibration import (
    calibrate,
    describe_columns,
    with_rolling_calibration,
)
from driftline.plans.prices.queries import monthly_returns
from driftline.sources.catalog import SCHEMAS
from tests.support import (
    create_closes_df,
    day,
    create_df,
    create_returns_df,
    collect_sorted_rows,
)


def test_returns_match_known_values(spark):
    closes_df = create_closes_df(spark, MSFT=[89.813, 89.625, 91.688, 91.125, 90.188])
    first, *rest = history.with_returns(closes_df).orderBy("trade_date").collect()
    assert (first.change, first.pct_change, first.log_returns) == (None, None, None)
    assert [row.change for row in rest] == list(
        np.float32([-0.18800354, 2.0630035, -0.56300354, -0.93699646])
    )
    assert [row.pct_change for row in rest[1:3]] == [
        0.023018170600156904,
        -0.00614042751834165,
    ]
    log_returns = [row.log_returns for row in rest[1:3]]
    assert log_returns == pytest.approx(
        [0.02275724888423533, -0.00615935747519754], abs=1e-17
    )


def test_undefined_returns_from_zero_or_null_closes_are_null(spark):
    returns_df = history.with_returns(
        create_closes_df(spark, A=[10, 0, 5], B=[10, None, 12, 13, None])
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            returns_df, "symbol", "trade_date", "pct_change", "log_returns"
        )
    ] == [
        (None, None),
        (-1, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (1 / 12, pytest.approx(math.log(13 / 12))),
        (None, None),
    ]


def test_deduplicates_bars_by_latest_fetch_time_then_load_order(spark):
    versions = [
        (9, 0, 1.0, 8),
        (1, 0, 2.0, 9),
        (3, 1, 3.0, 9),
        (4, 1, 4.0, 9),
        (5, 2, 5.0, 8),
        (6, 2, math.nan, 9),
    ]
    bars = [
        (bar_id, "A", day(n), None, None, None, close, None, datetime(2024, 1, 1, hour))
        for bar_id, n, close, hour in versions
    ]
    closes_df = history.get_closing_prices(
        create_df(spark, bars, SCHEMAS["daily_prices"])
    )
    assert collect_sorted_rows(closes_df) == [
        ("A", day(0), 2.0),
        ("A", day(1), 4.0),
        ("A", day(2), None),
    ]


def test_calibrate_flags_forecastable_symbols(spark):
    closes_df = create_closes_df(
        spark,
        BLANK=[None],
        FLAT=[5, 5, 5],
        SHORT=[10, None, 12, 13, None],
        SUNK=[1, 1, 1, 0],
    )
    models_df = calibrate(history.with_returns(closes_df))
    assert collect_sorted_rows(
        models_df,
        "symbol",
        "n_returns",
        "stddev",
        "drift",
        "last_close",
        "last_date",
        "forecastable",
    ) == [
        ("BLANK", 0, None, None, None, None, False),
        ("FLAT", 2, 0.0, 0.0, 5.0, day(2), True),
        ("SHORT", 1, None, None, 13.0, day(3), False),
        ("SUNK", 2, 0.0, 0.0, 0.0, day(3), False),
    ]


def test_describe_columns_supports_arbitrary_columns(spark):
    volumes_df = create_df(
        spark,
        [("A", 1), ("A", 3), ("A", None), ("B", None)],
        "symbol string, volume bigint",
    )
    assert collect_sorted_rows(describe_columns(volumes_df, ["volume"])) == [
        ("A", "volume", 2, 2.0, math.sqrt(2), 2.0),
        ("B", "volume", 0, None, None, None),
    ]


@pytest.mark.parametrize("window_rows", [2, 7, 60])
def test_rolling_statistics_match_numpy_for_each_window(spark, window_rows):
    values = [
        None if n % 11 == 0 else r
        for n, r in enumerate(np.random.default_rng(1).normal(0, 0.02, 90))
    ]
    values += [2.3, -2.3] + [0.001] * 70
    rolling_df = with_rolling_calibration(
        create_returns_df(spark, {"A": values}), window_rows, min_returns=2
    )
    for end, row in enumerate(rolling_df.orderBy("trade_date").collect(), start=1):
        window = [
            value
            for value in values[max(0, end - window_rows) : end]
            if value is not None
        ]
        assert row.n_returns == len(window)
        if len(window) < 2:
            assert (row.mean, row.stddev) == (None, None)
        else:
            expected = (np.mean(window), np.std(window, ddof=1))
            assert (row.mean, row.stddev) == pytest.approx(
                expected, rel=1e-12, abs=1e-15
            )


def test_returns_are_registered_as_sql_view(spark, awkward_market, caplog):
    with caplog.at_level("INFO", "driftline"):
        monthly_returns(spark, awkward_market, view="my_returns")
    assert "log_returns: double" in caplog.text
    assert (
        spark.sql("SELECT max(change) FROM my_returns WHERE symbol = 'HOLES'").first()[
            0
        ]
        == 1
    )
