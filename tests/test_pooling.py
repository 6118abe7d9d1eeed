"""Test pooled losses across all portfolios against a plain Python reference implementation."""

import hashlib

import numpy as np
import pytest

from driftline.operators import pooling
from tests.support import approx_rows, create_df, collect_sorted_rows

HOLDINGS_SCHEMA = "symbol string, n_paths bigint, exposure double, sector string"
PATH_SCHEMA = "symbol string, path_no bigint, prices array<double>"


def sample_path_number(symbol, trial, n_paths):
    hash_value = int(
        hashlib.md5(f"42|pick|0|{trial}|{symbol}".encode()).hexdigest()[:13], 16
    )
    return int((hash_value + 0.5) / 16**13 * n_paths) + 1


@pytest.mark.usefixtures("nothing_is_small")
def test_trial_losses_have_one_row_per_symbol_regardless_of_path_count(spark):
    n_trials = 40
    path_counts = {"A": 1, "B": 7, "C": 40, "D": 41, "E": 500}
    holdings = create_df(
        spark,
        [(symbol, count, 200.0, "Energy") for symbol, count in path_counts.items()],
        HOLDINGS_SCHEMA,
    )
    paths = [
        (symbol, n, [100.0, 1.0, 90.0 + n])
        for symbol, count in path_counts.items()
        for n in range(1, count + 1)
    ]
    losses = pooling.compute_trial_losses(
        holdings, create_df(spark, paths[::-1], PATH_SCHEMA), n_trials
    )
    assert losses.count() == len(path_counts)
    assert collect_sorted_rows(losses, "symbol", "losses") == [
        (
            symbol,
            [
                200 * (1 - (90 + sample_path_number(symbol, trial, count)) / 100)
                for trial in range(1, n_trials + 1)
            ],
        )
        for symbol, count in path_counts.items()
    ]


def test_loss_attribution_breaks_ties_by_earliest_trial(spark):
    a, b, c = np.zeros((3, 40))
    a[[3, 5, 9]], b[[3, 5, 9]], c[[3, 5, 9]] = (1, 8, 6), (4, 1, -2), (0, 1, 1)
    rows = [
        ("A", "Energy", 10.0, a.tolist()),
        ("B", "Energy", 20.0, b.tolist()),
        ("C", "Food", 5.0, c.tolist()),
    ]
    losses = create_df(
        spark,
        rows,
        "symbol string, sector string, exposure double, losses array<double>",
    )
    assert collect_sorted_rows(pooling.attribute(losses, 40)) == approx_rows(
        [
            ("sector", "Energy", 30, 5, 7, 7),
            ("sector", "Food", 5, 1, 1, 0.5),
            ("symbol", "A", 10, 6, 7, 4.5),
            ("symbol", "B", 20, 1, 2.5, 2.5),
            ("symbol", "C", 5, 1, 1, 0.5),
            ("total", "ALL", 35, 5, 7.5, 7.5),
        ]
    )
