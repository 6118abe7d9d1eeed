"""Test summarizing, sampling and reshaping price paths."""

import math
from collections import defaultdict

import numpy as np
import pytest

from driftline.operators import matrices, scenarios
from driftline.plans.prices.queries import approx_return_quantiles, daily_returns
from driftline.plans.scenarios.queries import (
    price_fan_bands,
    sample_paths,
    summary_report,
)
from driftline.sources.warehouse import Warehouse
from tests.support import run_reference_sql, create_df, collect_sorted_rows


def packed(spark, *paths):
    rows = [
        ("A", path_id, list(range(1, len(path) + 1)), path)
        for path_id, path in enumerate(paths)
    ]
    return create_df(
        spark,
        rows,
        "symbol string, path_id bigint, days array<int>, prices array<double>",
    )


def rank_error(sorted_values, value, percentile):
    """Return the distance between the percentile's rank and the closest rank of `value`."""
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    assert min_rank <= max_rank, "not one of the values"
    target_rank = math.ceil(len(sorted_values) * percentile / 100)
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_average_case_is_lowest_median(spark):
    cases = scenarios.summarize(packed(spark, [10, 8, 6], [10, 12, 14]))
    assert collect_sorted_rows(cases) == [("A", 2, 3, 10, 6, 8, 14, -40, -20, 40)]


def test_report_rounds_half_up_and_preserves_negative_zero(spark):
    assert scenarios.with_report(
        scenarios.summarize(packed(spark, [20.125, 20.1249, 1234567]))
    ).first().lines == [
        "Simulation estimation summary for A symbol.",
        "Length of Simulation: 3",
        "Number of iterations: 1",
        "Starting Price:    20.13",
        "Estimated Market Price (worst)  :    20.12,   -0.00",
        "Estimated Market Price (average):    20.13,    0.00",
        "Estimated Market Price (best)   : 1234567.00,6134394.41",
    ]


def test_written_report_lines_are_contiguous_per_symbol(
    spark, awkward_market, tmp_path
):
    reports = defaultdict(str)
    for symbol, _, line in collect_sorted_rows(
        summary_report(spark, awkward_market, out_dir=tmp_path)
    ):
        reports[symbol] += f"{line}\n"
    output_text = "".join(
        part.read_text("utf-8") for part in tmp_path.glob("reports/*/part-*")
    )
    assert len(output_text) == sum(map(len, reports.values()))
    assert all(report in output_text for report in reports.values())


def test_unpivot_recovers_values_from_wide_format(spark):
    df = create_df(
        spark, [(1, [1.5, None, 3.5]), (2, [4.5])], "day_no int, prices array<double>"
    )
    wide_df = matrices.array_to_columns(df, "prices", 12)
    assert collect_sorted_rows(wide_df, "day_no", "c_1", "c_3", "c_12") == [
        (1, 1.5, 3.5, None),
        (2, 4.5, None, None),
    ]
    assert collect_sorted_rows(matrices.unpivot_sheets(wide_df)) == [
        (1, 1, 1.5),
        (1, 3, 3.5),
        (2, 1, 4.5),
    ]


@pytest.mark.parametrize("tables", ["market", "awkward_market"])
def test_fan_bands_are_exact_for_small_groups(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = (
        run_reference_sql(data_dir, "usable_path_rows")
        .to_pandas()
        .groupby(["symbol", "day_no"])
        .price.apply(sorted)
    )
    bands = price_fan_bands(spark, data_dir).collect()
    assert len(bands) == len(groups)
    for band in bands:
        prices = groups[band.symbol, band.day_no]
        assert (band.n_paths, band.mean_price) == (
            len(prices),
            pytest.approx(np.mean(prices)),
        )
        assert [
            rank_error(prices, band[f"p{percentile:02d}"], percentile)
            for percentile in (5, 50, 95)
        ] == [0, 0, 0]


def test_approx_yearly_return_quantiles_are_within_tolerance(spark, market):
    returns = (
        daily_returns(spark, market)
        .dropna(subset="log_returns")
        .toArrow()
        .to_pandas(date_as_object=False)
    )
    returns_by_year = dict(list(returns.groupby(returns.trade_date.dt.year)))
    estimates = approx_return_quantiles(spark, market).collect()
    assert sorted(row.trade_year for row in estimates) == sorted(returns_by_year)
    for row in estimates:
        sorted_returns = np.sort(returns_by_year[row.trade_year].log_returns)
        assert row.n_returns == len(sorted_returns)
        assert row.n_symbols == pytest.approx(
            returns_by_year[row.trade_year].symbol.nunique(), rel=0.03
        )
        for percentile in (1, 5, 50, 95, 99):
            assert (
                rank_error(sorted_returns, row[f"p{percentile:02d}"], percentile)
                <= 1 + len(sorted_returns) / 1000
            )


def test_sampled_paths_are_complete_unbiased_and_deterministic(spark, market, tmp_path):
    paths_pdf = (
        run_reference_sql(market, "usable_path_rows").to_pandas().sort_values("day_no")
    )
    path_ids = paths_pdf.groupby("symbol").path_id.apply(
        lambda column: sorted(set(column))
    )
    prices = paths_pdf.groupby(["symbol", "path_id"]).price.apply(list)

    samples = collect_sorted_rows(sample_paths(spark, market, out_dir=tmp_path))
    assert [row[:3] for row in samples] == [
        (symbol, i + 1, len(ids))
        for symbol, ids in path_ids.items()
        for i in range(min(5, len(ids)))
    ]
    sampled_keys = [(symbol, path_id) for symbol, _, _, path_id, _, _ in samples]
    assert sampled_keys == sorted(set(sampled_keys))
    assert [row[4:] for row in samples] == [
        (len(prices[key]), prices[key][-1]) for key in sampled_keys
    ]
    relative_ranks = [
        (path_ids[symbol].index(path_id) + 0.5) / len(path_ids[symbol])
        for symbol, path_id in sampled_keys
    ]
    assert np.mean(relative_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(relative_ranks))
    )
    assert Warehouse(spark, tmp_path).table("sampled_paths").read().count() == sum(
        row[4] for row in samples
    )
    assert collect_sorted_rows(sample_paths(spark, market)) == samples
