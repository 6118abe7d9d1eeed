"""Test portfolio risk, weights, connected components and similarity search against brute-force results."""

import math
import random
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from driftline.models.allocation import least_risk_weights
from driftline.operators import similarity
from driftline.operators.comovement import QUARTER_DAYS
from driftline.operators.groups import find_connected_components
from driftline.operators.monte_carlo import simulate_portfolio_losses
from driftline.operators.similarity import find_nearest_neighbours
from tests.support import (
    run_reference_sql,
    create_df,
    create_returns_df,
    collect_sorted_rows,
)


def load_aligned_returns(data_dir):
    """Return date-aligned log returns for each portfolio whose members have at least 30 dates in common."""
    returns = run_reference_sql(data_dir, "daily_returns").to_pandas()
    returns_by_date = returns.pivot(
        index="trade_date", columns="symbol", values="log_returns"
    )
    members = (
        run_reference_sql(data_dir, "portfolio_members")
        .to_pandas()
        .groupby("portfolio_id")
        .symbol
    )
    histories = {
        portfolio_id: returns_by_date.reindex(columns=symbols).dropna()
        for portfolio_id, symbols in members
    }
    return {
        portfolio_id: history
        for portfolio_id, history in histories.items()
        if len(history) >= 30
    }


def matrices(spark, *histories):
    rows = [
        (n, 1000.0, len(history), np.ravel(history).tolist())
        for n, history in enumerate(histories)
    ]
    return create_df(
        spark,
        rows,
        "portfolio_id bigint, funds double, n_dates bigint, returns array<double>",
    )


def assert_finds_nearest_neighbors(matches_df, returns):
    """Assert no false positives and at least 98% recall against exact pairwise cosine similarity per quarter."""
    returns = returns[returns.log_returns.fillna(0) != 0]
    matches = {(row.quarter_start, row.symbol): row for row in matches_df.collect()}
    n_expected = n_missed = 0
    for quarter, group in returns.groupby(returns.trade_date.dt.to_period("Q")):
        vectors = group.pivot(
            index="trade_date", columns="symbol", values="log_returns"
        ).dropna(axis=1, thresh=40)
        unit_vectors = vectors.fillna(0) / np.sqrt((vectors**2).sum())
        for symbol, similarities in (unit_vectors.T @ unit_vectors).items():
            row, max_similarity = (
                matches.pop((quarter.start_time.date(), symbol)),
                similarities.drop(symbol).max(),
            )
            assert row.n_returns == vectors[symbol].count()
            if row.match_symbol is not None:
                assert (
                    0.9
                    <= row.similarity
                    == pytest.approx(
                        similarities.drop(symbol)[row.match_symbol], abs=1e-12
                    )
                )
            n_expected += max_similarity >= 0.9
            n_missed += (
                max_similarity >= 0.9 and (row.similarity or 0) < max_similarity - 1e-12
            )
    assert not matches
    assert n_expected > 0
    assert n_missed <= n_expected / 50


def test_weights_for_anticorrelated_identical_and_constant_members(spark):
    returns = np.random.default_rng(2).normal(0, 0.02, (40, 1))
    histories = (
        returns * [1, -3],
        returns * [1, -1],
        returns * [1, 1],
        returns * [0, 0],
        returns * [1, 0],
    )
    weights = collect_sorted_rows(
        least_risk_weights(matrices(spark, *histories)),
        "portfolio_id",
        "slot",
        "weight",
    )
    assert [weight for _, slot, weight in weights if slot == 0] == pytest.approx(
        [0.75, 0.5, 0.5, 0.5, 0]
    )


@pytest.mark.parametrize("n_members", [60, 300])
def test_weights_for_more_members_than_dates(spark, n_members):
    rng = np.random.default_rng(n_members)
    history = rng.standard_normal((30, n_members)) * rng.uniform(0.005, 0.05, n_members)
    rows = collect_sorted_rows(
        least_risk_weights(matrices(spark, history)), "slot", "weight"
    )
    covariance = np.cov(history, rowvar=False)
    weights = np.array([weight for _, weight in rows])
    assert (weights.min(), weights.sum()) == (0, pytest.approx(1, abs=1e-12))
    assert (
        2 * (weights @ covariance @ weights - (covariance @ weights).min())
        <= 1e-4 * covariance.mean()
    )


def test_identical_members_provide_no_diversification(spark):
    returns = np.random.default_rng(3).normal(0, 0.02, (50, 1))
    variance = returns.var(ddof=1)
    log_return_dist = NormalDist(
        19 * (returns.mean() - variance / 2), math.sqrt(19 * variance)
    )
    identical, flat = collect_sorted_rows(
        simulate_portfolio_losses(matrices(spark, returns * [1, 1, 1], returns * 0)),
        "portfolio_id",
        "value_at_risk",
    )
    assert identical[1] == pytest.approx(
        1000 * (1 - math.exp(log_return_dist.inv_cdf(0.05))), rel=0.06
    )
    assert flat[1] == 0


@pytest.mark.parametrize("edges_per_batch", [3, 10_000])
def test_chain_and_star_graphs_each_form_one_connected_component(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    symbols = [f"S{n:03d}" for n in range(400)]
    random.Random(4).shuffle(symbols)
    chain = symbols[:150]
    star = symbols[150:390]
    isolated = symbols[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    components = find_connected_components(
        create_df(spark, zip(symbols), "symbol string"),
        create_df(spark, edges, "symbol_a string, symbol_b string"),
    )
    expected = [
        (symbol, min(nodes), len(nodes))
        for nodes in (chain, star, *zip(isolated))
        for symbol in nodes
    ]
    assert collect_sorted_rows(components) == sorted(expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_similarity_search_handles_duplicates_dense_clusters_and_borderline_matches(
    spark,
):
    rng = np.random.default_rng(6)
    base_series = rng.standard_normal((150, 60))
    series = [
        *base_series,
        *(base_series + 0.45 * rng.standard_normal((150, 60))),
        *(base_series[0] + 0.05 * rng.standard_normal((150, 60))),
        *[base_series[1]] * 50,
        np.r_[base_series[2][:39], np.zeros(21)],
    ]
    returns = create_returns_df(
        spark, {f"S{n}": values for n, values in enumerate(series)}, first_day=45
    )
    assert_finds_nearest_neighbors(
        find_nearest_neighbours(returns, bucket_size=4),
        returns.toArrow().to_pandas(date_as_object=False),
    )


def test_dense_cluster_comparisons_are_deduplicated_across_hash_tables(spark):
    def get_candidate_pairs(n_tables):
        cluster_df = spark.range(400).selectExpr(
            "0 AS quarter", "string(id) AS symbol", "array(1D) AS vector"
        )
        # Each hash table also has one symbol unique to it, which must be compared with the entire cluster.
        bucket_expr = f"explode(IF(int(symbol) < {n_tables}, array(int(symbol)), sequence(0, {n_tables - 1}))) AS bucket"
        tiles = (
            similarity._build_tiles(
                cluster_df.selectExpr("*", bucket_expr), tile_size=10
            )
            .select("entries.symbol")
            .collect()
        )
        return [
            pair for (symbols,) in tiles for pair in combinations(sorted(symbols), 2)
        ]

    one_table_pairs = get_candidate_pairs(1)
    eight_table_pairs = get_candidate_pairs(8)
    assert len(set(eight_table_pairs)) == math.comb(400, 2) - math.comb(8, 2)
    assert len(eight_table_pairs) < 1.2 * len(one_table_pairs)


def measure_neighbor_search(spark, size, n_factors):
    """Return the comparison count and recall for a dense cluster of vectors that differ by a few latent factors."""
    rng = np.random.default_rng(8)
    base = rng.standard_normal(QUARTER_DAYS)
    factors = rng.standard_normal((n_factors, QUARTER_DAYS))
    series = base + 0.001 * rng.standard_normal((size, n_factors)) @ factors
    table = pa.table(
        {
            "quarter": np.zeros(size, np.int32),
            "symbol": np.arange(size).astype(str),
            "vector": [*series],
        }
    )
    tiles = similarity._generate_candidate_tiles(
        spark.createDataFrame(table), min_similarity=0.9, seed=1, bucket_size=4
    )
    matches = (
        similarity._find_matches_in_tiles(tiles, 0.9)
        .selectExpr("int(symbol) AS n", "similarity")
        .toArrow()
        .sort_by("n")
    )

    unit_vectors = series / np.linalg.norm(series, axis=1, keepdims=True)
    max_similarities = (unit_vectors @ unit_vectors.T - np.eye(size)).max(axis=1)
    n_comparisons = tiles.selectExpr(
        "sum(size(entries) * (size(entries) - 1) / 2)"
    ).first()[0]
    return n_comparisons, np.mean(
        matches["similarity"].to_numpy() > max_similarities - 1e-13
    )


def test_comparisons_scale_subquadratically_with_cluster_size(spark):
    (small_count, small_recall), (large_count, large_recall) = (
        measure_neighbor_search(spark, size, n_factors=12) for size in (2_048, 4_096)
    )
    assert min(small_recall, large_recall) >= 0.9
    assert large_count < 3 * small_count
    assert large_count < math.comb(4_096, 2) / 2
