"""Tests for column expressions and array helpers."""

import bisect
import hashlib
import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from driftline.functions.arrays import count_at_most
from driftline.functions.distributions import with_shock
from driftline.functions.draws import daily_uniform
from driftline.functions.numeric import nearest_rank
from driftline.functions.ragged import list_offsets, list_values, iter_list_positions
from driftline.functions.symbols import parse_symbol_list
from tests.support import create_df, collect_sorted_rows


def test_daily_uniform_is_derived_from_md5_of_key(spark):
    keys_df = create_df(
        spark,
        [("S0000", 1, 1), ("ÉCU", 12, 345)],
        "symbol string, path_no int, day_no int",
    )
    digest = hashlib.md5("42|draw|ÉCU|12|345".encode()).hexdigest()
    assert collect_sorted_rows(keys_df.select("symbol", daily_uniform(42))) == [
        ("S0000", 0.6567198506217636),
        ("ÉCU", (int(digest[:13], 16) + 0.5) / 2**52),
    ]


def test_normal_shocks_match_inverse_cdf_including_extreme_tails(spark):
    probabilities = [
        *np.linspace(0.001, 0.999, 999),
        *10.0 ** -np.arange(1, 308, 3),
        *1 - 10.0 ** -np.arange(1, 16),
    ]
    for u, shock in with_shock(
        create_df(spark, [(u,) for u in probabilities], "u double")
    ).collect():
        assert shock == pytest.approx(NormalDist().inv_cdf(u), rel=1e-14, abs=0)


@pytest.mark.parametrize("quantile", [None, lambda u: 1 / (1 - u)])
def test_shock_is_null_outside_open_unit_interval(spark, quantile):
    draws_df = create_df(
        spark,
        [(u,) for u in (None, math.nan, math.inf, -0.1, 0.0, 1.0, 1.5)],
        "u double",
    )
    assert collect_sorted_rows(with_shock(draws_df, quantile), "shock") == [(None,)] * 7


def test_parse_symbol_list_normalizes_and_deduplicates_in_order(spark):
    expected_by_text = {
        " b,,A,B ": ["B", "A"],
        "brk.b,x-w": ["BRK.B", "X-W"],
        "é,\ta": ["É", "\tA"],
        " , ": [],
        None: None,
    }
    parsed_df = create_df(
        spark, [(text,) for text in expected_by_text], "text string"
    ).select("text", parse_symbol_list("text"))
    assert dict(parsed_df.collect()) == expected_by_text


def test_binary_search_matches_bisect(spark):
    cases = [
        (list(range(0, 3 * size, 3)), bound)
        for size in (0, 1, 2, 7, 64)
        for bound in range(-1, 3 * size + 1)
    ]
    result_df = create_df(spark, cases, "days array<int>, bound int").withColumn(
        "n", count_at_most("days", col("bound"))
    )
    assert all(
        row.n == bisect.bisect_right(row.days, row.bound) for row in result_df.collect()
    )


@pytest.mark.parametrize("percent", [5, 50, 95])
def test_nearest_rank_has_no_floating_point_error(spark, percent):
    counts_df = spark.range(1, 20_000).union(spark.range(10**12, 10**12 + 200))
    assert counts_df.filter(
        nearest_rank(col("id"), percent) != expr(f"(id * {percent} + 99) div 100")
    ).isEmpty()


@given(st.lists(st.lists(st.integers(-9, 9), max_size=6), max_size=8))
@settings(deadline=None, database=None)
def test_iter_list_positions_visits_every_list_in_order(lists):
    column = pa.array([[0], *lists], pa.list_(pa.int64()))[1:]
    values = list_values(column)
    visited = [[] for _ in lists]
    for list_indices, positions in iter_list_positions(list_offsets(column)):
        for list_index, position in zip(list_indices, positions):
            visited[list_index].append(values[position])
    assert visited == lists
