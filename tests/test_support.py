"""Test `assert_same_rows`, the comparison helper that most tests depend on."""

import math

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

EXPECTED = pa.table({"key": [1, 2, 3], "value": [1.0, None, math.nan]})


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(
        pa.table({"key": [3, 2, 1], "value": [math.nan, None, 1 + 1e-12]}), EXPECTED
    )


@pytest.mark.parametrize(
    "columns",
    [
        {"key": [1, 2, 3], "value": [1.00001, None, math.nan]},
        {"key": [1, 2, 3], "value": [1.0, 0.0, math.nan]},
        {"key": [1, 2, 3], "value": [1.0, None, None]},
        {"key": [1, 2, 4], "value": [1.0, None, math.nan]},
        {"key": [1.0, 2.0, 3.0], "value": [1.0, None, math.nan]},
        {"key": [1, 2], "value": [1.0, None]},
    ],
)
def test_detects_value_type_and_row_count_mismatches(columns):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(columns), EXPECTED)
