"""Shared test helpers."""

import math
import uuid
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftline.plans.definitions import load_sql_definition
from driftline.sources.catalog import SCHEMAS
from driftline.sources.warehouse import Table

NOON = datetime(2024, 3, 1, 12)
SHEET_SCHEMA = "sheet_id bigint, symbol string, day_no int, " + ", ".join(
    f"c_{n} double" for n in range(1, 11)
)
TABLE_SCHEMAS = SCHEMAS | {"scenario_sheets": SHEET_SCHEMA}

# Spark settings that force the operators to use their query plans for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def interrupted_at(table_name: str, version: int) -> Iterator[None]:
    """Raise `SimulatedCrash` just before the given version of a result table is written."""
    original_write = Table._write

    def write_or_crash(
        table: Table, df: DataFrame, write_version: int, *args, **kwargs
    ) -> DataFrame:
        if table.path.endswith(f"/{table_name}") and write_version == version:
            raise SimulatedCrash
        return original_write(table, df, write_version, *args, **kwargs)

    with mock.patch.object(Table, "_write", write_or_crash):
        yield


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 2023-11-20."""
    return date(2023, 11, 20) + timedelta(offset)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file."""
    if not isinstance(rows, pa.Table):
        rows = _to_arrow_table(rows, TABLE_SCHEMAS[table_name])
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")


def make_price_bars(
    symbol: str, closes: Mapping[int, float | None], hour: int = 0
) -> list[tuple]:
    """Build `daily_prices` rows from closes keyed by day number, with a fetch time `hour` hours after NOON."""
    fetched_at = NOON + timedelta(hours=hour)
    return [
        (1000 * hour + n, symbol, day(n), *[close] * 4, 1, fetched_at)
        for n, close in closes.items()
    ]


def make_path_rows(
    symbol: str, prices: Mapping[int, float | None], path_id: int = 1
) -> list[tuple]:
    """Build `scenario_paths` rows from prices keyed by day number."""
    return [(path_id, symbol, day_no, price) for day_no, price in prices.items()]


def simulate_reference_trades(
    funds: float,
    price_paths: Sequence[tuple[list[int], list[float]]],
    cash_flows: Iterable[tuple[int, float]] = (),
) -> Iterator[tuple]:
    """Run the momentum strategy in pure Python, yielding (slot, day, quantity, cash, buy rejected) per order."""
    orders = []
    for slot, (days, prices) in enumerate(price_paths):
        signal = 0.0
        for t, (day_no, prev_price, price) in enumerate(
            zip(days, prices[:1] + prices, prices), start=1
        ):
            signal = (signal + (price - prev_price) / prev_price) / t
            orders.append((day_no, slot, price, signal))
    closing_orders = [
        (days[-1], slot, prices[-1], -1)
        for slot, (days, prices) in enumerate(price_paths)
    ]
    cash = funds
    positions = Counter()
    pending_flows = deque(cash_flows)
    for day_no, slot, price, signal in sorted(orders) + closing_orders:
        while pending_flows and pending_flows[0][0] <= day_no:
            cash += pending_flows.popleft()[1]
        rejected = signal >= 0 and cash <= price
        budget = 0 if rejected else (cash if signal else funds) / len(price_paths)
        quantity = -positions[slot] if signal < 0 else math.floor(budget / price)
        positions[slot] += quantity
        cash -= quantity * price
        yield slot, day_no, quantity, cash, rejected


def create_closes_df(
    spark: SparkSession, **closes_by_symbol: Sequence[float | None]
) -> DataFrame:
    """Create a DataFrame of each symbol's closing prices on consecutive days."""
    rows = [
        (symbol, day(n), close)
        for symbol, closes in closes_by_symbol.items()
        for n, close in enumerate(closes)
    ]
    return create_df(spark, rows, "symbol string, trade_date date, close_price float")


def create_returns_df(
    spark: SparkSession,
    returns_by_symbol: Mapping[str, Sequence[float]],
    first_day: int = 0,
) -> DataFrame:
    """Create a DataFrame of each symbol's log returns on consecutive days, with the close fixed at 100."""
    rows = [
        (symbol, day(first_day + n), 100.0, r)
        for symbol, returns in returns_by_symbol.items()
        for n, r in enumerate(returns)
    ]
    return create_df(
        spark,
        rows,
        "symbol string, trade_date date, close_price float, log_returns double",
    )


def run_reference_sql(data_dir: Path | str, query_name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(load_sql_definition(query_name)).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()), key=_sort_key)


def approx_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Wrap the numeric values of expected rows in `pytest.approx` with a relative tolerance of 1e-9."""

    def approx_if_numeric(value: object) -> object:
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if type(value) in (int, float)
            else value
        )

    return [tuple(map(approx_if_numeric, row)) for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, abs_tol: float = 1e-12
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by a relative 1e-9 or `abs_tol`."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    left, right = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert left == right
    assert tables[0].num_rows == tables[1].num_rows

    sort_fields = sorted(
        tables[0].schema, key=lambda field: pa.types.is_floating(field.type)
    )
    left, right = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in tables
    )
    for column in left.column_names:
        for index, (left_value, right_value) in enumerate(
            zip(left[column].to_pylist(), right[column].to_pylist())
        ):
            assert _values_match(
                left_value, right_value, abs_tol
            ), f"{column} differs:\n{left.slice(index, 1).to_pylist()}\n{right.slice(index, 1).to_pylist()}"


def _to_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _values_match(left: object, right: object, abs_tol: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=abs_tol)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
