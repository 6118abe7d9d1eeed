"""Worst, average and best case per symbol, updated incrementally as path rows arrive."""

from pyspark.sql import DataFrame

from driftline.operators.paths import pack_valid_paths, unpack_paths
from driftline.operators.scenarios import aggregate_cases, with_path_percentiles
from driftline.sources.warehouse import Warehouse
from driftline.streaming.live import LiveTable, start, upsert_aggregates


def follow_cases(
    path_rows_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> LiveTable:
    """Start a stream that maintains `cases` from `path_id, symbol, day_no, price` rows.

    The `paths` table stores each path's points so far and its percentiles. Each batch merges in new points and
    re-aggregates the affected symbols from the percentiles alone, so results from partial paths are fully replaced.
    """
    paths_table = warehouse.table("paths", ["symbol", "path_id"])
    cases_table = warehouse.table("cases", ["symbol"])

    def pack_with_percentiles(df: DataFrame) -> DataFrame:
        return with_path_percentiles(pack_valid_paths(df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_paths_df = upsert_aggregates(
            paths_table,
            pack_with_percentiles(batch_df),
            lambda df: pack_with_percentiles(unpack_paths(df, *paths_table.key)),
            batch_id,
        )
        cases_table.add(
            aggregate_cases(
                paths_table.read(only=updated_paths_df.select("symbol").distinct())
            ),
            batch_id,
        )

    return LiveTable(
        start(path_rows_df, process_batch, cases_table, trigger_interval),
        cases_table.read,
    )
