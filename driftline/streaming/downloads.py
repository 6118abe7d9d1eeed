"""Streaming ingestion of all download folders into one price table. Files may arrive out of order."""

from pyspark.sql import DataFrame

from driftline.operators import downloads
from driftline.operators.history import BAR_KEY
from driftline.sources.warehouse import Warehouse
from driftline.streaming.live import LiveTable, start


def start_price_files_stream(
    files_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> LiveTable:
    """Start a stream that upserts parsed files into `prices` and quarantines invalid lines in `rejected_lines`.

    Each batch writes its bars without reading stored rows. The most recently fetched file takes precedence for
    each date, so a late-arriving older file backfills missing dates without overwriting newer data.
    """
    prices_table = warehouse.table(
        "prices", BAR_KEY, precedence=downloads.FILE_VERSION_COLUMNS
    )
    rejected_table = warehouse.table("rejected_lines")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = downloads.parse_and_materialize(batch_df)
        rejected_table.add(downloads.rejected_lines(lines_df), batch_id)
        prices_table.add(downloads.get_latest_bars(lines_df), batch_id)

    return LiveTable(
        start(files_df, process_batch, prices_table, trigger_interval),
        prices_table.read,
    )
