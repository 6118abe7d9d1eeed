"""Persistent closing-price state for a stream of bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct

from driftline.operators.history import BAR_VERSION_COLUMNS, latest_bars, with_quarter
from driftline.sources.warehouse import Warehouse
from driftline.sources.workspace import materialize

_KEY = ["symbol", "quarter", "trade_date"]


class CloseLog:
    """The latest close per symbol and date, with the ID of the batch that last changed it in `changed_in`.

    Files are sorted by quarter, so batches of recent bars can skip older data.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._table = warehouse.table(name, _KEY, order_by=["quarter"])

    def record(self, bars_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the latest version of each close in a batch and return the new or changed closes.

        Duplicates, stale versions and downloads with an unchanged close trigger no downstream work.
        """
        closes_df = with_quarter(latest_bars(bars_df, ["close_price"])).withColumn(
            "changed_in", lit(batch_id)
        )
        if 0 <= self._table.version() < batch_id:
            closes_df = self._superseding(materialize(closes_df))
        return self._table.add(closes_df, batch_id).filter(
            col("changed_in") == batch_id
        )

    def changed_quarters(self, bars_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch with `record` and return all closes for each (symbol, quarter) it changed."""
        changes_df = self.record(bars_df, batch_id)
        return self._quarters(changes_df) if batch_id else changes_df

    def histories(self, df: DataFrame) -> DataFrame:
        """Return the full close history for only the symbols in `df`."""
        return self._table.read(only=materialize(df.select("symbol").distinct()))

    def _quarters(self, df: DataFrame) -> DataFrame:
        quarters = [
            row.quarter for row in df.select("quarter").distinct().collect()
        ]  # At most four rows per year
        return self._table.read(only=df.select("symbol", "quarter").distinct()).filter(
            col("quarter").isin(quarters)
        )

    def _superseding(self, incoming_df: DataFrame) -> DataFrame:
        version = struct(*BAR_VERSION_COLUMNS)
        stored_df = self._quarters(incoming_df).select(
            *_KEY,
            struct(version.alias("version"), "close_price", "changed_in").alias("old"),
        )
        is_unchanged = "old IS NOT NULL AND close_price <=> old.close_price"
        return (
            incoming_df.join(stored_df, _KEY, "left")
            .filter(isnull("old") | (version > col("old.version")))
            .withColumn(
                "changed_in", expr(f"IF({is_unchanged}, old.changed_in, changed_in)")
            )
            .select(*incoming_df.columns)
        )
