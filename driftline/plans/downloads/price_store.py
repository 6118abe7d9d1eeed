"""Ingestion and incremental updates for the stored price and calibration tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from driftline.operators import downloads, history
from driftline.operators.calibration import MODEL_COLUMNS, calibrate
from driftline.operators.history import BAR_KEY
from driftline.operators.sizes import fits_broadcast, fits_one_task
from driftline.operators.skew import repartition_for_compute, materialize_bucketed
from driftline.operators.versions import latest_per_key
from driftline.sources.warehouse import Warehouse
from driftline.sources.workspace import materialize

_TRACKED_COLUMNS = ("stddev", "drift")


def ingest(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse `files`, overwrite `folder_prices` (valid bars) and `rejected_lines`, and return `folder_prices`."""
    lines = downloads.parse_and_materialize(files.select("file_path", "file_text"))
    warehouse.publish("rejected_lines", downloads.rejected_lines(lines))
    return warehouse.publish("folder_prices", downloads.get_valid_bars(lines))


class PriceStore:
    """Manages the `prices` table, keyed by symbol and date, and the `calibration` table, keyed by symbol.

    A merge writes only the rows affected by its files, tagged with the merge number. A refresh writes only
    the symbols changed by unprocessed merges. Each update is a single atomic write, so an interrupted one
    changes nothing and is safe to retry.
    """

    def __init__(self, warehouse: Warehouse, first_bars: DataFrame) -> None:
        """Open the store. A new store is initialized with the latest version of each bar in `first_bars`."""
        self._prices = warehouse.table("prices", BAR_KEY)
        self._models = warehouse.table("calibration", ["symbol"])
        if not self._prices.exists():
            latest_bars = history.latest_bars(first_bars).drop("bar_id")
            self._prices.replace(
                latest_bars.selectExpr(
                    "*", "0 AS changed_in", "'kept' AS outcome", "0 AS merge_no"
                )
            )

    def merge(self, files: DataFrame, already_spread: bool = False) -> DataFrame:
        """Upsert the bars in `files` and return all prices. Rows absent from the files have `outcome` `kept`.

        Set `already_spread` to skip repartitioning when the files are already distributed across all tasks.
        """
        outcome = expr(
            f"IF(merge_no = {self._merge(files, already_spread)}, outcome, 'kept')"
        )
        return (
            self._prices.read()
            .withColumn("outcome", outcome)
            .drop("merge_no", "changed_in")
        )

    def refresh(self, files: DataFrame) -> DataFrame:
        """Merge `files` and incrementally update the calibration.

        Returns every symbol, with a `refreshed` flag and its previous values in `old_stddev` and `old_drift`.
        """
        old_aliases = [f"{name} AS old_{name}" for name in _TRACKED_COLUMNS]
        if not self._models.exists():
            self._store_models(
                _calibrate(self._prices.read()).selectExpr("*", *old_aliases)
            )
        calibrated_version = self._models.version()

        self._merge(files)
        # A bar's `changed_in` never decreases, so reading superseded versions adds no extra symbols.
        changed_bars = self._prices.read(keep_replaced=True).filter(
            col("changed_in") > calibrated_version
        )
        changed_symbols = materialize(changed_bars.select("symbol").distinct())
        old_models = (
            self._models.read().selectExpr("symbol", *old_aliases).hint("shuffle_hash")
        )
        self._store_models(
            _calibrate(self._closes_of(changed_symbols)).join(
                old_models, "symbol", "left"
            )
        )

        old_value_exprs = [
            f"IF(merge_no > {calibrated_version}, old_{name}, {name}) AS old_{name}"
            for name in _TRACKED_COLUMNS
        ]
        return self._models.read().selectExpr(
            "symbol",
            f"merge_no > {calibrated_version} AS refreshed",
            *MODEL_COLUMNS,
            *old_value_exprs,
        )

    def _merge(self, files: DataFrame, already_spread: bool = False) -> int:
        merge_no = self._prices.version() + 1
        lines = downloads.parse_lines(files, already_spread=already_spread)
        existing = self._prices.read()
        incoming = downloads.get_latest_bars(lines)
        if not fits_one_task(existing):
            incoming = materialize_bucketed(incoming, *BAR_KEY)
            # Downloads mostly cover recent days, so prune older rows to avoid shuffling most of a large table.
            min_dates = materialize(
                incoming.groupBy("symbol").agg(expr("min(trade_date) AS oldest"))
            )
            if fits_broadcast(
                min_dates
            ):  # Without a broadcast, this join would itself shuffle the whole table
                existing = existing.join(min_dates, "symbol").filter(
                    "trade_date >= oldest"
                )
        self._prices.add(
            downloads.classify_merge_outcomes(existing, incoming, merge_no), merge_no
        )
        return merge_no

    def _closes_of(self, symbols: DataFrame) -> DataFrame:
        """Return the current closes for `symbols`. Deduplication shares the shuffle by symbol needed for returns.

        Compaction limits the stored versions per bar, so a symbol's row count is still bounded by its date range.
        """
        if not fits_broadcast(symbols):
            symbols = symbols.hint(
                "shuffle_hash"
            )  # A sort-merge join would sort all closes a second time
        versions = self._prices.read(only=symbols, keep_replaced=True).select(
            *BAR_KEY, "close_price", "merge_no"
        )
        return latest_per_key(
            repartition_for_compute(versions, "symbol"), BAR_KEY, ["merge_no"]
        )

    def _store_models(self, models: DataFrame) -> None:
        """Upsert models, tagged with the latest merge number to record which price version they reflect."""
        merge_no = self._prices.version()
        self._models.add(models.withColumn("merge_no", lit(merge_no)), merge_no)


def _calibrate(prices: DataFrame) -> DataFrame:
    return calibrate(
        history.with_returns(prices.select(*BAR_KEY, "close_price"))
    ).select("symbol", *MODEL_COLUMNS)
