"""Jobs that ingest, validate and merge the downloads archived in the `price_files` table."""

from pyspark.sql import DataFrame, SparkSession

from driftline.operators import downloads
from driftline.plans.downloads.price_store import PriceStore, ingest
from driftline.sources.catalog import read_table
from driftline.sources.price_folders import RestoredArchive
from driftline.sources.warehouse import Warehouse


def ingest_price_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived downloads as files and load them into a typed table keyed by folder, symbol and date.

    Writes `folder_prices`, and `rejected_lines` for the lines without a valid date.
    """
    return ingest(
        RestoredArchive(read_table(spark, data_dir, "price_files")).read(),
        Warehouse(spark, out_dir),
    )


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every downloaded file before use. A price file whose status isn't `ok` should be fetched again."""
    return downloads.audit(read_table(spark, data_dir, "price_files"))


def merge_price_downloads(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the downloads into the `prices` table and return it with each row's merge outcome."""
    files = RestoredArchive(read_table(spark, data_dir, "price_files")).read()
    return (
        _open_store(spark, data_dir, out_dir)
        .merge(files, already_spread=True)
        .drop("fetched_at")
    )


def refresh_calibration(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the downloads and update the `calibration` table for the changed symbols only."""
    return _open_store(spark, data_dir, out_dir).refresh(
        read_table(spark, data_dir, "price_files")
    )


def _open_store(spark: SparkSession, data_dir: str, out_dir: str | None) -> PriceStore:
    return PriceStore(
        Warehouse(spark, out_dir),
        first_bars=read_table(spark, data_dir, "daily_prices"),
    )
