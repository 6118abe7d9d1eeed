"""Schemas and batch and streaming readers for the input tables.

Each table is stored in the data folder as `NAME.parquet`, either a single file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "daily_prices": (
        "bar_id bigint, symbol string, trade_date date, open_price float, high_price float, "
        "low_price float, close_price float, volume bigint, fetched_at timestamp_ntz"
    ),
    "price_files": "file_path string, fetched_at timestamp_ntz, file_text string",
    "companies": "listing_id bigint, symbol string, company_name string, sector string, industry string",
    "sim_jobs": "job_id bigint, job_class string, args array<string>, submitted_at timestamp_ntz",
    "portfolios": "portfolio_id bigint, symbols string, funds double, start_date date, end_date date",
    "contributions": "contribution_id bigint, portfolio_id bigint, day_no int, amount double",
    "scenario_paths": "path_id bigint, symbol string, day_no int, price double",
    "random_draws": "matrix_id bigint, symbol string, day_no int, draws array<double>",
}

# By default a file stream ignores files over a week older than the newest one, which would drop late-arriving data.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `scenario_sheets` with schema merging, because the number of `c_N` columns varies."""
    return spark.read.option("mergeSchema", True).parquet(
        f"{data_dir}/scenario_sheets.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a stream that ingests new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file stream source accepts a single file only as a glob pattern, hence the braces.
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
