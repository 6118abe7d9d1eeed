"""Parse, validate and merge downloaded price files, provided as rows of `file_path` and `file_text`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    explode_outer,
    expr,
    format_string,
    get,
    max_by,
    regexp_extract,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DateType, FloatType, LongType, StructField, StructType

from driftline.functions.numeric import finite_or_null
from driftline.operators.history import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from driftline.operators.skew import repartition_for_compute
from driftline.operators.versions import latest_per_key
from driftline.sources.workspace import materialize

# Price file format: file name, header, and field types in header order.
FILE_NAME = "daily_%s.csv"
FILE_PATTERN = r"(?s)^(.*/|)daily_([^/]+)\.csv\z"
HEADER = "timestamp,open,high,low,close,volume"
LINE_SCHEMA = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("open_price", FloatType()),
        StructField("high_price", FloatType()),
        StructField("low_price", FloatType()),
        StructField("close_price", FloatType()),
        StructField("volume", LongType()),
    ]
)

# Spark's casts are lenient: they accept `2024-1` as a date, and `1f` or `0x1p3` as a float.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMERIC_FIELDS_PATTERN = r"^[0-9.,eE+ -]*\z"

FILE_VERSION_COLUMNS = ("fetched_at", "file_path")

# When a file has duplicate dates, the line with the highest volume is the latest intraday snapshot.
_DEDUP_ORDER = ("volume", "close_price", "open_price", "high_price", "low_price")


def price_file_path(folder: Column | str, symbol: Column | str) -> Column:
    """Build the path to a symbol's price file. The folder must end with a slash."""
    return concat(folder, format_string(FILE_NAME, symbol))


def is_price_file() -> Column:
    """Return whether `file_path` matches the price file naming pattern."""
    return col("file_path").rlike(FILE_PATTERN)


def parse_lines(
    files: DataFrame, keep_empty: bool = False, already_spread: bool = False
) -> DataFrame:
    """Parse price files into one row per `line` after the header, with `folder`, `symbol` and typed fields.

    Files that don't match the naming pattern are ignored. `trade_date` is null unless the line starts with a
    valid date in strict yyyy-MM-dd format. Any other unparseable field becomes null without affecting the rest.
    With `keep_empty`, a file with no data lines produces one row with a null `line`.
    Set `already_spread` to avoid shuffling file contents that are already distributed across all tasks.
    """
    matching_files = files.filter(is_price_file())
    price_files = _with_folder_and_symbol(
        matching_files if already_spread else _repartition_by_file(matching_files)
    )
    explode = explode_outer if keep_empty else F.explode
    lines = price_files.withColumn("line", explode(_skip_header(_non_empty_lines())))
    return _with_parsed_fields(lines.drop("file_text"))


def parse_and_materialize(files: DataFrame) -> DataFrame:
    """Materialize `parse_lines` for reuse by multiple outputs. Raw text is kept only for rejected lines."""
    return materialize(
        parse_lines(files).withColumn(
            "line", expr("IF(trade_date IS NULL, line, NULL)")
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return `file_path` and `line` for parsed lines without a valid date."""
    return lines.filter("trade_date IS NULL").select("file_path", "line")


def get_valid_bars(lines: DataFrame) -> DataFrame:
    """Drop lines without a valid date and deduplicate to one bar per file and date."""
    dedup_key = ("file_path", "trade_date")
    valid_lines = lines.filter("trade_date IS NOT NULL").select(
        *dedup_key, "folder", "symbol", *BAR_VALUE_COLUMNS
    )
    return latest_per_key(valid_lines, dedup_key, _DEDUP_ORDER).select(
        "folder", *BAR_KEY, *BAR_VALUE_COLUMNS
    )


def get_closes_per_file(
    lines: DataFrame, file_key: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return the `file_key` columns, `trade_date` and `close_price` of the valid, deduplicated bars.

    A file's undated lines collapse into one row with a null close. That row contributes no return, but
    prevents a file with no valid lines from being reported as missing.
    """
    latest_close = max_by(
        expr("IF(trade_date IS NULL, NULL, close_price)"), struct(*_DEDUP_ORDER[:2])
    )
    return lines.groupBy(*file_key, "trade_date").agg(latest_close.alias("close_price"))


def get_latest_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate to one bar per symbol and date across folders, by latest fetch time, then greatest file path."""
    valid_lines = lines.filter("trade_date IS NOT NULL").select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, *FILE_VERSION_COLUMNS
    )
    return latest_per_key(valid_lines, BAR_KEY, [*FILE_VERSION_COLUMNS, *_DEDUP_ORDER])


def audit(files: DataFrame) -> DataFrame:
    """Return one row per file with its line counts, date range and validation `status`."""
    split_files = (
        _repartition_by_file(files.select("file_path", "file_text"))
        .withColumn("lines", when(is_price_file(), _non_empty_lines()))
        .withColumn(
            "header_ok", get("lines", 0).isin(HEADER, f"\N{BYTE ORDER MARK}{HEADER}")
        )
    )
    lines = _with_parsed_fields(
        split_files.withColumn("line", explode_outer(_skip_header(col("lines"))))
    )
    daily_counts = lines.groupBy("file_path", "header_ok", "trade_date").agg(
        expr("count(line) AS n_lines"),
        expr("count_if(close_price IS NULL) AS n_null_close"),
    )
    file_stats = daily_counts.groupBy("file_path", "header_ok").agg(
        expr("sum(n_lines) AS n_lines"),
        expr("sum(IF(trade_date IS NULL, n_lines, 0)) AS n_rejected"),
        expr("count(trade_date) AS n_dates"),
        expr("sum(IF(trade_date IS NULL, 0, n_null_close)) AS n_null_close"),
        expr("min(trade_date) AS first_date"),
        expr("max(trade_date) AS last_date"),
    )
    status = (
        when(~is_price_file(), "other_file")
        .when(expr("header_ok IS NULL"), "empty")
        .when(expr("NOT header_ok"), "bad_header")
        .when(expr("n_dates = 0"), "no_rows")
        .when(expr("n_dates < n_lines OR n_null_close > 0"), "damaged")
        .otherwise("ok")
    )
    metric_columns = (
        "n_lines",
        "n_rejected",
        "n_dates",
        "n_null_close",
        "first_date",
        "last_date",
    )
    return file_stats.select("file_path", status.alias("status"), *metric_columns)


def classify_merge_outcomes(
    existing: DataFrame, incoming: DataFrame, merge_no: int
) -> DataFrame:
    """Return the resulting row and `outcome` of upserting each `incoming` bar into `existing`.

    The outcome is `inserted`, `stale` (fetched before the existing row, which is retained), `unchanged` or
    `updated`. Both inputs have one row per symbol and date, with the bar's values and `fetched_at`.
    Existing rows also have `changed_in`, the number of the merge that last changed their values.
    """
    fields = (*BAR_VALUE_COLUMNS, "fetched_at")
    source = incoming.select(*BAR_KEY, struct(*fields).alias("new"))
    target = existing.select(*BAR_KEY, struct(*fields).alias("old"), "changed_in")
    is_unchanged = " AND ".join(
        f"new.{name} <=> old.{name}" for name in BAR_VALUE_COLUMNS
    )
    outcome = f"""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new.fetched_at < old.fetched_at THEN 'stale'
             WHEN {is_unchanged} THEN 'unchanged'
             ELSE 'updated'
        END"""
    changed_in = (
        f"IF(outcome IN ('inserted', 'updated'), {merge_no}, changed_in) AS changed_in"
    )
    return (
        source.join(target, list(BAR_KEY), "left")
        .withColumn("outcome", expr(outcome))
        .withColumn("bar", expr("IF(outcome = 'stale', old, new)"))
        .selectExpr(*BAR_KEY, "bar.*", changed_in, "outcome", f"{merge_no} AS merge_no")
    )


def _with_folder_and_symbol(df: DataFrame) -> DataFrame:
    regex_groups = {"folder": 1, "symbol": 2}
    return df.withColumns(
        {
            name: regexp_extract("file_path", FILE_PATTERN, n)
            for name, n in regex_groups.items()
        }
    )


def _repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition by `file_path` so that per-file aggregations and windows need no further shuffle."""
    return repartition_for_compute(files, "file_path", in_order=True)


def _non_empty_lines() -> Column:
    return array_remove(split("file_text", r"\r?\n|\r\z"), "")


def _skip_header(lines: Column) -> Column:
    return F.slice(lines, 2, 2**30)


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Parse `line` into the LINE_SCHEMA columns. The CSV parser is avoided as it is too lenient and honours quotes."""
    date_field, *numeric_fields = LINE_SCHEMA
    # Extract the date without splitting, so that a date filter doesn't evaluate the split a second time.
    date_text = substring_index("line", ",", 1)
    fields = {
        date_field.name: when(
            date_text.rlike(_DATE_PATTERN), date_text.try_cast(date_field.dataType)
        )
    }
    is_numeric_line = col("line").rlike(_NUMERIC_FIELDS_PATTERN)
    for position, field in enumerate(numeric_fields, start=1):
        text = get("_texts", position)
        fields[field.name] = when(
            is_numeric_line | text.rlike(_NUMERIC_FIELDS_PATTERN),
            text.try_cast(field.dataType),
        )
    parsed = (
        lines.withColumn("_texts", split("line", ","))
        .withColumns(fields)
        .drop("_texts")
    )
    return parsed.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})
