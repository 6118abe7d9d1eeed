"""Summaries of the paths in `scenario_paths`. Only distinct rows with a finite, positive price are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, posexplode

from driftline.functions.draws import DEFAULT_SEED
from driftline.operators import scenarios
from driftline.operators.paths import unpack_paths
from driftline.plans import inputs
from driftline.sources.warehouse import Warehouse


def path_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-path count, mean, standard deviation, min, max and the 5th, 50th and 95th percentiles."""
    return scenarios.describe_paths(inputs.scenario_paths(spark, data_dir))


def scenario_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions of each symbol's path set and its worst, average and best case."""
    return scenarios.summarize(inputs.scenario_paths(spark, data_dir))


def summary_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return each symbol's summary report, one row per line. Writes `cases` and the text `reports`."""
    warehouse = Warehouse(spark, out_dir)
    reports = scenarios.with_report(
        warehouse.publish("cases", scenario_cases(spark, data_dir))
    )
    warehouse.publish(
        "reports",
        reports.select(array_join("lines", "\n").alias("value")),
        file_format="text",
    )
    return reports.select("symbol", posexplode("lines")).selectExpr(
        "symbol", "pos + 1 AS line_no", "col AS line"
    )


def terminal_risk(
    spark: SparkSession, data_dir: str, *, dip_level: float = 0.9
) -> DataFrame:
    """Summarize each symbol's exact distribution of terminal returns and how many paths breach `dip_level`."""
    return scenarios.summarize_terminal_returns(
        inputs.scenario_paths(spark, data_dir), dip_level
    )


def price_fan_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fan chart bands: the 5th, 50th and 95th price percentiles across paths, per symbol and day."""
    return scenarios.compute_fan_bands(inputs.scenario_paths(spark, data_dir))


def sample_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    per_symbol: int = 5,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None
) -> DataFrame:
    """Randomly sample complete paths per symbol for charts, write their rows to `sampled_paths` and summarize each."""
    path_columns = ("symbol", "sample_no", "n_paths", "path_id")
    sampled = scenarios.sample(inputs.scenario_paths(spark, data_dir), per_symbol, seed)
    rows = Warehouse(spark, out_dir).publish(
        "sampled_paths", unpack_paths(sampled, *path_columns)
    )
    return rows.groupBy(*path_columns).agg(
        expr("count(*) AS n_days"), expr("max_by(price, day_no) AS last_price")
    )
