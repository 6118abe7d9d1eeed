"""Previews of the first rows of each stage of a run, for sanity-checking file parsing and simulated paths."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, row_number

from driftline.operators import downloads, jobs, matrices
from driftline.operators.history import RETURN_COLUMNS, date_window, with_returns
from driftline.operators.jobs import DAY_KEY, RUN_KEY
from driftline.operators.skew import salted_join
from driftline.sources.workspace import materialize

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Previews:
    """The earliest `returns` by `row_no` and the first days of `jobs.simulate_cells`, per job and symbol."""

    returns: DataFrame
    cells: DataFrame

    def arrays(self, value_col: str) -> DataFrame:
        """Collect the `factor` or `price` of all paths into one array per day, named `factors` or `prices`."""
        return matrices.collect_to_arrays(
            self.cells, value_col, f"{value_col}s", DAY_KEY
        )

    def values(self) -> DataFrame:
        """Unpivot all stages into one table, with one row per `stage`, `row_no` and `column_name`."""
        stack_args = ", ".join(f"'{name}', double({name})" for name in RETURN_COLUMNS)
        historical = self.returns.selectExpr(
            "*",
            "'returns' AS stage",
            f"stack({len(RETURN_COLUMNS)}, {stack_args}) AS (column_name, value)",
        )
        simulated = self.cells.selectExpr(
            *RUN_KEY,
            "day_no AS row_no",
            "'c_' || path_no AS column_name",
            "stack(2, 'factors', factor, 'prices', price) AS (stage, value)",
        )
        historical = historical.select(
            *RUN_KEY, "stage", "row_no", "column_name", "trade_date", "value"
        )
        return historical.unionByName(simulated, allowMissingColumns=True)


def preview_runs(
    plan: DataFrame, fetch_files: jobs.FileFetcher, n_rows: int = PREVIEW_ROWS
) -> Previews:
    """Preview the first `n_rows` of each stage of every running job, simulating only those days of the horizon."""
    runs = plan.filter("runs").select(*RUN_KEY, "file_path")
    lines = downloads.parse_lines(
        fetch_files(runs.select("file_path").distinct())
    ).filter("trade_date IS NOT NULL")
    numbered_closes = downloads.get_closes_per_file(lines).withColumn(
        "row_no", row_number().over(date_window(["file_path"]))
    )
    earliest_returns = materialize(
        with_returns(numbered_closes.filter(col("row_no") <= n_rows), ["file_path"])
    )
    returns = salted_join(runs, earliest_returns, ["file_path"], "job_id")
    cells = jobs.simulate_cells(plan, least("days", lit(n_rows)))
    return Previews(
        returns.select(*RUN_KEY, "row_no", "trade_date", *RETURN_COLUMNS), cells
    )
