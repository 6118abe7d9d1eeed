"""Streaming execution of submitted simulation jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators import jobs
from driftline.sources.warehouse import Warehouse
from driftline.sources.workspace import materialize
from driftline.streaming.live import LiveTable, start, upsert_aggregates

HOUR_KEY = ("submit_date", "submit_hour", "status")
_TOTAL_COLUMNS = ("n_jobs", "total_funds", "total_final_cash")


def start_jobs_stream(
    submitted_df: DataFrame,
    file_fetcher: jobs.FileFetcher,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Start a stream that runs jobs, records them in `outcomes` and `failed_jobs`, and updates `hourly_totals`.

    Jobs are aggregated by the hour of their event time, `submitted_at`, regardless of how late they arrive.
    """
    plans_table, failed_jobs_table, outcomes_table = map(
        warehouse.table, ("run_plans", "failed_jobs", "outcomes")
    )
    totals_table = warehouse.table("hourly_totals", HOUR_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(jobs.validate(batch_df))
        # Persist the plan so a replayed batch uses the same price file snapshot as its first attempt.
        plan_df = plans_table.add(jobs.plan_runs(validated_df, file_fetcher), batch_id)
        failed_df = failed_jobs_table.add(
            jobs.get_failed_jobs(validated_df, plan_df), batch_id
        )
        outcomes_df = jobs.outcomes(jobs.trade_runs(plan_df), failed_df).join(
            validated_df.select("job_id", "submitted_at"), "job_id"
        )
        upsert_aggregates(
            totals_table,
            _aggregate_hourly_totals(
                _outcomes_to_totals(outcomes_table.add(outcomes_df, batch_id))
            ),
            _aggregate_hourly_totals,
            batch_id,
        )

    return LiveTable(
        start(submitted_df, process_batch, totals_table, trigger_interval),
        totals_table.read,
    )


def _aggregate_hourly_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def _outcomes_to_totals(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.selectExpr(
        "date(submitted_at) AS submit_date",
        "hour(submitted_at) AS submit_hour",
        "status",
        "1L AS n_jobs",
        "funds AS total_funds",
        "final_cash AS total_final_cash",
    )
