"""Exactly-once streaming writes to result tables.

These streams don't use watermarks because bars can be corrected years later and must never be dropped. Each write
is versioned by its micro-batch ID, so a batch replayed after a restart performs only the uncommitted writes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftline.sources.warehouse import Table
from driftline.sources.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class LiveTable:
    """A running streaming `query` and a `read` function for its result table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return the result table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    result_table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under the path of `result_table`.

    With a `trigger_interval` such as "1 minute", it runs until stopped. Otherwise it stops after the available data.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{result_table.path}/_progress").start()


def upsert_aggregates(
    table: Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> DataFrame:
    """Merge the batch aggregates in `df` with the stored rows for the same keys, then upsert and return the result.

    The table acts as the aggregation's state store, so executors hold no state between batches.
    """
    if 0 <= table.version() < batch_id:
        df = materialize(df)
        df = merge_fn(df.unionByName(table.read(only=df.select(*table.key))))
    return table.add(df, batch_id)
