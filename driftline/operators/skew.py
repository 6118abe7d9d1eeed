"""Data skew handling: balancing work across tasks when a few keys hold most of the rows."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from driftline.operators.sizes import fits_broadcast, fits_one_task
from driftline.sources.workspace import (
    is_local,
    materialize,
    qualify_path,
    create_scratch_folder,
)

ROWS_PER_SALT = 256
MAX_HOT_KEYS = 10_000

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
_ROW_NUMBER_BITS = 33


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a wide transformation: the configured shuffle partitions, at least one per core."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    configured = [
        int(value) for name in config_keys if (value := spark.conf.get(name, None))
    ]
    # Spark's default of 200 suits a cluster that may still be scaling up, but only creates small files in local mode.
    fallback = [] if is_local(spark) else [int(spark.conf.get(config_keys[0]))]
    return max([spark.sparkContext.defaultParallelism, *(configured or fallback)])


def repartition_for_compute(
    df: DataFrame, *key: str, in_order: bool = False
) -> DataFrame:
    """Hash-partition `df` across all tasks before a step that explodes rows or is compute-intensive.

    Adaptive query execution sizes tasks by input bytes, and would give such a step too few.
    `in_order` also sorts within partitions, which makes a later sort of the exploded rows cheap.
    """
    repartitioned = df.repartition(get_parallelism(df.sparkSession), *key)
    return repartitioned.sortWithinPartitions(*key) if in_order else repartitioned


def materialize_bucketed(df: DataFrame, *key: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, so that later joins on that key shuffle only the other side."""
    spark = df.sparkSession
    table_name = f"driftline_{uuid.uuid4().hex}"
    writer = repartition_for_compute(df, *key).write.bucketBy(
        get_parallelism(spark), *key
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=f"{qualify_path(spark, create_scratch_folder(spark))}/rows",
    )
    # Spark stores bucketing metadata only for named tables. The DataFrame keeps it, and its files, after the drop.
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop the rows of a large table whose `key` isn't in `keys_df`, if `keys_df` is small enough to broadcast.

    This is only an optimization: it avoids shuffling the whole market for a few portfolios.
    """
    if fits_one_task(df) or not fits_broadcast(keys_df):
        return df
    return df.join(broadcast(keys_df.select(key).distinct()), key, "left_semi")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    demand: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `df` to a `lookup` table, salting the hot keys of `df`.

    A lookup that `fits_broadcast` is broadcast instead. Otherwise the rows of a hot key are salted by the hash
    of their `salt_by` columns, and only that key's lookup rows are replicated, at most once per ROWS_PER_SALT rows.

    Keys are counted in `df`, or in `demand`: a table that is cheaper to compute and has all the keys of `df`, with
    a similar distribution. It may omit the later `on` columns if the lookup has few rows per value of the first.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    demand = df if demand is None else demand
    key = [name for name in on if name in demand.columns]
    # At most MAX_HOT_KEYS rows. A key beyond the limit holds under 1 / MAX_HOT_KEYS of all rows, and joins unsalted.
    hot_keys = broadcast(_find_hot_keys(demand, key))

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return repartition_for_compute(
            side.join(hot_keys, key, "left")
            .withColumn("_salt", expr(salt_expr))
            .drop("_parts"),
            *on,
            "_salt",
        )

    salted = add_salt(df, f"pmod(xxhash64({salt_by}), coalesce(_parts, 1))")
    replicated = add_salt(
        prefilter_by_keys(lookup, demand, on[0]),
        "explode(sequence(0L, coalesce(_parts, 1) - 1))",
    )
    # The hint keeps Spark from broadcasting exploded rows, whose size it underestimates.
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*key).count().filter(f"count > {ROWS_PER_SALT}")
    # Salted keys are hash-partitioned, so it takes several salts per task to balance the load.
    salt_count = f"least(ceil(count / {ROWS_PER_SALT}), {8 * get_parallelism(df.sparkSession)}) AS _parts"
    return (
        counts.orderBy(desc("count"), *key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(*key, salt_count)
    )


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `group_size` and a 1-based `rank` by ascending `order_cols` within each group of `group_cols`.

    A ranking window sorts a whole group in one task, so it is used only if the table `fits_one_task`.
    Otherwise the rows are range-partitioned, so a large group spans many tasks. Each task numbers its own
    partition, and only the per-partition counts go through a window. Empty `group_cols` ranks the whole table.
    Group keys must not be null, and `order_cols` should be unique within a group.
    """
    if fits_one_task(df):
        ordered_window, full_window = _group_windows(group_cols, order_cols)
        rank = row_number().over(ordered_window).cast("long")
        return df.withColumns(
            {"rank": rank, "group_size": count("*").over(full_window)}
        )

    sort_cols = [*group_cols, *order_cols]
    ordered = df.repartitionByRange(
        get_parallelism(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    # Range bounds are sampled, so materialize the row numbers before two branches of the plan depend on them.
    numbered = materialize(
        ordered.withColumn("_position", monotonically_increasing_id())
    )
    numbered = numbered.withColumn(
        "_stretch", shiftright("_position", _ROW_NUMBER_BITS)
    )

    ordered_window, full_window = _group_windows(group_cols, ["_stretch"])
    partition_offsets = (
        numbered.groupBy(*group_cols, "_stretch")
        .agg(expr("count(*) AS _size"), expr("max(_position) AS _last"))
        .select(
            *group_cols,
            "_stretch",
            (F.sum("_size").over(ordered_window) - col("_last")).alias("_shift"),
            F.sum("_size").over(full_window).alias("group_size"),
        )
    )
    ranked = numbered.join(partition_offsets, [*group_cols, "_stretch"])
    return ranked.selectExpr(*df.columns, "_position + _shift AS rank", "group_size")


def _group_windows(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    ordered_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return ordered_window, ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
