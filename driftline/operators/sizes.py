"""Size checks that let an operator choose between a simple plan and one for large data.

They use Spark's plan statistics, which come from file sizes and trigger no job. The estimate excludes rows
generated by `explode`, so such tables should be materialized before they are checked.
"""

from pyspark.sql import DataFrame


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within `spark.sql.autoBroadcastJoinThreshold`."""
    return _fits_size_limit(df, "spark.sql.autoBroadcastJoinThreshold")


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's advisory partition size."""
    return _fits_size_limit(df, "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the size of `df` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(df: DataFrame) -> int | None:
    """Return the total size of the source tables of `df`, or None if any is unknown. Joins don't inflate it."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    ]
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return None if unknown_size in sizes else sum(sizes)


def _fits_size_limit(df: DataFrame, config_key: str) -> bool:
    spark = df.sparkSession
    limit = spark.conf.get(config_key)
    if limit.startswith("-"):
        return False
    return estimated_bytes(
        df
    ) <= spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(limit)
