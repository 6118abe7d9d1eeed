"""Test that skew-handling operators match the built-in equivalents and keep partitions balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, count_distinct, row_number, spark_partition_id

from driftline.operators.sizes import fits_broadcast, fits_one_task
from driftline.operators.skew import rank_within, salted_join
from tests.support import assert_same_rows

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key."""
    return spark.range(ROW_COUNT).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 997) AS key", "hash(id) % 1000 AS value"
    )


@pytest.mark.parametrize(
    ("n_rows", "fits"),
    [(10**3, (True, True)), (4 * 10**6, (False, True)), (10**9, (False, False))],
)
def test_size_thresholds_use_session_config(spark, n_rows, fits):
    assert (
        fits_broadcast(spark.range(n_rows)),
        fits_one_task(spark.range(n_rows)),
    ) == fits


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_splits_hot_key_across_partitions(spark, skewed, how):
    lookup = spark.range(1800).selectExpr("id % 900 AS key", "id AS payload")
    joined = salted_join(skewed, lookup, ["key"], "id", how)
    assert_same_rows(joined, skewed.join(lookup, "key", how))
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_skips_salting_when_composite_key_is_not_skewed(spark, skewed):
    lookup = spark.range(-999, 1000).selectExpr("0L AS key", "id AS value")
    joined = salted_join(skewed, lookup, ["key", "value"], "id").withColumn(
        "task", spark_partition_id()
    )
    assert joined.count() >= ROW_COUNT / 2
    assert (
        joined.groupBy("value")
        .agg(count_distinct("task").alias("tasks"))
        .filter("tasks > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_handles_small_input_with_large_lookup(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", 10_000)
    df = spark.range(400).selectExpr("id", "IF(id < 300, 7, id - 350) AS key")
    lookup = spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS payload")
    assert_same_rows(
        salted_join(df, lookup, ["key"], "id", how), df.join(lookup, "key", how)
    )


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.usefixtures("nothing_is_small")
def test_distributed_rank_matches_window_row_number(skewed, group):
    window_columns = {
        "rank": row_number()
        .over(Window.partitionBy(*group).orderBy("value", "id"))
        .cast("long"),
        "group_size": count("*").over(Window.partitionBy(*group)),
    }
    assert_same_rows(
        rank_within(skewed, group, ["value", "id"]), skewed.withColumns(window_columns)
    )
