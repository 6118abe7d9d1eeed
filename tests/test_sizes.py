"""Test the size estimates that operators use to choose an execution plan."""

from driftline.operators.sizes import source_bytes


def test_source_bytes_sums_join_inputs_and_returns_none_if_any_size_is_unknown(
    spark, tmp_path
):
    spark.range(1_000).write.parquet(str(tmp_path / "ids"))
    ids = spark.read.parquet(str(tmp_path / "ids"))
    bytes_on_disk = sum(
        file.stat().st_size for file in (tmp_path / "ids").glob("part-*")
    )

    assert source_bytes(ids) == bytes_on_disk
    assert (
        source_bytes(ids.join(ids.selectExpr("id + 1 AS id"), "id"))
        == 2 * bytes_on_disk
    )
    assert (
        source_bytes(ids.join(spark.createDataFrame([(1,)], "id bigint"), "id")) is None
    )
