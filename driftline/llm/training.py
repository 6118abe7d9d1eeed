"""Holdout splitting and sampling of labelled training data for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from driftline.llm.batches import readable
from driftline.operators.skew import repartition_for_compute
from driftline.sources.workspace import materialize

HOLDOUT_MODULUS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null IDs are always held out."""
    return coalesce(crc32(col(id_col).cast("string")) % HOLDOUT_MODULUS == 0, lit(True))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a materialized sample of at most `max_rows` full texts with a 0/1 `label`, excluding the holdout set.

    Documents are sampled by ID hash, so the result is independent of partitioning, and `draw` provides a
    deterministic pseudo-random order. Null, orphaned and conflicting labels are excluded. Null text is treated as
    empty. Rows are deduplicated by text and label so that a heavily duplicated text cannot dominate.
    """
    valid_labels = (
        labels.filter(~is_held_out() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("greatest"))
        .filter("label = greatest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled = (
        valid_labels.select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", readable("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduped_by_id = texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
    return materialize(
        repartition_for_compute(
            deduped_by_id.groupBy("text", "label").agg(F.min("draw").alias("draw")),
            "draw",
        )
    )
