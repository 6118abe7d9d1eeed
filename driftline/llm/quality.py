"""Score text quality with the byte-level convolutional network in `byte_cnn`.

The network is trained on a sample capped by row count and byte size. Its 130 KB of weights are then shipped to the
executors, where scoring runs as a projection over every byte of every text.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from driftline.llm.batches import batched_text_udf
from driftline.llm.byte_cnn import TEXTS_PER_STEP, Network, train, init_network
from driftline.llm.training import labelled_sample

TRAINING_ROWS = 8_000
TRAINING_BYTES = 32 * 2**20
MAX_STEPS = 600
MAX_EPOCHS = 40
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A trained text quality classifier."""

    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Rows are scored independently; null counts as empty."""
        # Round off floating-point noise, which can depend on a text's position in a matrix multiplication.
        return batched_text_udf(
            lambda texts: pa.array(self.network.probability(texts).round(9)), "double"
        )(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = TRAINING_ROWS,
    max_bytes: int = TRAINING_BYTES,
) -> QualityModel:
    """Fit a model to `labels.quality` on a `training.labelled_sample` capped at `max_rows` and `max_bytes`.

    Texts larger than 1% of `max_bytes` are excluded. If there are no labels, all texts score 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows).filter(
        octet_length("text") <= max_bytes // 100
    )
    cumulative_bytes = F.sum(octet_length("text")).over(Window.orderBy("draw"))
    within_budget = sample.select("draw", cumulative_bytes.alias("so_far")).filter(
        col("so_far") <= max_bytes
    )
    table = (
        sample.join(broadcast(within_budget), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )

    targets = table["label"].to_numpy()
    network = init_network((targets.sum() + 0.5) / (len(targets) + 1))
    steps_per_epoch = -(-len(targets) // TEXTS_PER_STEP)
    train(
        network,
        table["text"].combine_chunks(),
        targets,
        min(MAX_STEPS, MAX_EPOCHS * steps_per_epoch),
    )
    return QualityModel(network)
