"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Training uses a bounded sample. The texts stay on the executors, which count stems and compute features; the trees
are fitted on the resulting small feature matrix. Scoring is a projection that reads each text in full.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod

from driftline.functions.ragged import list_values
from driftline.llm.batches import to_list_array, batched_text_udf
from driftline.llm.boosting import CalibratedTrees, fit_calibrated
from driftline.llm.lexicon import learn_lexicons, iter_tokenized_slices
from driftline.llm.toxicity_features import FEATURES, NormalizedTexts
from driftline.llm.training import labelled_sample

TRAINING_ROWS = 20_000
N_FOLDS = 5
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and the tree ensemble that combines it with the other features."""

    lexicon: Sequence[str]
    trees: CalibratedTrees

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based only on that text. Null is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.trees.probability(NormalizedTexts(texts).features(self.lexicon))
            )

        return batched_text_udf(score_batch, "double")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model that predicts `labels.toxic` on a `training.labelled_sample` of at most `max_rows` documents.

    Training features use out-of-fold lexicons, so the trees learn how well a lexicon generalizes to unseen text.
    With no positive labels (including empty input), all texts score 0; with only positive labels, they score 1.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows).withColumn(
        "fold", pmod("draw", N_FOLDS).cast("int")
    )
    *out_of_fold_lexicons, lexicon = learn_lexicons(sample, N_FOLDS)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, normalized_texts in iter_tokenized_slices(batches):
            features_by_fold = np.stack(
                [normalized_texts.features(stems) for stems in out_of_fold_lexicons]
            )
            out_of_fold_features = features_by_fold[
                batch["fold"].to_numpy(), np.arange(len(batch))
            ]
            features = to_list_array(
                np.arange(len(batch) + 1) * len(FEATURES), out_of_fold_features.ravel()
            )
            yield batch.select(["draw", "fold", "label"]).append_column(
                "features", features
            )

    table = sample.mapInArrow(
        extract_features, "draw bigint, fold int, label int, features array<double>"
    ).toArrow()
    table = table.sort_by("draw")
    features = list_values(table["features"].combine_chunks()).reshape(
        -1, len(FEATURES)
    )
    is_monotonic = np.array(list(FEATURES.values()))
    return ToxicityModel(
        lexicon,
        fit_calibrated(
            features, table["label"].to_numpy(), table["fold"].to_numpy(), is_monotonic
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, with all columns. Duplicate rows get the same result."""
    return docs.filter(model.score("text") < threshold)
