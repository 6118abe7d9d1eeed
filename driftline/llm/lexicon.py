"""Learn a lexicon of toxic word stems from labelled texts.

A word's evidence in a text is its frequency per 100 words, smoothed for short texts and capped at 1. Spark aggregates
the evidence by stem and label, and keeps the stems most associated with toxic texts as candidates. Greedy set cover
then selects a small subset that covers the toxic texts. Words that only co-occur add no marginal gain and are dropped.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from driftline.llm.batches import SLICE_BYTES, byte_lengths, split_ranges_by_size
from driftline.llm.toxicity_features import NormalizedTexts

STEM_LENGTHS = range(4, 13)
CANDIDATE_STEMS = 2_000
MAX_STEMS = 300
MIN_TEXTS = 3
MIN_GAIN = 1.2
CLEAN_PENALTY = 2.0  # per unit of evidence in a non-toxic text
TARGET_EVIDENCE = 1.5  # per toxic text


def learn_lexicons(sample: DataFrame, n_folds: int) -> list[list[str]]:
    """Learn one lexicon per held-out fold, then one from all folds, using rows of `text`, `label` and `fold`."""
    stems = _select_candidate_stems(sample)

    def extract_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, normalized in iter_tokenized_slices(batches):
            text_ids, stem_ids, evidence = _compute_stem_evidence(normalized, stems)
            metadata = {
                name: batch[name].take(text_ids) for name in ("draw", "fold", "label")
            }
            yield pa.record_batch({**metadata, "stem": stem_ids, "evidence": evidence})

    stem_evidence = sample.mapInArrow(
        extract_evidence,
        "draw bigint, fold int, label int, stem bigint, evidence double",
    )
    # Set cover needs per-text evidence only for toxic texts; per-stem totals are enough for the rest.
    totals = stem_evidence.groupBy(
        expr("IF(label = 1, draw, 0) AS draw"), "fold", "label", "stem"
    ).sum("evidence")
    sample_keys, folds, labels, stem_ids, evidence = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    text_ids = np.unique(sample_keys, return_inverse=True)[1]
    train_masks = (folds != held_out_fold for held_out_fold in range(n_folds + 1))
    lexicons = (
        [
            stems[i]
            for i in _greedy_set_cover(
                text_ids[mask], labels[mask], stem_ids[mask], evidence[mask]
            )
        ]
        for mask in train_masks
    )
    # A stem is redundant if another selected stem is a prefix of it.
    return [
        [stem for stem in lexicon if sum(map(stem.startswith, lexicon)) == 1]
        for lexicon in lexicons
    ]


def iter_tokenized_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, NormalizedTexts]]:
    """Yield size-bounded slices of each batch, paired with their normalized, tokenized texts."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            byte_lengths(batch["text"]), SLICE_BYTES
        ):
            yield batch[start:end], NormalizedTexts(batch["text"][start:end])


def _select_candidate_stems(sample: DataFrame) -> list[str]:
    """Return the highest-gain stems, longest first so that ties favour the stem least prone to false positives."""

    def compute_word_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, normalized in iter_tokenized_slices(batches):
            text_ids, word_ids, evidence = _compute_evidence(
                normalized, normalized.text_of, normalized.codes
            )
            is_toxic = batch["label"].to_numpy()[text_ids] == 1
            gain = np.bincount(
                word_ids,
                np.where(is_toxic, evidence, -CLEAN_PENALTY * evidence),
                len(normalized.forms),
            )
            n_texts = np.bincount(word_ids[is_toxic], minlength=len(normalized.forms))
            yield pa.record_batch(
                {
                    "form": normalized.forms,
                    "gain": gain.astype(np.float64),
                    "n_texts": n_texts,
                }
            )

    lengths_expr = (
        f"sequence({STEM_LENGTHS[0]}, least(length(form), {STEM_LENGTHS[-1]}))"
    )
    candidates = (
        sample.mapInArrow(
            compute_word_stats, "form string, gain double, n_texts bigint"
        )
        .filter(F.length("form") >= STEM_LENGTHS[0])
        .selectExpr("*", f"explode({lengths_expr}) AS length")
        .groupBy(expr("left(form, length) AS stem"))
        .agg(F.sum("gain").alias("gain"), F.sum("n_texts").alias("n_texts"))
        .filter((col("gain") >= MIN_GAIN) & (col("n_texts") >= MIN_TEXTS))
        .orderBy(desc("gain"), "stem")
        .limit(CANDIDATE_STEMS)
    )
    return sorted(
        (row["stem"] for row in candidates.collect()),
        key=lambda stem: (-len(stem), stem),
    )


def _compute_evidence(
    normalized: NormalizedTexts, text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate term occurrences into distinct (text id, term id) pairs and return them with their evidence."""
    pairs, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    text_ids, term_ids = np.divmod(pairs, 2**32)
    evidence = np.minimum(100 * counts / (normalized.n_words[text_ids] + 100), 1)
    # Quantize to multiples of a power of two, which sum exactly, so the lexicon doesn't depend on summation order.
    return text_ids, term_ids, np.round(evidence * 4096) / 4096


def _compute_stem_evidence(
    normalized: NormalizedTexts, stems: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_ids, stem_ids = [], []
    for length in STEM_LENGTHS:
        candidates = pa.array(
            [stem if len(stem) == length else None for stem in stems], pa.string()
        )
        word_to_stem = (
            pc.index_in(
                pc.utf8_slice_codeunits(normalized.forms, 0, length), candidates
            )
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero((word_to_stem >= 0)[normalized.codes])
        text_ids.append(normalized.text_of[positions])
        stem_ids.append(word_to_stem[normalized.codes[positions]])
    return _compute_evidence(
        normalized, np.concatenate(text_ids), np.concatenate(stem_ids)
    )


def _greedy_set_cover(
    text_ids: np.ndarray, labels: np.ndarray, stem_ids: np.ndarray, evidence: np.ndarray
) -> Iterator[int]:
    is_toxic = labels == 1
    cost = CLEAN_PENALTY * np.bincount(
        stem_ids[~is_toxic], evidence[~is_toxic], CANDIDATE_STEMS
    )
    text_ids = text_ids[is_toxic]
    stem_ids = stem_ids[is_toxic]
    evidence = evidence[is_toxic]
    cost[np.bincount(stem_ids, minlength=CANDIDATE_STEMS) < MIN_TEXTS] = np.inf
    residual = np.full(text_ids.max(initial=0) + 1, TARGET_EVIDENCE)
    for _ in range(MAX_STEMS):
        gains = (
            np.bincount(
                stem_ids, np.minimum(evidence, residual[text_ids]), CANDIDATE_STEMS
            )
            - cost
        )
        best = gains.argmax()
        if gains[best] < MIN_GAIN:
            return
        yield best
        mask = stem_ids == best
        residual[text_ids[mask]] = np.maximum(
            residual[text_ids[mask]] - evidence[mask], 0
        )
        cost[best] = np.inf
