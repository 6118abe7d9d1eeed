"""Tests for toxicity scoring on held-out documents and for the model's components. All toxic text is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from driftline.llm.boosting import fit_calibrated, fit_isotonic, fit_trees
from driftline.llm.queries import toxicity_scores
from driftline.llm.toxicity import drop_toxic, fit_toxicity
from driftline.llm.toxicity_features import FEATURES, NormalizedTexts
from driftline.llm.training import labelled_sample
from tests.llm.support import documents, prose, read_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def labels(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "doc_id bigint, toxic int"))


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, corpus):
    labels_by_id = {row["doc_id"]: row["toxic"] for row in read_rows(corpus, "labels")}
    rows = toxicity_scores(spark, corpus).collect()
    assert len(rows) == len(read_rows(corpus, "documents"))
    assert all(
        0 <= r.score <= 1
        and r.predicted == (r.score >= 0.5)
        and r.held_out == held_out(r.doc_id)
        for r in rows
    )
    for label, min_recall in ((0, 0.97), (1, 0.7)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_learns_terms_outside_seed_lexicon_and_scores_edge_case_rows(spark):
    def make_text(n):
        return prose(n, 80) + f" zorgl{'aeiou'[n % 5]}t zorglish" * (n % 4 == 0)

    train_df = documents(
        spark, [(n, make_text(n)) for n in range(300)] + [(300, None), (301, "")]
    )
    model = fit_toxicity(
        train_df, labels(spark, [(n, int(n % 4 == 0 and n < 300)) for n in range(302)])
    )
    assert model.lexicon == ["zorgl"]

    clean = [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose(4, 200_000)),
        (5, "x" * 10**6),
        (2, ""),
    ]
    toxic = [
        (6, f"{prose(6, 80)} Z0RGLX, z.o.r.g.l!"),
        (7, f"{prose(7, 50_000)} {'zorgly ' * 1_500}"),
    ]
    assert collect_sorted_rows(
        drop_toxic(documents(spark, clean + toxic), model)
    ) == collect_sorted_rows(documents(spark, clean))


@pytest.mark.parametrize(("label", "score"), [(None, 0), (0, 0), (1, 1)])
def test_single_class_labels_give_constant_score(spark, label, score):
    docs_df = documents(spark, [(n, prose(n, 20)) for n in range(20)])
    model = fit_toxicity(docs_df, labels(spark, [(n, label) for n in range(20)]))
    assert set(collect_sorted_rows(docs_df.select(model.score("text")))) == {(score,)}


def test_labelled_sample_respects_limit_and_excludes_invalid_and_held_out_labels(spark):
    a, b, c, d, e, f, orphan_id = [n for n in range(20) if not held_out(n)][:7]
    held_out_id = next(filter(held_out, range(100)))
    docs_df = documents(
        spark,
        [
            (a, "x"),
            (a, "x"),
            (b, "x"),
            (c, None),
            (d, "d"),
            (e, "e"),
            (f, "f"),
            (held_out_id, "h"),
        ],
    )
    labels_df = labels(
        spark,
        [
            (a, 1),
            (b, 1),
            (c, 0),
            (d, 0),
            (d, 1),
            (e, None),
            (f, 0),
            (held_out_id, 1),
            (orphan_id, 1),
        ],
    )
    assert collect_sorted_rows(
        labelled_sample(docs_df, labels_df, "toxic", 100), "text", "label"
    ) == [("", 0), ("f", 0), ("x", 1)]
    assert labelled_sample(docs_df, labels_df, "toxic", 1).count() == 1


def test_features_match_known_values():
    texts = pa.array(
        ["YOU are an 1d1ot! one two three four five zorgle", "", "you", "idiot"]
    )
    sentence, empty, _, insult_only = (
        dict(zip(FEATURES, row)) for row in NormalizedTexts(texts).features(["zorg"])
    )
    assert sentence == pytest.approx(
        dict.fromkeys(FEATURES, 0.1)
        | {
            "log_words": np.log(11),
            "lexicon_density": 0.2,
            "damped_lexicon_density": 2 / 110,
        }
        | {"distinct_lexicon_words": 2, "densest_burst": 2}
    )
    assert set(empty.values()) == {0}
    assert insult_only["aimed_density"] == 0


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(4).random((3_000, 3))
    targets = ((features[:, 0] > 0.6) != (features[:, 1] > 0.3)).astype(int)
    trees = fit_trees(features[:2_000], targets[:2_000], np.zeros(3, bool))
    assert np.mean((trees.log_odds(features[2_000:]) > 0) == targets[2_000:]) > 0.96


def test_isotonic_regression_pools_violators_and_ties():
    knots, rates = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert np.interp([1, 2, 3, 4, 5], knots, rates).tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_calibrated_scores_approximate_true_probabilities():
    rng = np.random.default_rng(5)
    features = rng.random((6_000, 1))
    targets = (rng.random(6_000) < features[:, 0] ** 2).astype(int)
    model = fit_calibrated(features, targets, np.arange(6_000) % 5, np.ones(1, bool))
    assert np.abs(model.probability(features) - features[:, 0] ** 2).mean() < 0.03
