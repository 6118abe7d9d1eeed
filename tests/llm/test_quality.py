"""Test quality scores on held-out documents, and the byte CNN against reference calculations."""

import numpy as np
import pyarrow as pa
import pytest

from driftline.llm import byte_cnn
from driftline.llm.quality import fit_quality
from driftline.llm.queries import quality_scores
from tests.llm.support import documents, prose, read_rows
from tests.support import create_df, collect_sorted_rows

TEXTS = pa.array(["", "é", prose(1, 30), prose(2, 200)])


@pytest.fixture
def network():
    rng = np.random.default_rng(6)
    return byte_cnn.Network(
        *(rng.normal(0, 0.2, param.shape) for param in byte_cnn.init_network(0.5))
    )


def test_job_is_accurate_on_held_out_documents(spark, corpus):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(corpus, "labels")}
    rows = quality_scores(spark, corpus).collect()
    assert len(rows) == len(read_rows(corpus, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    def generate_junk_text(seed, n_words=40):
        return prose(seed, n_words).replace(" ", "$$$ ")

    training_rows = [
        (n, generate_junk_text(n) if n % 3 == 0 else prose(n, 40)) for n in range(90)
    ] + [(91, None), (92, "")]
    labels_df = create_df(
        spark,
        [(n, int(n % 3 > 0)) for n in range(93)] + [(None, 1)],
        "doc_id bigint, quality int",
    )
    model = fit_quality(documents(spark, training_rows), labels_df)

    texts = [
        None,
        "",
        prose("long", 200_000),
        f"{prose('start', 2_000)} {generate_junk_text('end', 200_000)}",
        generate_junk_text(1),
        generate_junk_text(1),
    ]
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    (
        null_score,
        empty_score,
        clean_score,
        junk_suffix_score,
        junk_score,
        duplicate_score,
    ) = (score for _, score in collect_sorted_rows(scored_df))
    assert (null_score, junk_score) == (empty_score, duplicate_score)
    assert max(junk_score, junk_suffix_score) < 0.3 < clean_score


def test_scores_default_to_half_without_labels(spark):
    docs_df = documents(spark, [(1, prose(1)), (2, None)])
    model = fit_quality(docs_df, create_df(spark, [], "doc_id bigint, quality int"))
    assert collect_sorted_rows(docs_df.select(model.score("text"))) == [(0.5,), (0.5,)]


@pytest.mark.parametrize("size", [4, 127, 128, 129, 248, 249, 1_000])
def test_chunks_cover_every_convolution_window(size):
    def get_windows(symbols):
        return set(zip(*(symbols[offset:] for offset in range(byte_cnn.FILTER_BYTES))))

    text = np.random.default_rng(size).bytes(size)
    (symbols,) = byte_cnn.Chunks(pa.array([text])).in_passes()
    assert {
        window
        for chunk in symbols.T.tolist()
        for window in get_windows(chunk)
        if max(window) < 256
    } == get_windows(text)


def test_scores_are_independent_of_batching(network, monkeypatch):
    batch_scores = network.probability(TEXTS)
    monkeypatch.setattr(byte_cnn, "_CHUNKS_PER_PASS", 3)
    assert [
        network.probability(TEXTS[n : n + 1])[0] for n in range(len(TEXTS))
    ] == pytest.approx(batch_scores)


def test_gradient_matches_finite_differences(network):
    labels = np.array([1, 0, 0, 1])

    def compute_loss(model):
        return -np.log(np.abs(1 - labels - model.probability(TEXTS))).mean()

    for name, grad in network.gradient(TEXTS, labels)._asdict().items():
        step = 1e-7 * np.random.default_rng(7).normal(size=grad.shape)
        model_plus, model_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        assert (
            compute_loss(model_plus) - compute_loss(model_minus)
        ) / 2 == pytest.approx((grad * step).sum(), rel=1e-4, abs=1e-14)
