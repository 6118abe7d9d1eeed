"""Test block-max WAND against exhaustive scoring, and decontamination with injected benchmark items."""

import math
from collections import Counter

import numpy as np
import pytest

from driftline.llm import bm25
from driftline.llm.decontamination import (
    PASSAGE_WORDS,
    ContaminationCriteria,
    drop_contaminated,
    find_contamination,
    split_items,
)
from driftline.llm.queries import benchmark_leaks
from tests.llm.support import (
    documents,
    get_physical_plan,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

QUESTION = prose("question", 30)
ANSWER = prose("answer", 20)


def items(spark, *rows):
    return with_conflicting_columns(
        create_df(spark, rows, "item_id bigint, question string, answer string")
    )


def brute_force_bm25_scores(entries, queries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    for entry_id, entry in enumerate(entries):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            yield query_id, entry_id, sum(
                weights.get(term, 0) for term in set(query)
            ) / sum(weights.values())


@pytest.mark.parametrize("threshold", [0.11, 0.41, 0.71])
@pytest.mark.parametrize("n_terms", [30, 600])
def test_wand_matches_exhaustive_scoring(monkeypatch, threshold, n_terms):
    monkeypatch.setattr(bm25, "_CELLS_PER_PASS", 5_000)
    rng = np.random.default_rng(3)
    entries = [
        (rng.zipf(1.2, rng.integers(1, 20)) % n_terms).tolist() for _ in range(203)
    ]
    queries = rng.zipf(1.2, (90, 24)) % (n_terms + 1) - 1
    entry_ids = np.repeat(np.arange(len(entries)), list(map(len, entries)))

    actual = sorted(
        bm25.Bm25Index(entry_ids, np.concatenate(entries), n_terms).search(
            queries, threshold
        )
    )
    expected = sorted(
        row
        for row in brute_force_bm25_scores(entries, queries.tolist())
        if row[2] >= threshold
    )
    assert expected
    np.testing.assert_allclose(actual, expected)


def test_job_finds_exactly_the_contaminated_documents(spark, corpus):
    def normalize(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    doc_texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_rows(corpus, "documents")
    }
    item_texts = {
        row["item_id"]: normalize(row["text"]) for row in read_rows(corpus, "benchmark")
    }
    expected = [
        (doc_id, item_id)
        for doc_id, text in doc_texts.items()
        for item_id, item_text in item_texts.items()
        if item_text in text
    ]
    leaks_df = benchmark_leaks(spark, corpus)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == sorted(expected) != []


def test_detects_item_at_any_offset(spark):
    rows = [
        (n, f"{prose(n, n)} {ANSWER}") for n in [*range(2 * PASSAGE_WORDS), 150_000]
    ]
    matches_df = find_contamination(
        documents(spark, rows), items(spark, (7, None, ANSWER))
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "question_overlap", "answer_overlap"
    ) == [(n, None, 1.0) for n, _ in rows]


def test_detects_modified_and_partial_copies_but_not_reordered_words(spark):
    words = f"{QUESTION} {ANSWER}".split()
    variants = {
        1: "!!\n".join(words).upper(),
        2: " ".join("changed" if n % 12 == 5 else word for n, word in enumerate(words)),
        3: QUESTION,
        4: " ".join(reversed(words)),
        5: " ".join(words[:8]),
    }
    docs_df = documents(
        spark,
        [(n, f"{prose(n)} {variant} {prose(-n)}") for n, variant in variants.items()],
    )
    matches = {
        row.doc_id: row
        for row in find_contamination(
            docs_df, items(spark, (1, QUESTION, ANSWER))
        ).collect()
    }
    assert sorted(matches) == [1, 2, 3]
    assert (
        matches[1].score,
        matches[3].question_overlap,
        matches[3].answer_overlap,
    ) == (pytest.approx(1), 1, 0)


@pytest.mark.parametrize(
    "excerpt_words", [16, ContaminationCriteria().excerpt_words, 50]
)
def test_detects_excerpts_at_minimum_length_but_not_below(spark, excerpt_words):
    question = prose("long question", 120)
    answer = prose("long answer", 100)
    words = f"{question} {answer}".split()
    starts = range(len(words) - excerpt_words + 1)

    def embed_excerpt(start, length):
        return f"{prose(start, start % 70)} quote {' '.join(words[start : start + length])} unquote {prose(-start)}"

    rows = [(n, embed_excerpt(n, excerpt_words)) for n in starts] + [
        (-1, embed_excerpt(n, excerpt_words - 1)) for n in starts
    ]
    criteria = ContaminationCriteria(excerpt_words=excerpt_words)
    matches_df = find_contamination(
        documents(spark, rows), items(spark, (1, question, answer)), criteria
    )
    assert collect_sorted_rows(matches_df, "doc_id") == [(n,) for n in starts]


def test_rejects_excerpt_length_too_short_for_retrieval():
    with pytest.raises(ValueError, match="excerpt_words"):
        ContaminationCriteria(excerpt_words=15)


@pytest.mark.parametrize("index_bytes", [400, 10**6])
def test_edge_case_rows_with_single_or_sharded_index(spark, index_bytes):
    edge_case_items = [
        (2, None, None),
        (3, "", "?!"),
        (None, "Ten plus five?", "15"),
        (4, "漢字の質問はこれです", "答えはそれです"),
    ]
    benchmark_df = items(
        spark, *[(1, QUESTION, ANSWER)] * 2, *edge_case_items, (5, "Five?", "is")
    )
    clean = [
        (1, None),
        (2, ""),
        (3, prose(3)),
        (3, prose(3)),
        (4, "ten plus five is 16"),
    ]
    contaminated = [
        (None, "So: ten plus five? 15."),
        (6, "前漢字の質問はこれです。答えはそれです後"),
        *[(5, f"{QUESTION} {ANSWER}")] * 2,
    ]
    docs_df = documents(spark, clean + contaminated)

    matches_df = find_contamination(docs_df, benchmark_df, index_bytes=index_bytes)
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (None, None),
        (5, 1),
        (5, 1),
        (6, 4),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df, index_bytes=index_bytes)
    ) == collect_sorted_rows(documents(spark, clean))


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, prose(1)), (2, None)]), items(spark)
        ).count()
        == 2
    )


def test_splits_items_at_last_question_mark_or_midpoint(spark):
    texts = ["Why? Why not? Because.", "one two\nthree", "", None]
    assert collect_sorted_rows(
        split_items(create_df(spark, enumerate(texts), "item_id bigint, text string"))
    ) == [
        (0, "Why? Why not?", " Because."),
        (1, "one two", "three"),
        (2, "", ""),
        (3, None, None),
    ]
