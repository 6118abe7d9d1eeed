"""Test the pipeline on a synthetic corpus with injected cases, and every job on empty tables."""

import pytest

import corpus_pipeline
from driftline.llm import queries
from driftline.llm.byte_pairs import decode
from driftline.llm.tables import read_table
from driftline.sources.workspace import materialize
from tests.llm.support import prose, with_conflicting_columns, write_tables
from tests.support import collect_sorted_rows


def test_each_stage_removes_only_its_target_cases(spark, tmp_path, ranks):
    clean = {n: prose(n) for n in range(100)} | {
        100: None,
        101: prose("long", 50_000),
        None: prose("unnamed"),
    }
    toxic = {n: f"{prose(n)} you stupid idiot, you moron" for n in range(200, 240)}
    duplicates = {
        300: clean[1],
        301: clean[2].upper(),
        302: f"{clean[101]} more",
        303: "",
    }
    contaminated = {400: f"{prose(400)} {prose('item', 40)} {prose(401)}"}
    secrets = {500: f"{prose(500)} password = hunter22 and q7Zr2LxV9mKd4TfB8wYh3NcJ"}
    texts = clean | toxic | duplicates | contaminated | secrets
    data_dir = write_tables(
        tmp_path,
        documents=[*texts.items(), (3, clean[3])],
        labels=[(n, None, int(n in toxic)) for n in [*range(80), *range(200, 230)]],
        benchmark=[(1, prose("item", 40)), (2, None)],
    )

    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    expected_ids = set(texts)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, (toxic, duplicates, contaminated, ()), strict=True
    ):
        filtered_df, expected_ids = materialize(
            stage(spark, docs_df, data_dir)
        ), expected_ids.difference(dropped_ids)
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            doc_id for doc_id, in collect_sorted_rows(filtered_df, "doc_id")
        } == expected_ids
        docs_df = filtered_df

    expected_texts = clean | {
        100: "",
        500: f"{prose(500)} password = [SECRET] and [SECRET]",
    }
    assert collect_sorted_rows(docs_df.filter("doc_id = 500"), "n_chars") == [
        (len(expected_texts[500]),)
    ]
    decoded_rows = (
        encode(spark, docs_df, data_dir)
        .select("doc_id", decode("token_ids", ranks).cast("string"))
        .collect()
    )
    assert (dict(decoded_rows), len(decoded_rows)) == (
        expected_texts,
        len(expected_texts),
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.secret_spans,
        queries.nearest_embeddings,
        queries.benchmark_leaks,
        queries.toxicity_scores,
        queries.token_file_digests,
        queries.url_verdicts,
        queries.page_texts,
        queries.byte_pair_digests,
        queries.quality_scores,
        queries.simhash_groups,
        corpus_pipeline.run,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
