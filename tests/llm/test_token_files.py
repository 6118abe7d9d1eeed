"""Test token files against the tokenizers library, reading them back with Spark and NumPy memory maps."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from tokenizers import Tokenizer

from driftline.llm import token_files, tokenizing
from driftline.llm.queries import (
    WORD_TOKENIZER_FILE,
    token_file_digests,
    resolve_tokenizer_path,
)
from driftline.llm.tables import read_table
from driftline.llm.token_files import read_token_files, write_token_files
from driftline.operators.skew import get_parallelism
from tests.llm.support import documents, prose, read_rows, write_tables
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aB'.,!? \n\t\x01\x1c\x85\xa0\u0301Σİ7😀",
    "'s",
    "word",
    "<|endoftext|>",
]


def get_reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = resolve_tokenizer_path(WORD_TOKENIZER_FILE).read_text("utf-8")
    return tokenizing.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def test_job_matches_reference_tokenizer(spark, corpus):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_rows(corpus, "documents"))
    )
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in get_reference_token_ids(WORD_TOKENIZER_FILE, texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_rows(token_file_digests(spark, corpus)) == list(expected)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "dtype"),
    [
        (WORD_TOKENIZER_FILE, True, 2, "<u2"),
        ("byte_bpe_50k.json", False, 70_000, "<u4"),
    ],
)
def test_writes_edge_case_rows_to_flat_files_in_sorted_order(
    spark, tmp_path, name, by_word, end_id, dtype
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, prose(2, 60_000)),
        (2**62, " "),
    ]
    write_token_files(
        documents(spark, rows[::-1]),
        resolve_tokenizer_path(name),
        str(tmp_path),
        end_id,
        by_word,
        n_shards=3,
    )
    token_ids = [
        [*ids, end_id]
        for ids in get_reference_token_ids(name, [text for _, text in rows])
    ]
    offsets = list(accumulate(map(len, token_ids), initial=0))

    stored_rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "token_ids"
    )
    assert stored_rows == [
        (start, doc_id, ids)
        for start, (doc_id, _), ids in zip(offsets, rows, token_ids)
    ]

    shards = pq.read_table(tmp_path / "manifest").sort_by("shard").to_pylist()
    tokens = [
        np.memmap(tmp_path / f"{shard['name']}.tokens", dtype, "r") for shard in shards
    ]
    end_offsets = [
        np.memmap(tmp_path / f"{shard['name']}.offsets", "<u8", "r")[1:] + shard["base"]
        for shard in shards
    ]
    assert len(shards) > 1
    assert (np.concatenate(tokens).tolist(), np.concatenate(end_offsets).tolist()) == (
        sum(token_ids, []),
        offsets[1:],
    )


def test_shard_count_scales_with_input_size_regardless_of_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, documents=[(n, prose(n)) for n in range(400)])
    expected_shards = get_parallelism(spark) + 3
    monkeypatch.setattr(
        token_files,
        "SHARD_BYTES",
        (tmp_path / "documents.parquet").stat().st_size // expected_shards + 1,
    )
    docs_df = read_table(spark, data_dir, "documents")
    write_token_files(
        docs_df,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        str(tmp_path / "tokens"),
        2,
    )
    assert len(pq.read_table(tmp_path / "tokens" / "manifest")) == expected_shards


def test_ignores_orphan_files_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, [(1, "some words")]),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        str(tmp_path),
        2,
    )
    write_token_files(*write_args)
    (token_path,) = tmp_path.glob("*.tokens")
    (tmp_path / "shard-000000-lostattempt.tokens").write_bytes(b"\1\0")
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path)), "n_tokens") == [
        (3,)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)
    token_path.write_bytes(b"\1\0")
    with pytest.raises(Exception, match="sizes that the manifest lists"):
        read_token_files(spark, str(tmp_path)).collect()


def test_reads_shard_in_batches_when_mmap_is_unavailable(spark, tmp_path, monkeypatch):
    texts = [prose(n, n % 150) for n in range(1_200)]
    docs_df = documents(spark, enumerate(texts))
    write_token_files(
        docs_df,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        str(tmp_path),
        2,
        n_shards=1,
    )
    (shard,) = pq.read_table(tmp_path / "manifest").to_pylist()
    fake_remote_location = (
        SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem()),
        tmp_path.name,
    )
    monkeypatch.setattr(
        token_files, "arrow_file_system", lambda _: fake_remote_location
    )
    monkeypatch.setattr(token_files, "_IDS_PER_BATCH", 500)

    stored_rows = []
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()
    for batch in token_files._read_shard(str(tmp_path), shard, packed=False):
        stored_rows += [
            (row["doc_id"], row["start"], row["token_ids"]) for row in batch.to_pylist()
        ]
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    token_ids = [
        [*ids, 2] for ids in get_reference_token_ids(WORD_TOKENIZER_FILE, texts)
    ]
    assert stored_rows == list(
        zip(
            range(len(token_ids)), accumulate(map(len, token_ids), initial=0), token_ids
        )
    )
    assert (
        max(allocated_bytes)
        < (tmp_path / f"{shard['name']}.tokens").stat().st_size / 10
    )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    word_encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    word_encoder, tokenizer = encoders
    for text in map(prose, range(4)):
        assert word_encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        tokenizing.WordEncoder(
            resolve_tokenizer_path("byte_bpe_50k.json").read_text("utf-8")
        )
