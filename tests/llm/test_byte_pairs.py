"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import hashlib
import random
import string
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm.byte_pairs import SPLIT_PATTERN, Encoder, decode, encode, round_trip
from driftline.llm.queries import byte_pair_digests
from tests.llm.support import documents, get_physical_plan, prose, read_rows
from tests.support import create_df, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"a'.7 \n\t\0\x1c\x85\xa0\u3000é漢😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoders(ranks):
    return Encoder(ranks), library(ranks)


def test_job_matches_tiktoken_without_shuffle(spark, corpus, encoders):
    def compute_digests(row):
        token_ids = np.array(encoders[1](row["text"]), "<u4")
        return (
            row["doc_id"],
            len(token_ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (token_ids, row["text"].encode())
            ),
        )

    result_df = byte_pair_digests(spark, corpus)
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        get_physical_plan(result_df).count("ArrowEvalPython")
        == get_physical_plan(result_df).count("apply(")
        == 1
    )
    assert collect_sorted_rows(result_df) == sorted(
        map(compute_digests, read_rows(corpus, "documents"))
    )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text(st.characters(exclude_categories="C"))
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_arbitrary_texts_match_tiktoken(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_splitting_matches_tiktoken_for_all_unicode_letters_and_digits(encoders):
    encoder, reference_encode = encoders
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The suffix 's is pre-tokenized as one piece only after a letter or digit.
    texts = [f"a{character}'s" for character in characters]
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, token_ids in zip(texts, encoded)
        if token_ids != reference_encode(text)
    ] == []


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "ab", "=-", "01", string.ascii_lowercase, "漢字é"]
)
def test_pieces_of_varying_length_match_tiktoken(encoders, alphabet):
    encoder, reference_encode = encoders
    texts = [
        "".join(random.Random(n).choices(alphabet, k=n))
        for n in [*range(70), 127, 128, 256, 257, 20_000]
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken(seed):
    """Cover merges that create a lower-ranked pair and tokens that are unreachable by merging."""
    rng = random.Random(seed)
    tokens = rng.sample(
        [bytes(token) for size in (2, 3, 4) for token in product(b"ab", repeat=size)],
        20,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = [
        "".join(rng.choices("aab", k=size)) for size in (3, 4, 4, 9, 100, 300, 301, 600)
    ]
    assert Encoder(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(library(ranks), texts)
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, ranks, packed):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "é😀\0 "),
        (3, "é😀\0 "),
        (4, prose(4, 10**5)),
        (5, "a" * 10**6),
    ]
    decoded_df = documents(spark, rows).select(
        "doc_id", decode(encode("text", ranks, packed), ranks)
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_fused_round_trip_matches_separate_encode_and_decode(spark, ranks):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "é😀\0 "),
        (3, "é😀\0 "),
        (4, prose(4, 10**5)),
    ]
    docs_df = documents(spark, rows)
    ids_col = encode("text", ranks, packed=True)
    round_trip_col = round_trip("text", ranks).alias("trip")
    expected_df = docs_df.select(
        "doc_id", ids_col.alias("ids"), decode(ids_col, ranks).alias("decoded")
    )
    assert collect_sorted_rows(
        docs_df.select("doc_id", round_trip_col).select("doc_id", "trip.*")
    ) == collect_sorted_rows(expected_df)
    assert documents(spark, []).select(round_trip_col).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"], ranks[b"\xc3"]], None, [], [-1], [0, 10**9], [None]]
    decoded_df = create_df(spark, enumerate(id_lists), "n int, ids array<int>").select(
        "n", decode("ids", ranks)
    )
    assert [data for _, data in collect_sorted_rows(decoded_df)] == [
        b"a\xc3",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_replaces_invalid_utf8_bytes(spark, ranks):
    malformed_df = spark.sql(
        "SELECT string(X'61FF62') AS text"
    )  # Intentionally invalid UTF-8
    assert collect_sorted_rows(
        malformed_df.select(decode(encode("text", ranks), ranks))
    ) == [("a\ufffdb".encode(),)]
