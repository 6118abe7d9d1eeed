"""Test SimHash near-duplicate grouping against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from driftline.llm.components import connected_components
from driftline.llm.hamming import spanning_links
from driftline.llm.queries import simhash_groups
from driftline.llm.simhash import drop_near_duplicates
from tests.llm.support import (
    documents,
    get_physical_plan,
    prose,
    read_rows,
    write_tables,
)
from tests.support import create_df, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One\x0btwo",
    "one two",
    "É a\xa0b\x1cc d",
    "a b c " * 50,
    prose(1, 70_000),
]


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        if components.get(a, {a}) is not components.get(b):
            merged = frozenset({a, b, *components.get(a, ()), *components.get(b, ())})
            components |= dict.fromkeys(merged, merged)
    return components


def test_job_matches_brute_force(spark, corpus, tmp_path):
    texts = [row["text"] for row in read_rows(corpus, "documents")] + EDGE_CASE_TEXTS
    texts += [f"{prose('base', 2_000)} {n}" for n in range(20)]
    fingerprints = list(map(plain_fingerprint, texts))
    components = find_connected_components(
        find_near_duplicate_pairs(set(fingerprints), 3)
    )
    expected = [
        (n, f"{fp:016x}", min(map(fingerprints.index, components.get(fp, [fp]))))
        for n, fp in enumerate(fingerprints)
    ]
    assert components
    assert (
        collect_sorted_rows(
            simhash_groups(spark, write_tables(tmp_path, documents=enumerate(texts)))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 1024), (3, 1024), (3, 40), (4, 1024)]
)
def test_spanning_links_preserve_connectivity_in_chains_and_dense_clusters(
    spark, distance, bucket_rows
):
    rng = random.Random(8)

    def flip_bits(value, bit_positions, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(400):
        fingerprints.append(flip_bits(fingerprints[-1], range(64), rng.randint(1, 5)))
    fingerprints += [
        flip_bits(fingerprints[0], range(32), rng.randint(2, 7)) for _ in range(200)
    ]
    fingerprints += [flip_bits(fp, range(32, 64), 1) for fp in fingerprints[-60:]]
    signed_fingerprints = {fp - 2**64 * (fp >> 63) for fp in fingerprints}

    edges_df = spanning_links(
        create_df(spark, [(fp,) for fp in signed_fingerprints], "fingerprint bigint"),
        distance,
        bucket_rows,
    )
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        find_near_duplicate_pairs(signed_fingerprints, distance)
    )


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60) if n != 25]
        + [(-1, n) for n in range(100, 500)]
        + [(0, 1), (999, 999)]
    )
    node_roots = collect_sorted_rows(
        connected_components(
            create_df(spark, edges, "a bigint, b bigint"), links_per_task=25
        )
    )
    components = {
        frozenset(node for node, node_root in node_roots if node_root == root)
        for root in {root for _, root in node_roots}
    }
    assert components == set(find_connected_components(edges[:-1]).values())
    assert len(node_roots) == len(dict(node_roots))


@pytest.mark.usefixtures("nothing_is_small")
def test_deduplication_keeps_one_row_per_group(spark):
    expected_rows = [
        (None, prose("unnamed")),
        (1, prose(1)),
        (1, prose("same id")),
        (2, None),
        (5, prose(5, 3_000)),
    ]
    duplicate_rows = [
        (None, prose(1)),
        (1, prose(1)),
        (3, ""),
        (6, prose(5, 3_000).upper() + " more"),
    ]
    hot_key_rows = [(n, prose(1)) for n in range(100, 700)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + hot_key_rows + expected_rows)
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, expected_rows)
    )
    assert "hashpartitioning(cast" not in get_physical_plan(
        deduplicated_df
    ), "the texts should be shuffled only once"
