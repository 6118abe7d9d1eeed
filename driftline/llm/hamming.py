"""Find all pairs of 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Fingerprints that differ in at most r bits differ in at most r // 2 bits in one of their halves. Each half is
therefore used as a hash key: a fingerprint is indexed by its own half and probes the small Hamming ball around it,
and candidates are verified against the full distance (Norouzi, Punjani and Fleet, "Fast search in Hamming
space with multi-index hashing", CVPR 2012). With 32-bit halves, even tens of billions of unrelated texts produce
fewer than ten fingerprints per bucket.

Each hash table row has a bucket (the bits in `mask` equal `key`), a `fingerprint`, and a `filed` flag that is true
for index entries and false for probes. A large cluster of near-duplicates skews a few buckets; these are split
repeatedly on the unused bits until they are small, so no single task processes the entire cluster.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from driftline.llm.batches import concatenated_ranges, split_ranges_by_size
from driftline.llm.components import local_roots
from driftline.operators.skew import salted_join, repartition_for_compute
from driftline.sources.workspace import materialize, materialize_and_count

SEGMENTS = (range(32), range(32, 64))
BUCKET_ROWS = 1024

_BUCKET = ["mask", "key"]
_COMPARISONS_PER_PASS = 1_000_000


def spanning_links(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values with the same connectivity as all matching pairs.

    Every pair within `max_distance` bits is found, but each task emits only enough edges to keep its pairs
    connected. Buckets larger than `max_bucket_rows` are split; this does not affect connectivity.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be 0 to 7: beyond that the Hamming balls are no longer small"
        )
    radius = max_distance // len(SEGMENTS)
    df = _expand_to_buckets(
        repartition_for_compute(fingerprints, "fingerprint"), radius
    )

    index_entries = _expand_to_buckets(fingerprints, 0)
    oversized, n_oversized = materialize_and_count(
        _find_oversized_buckets(index_entries, max_bucket_rows)
    )
    if n_oversized:
        # Skewed buckets also probe their neighbours. Drop probes of buckets with no index entries, which cannot match.
        centres = oversized.selectExpr("mask AS own_mask", "key AS fingerprint")
        probed = materialize(
            _expand_to_buckets(centres, radius)
            .filter("mask = own_mask")
            .select(_BUCKET)
            .distinct()
        )
        non_empty = materialize(
            _find_oversized_buckets(index_entries, 0).join(probed, _BUCKET)
        )
        df, skewed_df = (
            _split_by_buckets(df, probed)[0],
            _split_by_buckets(df, non_empty)[1],
        )
        df = reduce(
            DataFrame.unionByName,
            _split_oversized_buckets(skewed_df, max_distance, max_bucket_rows),
            df,
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            yield pa.record_batch(
                list(_find_bucket_links(batch, max_distance)), ["a", "b"]
            )

    sorted_df = repartition_for_compute(df, *_BUCKET).sortWithinPartitions(
        "key", "mask", desc("filed")
    )
    return sorted_df.mapInArrow(verify_candidates, "a bigint, b bigint")


def _expand_to_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Expand each fingerprint to one row per segment and bucket key within `radius` bits of that segment's value."""
    probe_structs = ", ".join(
        f"struct({_bitmask_literal(segment)} AS mask, {_bitmask_literal(flipped_bits)} AS flips)"
        for segment in SEGMENTS
        for distance in range(radius + 1)
        for flipped_bits in combinations(segment, distance)
    )
    probes = fingerprints.selectExpr("*", f"inline(array({probe_structs}))")
    probes = probes.withColumns(
        {"key": expr("(fingerprint ^ flips) & mask"), "filed": expr("flips = 0")}
    )
    # Distance is symmetric, so only the larger of two segment values needs to probe for the other.
    return probes.filter("key <= (fingerprint & mask)").drop("flips")


def _find_oversized_buckets(df: DataFrame, max_bucket_rows: int) -> DataFrame:
    return (
        df.groupBy(_BUCKET)
        .count()
        .filter(col("count") > max_bucket_rows)
        .select(_BUCKET)
    )


def _split_by_buckets(df: DataFrame, buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (rows not in `buckets`, rows in `buckets`)."""
    joined = salted_join(
        df, buckets.withColumn("inside", lit(True)), _BUCKET, "fingerprint", "left"
    )
    return joined.filter("inside IS NULL").drop("inside"), joined.filter("inside").drop(
        "inside"
    )


def _split_oversized_buckets(
    df: DataFrame, max_distance: int, max_bucket_rows: int
) -> Iterator[DataFrame]:
    """Split buckets by partitioning their unused bits into `max_distance + 1` parts.

    By the pigeonhole principle, a matching pair agrees on at least one part and so still shares a bucket.
    """
    unused_bits = {
        tuple(bit for bit in range(64) if bit not in segment) for segment in SEGMENTS
    }
    n_parts = max_distance + 1
    while min(map(len, unused_bits)) >= n_parts:
        splits = {
            bits: [bits[k::n_parts] for k in range(n_parts)] for bits in unused_bits
        }
        entries = (
            f"{_bitmask_literal(bits)}, array({', '.join(map(_bitmask_literal, parts))})"
            for bits, parts in splits.items()
        )
        df = df.selectExpr("*", f"explode(map({', '.join(entries)})[~mask]) AS part")
        df = materialize(
            df.selectExpr(
                "fingerprint",
                "mask | part AS mask",
                "key | (fingerprint & part) AS key",
                "filed",
            )
        )
        oversized, n_oversized = materialize_and_count(
            _find_oversized_buckets(df, max_bucket_rows)
        )
        if not n_oversized:
            break
        within_limit_df, df = _split_by_buckets(df, oversized)
        yield within_limit_df
        unused_bits = {
            tuple(b for b in bits if b not in part)
            for bits, parts in splits.items()
            for part in parts
        }
    yield df


def _bitmask_literal(bits: range | tuple[int, ...]) -> str:
    return f"{np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)}L"


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no bucket spans multiple batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_bucket_start = _bucket_starts(batch)[-1]
        if last_bucket_start:
            yield batch[:last_bucket_start]
        remainder = batch[last_bucket_start:]
    if remainder is not None:
        yield remainder


def _bucket_starts(batch: pa.RecordBatch) -> np.ndarray:
    mask, key = (batch[name].to_numpy() for name in _BUCKET)
    return np.flatnonzero(
        np.append(True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1]))
    )


def _find_bucket_links(
    batch: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each row with the preceding index entries in its bucket, and reduce matches to node-to-root edges."""
    fingerprints = batch["fingerprint"].to_numpy()
    starts = _bucket_starts(batch)
    sizes = np.diff(starts, append=len(batch))
    n_indexed = np.add.reduceat(
        batch["filed"].to_numpy(zero_copy_only=False), starts, dtype=np.int64
    )
    candidate_starts = np.repeat(starts, sizes)
    n_candidates = np.minimum(
        np.repeat(n_indexed, sizes), np.arange(len(batch)) - candidate_starts
    )

    nodes = roots = fingerprints[:0]
    for start, end in split_ranges_by_size(n_candidates, _COMPARISONS_PER_PASS):
        queries = np.repeat(fingerprints[start:end], n_candidates[start:end])
        candidates = fingerprints[
            concatenated_ranges(candidate_starts[start:end], n_candidates[start:end])
        ]
        is_match = (
            np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
        )
        nodes, roots = local_roots(
            np.append(nodes, queries[is_match]), np.append(roots, candidates[is_match])
        )
    return nodes[nodes != roots], roots[nodes != roots]
