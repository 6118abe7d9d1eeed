"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks, and each task receives one block of each. The task builds
an inverted index over the candidates, with one posting list per dimension. Every query with a nonzero weight in that
dimension scatter-adds the weighted list into its dense score array. The task keeps each query's top k by partial
selection, and Spark merges the results across blocks. Nothing is broadcast or collected, so both sides can scale.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    transform,
    when,
)

from driftline.functions.ragged import list_offsets, list_values, list_parent_indices
from driftline.operators.skew import repartition_for_compute, get_parallelism
from driftline.sources.workspace import materialize_and_count

BLOCK_ROWS = 16_384

_SCORES_PER_PASS = 2**18  # small enough to fit in the CPU cache


def quantize(vector: Column | str, scale: int) -> Column:
    """Compute `floor(scale * x)` for each component in double precision.

    Returns null if any scaled component is null, non-finite or outside the 64-bit integer range.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: coalesce(F.abs(x) < 2.0**63, lit(False)))
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by the smaller ID,
    and a query never matches its own ID. Rows with a null ID, vector or component are dropped. Rows are deduplicated
    by ID, keeping the lexicographically smallest vector. Shorter vectors are treated as zero-padded. Scores are
    exact; a result that overflows 64 bits raises an error. Each task holds about `block_rows` vectors per input.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries = materialize_and_count(_deduplicate_vectors(queries))
    candidates, n_candidates = materialize_and_count(_deduplicate_vectors(candidates))
    n_query_blocks = n_queries // block_rows + 1
    n_candidate_blocks = max(
        n_candidates // block_rows + 1,
        get_parallelism(queries.sparkSession) // n_query_blocks,
    )

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        schema = pa.schema(
            [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
        )
        return pa.Table.from_batches(
            _search_tile(tile_queries, tile_candidates.sort_by("vec_id"), k), schema
        )

    query_blocks = ("query_block", n_query_blocks)
    candidate_blocks = ("candidate_block", n_candidate_blocks)
    tile_keys = ["query_block", "candidate_block"]
    tile_top_k = (
        repartition_for_compute(
            _replicate_to_tiles(queries, query_blocks, candidate_blocks), *tile_keys
        )
        .groupBy(tile_keys)
        .cogroup(
            repartition_for_compute(
                _replicate_to_tiles(candidates, candidate_blocks, query_blocks),
                *tile_keys,
            ).groupBy(tile_keys)
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_vectors = typed_vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _replicate_to_tiles(
    vectors: DataFrame, blocks: tuple[str, int], other_blocks: tuple[str, int]
) -> DataFrame:
    """Hash each vector into one block on its own side and replicate it across all blocks of the other side."""
    (block_col, n_blocks), (other_block_col, n_other_blocks) = blocks, other_blocks
    return vectors.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {n_blocks})) AS {block_col}",
        f"explode(sequence(0, {n_other_blocks - 1})) AS {other_block_col}",
    )


class _Postings:
    """Inverted index from each dimension to the row indices and values of its nonzero components."""

    def __init__(self, vectors: pa.ListArray, dtype: type) -> None:
        offsets = list_offsets(vectors)
        values = list_values(vectors)
        nonzero = np.flatnonzero(values)
        rows = list_parent_indices(offsets)[nonzero]
        terms = nonzero - offsets[rows]
        order = np.argsort(terms, kind="stable")
        terms, starts = np.unique(terms[order], return_index=True)
        postings = zip(
            np.split(rows[order], starts[1:]),
            np.split(values[nonzero[order]].astype(dtype), starts[1:]),
        )
        self.by_term: dict[int, tuple[np.ndarray, np.ndarray]] = dict(
            zip(terms.tolist(), postings)
        )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(queries) or not len(candidates):
        return
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = queries["vector"].combine_chunks()
    ids = candidates["vec_id"].to_numpy()
    vectors = candidates["vector"].combine_chunks()
    # Scores are bounded by the product of the maximum norms (Cauchy-Schwarz), which determines the integer width.
    score_bound = (
        int(1.001 * max(_max_norm(query_vectors), 1) * max(_max_norm(vectors), 1)) + 1
    )
    dtype = (
        np.int32 if score_bound < 2**31 else np.int64 if score_bound < 2**63 else object
    )
    index = _Postings(vectors, dtype)

    batch_size = max(_SCORES_PER_PASS // len(ids), 1)
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        scores = np.zeros((len(batch_ids), len(ids)), dtype)
        _accumulate_scores(
            scores, _Postings(query_vectors[start : start + batch_size], dtype), index
        )
        is_not_self = batch_ids[:, None] != ids
        scores[~is_not_self] = -score_bound
        rows, columns = np.nonzero(_top_k_mask(scores, k) & is_not_self)
        matches = {
            "query_id": batch_ids[rows],
            "vec_id": ids[columns],
            "score": scores[rows, columns].astype(np.int64),
        }
        yield pa.record_batch(matches)


def _accumulate_scores(
    scores: np.ndarray, queries: _Postings, index: _Postings
) -> None:
    n_candidates = scores.shape[1]
    for term in queries.by_term.keys() & index.by_term.keys():
        (rows, query_weights), (columns, weights) = (
            queries.by_term[term],
            index.by_term[term],
        )
        if 8 * len(columns) < n_candidates:
            scores[np.ix_(rows, columns)] += np.outer(query_weights, weights)
        else:
            # Densify a long posting list once so that all queries can add it without column indexing.
            dense_weights = np.zeros(n_candidates, scores.dtype)
            dense_weights[columns] = weights
            scores[rows] += np.outer(query_weights, dense_weights)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores in each row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def _max_norm(vectors: pa.ListArray) -> float:
    squared_norms = np.bincount(
        list_parent_indices(list_offsets(vectors)),
        list_values(vectors).astype(np.float64) ** 2,
    )
    return float(np.sqrt(squared_norms.max(initial=0)))
