"""Approximate nearest-neighbour search over the return vectors of all symbols.

Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, STOC 2002). Only vectors in the same bucket are
compared, by a matrix product that keeps one best match per vector. Signature length grows with the number of
symbols to keep buckets small, and enough hash tables are used to maintain recall. Identical vectors are
deduplicated before the search, and hot buckets (those that are still oversized) are split into tiles.

A cluster of near-identical vectors creates a hot bucket in every hash table, so it is searched once, separately: it
is rehashed with hyperplanes through its centre. The number of tables depends on how well separated a member's best
match is, which is estimated from a sample of members. Where rehashing would save nothing, all members are compared.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    expr,
    max_by,
    size,
    sort_array,
    struct,
)

from driftline.functions.draws import DEFAULT_SEED
from driftline.functions.ragged import list_offsets, list_values
from driftline.operators.comovement import QUARTER_DAYS, quarter_vectors
from driftline.operators.skew import salted_join, repartition_for_compute
from driftline.sources.workspace import materialize, materialize_and_count

RECALL = 0.995
"""The probability of finding a match exactly at the similarity threshold; closer matches have higher recall."""

HOT_BUCKET_RECALL = 0.97
"""The target fraction of a cluster's members that find their true nearest neighbour after rehashing."""

PROBES = 256
"""The approximate number of members sampled per cluster for exact search, to estimate the hash tables needed."""

_MIN_MATCHED_PROBES = 64
_MEMBER_KEY = ["quarter", "symbol", "bucket"]


def find_nearest_neighbours(
    returns: DataFrame,
    min_similarity: float = 0.9,
    min_returns: int = 40,
    seed: int = DEFAULT_SEED,
    bucket_size: int = 256,
) -> DataFrame:
    """Find each symbol's nearest neighbour per quarter, by the cosine similarity of their returns.

    A symbol is included only in quarters where it has at least `min_returns` non-zero log returns.
    `match_symbol` and `similarity` are null if no match of at least `min_similarity` was found.
    """
    vectors = materialize(
        quarter_vectors(returns.filter("log_returns != 0"))
        .withColumn("n_returns", size(array_compact("vector")).cast("long"))
        .filter(col("n_returns") >= min_returns)
        .withColumn(
            "shape",
            expr(
                "struct(xxhash64(quarter, vector), xxhash64(transform(vector, r -> nvl(r, 0))))"
            ),
        )
    )
    deduped = materialize(
        vectors.groupBy("quarter", "shape").agg(
            expr("min(symbol) AS symbol"),
            expr("max(symbol) AS twin"),
            expr("first(vector) AS vector"),
        )
    )
    tiles = _generate_candidate_tiles(
        deduped.select("quarter", "symbol", "vector"), min_similarity, seed, bucket_size
    )
    matches = deduped.join(
        _find_matches_in_tiles(tiles, min_similarity), ["quarter", "symbol"], "left"
    ).selectExpr(
        "shape", "quarter", "symbol AS leader", "twin", "match_symbol", "similarity"
    )
    return salted_join(
        vectors.drop("vector"), matches, ["shape", "quarter"], "symbol"
    ).selectExpr(
        "make_date(quarter div 4, quarter % 4 * 3 + 1, 1) AS quarter_start",
        "symbol",
        "n_returns",
        "CASE WHEN leader = twin THEN match_symbol WHEN symbol = leader THEN twin ELSE leader END AS match_symbol",
        "IF(leader = twin, similarity, 1D) AS similarity",
    )


def _generate_candidate_tiles(
    vectors: DataFrame, min_similarity: float, seed: int, bucket_size: int
) -> DataFrame:
    """Build tiles so that nearly every vector shares one with its best match, if that reaches `min_similarity`."""
    max_quarter_size = (
        vectors.groupBy("quarter").count().agg(F.max("count")).first()[0] or 1
    )
    n_bits = max(1, math.ceil(math.log2(max_quarter_size / bucket_size)))
    collision_prob = (1 - math.acos(min_similarity) / math.pi) ** n_bits
    n_tables = (
        1
        if collision_prob >= RECALL
        else math.ceil(math.log(1 - RECALL) / math.log(1 - collision_prob))
    )
    tile_size = 8 * bucket_size

    def rehash(clusters: DataFrame) -> DataFrame:
        rehash_params = materialize(
            _plan_hot_bucket_rehash(clusters, min_similarity, tile_size)
        )
        return _materialize_signatures(
            salted_join(clusters, rehash_params, ["family"], "symbol"), seed + 1
        )

    lsh_params = (
        f"array_repeat(0D, {QUARTER_DAYS}) AS centre",
        f"{n_bits} AS bits",
        f"{n_tables} AS tables",
    )
    return _build_tiles(
        _assign_buckets(
            _materialize_signatures(
                vectors.selectExpr("*", "quarter AS family", *lsh_params), seed
            )
        ),
        tile_size,
        rehash,
    )


def _materialize_signatures(df: DataFrame, seed: int) -> DataFrame:
    """Materialize each vector with `tables` LSH `signatures`, each from `bits` hyperplanes through `centre`."""

    @arrow_udf("array<bigint>")
    def compute_signatures(
        vectors: pa.Array, centres: pa.Array, n_bits: pa.Array, n_tables: pa.Array
    ) -> pa.Array:
        centred = _normalize_rows(vectors) - list_values(centres).reshape(
            -1, QUARTER_DAYS
        )
        bit_indices = np.arange(n_bits.to_numpy().max())
        bit_weights = (bit_indices < n_bits.to_numpy()[:, None]) << bit_indices
        codes = np.empty((len(centred), n_tables.to_numpy().max()), np.int64)
        for table in range(codes.shape[1]):
            planes = np.random.default_rng([seed % 2**64, table]).standard_normal(
                (len(bit_indices), QUARTER_DAYS)
            )
            codes[:, table] = ((centred @ planes.T > 0) * bit_weights).sum(axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
        )

    signatures = F.slice(
        compute_signatures("vector", "centre", "bits", "tables"), 1, col("tables")
    )
    return materialize(
        df.select(
            "quarter", "symbol", "vector", "family", signatures.alias("signatures")
        )
    )


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Assign each vector one `bucket` per hash table. Buckets are scoped to a `family`: a quarter or a cluster."""
    exploded = signatures.selectExpr(
        "*", "posexplode(signatures) AS (table_no, signature)"
    )
    return exploded.selectExpr(
        "quarter", "symbol", "vector", "xxhash64(family, table_no, signature) AS bucket"
    )


def _plan_hot_bucket_rehash(
    clusters: DataFrame, min_similarity: float, tile_size: int
) -> DataFrame:
    """Return `centre`, `bits` and `tables` for each `family` where rehashing replicates fewer rows than tiling."""
    sizes = (
        clusters.groupBy("family")
        .agg(expr("count(*) AS size"))
        .filter(col("size") > tile_size)
    )
    members = salted_join(
        clusters, materialize(sizes), ["family"], "symbol"
    ).selectExpr(
        "*",
        f"ceil(size / {tile_size}) AS n_parts",
        f"pmod(xxhash64(symbol, family), size) < {PROBES} AS is_probe",
    )
    parts = expr(
        "explode(IF(is_probe, sequence(0L, n_parts - 1), array(pmod(xxhash64(symbol), n_parts))))"
    )
    best_matches = _find_matches_in_tiles(
        _collect_tile_entries(members.withColumn("part", parts), "family", "part"),
        min_similarity,
    )
    match_vectors = clusters.selectExpr(
        "quarter", "symbol AS match_symbol", "vector AS match_vector"
    )
    probes = (
        members.filter("is_probe")
        .join(best_matches, ["quarter", "symbol"])
        .join(match_vectors, ["quarter", "match_symbol"])
    )
    lsh_params = probes.groupBy("family").applyInArrow(
        _tune_lsh_params, "family bigint, centre array<double>, bits long, tables long"
    )
    return lsh_params.filter("tables > 0")


def _tune_lsh_params(probes: pa.Table) -> pa.Table:
    """Return LSH parameters with the fewest hash tables expected to reach HOT_BUCKET_RECALL on one cluster's probes.

    `tables` is 0 if that takes at least as many tables as the cluster has parts, or if too few probes have a match
    to estimate recall.
    """
    probe_vectors, match_vectors = (
        _normalize_rows(probes[name].combine_chunks())
        for name in ("vector", "match_vector")
    )
    # Use the median: a few outliers in the bucket would pull the mean outside a tight cluster.
    centre = np.median(probe_vectors, axis=0)
    probe_vectors = probe_vectors - centre
    match_vectors = match_vectors - centre
    norm_products = np.linalg.norm(probe_vectors, axis=1) * np.linalg.norm(
        match_vectors, axis=1
    )
    cosines = np.divide(
        (probe_vectors * match_vectors).sum(axis=1),
        norm_products,
        out=np.zeros(len(probe_vectors)),
        where=norm_products > 0,
    )

    n_parts = probes["n_parts"][0].as_py()
    n_bits = math.ceil(math.log2(2 * n_parts))
    miss_probs = 1 - (1 - np.arccos(np.sort(cosines).clip(-1, 1)) / np.pi) ** n_bits
    n_tables = bisect_left(
        range(n_parts),
        HOT_BUCKET_RECALL,
        key=lambda count: 1 - np.mean(miss_probs**count),
    )
    should_rehash = n_tables < n_parts and len(probes) >= _MIN_MATCHED_PROBES
    lsh_params = {
        "centre": [centre],
        "bits": [n_bits],
        "tables": [n_tables if should_rehash else 0],
    }
    return pa.table({"family": probes["family"][:1], **lsh_params})


def _build_tiles(
    hashed: DataFrame,
    tile_size: int,
    rehash: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per tile: a whole bucket, or a pair of parts of a hot bucket.

    Any two vectors that share a bucket share a tile, unless `rehash` assigns new signatures to their cluster.
    """
    hot_buckets, n_hot_buckets = materialize_and_count(
        hashed.groupBy("bucket").count().filter(col("count") > tile_size)
    )
    if not n_hot_buckets:
        return _collect_tile_entries(hashed, "bucket")
    largest_bucket = max_by("bucket", struct("count", "bucket")).over(
        Window.partitionBy("quarter", "symbol")
    )
    members = materialize(
        salted_join(
            hashed.select(_MEMBER_KEY), hot_buckets, ["bucket"], "symbol"
        ).withColumn("home", largest_bucket)
    )

    compared_elsewhere = members.filter("home != bucket").select("bucket", "home")
    rehashed_tiles = []
    if rehash:
        clusters = hashed.join(
            members.filter("home = bucket"), _MEMBER_KEY, "left_semi"
        )
        signatures = rehash(materialize(clusters.withColumnRenamed("bucket", "family")))
        compared_elsewhere = compared_elsewhere.unionByName(
            signatures.selectExpr("family AS bucket", "family AS home")
        )
        rehashed_tiles.append(_build_tiles(_assign_buckets(signatures), tile_size))

    assignments = materialize(
        _split_hot_buckets(members, compared_elsewhere, tile_size)
    )
    replicated = hashed.join(assignments, _MEMBER_KEY, "left").selectExpr(
        "*", "explode(coalesce(others, array(0L))) AS other"
    )
    tiles = _collect_tile_entries(
        replicated.withColumn("parts", sort_array(array("own", "other"))),
        "bucket",
        "parts",
    )
    return reduce(DataFrame.unionByName, rehashed_tiles, tiles)


def _collect_tile_entries(df: DataFrame, *tile_key: str) -> DataFrame:
    entries = expr("collect_list(struct(symbol, vector)) AS entries")
    return (
        repartition_for_compute(df, "quarter", *tile_key)
        .groupBy("quarter", *tile_key)
        .agg(entries)
        .select("quarter", "entries")
    )


def _split_hot_buckets(
    members: DataFrame, compared_elsewhere: DataFrame, tile_size: int
) -> DataFrame:
    """Assign each member of a hot bucket its part (`own`) and the parts to compare it with (`others`).

    A cluster is the set of vectors with the same largest bucket (`home`). To avoid redundant comparisons, each
    bucket's largest cluster in `compared_elsewhere` is flagged `is_guest` and gets separate parts, which are
    paired with the remaining parts but not with each other.
    """
    cluster_sizes = compared_elsewhere.groupBy("bucket", "home").count()
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        expr("max(struct(count, home)) AS guests")
    )
    return (
        salted_join(members, largest_clusters, ["bucket"], "symbol", "left")
        .selectExpr(
            "*",
            "home <=> guests.home AS is_guest",
            f"ceil((count - coalesce(guests.count, 0)) / {tile_size}) AS n_parts",
            f"ceil(coalesce(guests.count, 0) / {tile_size}) AS n_guest_parts",
        )
        .selectExpr(
            "quarter",
            "symbol",
            "bucket",
            "IF(is_guest, n_parts + pmod(xxhash64(symbol), n_guest_parts), pmod(xxhash64(symbol), n_parts)) AS own",
            "filter(sequence(0L, n_parts + n_guest_parts - 1), part -> part < n_parts OR NOT is_guest) AS others",
        )
    )


def _find_matches_in_tiles(tiles: DataFrame, min_similarity: float) -> DataFrame:
    """Return `quarter, symbol, match_symbol, similarity` for each vector's best match of at least `min_similarity`."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_best_matches(batch, min_similarity)

    tile_matches = tiles.mapInArrow(
        search_batches,
        "quarter int, symbol string, match_symbol string, similarity double",
    )
    best_matches = tile_matches.groupBy("quarter", "symbol").agg(
        expr("max(struct(similarity, match_symbol)) AS best")
    )
    return best_matches.select("quarter", "symbol", "best.*")


def _find_best_matches(tiles: pa.RecordBatch, min_similarity: float) -> pa.RecordBatch:
    offsets = list_offsets(tiles["entries"])
    entries = tiles["entries"].flatten()
    unit_vectors = _normalize_rows(entries.field("vector"))
    match_indices = np.empty(len(unit_vectors), np.int64)
    similarity = np.empty(len(unit_vectors))
    for start, end in zip(offsets[:-1], offsets[1:]):
        cosines = unit_vectors[start:end] @ unit_vectors[start:end].T
        np.fill_diagonal(cosines, -np.inf)
        match_indices[start:end], similarity[start:end] = start + cosines.argmax(
            axis=1
        ), cosines.max(axis=1)
    symbols = entries.field("symbol")
    columns = {
        "quarter": np.repeat(tiles["quarter"].to_numpy(), np.diff(offsets)),
        "symbol": symbols,
        "match_symbol": symbols.take(match_indices),
        "similarity": np.minimum(similarity, 1),
    }
    return pa.record_batch(columns).filter(similarity >= min_similarity)


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = np.nan_to_num(list_values(vectors)).reshape(-1, QUARTER_DAYS)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
