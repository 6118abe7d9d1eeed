"""Near-duplicate detection by SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Similar texts share most of their word shingles, so their fingerprints have a small Hamming distance. Texts are read
once. Grouping shuffles only ids and fingerprints, and exact duplicates are collapsed into a single fingerprint.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from driftline.llm.batches import batched_text_udf
from driftline.llm.components import connected_components
from driftline.llm.hamming import spanning_links
from driftline.operators.skew import salted_join
from driftline.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_PASS = 60_000  # keeps the per-bit counts within uint16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a bigint: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count every time. A text with
    fewer than `shingle_words` words is a single shingle. Null text and text without words have fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return batched_text_udf(hash_batch, "bigint")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and near-duplicate group (`component_id`) of every row in `docs`.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is a group. The group
    id is its minimum `doc_id`, or null if all ids are null. Duplicate rows are preserved, and empty and null texts
    form a group like any other. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    clustered = _cluster_fingerprints(fingerprints, max_distance)
    linked = clustered.filter("root IS NOT NULL")
    component_ids = materialize(
        linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    singletons = clustered.filter("root IS NULL").selectExpr(
        "fingerprint", "least_id AS component_id"
    )
    groups = singletons.unionByName(
        salted_join(linked, component_ids, ["root"], "fingerprint").select(
            singletons.columns
        )
    )
    return salted_join(fingerprints, groups, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum `doc_id` in each of the `near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties on id are broken by text hash, and duplicate rows are kept only once.
    """
    dedup_key = expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )
    fingerprints = docs.select(
        dedup_key.alias("doc_id"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    groups = _cluster_fingerprints(fingerprints, max_distance).groupBy(
        coalesce("root", "fingerprint")
    )
    canonical_keys = groups.agg(F.min("least_id").alias("doc_id")).select("doc_id")
    # Cast to the exact join key type so that the join reuses the dropDuplicates shuffle.
    keyed_docs = docs.select(
        dedup_key.cast(canonical_keys.schema[0].dataType).alias("doc_id"),
        struct("*").alias("row"),
    )
    return (
        keyed_docs.dropDuplicates(["doc_id"])
        .join(canonical_keys, "doc_id", "left_semi")
        .select("row.*")
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `least_id` and its component `root` (null if it has no links)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots = connected_components(
        spanning_links(distinct.select("fingerprint"), max_distance)
    )
    return materialize(
        distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_PASS):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_PASS].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()
