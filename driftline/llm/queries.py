"""Predefined jobs that run each operator on a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, sha2, size

from driftline.llm import (
    byte_pairs,
    decontamination,
    quality,
    secret_scan,
    simhash,
    token_files,
    toxicity,
)
from driftline.llm.secret_samples import bootstrap_samples
from driftline.llm.site_templates import extract_main_text
from driftline.llm.tables import read_table
from driftline.llm.top_k import quantize, top_k
from driftline.llm.training import is_held_out
from driftline.llm.url_filter import classify_urls, looks_like_junk
from driftline.llm.urls import Rule
from driftline.sources.workspace import create_scratch_folder

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "pass tokenizer_dir, or set TOKENIZER_DIR to the folder of the tokenizer files"
        )
    return Path(folder, filename)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of its base-pattern spans, and all its spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_randomness(bootstrap_samples(docs))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_TOKEN_PATTERN.kind
    )
    return docs.select(
        "doc_id",
        secret_scan.find_secrets("text", model, whole_matches=True).alias("spans"),
    ).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in secret_scan.BASE_PATTERNS),
        sha2(secret_scan.format_spans(base_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_TOKEN_PATTERN.kind),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` other vectors by inner product for each vector whose id is divisible by `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the matched item and the amount of overlap."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), items
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _predict_labels(docs, model.score("text"), toxicity.TOXICITY_THRESHOLD)


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        docs, tokenizer_path, output_dir, END_OF_DOCUMENT, by_word=True
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using URL_RULES, falling back to the junk rate of its path template."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages.withColumn("is_bad", looks_like_junk("html")), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    ranks = byte_pairs.read_ranks(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", byte_pairs.round_trip("text", ranks).alias("trip")
    ).select(
        "doc_id",
        expr("length(trip.ids) DIV 4 AS n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split and return each document's probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return _predict_labels(docs, model.score("text"), quality.QUALITY_THRESHOLD)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
