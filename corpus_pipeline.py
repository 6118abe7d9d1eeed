"""Pipeline that chains the `driftline.llm` operators to turn raw documents into token ids for training.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from driftline.llm import byte_pairs, decontamination, secret_scan, simhash, toxicity
from driftline.llm.queries import BYTE_RANKS_FILE, resolve_tokenizer_path
from driftline.llm.secret_samples import bootstrap_samples
from driftline.llm.tables import read_table
from driftline.sources.workspace import (
    ManagedFolder,
    create_scratch_folder,
    scratch_scope,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on `sf_dir`. No-op if there are no toxic labels."""
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each group. Empty and null texts form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Empty and null texts are kept."""
    return decontamination.drop_contaminated(
        docs, decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`. Documents without secrets are unchanged."""
    spans = secret_scan.find_secrets(
        "text", secret_scan.fit_randomness(bootstrap_samples(docs))
    )
    scanned_df = docs.select(
        struct("*").alias("row"), secret_scan.redact("text", spans).alias("text")
    )
    n_chars = expr("IF(text <=> row.text, row.n_chars, length(text))")
    redacted_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return scanned_df.select(redacted_row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return `doc_id`, `token_ids` and `n_tokens`. Empty or null text yields no tokens."""
    token_ids = byte_pairs.encode(
        "text", byte_pairs.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    )
    return docs.select("doc_id", token_ids.alias("token_ids")).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet on shared storage and deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_root = create_scratch_folder(spark)
    previous_folder = None
    for name, stage in STAGES:
        stage_folder = ManagedFolder(spark, f"{scratch_root}/{name}")
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{stage_folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(f"{stage_folder.path}/rows")
        previous_folder = stage_folder
    return docs
