"""Store a corpus as flat token ID files that a training job can memory-map.

Documents are sorted by ascending `doc_id` across numbered shards. Each shard consists of three little-endian arrays:

    NAME.tokens    concatenated token IDs; uint16 if the vocabulary fits, otherwise uint32
    NAME.offsets   uint64: the start offset of each document in the shard, followed by the shard's length
    NAME.doc_ids   int64

A Parquet table named `manifest` in the same folder lists the shards. Its `base` column is the token count of all
preceding shards, computed as a prefix sum over one row per shard so that no task waits for another's count. Each
task attempt writes under a unique name, and only files listed in the manifest are considered committed, so a lost
executor never exposes a partially written shard.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit

from driftline.functions.ragged import list_offsets, list_values
from driftline.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    byte_lengths,
    split_ranges_by_size,
    pack_ids,
    readable,
)
from driftline.llm.tokenizing import TextEncoder, WordEncoder
from driftline.operators.sizes import source_bytes
from driftline.operators.skew import get_parallelism
from driftline.sources.workspace import arrow_file_system, exists, qualify_path

SHARD_BYTES = 128 * 2**20  # target input size per shard, as stored on disk

_IDS_PER_BATCH = 2**20
_SHARD_SCHEMA = "shard int, name string, dtype string, n_documents bigint, n_unnamed bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str | Path,
    folder: str,
    eos_token_id: int,
    by_word: bool = False,
    n_shards: int | None = None,
) -> None:
    """Tokenize each row's full `text`, append `eos_token_id`, and write the shards and manifest to `folder`.

    Null text is treated as empty and produces only the EOS token. Rows with duplicate `doc_id` values are all
    written, ordered by text, and null IDs sort first. Empty input produces an empty manifest. Other columns are
    ignored. The tokenizer file is read on the driver; `by_word` selects `tokenizing.WordEncoder`. `folder` must be
    on shared storage and must not already contain a manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    encoder_cls = WordEncoder if by_word else TextEncoder
    dtype = (
        "<u2"
        if max(encoder_cls(tokenizer_json).greatest_id(), eos_token_id) < 2**16
        else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            yield _write_shard(
                chain([first_batch], batches),
                encoder_cls(tokenizer_json),
                folder,
                eos_token_id,
                dtype,
            )

    n_shards = n_shards or max(
        spark.sparkContext.defaultParallelism, _estimate_shard_count(docs)
    )
    texts = docs.select(col("doc_id").cast("bigint"), readable("text").alias("text"))
    # Partitioning on a text prefix lets a skewed doc_id span shards while keeping the sampled range bounds small.
    partitioned = texts.repartitionByRange(n_shards, "doc_id", left("text", lit(32)))
    shards = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _SHARD_SCHEMA
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` is an `array<int>`, or a binary value of little-endian uint32 values if `packed` is set.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, shard, packed)

    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _estimate_shard_count(docs: DataFrame) -> int:
    """Estimate one shard per SHARD_BYTES of source data, or one per shuffle partition if the size is unknown."""
    input_bytes = source_bytes(docs)
    return (
        get_parallelism(docs.sparkSession)
        if input_bytes is None
        else input_bytes // SHARD_BYTES + 1
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    folder: str,
    eos_token_id: int,
    dtype: str,
) -> pa.RecordBatch:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    file_system, root = arrow_file_system(folder)
    file_system.create_dir(root)
    n_documents = n_null_ids = n_tokens = 0
    with ExitStack() as stack:
        tokens, offsets, doc_ids = (
            stack.enter_context(file_system.open_output_stream(f"{root}/{name}.{ext}"))
            for ext in ("tokens", "offsets", "doc_ids")
        )
        offsets.write(np.zeros(1, "<u8"))
        for batch in batches:
            for start, end in split_ranges_by_size(
                byte_lengths(batch["text"]), SLICE_BYTES
            ):
                token_ids = encoder.encode(batch["text"][start:end])
                end_offsets = list_offsets(token_ids)[1:]
                tokens.write(
                    np.insert(
                        list_values(token_ids).astype(dtype), end_offsets, eos_token_id
                    )
                )
                offsets.write(
                    (
                        n_tokens + end_offsets + np.arange(1, len(end_offsets) + 1)
                    ).astype("<u8")
                )
                n_tokens += int(end_offsets[-1]) + len(end_offsets)
                pa.default_memory_pool().release_unused()
            doc_ids.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents, n_null_ids = (
                n_documents + len(batch),
                n_null_ids + batch["doc_id"].null_count,
            )
    counts = {
        "n_documents": [n_documents],
        "n_unnamed": [n_null_ids],
        "n_tokens": [n_tokens],
    }
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "name": [name],
            "dtype": [dtype],
            **counts,
        }
    )


def _read_shard(folder: str, shard: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    """Stream a shard as record batches. Each batch reads only the ranges it needs, so shards can be any size."""
    file_system, root = arrow_file_system(folder)
    n_documents = shard["n_documents"]
    with ExitStack() as stack:
        tokens, offsets, doc_ids = (
            _ArrayFileReader(
                stack.enter_context(
                    _open(file_system, f"{root}/{shard['name']}.{ext}")
                ),
                np.dtype(dtype),
            )
            for ext, dtype in (
                ("tokens", shard["dtype"]),
                ("offsets", "<u8"),
                ("doc_ids", "<i8"),
            )
        )
        if not (
            tokens.holds(shard["n_tokens"])
            and offsets.holds(n_documents + 1)
            and doc_ids.holds(n_documents)
        ):
            raise OSError(
                f"the files of {shard['name']} don't have the sizes that the manifest lists"
            )
        for start, bounds in _batch_bounds(offsets, n_documents):
            end = start + len(bounds) - 1
            token_ids = to_list_array(
                bounds - bounds[0], tokens.read(bounds[0], bounds[-1]).astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids.read(start, end),
                        mask=np.arange(start, end) < shard["n_unnamed"],
                    ),
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": pack_ids(token_ids) if packed else token_ids,
                }
            )


def _open(file_system: FileSystem, path: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if the storage is mounted locally."""
    return (
        pa.memory_map(path)
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file(path)
    )


class _ArrayFileReader(NamedTuple):
    file: pa.NativeFile
    dtype: np.dtype

    def holds(self, n_values: int) -> bool:
        return self.file.size() == n_values * self.dtype.itemsize

    def read(self, start: int, end: int) -> np.ndarray:
        self.file.seek(start * self.dtype.itemsize)
        return np.frombuffer(
            self.file.read_buffer((end - start) * self.dtype.itemsize), self.dtype
        )


def _batch_bounds(
    offsets: _ArrayFileReader, n_documents: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each batch's first document index and its document offsets, including the batch's end offset."""
    for chunk_start in range(0, n_documents, _IDS_PER_BATCH):
        bounds = offsets.read(
            chunk_start, min(chunk_start + _IDS_PER_BATCH, n_documents) + 1
        ).astype(np.int64)
        for start, end in split_ranges_by_size(np.diff(bounds), _IDS_PER_BATCH):
            yield chunk_start + start, bounds[start : end + 1]
