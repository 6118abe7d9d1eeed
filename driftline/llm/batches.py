"""Arrow and NumPy helpers for processing text batches within a task.

Most per-word computation is independent of context, so a task tokenizes and dictionary-encodes its texts once,
processes only the distinct words, and maps the results back to the texts by index.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from driftline.functions.ragged import list_offsets, list_values

SLICE_BYTES = 4 * 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, where text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def substitute(self, replacements: pa.ListArray) -> pa.ListArray:
        """Replace each word with its list in `replacements` and return one flattened list per text."""
        word_replacements = replacements.take(self.codes)
        return to_list_array(
            list_offsets(word_replacements)[self.offsets], word_replacements.flatten()
        )


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = drop_empty_strings(token_lists).flatten().dictionary_encode()
    return TokenizedTexts(
        _non_empty_offsets(token_lists), encoded.indices.to_numpy(), encoded.dictionary
    )


def drop_empty_strings(lists: pa.ListArray) -> pa.ListArray:
    """Remove empty strings from each list."""
    strings = lists.flatten()
    return to_list_array(
        _non_empty_offsets(lists),
        strings.filter(pc.not_equal(pc.binary_length(strings), 0)),
    )


def _non_empty_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = list_offsets(lists)
    return offsets - np.searchsorted(
        np.flatnonzero(byte_lengths(lists.flatten()) == 0), offsets
    )


def readable(text: Column | str) -> Column:
    """Sanitize text for Python: null becomes an empty string and invalid UTF-8 becomes the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def batched_text_udf(
    batch_func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build a UDF that calls `batch_func` on whole texts, about `slice_bytes` at a time, sanitized by `readable`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in split_ranges_by_size(byte_lengths(texts), slice_bytes):
                yield batch_func(texts[start:end])
                pa.default_memory_pool().release_unused()

    udf = arrow_udf(process_batches, return_type)
    return lambda text: udf(readable(text))


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split indices into contiguous ranges, each totaling less than `target_size` excluding its last element."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment defined by `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list column from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(strings).fill_null(0).to_numpy()


def as_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy byte view of a string or binary column without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from offsets and bytes. Inverse of `as_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    return from_bytes(4 * list_offsets(token_ids), list_values(token_ids).astype("<u4"))


def unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    """Deserialize packed token ids. Inverse of `pack_ids`."""
    offsets, data = as_bytes(packed)
    if np.any(offsets % 4):
        raise ValueError("packed token ids take four bytes each")
    return to_list_array(offsets // 4, data.view("<i4"))
