"""NumPy views of Arrow list columns, for recurrences that window functions cannot express.

A list column is represented as a flat array of values plus `offsets`, where list `i` spans
`offsets[i]` to `offsets[i + 1]` (exclusive).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def list_values(lists: pa.Array) -> np.ndarray:
    """Flatten a list column into a NumPy array. Null doubles become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the start offset of each list in `list_values`, followed by the total length."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_list_positions(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For k = 0, 1, ..., yield the indices of the lists with a k-th element and those elements' flat indices.

    This lets a recurrence run one vectorized step per position instead of one Python step per element.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    for k, count in enumerate(active_counts.tolist()):
        yield longest_first[:count], starts[:count] + k
