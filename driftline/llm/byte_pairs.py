"""Byte-level BPE encoding and decoding in NumPy, producing the same ids as tiktoken's `encode_ordinary`.

Each text is pre-tokenized into pieces with a regex. The distinct pieces of a batch are bucketed by length, and each
bucket becomes a padded matrix of token ids, initially one per byte. On each iteration, every row merges its leftmost
lowest-rank pair and is compacted; rows with no remaining merges leave the active set. No shuffle is required.
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from driftline.functions.ragged import list_offsets
from driftline.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    as_bytes,
    to_list_array,
    concatenated_ranges,
    split_ranges_by_size,
    from_bytes,
    pack_ids,
    batched_text_udf,
    lengths_to_offsets,
    unpack_ids,
)

# Pre-tokenization pattern used to build the public GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which tiktoken still splits like punctuation.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)

_NO_RANK = np.iinfo(np.int32).max
_PADDING = _NO_RANK - 1
_FREE_SLOT = -1

_NEWER = regex.sub(
    r"(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{NEWER_CODE_POINTS.strip()}]"
)
_SPLIT_WITHOUT_NEWER = regex.sub(
    r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{_NEWER}]", f"(?V1){SPLIT_PATTERN}"
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a local `.tiktoken` file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    text: Column | str, ranks: Mapping[bytes, int], packed: bool = False
) -> Column:
    """Encode each full text as token ids, without special tokens. Empty or null texts produce no ids.

    Returns an `array<int>`, or a binary value of little-endian unsigned 32-bit integers if `packed` is set.
    """
    encoder = Encoder(ranks)
    if packed:
        return batched_text_udf(
            lambda texts: pack_ids(encoder.encode(texts)), "binary"
        )(text)
    return batched_text_udf(encoder.encode, "array<int>")(text)


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids, in either output format of `encode`, to bytes. Null input decodes to empty bytes.

    The result is binary because a slice of a text's tokens may not be valid UTF-8. A row's result is null if any of
    its ids is null or missing from `ranks`.
    """
    decode_table = _build_decode_table(ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_lists = (
                batch
                if pa.types.is_list(batch.type)
                else unpack_ids(batch.fill_null(b""))
            )
            for start, end in split_ranges_by_size(
                np.diff(list_offsets(id_lists)), SLICE_BYTES // 4
            ):
                yield _concatenate_tokens(id_lists[start:end], decode_table)

    return arrow_udf(decode_batches, "binary")(ids)


def round_trip(text: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Return a struct of each text's packed `ids` and their `decoded` bytes. Both are empty for empty or null text.

    Equivalent to `encode` followed by `decode` with both results kept, but uses one Python worker per task, not two.
    """
    encoder = Encoder(ranks)
    decode_table = _build_decode_table(ranks)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = pack_ids(encoder.encode(texts))
        return pa.StructArray.from_arrays(
            [ids, _concatenate_tokens(unpack_ids(ids), decode_table)],
            ["ids", "decoded"],
        )

    return batched_text_udf(encode_and_decode, "struct<ids: binary, decoded: binary>")(
        text
    )


class PairTable:
    """Open-addressing hash table mapping a pair of adjacent token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged_ranks = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _FREE_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)

        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] == _FREE_SLOT
            self._keys[slots[is_free]] = keys[is_free]
            stored = self._keys[slots] == keys
            self._ranks[slots[stored]] = merged_ranks[stored]
            keys = keys[~stored]
            merged_ranks = merged_ranks[~stored]
            slots = (slots[~stored] + 1) % len(self._keys)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, returning the int32 maximum for pairs that do not form a token."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _FREE_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _FREE_SLOT)]
        return self._ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        # Fibonacci hashing: the multiplier is 2^64 divided by the golden ratio.
        return keys, (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


class Encoder:
    """Vectorized BPE encoder for batches of texts within a task."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = _split_before_spaces(texts)
        matches = _pretokenize(words.vocabulary)
        dict_encoded = matches.flatten().cast(pa.binary()).dictionary_encode()
        pieces = TokenizedTexts(
            list_offsets(matches),
            dict_encoded.indices.to_numpy(),
            dict_encoded.dictionary,
        )
        return words.substitute(
            pieces.substitute(self._encode_pieces(pieces.vocabulary))
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        offsets, data = as_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids, counts = self._byte_ids[data], lengths.copy()

        # Pieces already in the vocabulary map directly to their token id and skip merging.
        piece_ids = np.array(
            [self._ranks.get(piece, -1) for piece in pieces.to_pylist()], np.int32
        )
        ids[starts[piece_ids >= 0]], counts[piece_ids >= 0] = (
            piece_ids[piece_ids >= 0],
            1,
        )

        bucket_ids = np.where(
            piece_ids >= 0, -1, np.searchsorted(BUCKET_WIDTHS, lengths)
        )
        for bucket_id, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(bucket_ids == bucket_id)
            matrix = np.full((len(rows), width + 1), _PADDING, np.int32)
            matrix[np.arange(width + 1) < lengths[rows, None]] = ids[
                concatenated_ranges(starts[rows], lengths[rows])
            ]
            matrix = self._merge_rows(matrix)
            counts[rows] = (matrix != _PADDING).sum(axis=1)
            ids[concatenated_ranges(starts[rows], counts[rows])] = matrix[
                matrix != _PADDING
            ]
        for row in np.flatnonzero(bucket_ids == len(BUCKET_WIDTHS)):
            merged_ids = self._merge_long_row(ids[starts[row] : offsets[row + 1]])
            ids[starts[row] : starts[row] + len(merged_ids)], counts[row] = (
                merged_ids,
                len(merged_ids),
            )
        return to_list_array(
            lengths_to_offsets(counts), ids[concatenated_ranges(starts, counts)]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to every row of a matrix whose last column is padding.

        `ranks[i, j]` is the rank of the pair in columns j and j + 1 of row i.
        """
        result = np.full_like(ids, _PADDING)
        active_rows = np.arange(len(ids))
        ranks = self._pairs.rank(ids, np.roll(ids, -1, axis=1))
        while len(ids):
            positions = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(ids)), positions]
            done = merged_ids == _NO_RANK
            result[active_rows[done], : ids.shape[1]] = ids[done]

            mask = ~done[:, None] & (np.arange(ids.shape[1]) != positions[:, None] + 1)
            active_rows = active_rows[~done]
            positions = positions[~done]
            merged_ids = merged_ids[~done]
            shape = (len(active_rows), ids.shape[1] - 1)
            ids = ids[mask].reshape(shape)
            ranks = ranks[mask].reshape(shape)
            rows = np.arange(len(active_rows))
            ids[rows, positions] = merged_ids
            # Index -1 wraps around to the last column, which is padding and never forms a valid pair.
            ranks[rows, positions - 1] = self._pairs.rank(
                ids[rows, positions - 1], merged_ids
            )
            ranks[rows, positions] = self._pairs.rank(
                merged_ids, ids[rows, positions + 1]
            )
        return result

    def _merge_long_row(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges in batches to a piece that is too long for one merge per iteration.

        Sequential BPE merges the lowest-rank pairs from left to right until a merge creates a pair with an even
        lower rank. All merges up to and including that one are applied in a single iteration.
        """
        ids = np.append(ids, np.int32(_PADDING))
        ranks = self._pairs.rank(ids, np.roll(ids, -1))
        while (min_rank := ranks.min()) != _NO_RANK:
            pos = np.flatnonzero(ranks == min_rank)
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
            )
            pos = pos[
                (pos - run_starts) % 2 == 0
            ]  # When pairs overlap, as in "aaa", merge every other one.
            merged_ids = np.full(len(pos), min_rank)
            left_ranks = self._pairs.rank(
                np.where(np.diff(pos, prepend=-3) == 2, min_rank, ids[pos - 1]),
                merged_ids,
            )
            right_ranks = self._pairs.rank(merged_ids, ids[pos + 2])
            n_merges = (
                np.append(np.minimum(left_ranks, right_ranks) < min_rank, True).argmax()
                + 1
            )
            pos = pos[:n_merges]
            ids[pos] = min_rank
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            pos -= np.arange(len(pos))
            ranks[pos] = right_ranks[:n_merges]
            ranks[pos - 1] = left_ranks[:n_merges]
        return ids[:-1]


def _split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    """Split before each space adjacent to a visible ASCII character. `SPLIT_PATTERN` never matches across these."""
    offsets, data = as_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets - 1] = (
        False  # The lookahead from a text's last byte reads into the next text.
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    dict_encoded = from_bytes(bounds, data).view(pa.string()).dictionary_encode()
    return TokenizedTexts(
        np.searchsorted(bounds, offsets),
        dict_encoded.indices.to_numpy(),
        dict_encoded.dictionary,
    )


def _pretokenize(words: pa.Array) -> pa.ListArray:
    """Split words into pieces. Without `NEWER_CODE_POINTS` both patterns agree, so the faster base pattern is used."""
    has_newer_code_points = pc.any(pc.match_substring_regex(words, _NEWER)).as_py()
    split = regex.compile(
        _SPLIT_WITHOUT_NEWER if has_newer_code_points else SPLIT_PATTERN
    ).findall
    return pa.array([split(word) for word in words.to_pylist()], pa.list_(pa.string()))


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
        pa.binary(),
    )


def _concatenate_tokens(
    id_lists: pa.ListArray, decode_table: pa.BinaryArray
) -> pa.BinaryArray:
    """Concatenate each row's token bytes. Out-of-range ids map to the null sentinel at the end of `decode_table`."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    row_offsets = list_offsets(id_lists)
    tokens = decode_table.take(
        np.where((ids >= 0) & (ids < len(decode_table)), ids, len(decode_table) - 1)
    )
    byte_offsets, data = as_bytes(tokens.fill_null(b""))
    n_unknown = np.diff(np.searchsorted(np.flatnonzero(tokens.is_null()), row_offsets))
    return from_bytes(byte_offsets[row_offsets], data).take(
        pa.array(np.arange(len(id_lists)), mask=n_unknown > 0)
    )
