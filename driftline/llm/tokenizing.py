"""Token ids from a file of the `tokenizers` library, for the texts that a task holds."""

import os
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from driftline.llm.batches import TokenizedTexts, to_list_array, split_on_whitespace

REMEMBERED_WORDS = 2_000_000  # about 80 MB

_WORDS_PER_CALL = 200
_SEPARATOR = "\x01"
_PROBE_TEXT = "It's  two\tWords,\nnaïve 2024!? end."


class TextEncoder:
    """Encodes whole texts, with no special tokens added and nothing cut off or padded."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def greatest_id(self) -> int:
        """The greatest id that `encode` can give."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        return pa.array(
            [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class WordEncoder(TextEncoder):
    """Gives the same ids several times faster, by asking the library for each distinct word only once.

    It is for tokenizers that drop white space, and that split there and between a letter and a punctuation mark.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._forget()
        self._separator_ids = self._ids(_SEPARATOR)
        self._ignores_case = self._ids(ascii_uppercase) == self._ids(ascii_lowercase)
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [self._ids(_PROBE_TEXT)]:
            raise ValueError(
                "this tokenizer doesn't encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        spaced = split_on_whitespace(texts.cast(pa.string()))
        words = split_on_whitespace(
            pc.replace_substring_regex(
                spaced.vocabulary, "([A-Za-z])([.,;:!?])", r"\1 \2"
            )
        )
        if self._ignores_case:
            typed = words.vocabulary
            folded = pc.if_else(
                pc.utf8_is_alpha(typed), pc.ascii_lower(typed), typed
            ).dictionary_encode()
            words = TokenizedTexts(
                words.offsets, folded.indices.to_numpy()[words.codes], folded.dictionary
            )
        return spaced.substitute(words.substitute(self._recall(words.vocabulary)))

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes > 16 * REMEMBERED_WORDS
        ):
            self._forget()
        # Looked up this way round, the hash table holds only the few words that are asked for.
        asked_at = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[asked_at[asked_at >= 0]] = np.flatnonzero(asked_at >= 0)
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        unseen = words.take(new)
        groups = (
            unseen[start : start + _WORDS_PER_CALL]
            for start in range(0, len(unseen), _WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_together, groups)]
        )
        self._words = pa.concat_arrays([self._words, unseen])
        return self._word_ids.take(places)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """One call costs as much as a short word, so many are sent as one text with a rare word between them."""
        ids = np.array(
            self._ids(f" {_SEPARATOR} ".join([*words.to_pylist(), ""])), np.int32
        )
        ends = np.flatnonzero(ids == ids[-1:])
        if len(ends) != len(words) or ids[-1:].tolist() != self._separator_ids:
            return super().encode(words)
        return to_list_array(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
