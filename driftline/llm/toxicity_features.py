"""Dense text features for the `toxicity` classifier."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftline.functions.ragged import list_parent_indices
from driftline.llm.batches import (
    as_bytes,
    from_bytes,
    split_on_whitespace,
    segment_sums,
    lengths_to_offsets,
)

# A lexicon is a list of stems. A stem matches by prefix, or as an exact word if it ends with WORD_END.
WORD_END = " "

# Common English abusive terms. Corpus-specific terms, in any language, are learned from the labels.
SEED_LEXICON = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "disgusting ",
    "dumbass",
    "fuck",
    "idiot",
    "imbecile",
    "jerk ",
    "loser",
    "moron",
    "pathetic ",
    "scum",
    "shit",
    "slut",
    "stupid",
    "whore",
    "worthless ",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your youre yours yourself u ur  du dich dir dein deine euch  tu toi vous votre  tú usted ustedes vosotros
""".split()
# Leetspeak characters and the letters they stand for.
LEETSPEAK_MAP = (b"013457@$", b"oieastas")

PROXIMITY_WINDOW_WORDS = 4
BURST_WORDS = 100

# Feature name -> whether it has an increasing monotonic constraint. Trees break ties in favour of earlier features.
FEATURES = {
    "lexicon_density": True,
    "seed_density": True,
    "learned_density": True,
    "damped_lexicon_density": True,
    "distinct_lexicon_words": True,
    "densest_burst": True,
    "second_person_density": False,
    "aimed_density": True,
    "capitals_rate": False,
    "exclamation_rate": False,
    "punctuation_rate": False,
    "obfuscation_rate": False,
    "obfuscated_lexicon_density": True,
    "log_words": False,
}


class NormalizedTexts:
    """A batch of tokenized texts.

    `forms[codes]` gives the words normalized for lexicon matching, and `text_of` maps each word to its text index.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._offsets, self.codes, self._typed = split_on_whitespace(
            texts.cast(pa.string())
        )
        self.n_words, self.text_of = np.diff(self._offsets), list_parent_indices(
            self._offsets
        )
        self._cores = pc.utf8_trim(
            pc.utf8_lower(self._typed), "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…"
        )
        self.forms = _normalize_words(self._cores)

    def features(self, learned_stems: Sequence[str]) -> np.ndarray:
        """Return one row of FEATURES per text. Densities and rates are per word; an empty text gives all zeros."""
        is_seed = self._in_lexicon(SEED_LEXICON)
        is_learned = self._in_lexicon(learned_stems)
        is_obfuscated = _matches(self._cores, r"\pL[0-9@$*#!]+\pL|^(\pL[.*_-]){2,}\pL")
        hits = self._places(is_seed | is_learned)
        pronoun_hits = self._places(
            np.asarray(
                pc.is_in(self.forms, pa.array([w + WORD_END for w in SECOND_PERSON]))
            )
        )
        inv_word_counts = 1 / np.maximum(self.n_words, 1)

        def rate(positions: np.ndarray) -> np.ndarray:
            return self._count(positions) * inv_word_counts

        _, first_occurrences = np.unique(
            self.text_of[hits] * len(self.forms) + self.codes[hits], return_index=True
        )
        max_window_hits = np.zeros(len(self.n_words))
        np.maximum.at(
            max_window_hits,
            self.text_of[hits],
            self._count_within(hits, hits, BURST_WORDS // 2),
        )
        columns = {
            "log_words": np.log1p(self.n_words),
            "seed_density": rate(hits[is_seed[self.codes[hits]]]),
            "learned_density": rate(hits[is_learned[self.codes[hits]]]),
            "lexicon_density": rate(hits),
            "damped_lexicon_density": self._count(hits) / (self.n_words + BURST_WORDS),
            "distinct_lexicon_words": self._count(hits[first_occurrences]),
            "densest_burst": max_window_hits,
            "second_person_density": rate(pronoun_hits),
            "aimed_density": rate(
                hits[self._count_within(pronoun_hits, hits, PROXIMITY_WINDOW_WORDS) > 0]
            ),
            "capitals_rate": rate(
                self._places(np.asarray(pc.utf8_is_upper(self._typed)))
            ),
            "exclamation_rate": rate(self._places(_matches(self._typed, "[!?]"))),
            "punctuation_rate": rate(
                self._places(_matches(self._typed, "[[:punct:]]"))
            ),
            "obfuscation_rate": rate(self._places(is_obfuscated)),
            "obfuscated_lexicon_density": rate(hits[is_obfuscated[self.codes[hits]]]),
        }
        return np.column_stack([columns[name] for name in FEATURES])

    def _in_lexicon(self, stems: Sequence[str]) -> np.ndarray:
        if not stems:
            return np.zeros(len(self.forms), bool)
        return _matches(self.forms, f"^({'|'.join(map(re.escape, stems))})")

    def _places(self, vocab_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocab_mask[self.codes])

    def _count(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_of[positions], minlength=len(self.n_words))

    def _count_within(
        self, positions: np.ndarray, centres: np.ndarray, radius: int
    ) -> np.ndarray:
        """Count the `positions` within `radius` words of each centre, without crossing text boundaries."""
        text_indices = self.text_of[centres]
        start = np.maximum(centres - radius, self._offsets[text_indices])
        end = self._offsets[text_indices + 1]
        return np.searchsorted(
            positions, np.minimum(centres + radius + 1, end)
        ) - np.searchsorted(positions, start)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Decode leetspeak, strip ASCII characters outside a-z (`1d.i.0t` becomes `idiot`), and append WORD_END."""
    offsets, data = as_bytes(words)
    data = np.frombuffer(bytes.maketrans(*LEETSPEAK_MAP), np.uint8)[data]
    keep_mask = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    normalized = from_bytes(
        lengths_to_offsets(segment_sums(keep_mask, offsets)), data[keep_mask]
    ).view(pa.string())
    return pc.binary_join_element_wise(normalized, "", WORD_END)


def _matches(words: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(words, pattern))
