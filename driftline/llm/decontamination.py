"""Detect benchmark contamination in training texts.

Benchmark items are split into short segments and indexed with BM25. Segments overlap so that any long excerpt
contains a complete segment. Each text is split into overlapping passages so that any copied segment falls entirely
within one, and each passage is used as a query. All segments above a score threshold are retrieved. Because BM25
ignores word order, candidate items are then verified by the n-gram overlap of their question and answer with the text
around the passage.

Words are sequences of letters and digits, compared case-insensitively; punctuation and line breaks do not affect
matching. The index is shipped to the executors, so the texts are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    contains,
    expr,
    inline,
    left,
    length,
    lit,
    pmod,
    size,
    split,
    substring_index,
    trim,
    when,
    xxhash64,
)

from driftline.functions.ragged import list_offsets, list_values, list_parent_indices
from driftline.llm.batches import (
    to_list_array,
    concatenated_ranges,
    split_on_whitespace,
    batched_text_udf,
    lengths_to_offsets,
    drop_empty_strings,
)
from driftline.llm.bm25 import NO_TERM, Bm25Index
from driftline.sources.workspace import materialize

SEGMENT_WORDS = 16
PASSAGE_WORDS = 48
INDEX_BYTES = (
    8 * 2**20
)  # Bytes of item text per shard; the index is about 20 times that size.

_STRIDE = PASSAGE_WORDS - SEGMENT_WORDS + 1
_MATCH_FIELDS = {
    "item_id": "int64",
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}
_MATCHES = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a text contains a benchmark item.

    An item is a candidate if one of its segments reaches `min_score` of its BM25 self-score against a passage. An
    item's word is shared if it belongs to an n-gram of length `run_words` that also occurs near that passage. The
    shared fraction must reach `min_overlap` in both the question and the answer, or in one of them with at least
    `min_words` shared in total. A contiguous excerpt of `excerpt_words` always matches, regardless of item length.
    Items shorter than `run_words` are skipped because they would match by chance.
    """

    min_score: float = 0.7
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 13
    excerpt_words: int = 20

    def __post_init__(self) -> None:
        if self.excerpt_words < SEGMENT_WORDS:
            raise ValueError(
                f"excerpt_words must be at least {SEGMENT_WORDS}, the length of an indexed segment"
            )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text`, returning `item_id`, `question` and `answer`.

    The answer is the text after the last question mark. Items without a question mark are treated as completion
    tasks, with the first half as the question.
    """
    words = split(trim("text"), r"\s+")
    midpoint = expr("int(ceil(size(words) / 2))")
    answer = substring_index("text", "?", -1)
    is_question = contains("text", lit("?"))
    return benchmark.select("item_id", "text", words.alias("words")).select(
        "item_id",
        when(is_question, left("text", length("text") - length(answer)))
        .otherwise(array_join(F.slice("words", 1, midpoint), " "))
        .alias("question"),
        when(is_question, answer)
        .otherwise(array_join(F.slice("words", midpoint + 1, midpoint), " "))
        .alias("answer"),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per matching document and item: `doc_id`, `item_id`, and `score` and both overlaps in [0, 1].

    `items` must have `item_id`, `question` and `answer`. Null texts, questions and answers are treated as empty. An
    empty question or answer has a null overlap and is exempt from the overlap threshold, and items with too few words
    never match. Items are deduplicated; documents are not. Other columns are ignored. A benchmark larger than
    `index_bytes` is indexed and searched in shards.
    """
    results = (
        docs.select("doc_id", inline(col))
        for col in _iter_match_columns(items, criteria, index_bytes)
    )
    return reduce(DataFrame.unionByName, results)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, preserving all columns."""
    for shard_id, matches in enumerate(
        _iter_match_columns(items, criteria, index_bytes)
    ):
        # Materialize between shards so that a task never holds more than one index.
        docs = (materialize(docs) if shard_id else docs).filter(size(matches) == 0)
    return docs


def _iter_match_columns(
    items: DataFrame, criteria: ContaminationCriteria, index_bytes: int
) -> Iterator[Column]:
    """Yield a column of matches in `text` for each benchmark shard, collecting one shard at a time."""
    columns = (
        "bigint(item_id) AS item_id",
        "coalesce(question, '') AS question",
        "coalesce(answer, '') AS answer",
    )
    items = items.selectExpr(*columns)
    total_bytes = (
        items.agg(
            expr("sum(octet_length(question) + octet_length(answer) + 8)")
        ).first()[0]
        or 0
    )
    n_shards = total_bytes // index_bytes + 1
    for shard_id in range(n_shards):
        shard = items.filter(
            pmod(xxhash64(*items.columns), n_shards) == shard_id
        ).toArrow()
        deduped = (
            shard.group_by(shard.column_names)
            .aggregate([])
            .sort_by([(c, "ascending") for c in items.columns])
        )
        yield batched_text_udf(ItemMatcher(deduped, criteria).match, _MATCHES)("text")


class ItemMatcher:
    """Indexes benchmark items and matches them against batches of texts within a task."""

    def __init__(self, items: pa.Table, criteria: ContaminationCriteria) -> None:
        self._criteria = criteria
        self._item_ids = items["item_id"].to_pylist()
        questions, answers = (
            items[name].combine_chunks().cast(pa.string())
            for name in ("question", "answer")
        )
        words = _tokenize_normalized(
            pc.binary_join_element_wise(questions, answers, " ")
        )
        tokens = words.flatten().dictionary_encode()
        self._vocabulary = tokens.dictionary
        self._terms = tokens.indices.to_numpy()
        self._offsets = list_offsets(words)
        self._answer_starts = self._offsets[:-1] + np.diff(
            list_offsets(_tokenize_normalized(questions))
        )

        # Shift each item's last segment back to keep it full length; a truncated segment would match too easily.
        n_words = np.diff(self._offsets)
        stride = min(criteria.excerpt_words - SEGMENT_WORDS + 1, SEGMENT_WORDS)
        n_segments = _count_windows(n_words, SEGMENT_WORDS, stride) * (
            n_words >= criteria.run_words
        )
        self._segment_items, starts = _expand_window_offsets(n_segments, stride)
        lengths = np.minimum(n_words[self._segment_items], SEGMENT_WORDS)
        starts = self._offsets[self._segment_items] + np.minimum(
            starts, n_words[self._segment_items] - lengths
        )
        terms = self._terms[concatenated_ranges(starts, lengths)]
        self._index = Bm25Index(
            list_parent_indices(lengths_to_offsets(lengths)),
            terms,
            len(self._vocabulary),
        )

    def match(self, texts: pa.Array) -> pa.ListArray:
        """Return the verified matches for each text, keeping the highest-overlap match per item."""
        offsets, terms = self._as_terms(texts)
        n_words = np.diff(offsets)
        passage_rows, starts = _expand_window_offsets(
            _count_windows(n_words, PASSAGE_WORDS, _STRIDE), _STRIDE
        )
        padded = np.append(terms, np.full(PASSAGE_WORDS, NO_TERM, terms.dtype))
        passages = sliding_window_view(padded, PASSAGE_WORDS)[
            offsets[passage_rows] + starts
        ]
        passages[
            np.arange(PASSAGE_WORDS) >= (n_words[passage_rows] - starts)[:, None]
        ] = NO_TERM

        candidate_scores: dict[tuple[int, int], float] = {}
        for passage_idx, segment_idx, score in self._index.search(
            passages, self._criteria.min_score
        ):
            candidate = passage_idx, int(self._segment_items[segment_idx])
            candidate_scores[candidate] = max(
                min(score, 1.0), candidate_scores.get(candidate, 0.0)
            )

        best_hits: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for (passage_idx, item_idx), score in sorted(candidate_scores.items()):
            row = passage_rows[passage_idx]
            if verified := self._verify(
                item_idx, terms[offsets[row] : offsets[row + 1]], starts[passage_idx]
            ):
                n_shared, overlaps = verified
                if (n_shared, score) > best_hits[row].get(item_idx, (0, 0))[:2]:
                    best_hits[row][item_idx] = n_shared, score, *overlaps
        matches = [
            [(self._item_ids[item_idx], *hit[1:]) for item_idx, hit in hits.items()]
            for hits in best_hits
        ]
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _as_terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenized = split_on_whitespace(texts)
        words = _tokenize_normalized(tokenized.vocabulary)
        term_ids = pc.index_in(words.flatten(), self._vocabulary).fill_null(NO_TERM)
        terms = tokenized.substitute(to_list_array(list_offsets(words), term_ids))
        return list_offsets(terms), list_values(terms)

    def _verify(
        self, item_idx: int, terms: np.ndarray, passage_start: int
    ) -> tuple[int, list[float | None]] | None:
        """Return the shared word count and the question and answer overlaps, or None if the criteria are not met."""
        start = self._offsets[item_idx]
        answer_start = self._answer_starts[item_idx]
        end = self._offsets[item_idx + 1]
        margin = 2 * (end - start)
        context = terms[
            max(passage_start - margin, 0) : passage_start + PASSAGE_WORDS + margin
        ].tolist()
        parts = (
            self._terms[start:answer_start].tolist(),
            self._terms[answer_start:end].tolist(),
        )
        counts = [
            _count_overlapping_words(part, context, self._criteria.run_words)
            for part in parts
        ]
        part_matches = [
            count >= self._criteria.min_overlap * len(part)
            for count, part in zip(counts, parts)
            if part
        ]
        meets_threshold = all(part_matches) or (
            any(part_matches) and sum(counts) >= self._criteria.min_words
        )
        if meets_threshold or _has_common_ngram(
            parts[0] + parts[1], context, self._criteria.excerpt_words
        ):
            return sum(counts), [
                count / len(part) if part else None
                for count, part in zip(counts, parts)
            ]
        return None


def _tokenize_normalized(texts: pa.Array) -> pa.ListArray:
    """Normalize, lowercase and tokenize texts. Scripts written without spaces produce one token per character."""
    normalized = pc.utf8_lower(pc.utf8_normalize(texts, "NFKC"))
    spaced = pc.replace_substring_regex(
        normalized,
        r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN]+",
        r" \1 ",
    )
    return drop_empty_strings(pc.ascii_split_whitespace(spaced))


def _count_windows(n_words: np.ndarray, width: int, stride: int) -> np.ndarray:
    return -(-np.maximum(n_words - width, 0) // stride) + 1


def _expand_window_offsets(
    counts: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row window counts into each window's row index and start offset (0, stride, 2 * stride, ...)."""
    return list_parent_indices(
        lengths_to_offsets(counts)
    ), stride * concatenated_ranges(np.zeros_like(counts), counts)


def _ngrams(terms: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[offset:] for offset in range(n)))


def _has_common_ngram(item_terms: list[int], text_terms: list[int], n: int) -> bool:
    return not set(_ngrams(item_terms, n)).isdisjoint(_ngrams(text_terms, n))


def _count_overlapping_words(
    item_terms: list[int], text_terms: list[int], n: int
) -> int:
    n = min(n, len(item_terms))
    text_ngrams = set(_ngrams(text_terms, n))
    item_ngrams = _ngrams(item_terms, n)
    return len(
        {
            i
            for start, ngram in enumerate(item_ngrams)
            if ngram in text_ngrams
            for i in range(start, start + n)
        }
    )
