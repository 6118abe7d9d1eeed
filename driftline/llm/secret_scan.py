"""Detect passwords, keys and tokens in text using only built-in Spark functions.

Three regex patterns match secrets with a known format. The rest are detected by two character-level Markov models
fitted on labelled samples, one for random strings and one for ordinary words and identifiers. A long run of key
characters is flagged as a secret if it is much more likely under the first model than under the second.

Scanning is a projection and needs no shuffle. A span has `start`, `kind` and `end`, with zero-based, end-exclusive
code point offsets. Rows are scanned independently, so duplicate rows give duplicate results. Null text has no spans.
"""

import json
import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log2,
    position,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


class SecretPattern(NamedTuple):
    """A regex whose capture `group` is a secret if it has at least `min_length` characters.

    Matches are leftmost and non-overlapping. The group must end where the match ends.
    """

    kind: str
    regex: str
    group: int
    min_length: int


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, 2, 6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM_TOKEN_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{16,}={0,2}", 0, 16)

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-=",
)
ALPHABET = "".join(CHARACTER_CLASSES)

MIN_LOG_RATIO = 8.0  # for a whole candidate, in nats
MIN_LOG_RATIO_PER_STEP = 0.4
CLASS_WEIGHT = 0.3  # minimum weight of the character-class estimate in a smoothed transition probability
PLACEHOLDER = "[SECRET]"

_BLOCK_LENGTH = 1024
_SPAN = "struct<start: int, order: int, kind: string, end: int, match_start: int>"


@dataclass(frozen=True)
class RandomnessModel:
    """`log_ratios[i][j]` is ln P(j | i, random) - ln P(j | i, ordinary), where i and j are indices into ALPHABET."""

    log_ratios: Sequence[Sequence[float]]

    def log_ratio(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string of ALPHABET characters. Positive means more likely random."""
        table = from_json(lit(json.dumps(self.log_ratios)), "array<array<double>>")

        def add_transition(state: Column, char_index: Column) -> Column:
            ratio = coalesce(get(get(table, state["place"]), char_index), lit(0.0))
            return struct(
                char_index.alias("place"), (state["total"] + ratio).alias("total")
            )

        def add_block(state: Column, block: Column) -> Column:
            char_indices = transform(
                split(block, ""), lambda char: position(char, lit(ALPHABET)) - 1
            )
            return aggregate(char_indices, state, add_transition)

        return aggregate(
            _split_into_blocks(value),
            expr("struct(-1 AS place, 0D AS total)"),
            add_block,
        )["total"]

    def is_random(self, value: Column) -> Column:
        """Return whether the log-likelihood ratio meets both the total and per-transition thresholds."""
        threshold = greatest(
            lit(MIN_LOG_RATIO), MIN_LOG_RATIO_PER_STEP * (F.length(value) - 1)
        )
        return self.log_ratio(value) >= threshold


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models from character bigram counts over all rows of `value` and `is_secret`.

    Rows with a null in either column are ignored, as are characters outside ALPHABET. A model with no samples falls
    back to a uniform distribution. At most 2 * len(ALPHABET)^2 counts are collected to the driver.
    """
    bigrams = regexp_extract_all("value", lit(r"(?=([A-Za-z0-9+/_=-]{2}))"), 1)
    labelled_bigrams = samples.filter("is_secret IS NOT NULL").select(
        "is_secret", explode(bigrams).alias("pair")
    )
    counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
    for is_secret, bigram, count in (
        labelled_bigrams.groupBy("is_secret", "pair").count().collect()
    ):
        counts[is_secret][bigram] = count
    p_random = _transition_probabilities(counts[True])
    p_ordinary = _transition_probabilities(counts[False])
    return RandomnessModel(
        [
            [round(math.log(p_random[a + b] / p_ordinary[a + b]), 3) for b in ALPHABET]
            for a in ALPHABET
        ]
    )


def find_secrets(
    text: Column | str, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    """Return all secret spans in a text, sorted by start offset and then by kind in BASE_PATTERNS order.

    All base-pattern spans are kept, even if they overlap. The model adds spans of kind `random`, unless a base
    pattern already matched exactly the same secret.

    By default a span covers only the secret, which is what `redact` should replace. With `whole_matches` it covers
    the full regex match, so an assignment starts at its keyword.
    """
    text = coalesce(text, lit(""))
    pattern_spans = [
        _find_pattern_spans(text, pattern, order)
        for order, pattern in enumerate(BASE_PATTERNS)
    ]
    pattern_spans.append(
        _find_pattern_spans(
            text, RANDOM_TOKEN_PATTERN, len(BASE_PATTERNS), model.is_random
        )
    )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous = get(spans, index - 1)
            is_duplicate = previous["start"].eqNullSafe(span["start"]) & previous[
                "end"
            ].eqNullSafe(span["end"])
            return (span["kind"] != RANDOM_TOKEN_PATTERN.kind) | ~is_duplicate

        return F.filter(spans, should_keep)

    spans = _let(sort_array(concat(*pattern_spans)), deduplicate_spans)
    if whole_matches:
        spans = sort_array(
            transform(spans, lambda span: span.withField("start", span["match_start"]))
        )
    return transform(spans, lambda span: span.dropFields("order", "match_start"))


def redact(text: Column | str, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each run of overlapping or adjacent `spans` with a single placeholder. Null text stays null."""
    text = col(text) if isinstance(text, str) else text

    def replace_spans(spans: Column, max_ends: Column, blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # substring scans from the start of its input, so pass it only the blocks that cover the range.
            first, last = (
                (offset / _BLOCK_LENGTH).cast("int") for offset in (start, end)
            )
            block_text = array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return substring(block_text, start % _BLOCK_LENGTH + 1, end - start)

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            starts_run = (index == 0) | (span["start"] > previous_end)
            return when(
                starts_run,
                concat(slice_text(previous_end, span["start"]), lit(placeholder)),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(element_at(max_ends, -1), F.length(text)),
        )

    def redact_if_needed(spans: Column) -> Column:
        inputs = struct(
            _prefix_scan(spans["end"], greatest).alias("reach"),
            _split_into_blocks(text).alias("blocks"),
        )
        redacted = _let(
            inputs,
            lambda inputs: replace_spans(spans, inputs["reach"], inputs["blocks"]),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return _let(spans, redact_if_needed)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _find_pattern_spans(
    text: Column,
    pattern: SecretPattern,
    order: int,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the secret spans matched by one pattern.

    Spark doesn't expose match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """
    regex = lit(pattern.regex)

    def length_if_secret(candidate: Column) -> Column:
        is_long_enough = F.length(candidate) >= pattern.min_length
        return when(
            is_long_enough & predicate(candidate) if predicate else is_long_enough,
            F.length(candidate),
        )

    def compute_offsets(matches: Column) -> Column:
        gaps = split(text, regex)
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            operator.add,
        )
        return zip_with(
            matches, ends, lambda match, end: array(end - F.length(match), end)
        )

    def to_span(length: Column, bounds: Column) -> Column:
        match_start, end = bounds[0], bounds[1]
        return struct(
            end - length, lit(order), lit(pattern.kind), end, match_start
        ).cast(_SPAN)

    def build_spans(lengths: Column) -> Column:
        offsets = _let(regexp_extract_all(text, regex, 0), compute_offsets)
        spans = F.filter(
            zip_with(lengths, offsets, to_span), lambda span: span["start"].isNotNull()
        )
        return when(array_max(lengths) > 0, spans).otherwise(
            array().cast(f"array<{_SPAN}>")
        )

    return _let(
        transform(regexp_extract_all(text, regex, pattern.group), length_if_secret),
        build_spans,
    )


def _split_into_blocks(text: Column) -> Column:
    """Split text into blocks of code points, since a per-character array of a long text would use too much memory."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_LENGTH}}}+"), 0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-negative array in log2(n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return _let(
        values,
        lambda arr: aggregate(sequence(lit(0), floor(log2(size(arr)))), arr, scan_step),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def _transition_probabilities(counts: Mapping[str, int]) -> dict[str, float]:
    """Return P(second | first) for all bigrams, smoothed by character class so that unseen bigrams don't dominate."""
    probabilities = {}
    for src_class in CHARACTER_CLASSES:
        class_counts = {
            dst_class: sum(counts[a + b] + 1 for a in src_class for b in dst_class)
            for dst_class in CHARACTER_CLASSES
        }
        for a in src_class:
            n_observed = sum(counts[a + b] for b in ALPHABET)
            count_weight = (1 - CLASS_WEIGHT) / (n_observed + len(ALPHABET))
            for dst_class, count in class_counts.items():
                backoff = (
                    (1 - count_weight * n_observed)
                    * count
                    / sum(class_counts.values())
                    / len(dst_class)
                )
                probabilities |= {
                    a + b: count_weight * counts[a + b] + backoff for b in dst_class
                }
    return probabilities
