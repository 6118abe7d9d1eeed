"""Test secret scanning against reference regular expressions, and the Markov models on unseen strings.

All credentials in this module are synthetic.
"""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from driftline.llm.queries import secret_spans
from driftline.llm.secret_samples import bootstrap_samples
from driftline.llm.secret_scan import ALPHABET, find_secrets, fit_randomness, redact
from driftline.llm.tables import read_table
from tests.llm.support import (
    documents,
    get_physical_plan,
    prose,
    read_rows,
    write_tables,
)
from tests.support import create_df, collect_sorted_rows

HEX = "0123456789abcdef" * 2
KEY = "q7Zr2LxV9mKd4TfB8wYh3NcJ"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    HEX,
    HEX[:23],
    f'😀 é TOKEN = "{HEX}" and\nApi_Key:AKIA{"X7" * 8}',
    "token=token = hunter22 and passwd: short, secret='long.enough'",
    f"AKIA{'A' * 15} AKIAAKIA{'B' * 12}",
    "paſſword=notmatched toKen=notmatched",
    f"password={'x' * 200_000}",
    f"😀{HEX} " * 5_000,
]


def find_reference_spans(text):
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_randomness(bootstrap_samples(read_table(spark, corpus, "documents")))


def apply(spark, texts, column):
    return [
        value
        for _, value in collect_sorted_rows(
            documents(spark, enumerate(texts)).select("doc_id", column)
        )
    ]


def test_job_spans_match_reference_patterns(spark, corpus, tmp_path):
    texts = [
        row["text"] for row in read_rows(corpus, "documents")
    ] + EDGE_CASE_TEXTS * 2
    spans_df = secret_spans(spark, write_tables(tmp_path, documents=enumerate(texts)))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(spans_df))
    rows = spans_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        expected = find_reference_spans(texts[row.doc_id])
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        ]


def test_job_starts_assignment_span_at_keyword(spark, tmp_path):
    cases = {
        "😀 password = hunter22": "assign:2:21",
        f'token = "{HEX}"': "assign:0:41,hex:9:41",
        f"secret: {KEY}": "assign:0:32",
        "passwd: short": "",
    }
    spans_df = secret_spans(spark, write_tables(tmp_path, documents=enumerate(cases)))
    assert collect_sorted_rows(spans_df, "doc_id", "spans", "base_sha256") == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(cases.values())
    ]


def test_detects_unseen_random_strings(spark, model):
    rng = random.Random(1)
    alphabets = (
        string.ascii_letters + string.digits,
        ALPHABET[:64],
        "0123456789ABCDEF",
        ALPHABET[26:62],
    )
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (24, 32, 40) * 20
    ]
    detected_spans = apply(
        spark, [f"é see {key}, then" for key in keys], find_secrets("text", model)
    )
    hits = [
        list(map(tuple, spans)) == [(6, "random", 6 + len(key))]
        for key, spans in zip(keys, detected_spans)
    ]
    assert sum(hits) >= 0.95 * len(keys)


def test_does_not_flag_ordinary_identifiers(spark, model):
    identifiers = """
        internationalization AbstractSingletonProxyFactoryBean getElementsByTagName MAXIMUM_RETRY_ATTEMPTS_ALLOWED
        /usr/local/share/applications Donaudampfschifffahrtsgesellschaft how-to-bake-sourdough-bread-in-2024
        4000123412341234 ---------------------- NullPointerException convertUtf8ToUtf16String quarterly_sales_2023_final
    """.split()
    assert apply(
        spark, [*identifiers, prose(1, 2_000)], find_secrets("text", model)
    ) == [[]] * (len(identifiers) + 1)


def test_log_ratio_sums_over_character_bigrams(spark, model):
    indices = [ALPHABET.index(character) for character in KEY]
    expected = math.fsum(model.log_ratios[a][b] for a, b in zip(indices, indices[1:]))
    assert apply(spark, [KEY, "", "x"], model.log_ratio(col("text"))) == pytest.approx(
        [expected, 0, 0]
    )


def test_randomness_model_learns_from_labels(spark):
    samples = [
        ("ab" * 200, True),
        ("xy" * 200, False),
        (None, True),
        ("xy" * 900, None),
        ("é", False),
    ]
    fitted_model = fit_randomness(
        create_df(spark, samples, "value string, is_secret boolean")
    )
    assert apply(
        spark, ["ab" * 10, "xy" * 10], fitted_model.is_random(col("text"))
    ) == [True, False]


def test_redaction_merges_overlapping_spans(spark, model):
    cases = {
        None: None,
        "": "",
        "nothing\nhere 😀": "nothing\nhere 😀",
        HEX: "[SECRET]",
        f'😀 token = "x-{HEX}.y" é\n{KEY}.': '😀 token = "[SECRET]" é\n[SECRET].',
        f"😀{HEX} " * 5_000: "😀[SECRET] " * 5_000,
    }
    assert apply(spark, cases, redact("text", find_secrets("text", model))) == list(
        cases.values()
    )
