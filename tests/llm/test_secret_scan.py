"""Compare detected secret spans with a Python regex reference. All credentials here are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_doc_id,
    make_numbered_documents_df,
    generate_prose,
)
from webvane.llm import randomness
from webvane.llm.secret_scan import redact_secrets, scan_secrets

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
NON_SECRETS = """
    internationalization Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean
    getElementsByClassName MAXIMUM_RETRY_COUNT_EXCEEDED usr/local/share/applications
    the-quick-brown-fox-jumps-over-the-lazy-dog abcdefghijklmnopqrstuvwxyz0123456789
    ------------------------------ 2019-12-01_mobile_summary_pages test_utf8_to_base64_round_trip
    DEADBEEFDEADBEEFDEADBEEF XyXyXyXyXyXyXyXyXyXyXyXy com/articles/2020/05/how-to-bake-bread
""".split()


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(spark, texts) -> list[list]:
    return [
        row.secrets
        for row in collect_by_doc_id(
            scan_secrets(make_numbered_documents_df(spark, texts))
        )
    ]


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "=",
        " : ",
        '"',
        "'",
    ]
    fragments += [
        " ",
        "\n",
        "😀é",
        "AKIA",
        "QQQQ1234",
        "0123abcd",
        "x.y/z+w=",
        "token=",
        "secret='",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token :abcdefghijklm",
        "AKIA" + "Q" * 13,
        "AKIA" + "Q" * 14,
    ]
    texts.append("é token=0123456789abcdef " * 20_000)
    actual = [
        [tuple(s) for s in spans if s.kind != "random"]
        for spans in collect_secrets(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.pattern
)
def test_detects_random_keys_in_prose(spark, encoding):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(encoding.alphabet, k=rng.randint(32, 64)))
        for _ in range(200)
    ]
    detections = collect_secrets(
        spark, [f"é {key} {generate_prose(rng, 30)}" for key in keys]
    )
    assert (
        sum(
            ("random", 2, 2 + len(key)) in spans for key, spans in zip(keys, detections)
        )
        >= 190
    )


def test_detects_short_keys_but_not_words_of_same_length(spark):
    # These keys are synthetic test data.
    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=length)) for length in [16, 17, 18, 19] * 100
    ]
    words = (
        "responsibilities addEventListener MAX_BUFFER_LENGTH x86_64-linux-gnu".split()
    )
    detections = collect_secrets(
        spark, [f"é {token} {generate_prose(rng, 30)}" for token in keys + words]
    )
    hits_by_length = Counter(
        len(k)
        for k, spans in zip(keys, detections)
        if ("random", 2, 2 + len(k)) in spans
    )
    assert min(hits_by_length[length] for length in range(16, 20)) >= 65
    assert detections[len(keys) :] == [[]] * len(words)


def test_shorter_words_do_not_affect_long_key_detection(spark):
    # These keys are synthetic test data.
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=20)) for _ in range(50)]
    detections = collect_secrets(
        spark, keys + [key + " responsibilities" * 30 for key in keys]
    )
    assert any(detections)
    assert detections[len(keys) :] == detections[: len(keys)]


def test_ordinary_long_tokens_are_not_flagged(spark):
    assert [
        token
        for token, spans in zip(NON_SECRETS, collect_secrets(spark, NON_SECRETS))
        if spans
    ] == []


def test_rejection_rate_of_random_tokens_approximates_significance_level(spark):
    rng = random.Random(3)
    tokens = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=60))
        for _ in range(2000)
    ]
    rows = (
        make_numbered_documents_df(spark, tokens)
        .select(randomness.run_randomness_tests(F.col("text")))
        .collect()
    )
    rejections = Counter(
        test_index
        for (p_values,) in rows
        for test_index, p in enumerate(p_values)
        if p < 0.1
    )
    assert all(
        math.isclose(rejections[test_index], 200, abs_tol=70) for test_index in range(4)
    )


def test_benjamini_hochberg_cutoff_uses_step_up_procedure(spark):
    cases = [[0.03, 0.9, 0.02, 0.035], [0.02, 0.5, 0.6]]
    cutoffs = (
        randomness.benjamini_hochberg_cutoff(F.lit(p_values), 0.05)
        for p_values in cases
    )
    assert tuple(spark.range(1).select(*cutoffs).first()) == (0.035, None)


def test_redaction_masks_overlapping_spans_once(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {
        "😀 token='x0123456789abcdef0x' é": "😀 token='[REDACTED]' é",
        f"{bom}AKIAQQQQQQQQQQQQQQ{bom}0123456789abcdef": f"{bom}[REDACTED]{bom}[REDACTED]",
        "0123456789abcdef": "[REDACTED]",
        "clean": "clean",
        None: None,
    }
    redacted_df = redact_secrets(
        scan_secrets(make_numbered_documents_df(spark, list(cases)))
    )
    assert [row.text for row in collect_by_doc_id(redacted_df)] == list(cases.values())
