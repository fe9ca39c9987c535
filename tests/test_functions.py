"""Test column expressions on synthetic URLs, response bodies and deliberately corrupted reports."""

import random
import re

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.odd_rows import HTML_FRAGMENTS
from tests.tables import make_df
from webvane.functions import audit_json, urls
from webvane.functions.patterns import API_PATTERNS, matches_pattern
from webvane.functions.snapshots import index_to_month, month_to_index


def evaluate_expression(spark, texts: list, expression: Column) -> list:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(expression).collect()]


def test_extracts_origin_site_and_host_from_url(spark):
    cases = {
        "https://é.example/": ("https://é.example",) * 3 + ("é.example",),
        "https://a.example": (
            None,
            "https://a.example",
            "https://a.example",
            "a.example",
        ),
        "http://a//": ("http://a/", "http://a", "http://a", "a"),
        "http://a/ ": (None, "http://a/ ", "http://a", "a"),
        "HTTP://A:80?q/": ("HTTP://A:80?q", "HTTP://A:80?q", "http://a:80", "a"),
        "data:x": (None, "data:x", None, None),
        "/": ("", "", None, None),
        "": (None, "", None, None),
        None: (None,) * 4,
    }
    extractors = (urls.home_page_origin, urls.site_of, urls.origin_of, urls.host_of)
    actual = evaluate_expression(
        spark, list(cases), F.array(*(extract("text") for extract in extractors))
    )
    assert dict(zip(cases, map(tuple, actual))) == cases


def test_month_index_handles_year_boundary(spark):
    next_month = index_to_month(month_to_index("text") + 1)
    assert evaluate_expression(spark, ["201811", "201812"], next_month) == [
        "201812",
        "201901",
    ]


@pytest.mark.parametrize("anchor", ["", "^"])
def test_patterns_follow_python_regex_newline_semantics(spark, anchor):
    rng = random.Random(3)
    fragments = [*HTML_FRAGMENTS, "<script", "<link", "async", "\r", "\u2028", "\x85"]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(1500)]
    patterns = [pattern.removeprefix(anchor) for pattern in API_PATTERNS.values()] + [
        "(a|e).s"
    ]
    actual = evaluate_expression(
        spark,
        bodies,
        F.array(*(matches_pattern(F.col("text"), regex) for regex in patterns)),
    )
    assert actual == [
        [bool(re.search(regex, body)) for regex in patterns] for body in bodies
    ]


def test_pattern_matches_at_end_of_large_minified_page(spark):
    tags = "<script>" * 200_000
    actual = evaluate_expression(
        spark,
        [f"{tags}async", f"async{tags}", None],
        matches_pattern(F.col("text"), "<script.*async"),
    )
    assert actual == [True, False, None]


def test_only_json_numbers_are_parsed_as_scores(spark):
    cases = {
        '{"score":0.5}': (0.5, True),
        '{"score":5e-1}': (0.5, True),
        '{"score":0}': (0.0, True),
        '{"score":"0.5"}': (None, True),
        '{"score":"NaN"}': (None, True),
        '{"score":true}': (None, True),
        '{"score":{"score":1}}': (None, True),
        '{"score":null}': (None, False),
        '{"Score":1}': (None, False),
        '{"details":{"score":1}}': (None, False),
        "7": (None, False),
    }
    reports = [(f'{{"audits":{{"odd":[],"a-b":{audit}}}}}',) for audit in cases]
    result_df = audit_json.with_sections(
        make_df(spark, reports, "report string"), "audits"
    ).select(
        audit_json.score("audits", "a-b"),
        audit_json.has_score("audits", "a-b"),
        audit_json.scores("audits"),
        audit_json.passed_audits(),
    )
    for (score, has_score), row in zip(
        cases.values(), result_df.collect(), strict=True
    ):
        scores_by_audit = {"odd": None, "a-b": score}
        assert tuple(row) == (
            score,
            has_score,
            scores_by_audit,
            ["a-b"] if score else [],
        )


def test_well_formed_report_must_be_exactly_one_json_object(spark):
    text = '{"categories":{"seo":{"score":1}},"more":[1,2]}'
    valid = [text, f"\n {text}\t", text.replace("[1,2]", '"' + "x" * 300_000 + '"')]
    invalid = [
        None,
        "",
        "null",
        "1",
        text[:-4],
        f"[{text}]",
        f"{text}x",
        f"{text},{text}",
        text * 2,
    ]
    invalid += [
        text.replace('"', "'"),
        text.replace("2]", "NaN]"),
        text.replace("2]", "2,]"),
    ]
    invalid += [
        f'{text}],"x":[1',
        f'{text}],"closed":true}} junk',
        f"{text},{{}}]}} junk",
    ]
    invalid += [f'1],"found":[{{}},{text}', f'{text},{{}}],"x":[1', f'{text},"']
    reports_df = make_df(
        spark, [(report,) for report in valid + invalid], "report string"
    )
    result_df = audit_json.with_sections(reports_df, "categories").select(
        "well_formed", audit_json.score("categories", "seo")
    )
    assert result_df.collect() == [(True, 1.0)] * len(valid) + [(False, None)] * len(
        invalid
    )
