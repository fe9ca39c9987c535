"""Tests for the decomposition of median score shifts against brute-force results."""

import json
import random
from collections import defaultdict
from itertools import pairwise, product
from statistics import fmean, median_low
from typing import NamedTuple

import pytest

from tests.compare import assert_same_rows
from tests.tables import make_local_origin_tables, make_page_test, write_tables
from webvane.analysis.audits.scores import country_category_scores
from webvane.analysis.audits.shifts import SEGMENTS, explain_score_shifts

MONTHS = ["2019_09_01", "2019_10_01", "2019_12_01"]
SITES = {
    "xa": [f"https://a{i}.example" for i in range(40)],
    "xb": ["https://b.example"],
}


class CrawledPage(NamedTuple):
    scores: dict[str, float]
    apps: list[str]
    weight: int
    viewport: int
    copies: int


def classify_segment(before: CrawledPage | None, after: CrawledPage | None) -> str:
    if not before or not after:
        return "left" if before else "joined"
    if before.apps and after.apps and set(before.apps) != set(after.apps):
        return "technology_changed"
    if before.weight and after.weight and abs(after.weight / before.weight - 1) >= 0.2:
        return "weight_changed"
    return "audits_changed" if before.viewport != after.viewport else "other"


def compute_expected_bridge(
    category: str, page_pairs: list[tuple[CrawledPage | None, CrawledPage | None]]
) -> list[tuple]:
    old_scores = defaultdict(list)
    new_scores = defaultdict(list)
    for pair in page_pairs:
        pair = [page if page and category in page.scores else None for page in pair]
        for scores_by_segment, page in zip((old_scores, new_scores), pair):
            if page:
                scores_by_segment[classify_segment(*pair)] += [
                    100 * page.scores[category]
                ] * page.copies
    if not old_scores or not new_scores:
        return []
    scores_by_step = (
        [
            score
            for i, segment in enumerate(SEGMENTS)
            for score in (new_scores if i < step else old_scores)[segment]
        ]
        for step in range(len(SEGMENTS) + 1)
    )
    medians = [median_low(scores) for scores in scores_by_step]
    return [
        (
            step,
            segment,
            *count_and_mean(old_scores[segment]),
            *count_and_mean(new_scores[segment]),
        )
        + (medians[step] - medians[step - 1], medians[0], medians[-1])
        for step, segment in enumerate(SEGMENTS, 1)
        if old_scores[segment] or new_scores[segment]
    ]


def count_and_mean(scores: list[float]) -> tuple:
    return len(scores), fmean(scores) if scores else None


def to_source_tables(pages: dict[tuple[str, str], CrawledPage]) -> dict[str, list]:
    tables = defaultdict(list, make_local_origin_tables(SITES))
    for page_id, ((origin, month), page) in enumerate(pages.items()):
        url, snapshot = f"{origin}/", f"{month}_mobile"
        sections = {
            "categories": {key: {"score": score} for key, score in page.scores.items()},
            "audits": {"viewport": {"score": page.viewport}},
        }
        tables["audit_reports"] += [(url, snapshot, json.dumps(sections))] * page.copies
        tables["summary_pages"].append(
            make_page_test(page_id, url, page.weight, table_suffix=snapshot)
        )
        tables["page_technologies"] += [
            (url, snapshot, None, app) for app in [*page.apps, None]
        ]
        if page_id % 5 == 0:
            # This synthetic truncated report must not be classified as an audit change.
            tables["audit_reports"].append((url, snapshot, '{"audits":'))
    return tables


def test_contributions_match_sequential_segment_substitution(spark, tmp_path):
    rng = random.Random(7)
    pages = {
        (origin, month): CrawledPage(
            scores={
                key: rng.randrange(65) / 64
                for key in ("seo", "pwa")
                if rng.random() < 0.9
            },
            apps=rng.choice([["A", "B"], ["B", "A", "A"], ["A", "B"], ["A"], []]),
            weight=rng.choice([1000, 1000, 1100, 2000, 0]),
            viewport=rng.choice([0, 1, 1]),
            copies=rng.choice([1, 1, 3]),
        )
        for origin, month in product(
            [*SITES["xa"], *SITES["xb"], "https://far.example"], MONTHS
        )
        if rng.random() < 0.85
    }
    expected = [
        (country, month, category, *row)
        for country, category in product(SITES, ("seo", "pwa"))
        for prev_month, month in pairwise(MONTHS)
        for row in compute_expected_bridge(
            category,
            [
                (pages.get((site, prev_month)), pages.get((site, month)))
                for site in SITES[country]
            ],
        )
    ]
    assert {row[4] for row in expected} == set(SEGMENTS)
    data_dir = write_tables(tmp_path, **to_source_tables(pages))
    assert_same_rows(explain_score_shifts(spark, data_dir), expected)


def test_contributions_sum_to_exact_median_shift(spark, odd_dir, without_broadcasts):
    medians = {
        row[:3]: row.median for row in country_category_scores(spark, odd_dir).collect()
    }
    rows_by_key = defaultdict(list)
    for row in explain_score_shifts(spark, odd_dir).collect():
        rows_by_key[row[:3]].append(row)
    assert rows_by_key
    for key, rows in rows_by_key.items():
        assert {row.median for row in rows} == {medians[key]}
        shift = rows[0].median - rows[0].previous_median
        assert sum(row.contribution for row in rows) == pytest.approx(shift)


def test_empty_tables_produce_empty_result(spark, empty_dir):
    assert explain_score_shifts(spark, empty_dir).isEmpty()
