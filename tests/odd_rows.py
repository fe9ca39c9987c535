"""A small synthetic dataset in which nearly every row is an edge case.

Audit reports and response bodies are deliberately malformed. Sites and values have low
cardinality so that duplicates, ties and conflicts are common.
"""

import json
import random
from datetime import datetime, timedelta

from webvane.analysis.audits.passes import PWA_STEPS
from webvane.functions.audit_json import CATEGORIES
from webvane.sources.schemas import SIZE_COLUMNS

COUNTRIES = ["xa", "xa", "xa", "xb", "as", "XA", "é"]
MONTHS = ["201810", "201812", "201901", "201902", "201911", "201912"]
DATES = [
    "2018_12_01",
    "2019_01_01",
    "2019_01_15",
    "2019_02_01",
    "2019_11_01",
    "2019_12_01",
]
SNAPSHOTS = [
    f"{date}_{device}" for date in DATES for device in ("mobile", "mobile", "desktop")
]
HOSTS = [f"s{number}.example" for number in range(9)]
HOSTS += ["www.s1.example", "s1.example:8080", "S2.example", "ｚ.example", "😀.example"]
ORIGINS = [f"{scheme}://{host}" for host in HOSTS for scheme in ("http", "https")]
APPS = ["Alpha.js", "alpha js", "Beta", "beta", "Beta ", "Gamma", "ｚ", "😀", "", None]
VERSIONS = [
    "1",
    "1.0.0",
    "2.9",
    "2.10",
    "02.10.0",
    "10.1",
    "1.2.3.4",
    "3.",
    "2.9\n",
    "٣",
    "",
    None,
]
VERSIONS += ["999999999.999999999.999999999", "1234567890"]
SCORES = [
    "0",
    "0",
    "1",
    "1",
    "0.5",
    "0.35",
    "0.2",
    "0.9",
    "0.89",
    "5e-2",
    "1.0",
    "0.0",
    "-0",
]
NON_NUMERIC_SCORES = ["null", "true", "false", '"0.5"', "[1]", '{"score":1}']
AUDITS = [*PWA_STEPS, "uses-webp-images", "font-display", "Viewport", "😀", "ｚ"]
HTML_FRAGMENTS = [
    "<script async>",
    "<script\rdefer>",
    "<script\nasync>",
    "<SCRIPT async>",
    "<script\u2028async>",
    "<link rel=dns-prefetch>",
    "<link rel=preload>",
    "preconnect<link>",
    "<picture>",
    "srcset=",
    "IntersectionObserver",
    "NetworkInformation😀effectiveType",
    "navigator.serviceWorker\nregister",
    "navigator-serviceWorker.register",
    "\ufeff",
    " ",
    "\n",
    "日本語",
    'href=""',
    'href="/about"',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows for `write_tables`, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        **_random_field_tables(rng),
        "audit_reports": [
            (_random_url(rng), rng.choice(SNAPSHOTS), _random_report(rng))
            for _ in range(1200)
        ],
        "summary_pages": [_random_page_test(rng, page_id) for page_id in range(1000)],
        "page_technologies": [_random_detection(rng) for _ in range(2500)],
        "response_bodies": [_random_response(rng) for _ in range(300)],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 12)
        rng.shuffle(rows)
    tables["country_list"] = [
        ("xb",),
        ("xa", "pilot"),
        ("none",),
        ("as",),
        ("XA",),
        ("xb",),
    ]
    tables["tracked_technologies"] = [
        (7, "Alpha.js"),
        (2, "alpha js"),
        (3, "Beta"),
        (4, "Un used"),
    ]
    return tables


def _random_field_tables(rng: random.Random) -> dict[str, list]:
    summary_rows = []
    histogram_rows = []
    metric_rows = []
    for origin in ORIGINS:
        home_country = rng.choice(COUNTRIES)
        for month in rng.sample(MONTHS, 5):
            other_countries = rng.choices(
                [*COUNTRIES, None], k=rng.choice([0, 0, 0, 1, 4])
            )
            summary_rows += [
                (origin, month, country) for country in [home_country, *other_countries]
            ]
            for country in (home_country, home_country, rng.choice(COUNTRIES)):
                if (country, month) != ("xb", MONTHS[-1]):
                    histogram_rows.append(
                        (
                            origin,
                            country,
                            month,
                            None,
                            _random_connection(rng),
                            _random_bins(rng),
                        )
                    )
            for _ in range(rng.choice([0, 1, 1, 2])):
                metric_rows.append(
                    (origin, month, *rng.choices([None, 0.0, 0.25, 0.3, 0.5], k=3))
                )
    summary_rows.append((ORIGINS[0], "202001", "xa"))
    return {
        "country_summary": summary_rows,
        "country_histograms": histogram_rows,
        "metrics_summary": metric_rows,
    }


def _random_connection(rng: random.Random) -> dict | None:
    name = rng.choice(["4G", "4G", "3G", "4g", ' "a, b"\n', "", None])
    return rng.choice([{"name": name}] * 5 + [None])


def _random_bins(rng: random.Random) -> list | None:
    def random_bin() -> dict | None:
        start = rng.choice([0, 999, 1000, 2499, 2500, None])
        end = rng.choice([None, (start or 0) + 500, (start or 0) + 900])
        density = rng.choice(
            [None, 0.0, -0.1, 0.00004, 0.00006, 0.125, 0.25, 0.375, 0.75]
        )
        return rng.choice(
            [{"start_ms": start, "end_ms": end, "density": density}] * 9 + [None]
        )

    return rng.choice([[random_bin() for _ in range(rng.randrange(5))]] * 9 + [None])


def _random_url(rng: random.Random) -> str | None:
    origin = ORIGINS[1] if rng.random() < 0.3 else rng.choice(ORIGINS)
    edge_cases = [
        origin,
        f"{origin}//",
        f"{origin}/ ",
        f"{origin}/a?b#c",
        f"{origin.upper()}/",
    ]
    edge_cases += [
        None,
        "",
        "/",
        "data:text/plain,x",
        ' "a",\\N\r\nb ',
        "https://elsewhere.example/",
    ]
    return f"{origin}/" if rng.random() < 0.75 else rng.choice(edge_cases)


def _random_report(rng: random.Random) -> str | None:
    def random_member() -> str:
        score = rng.choice(SCORES if rng.random() < 0.9 else NON_NUMERIC_SCORES)
        edge_cases = [
            "3",
            "null",
            "[]",
            "{}",
            '"text"',
            '{"details":{"score":1}}',
            '{"Score":1}',
        ]
        return (
            f'{{"id":"x","score":{score}}}'
            if rng.random() < 0.95
            else rng.choice(edge_cases)
        )

    def random_section(keys: list[str]) -> str:
        members = (f'"{key}":{random_member()}' for key in rng.sample(keys, len(keys)))
        return (
            "{" + ",".join(members) + "}"
            if rng.random() < 0.95
            else rng.choice(NON_NUMERIC_SCORES)
        )

    categories = [*CATEGORIES, *rng.choice([[], [], ["extra", "Seo"]])]
    members = [
        f'"audits": {random_section(AUDITS)}',
        f'"categories":\n\t{random_section(categories)}',
        f'"finalUrl":{json.dumps(_random_url(rng) if rng.random() < 0.9 else [ORIGINS[0]])}',
    ]
    text = "{" + ",".join(rng.sample(members, 3)) + "}"
    malformed = [
        None,
        "",
        " ",
        "no report",
        "null",
        "12",
        "{}",
        text[:-1],
        f"[{text}]",
        f" {text}\n",
    ]
    malformed += [
        f"{text} x",
        text * 2,
        f"{text},{text}",
        f"{text}]}}",
        text.replace('"', "'"),
    ]
    return text if rng.random() < 0.85 else rng.choice(malformed)


def _random_page_test(rng: random.Random, page_id: int) -> dict:
    def random_size() -> int | None:
        edge_case = rng.choice([None, 0, -1, 1024, 1024, 5 * 2**30])
        return rng.randrange(1, 10**6) if rng.random() < 0.85 else edge_case

    snapshot = rng.choice(SNAPSHOTS)
    started_at = datetime.strptime(snapshot[:10], "%Y_%m_%d") + timedelta(
        hours=rng.choice([0, 47])
    )
    load_delay = timedelta(
        hours=rng.choice([1, 48, 48, 900]), microseconds=rng.randrange(2)
    )
    return {
        "page_id": page_id,
        "url": _random_url(rng),
        "table_suffix": snapshot,
        "started_at": rng.choice([started_at] * 5 + [None]),
        "loaded_at": started_at + load_delay,
        "req_total": rng.choice([None, 0, 10, 80]),
        **{name: random_size() for name in SIZE_COLUMNS},
    }


def _random_detection(rng: random.Random) -> tuple:
    snapshot = rng.choice([*SNAPSHOTS, "2019_12_15_mobile"])
    category = rng.choice(["CMS", "CMS", "Ads", None])
    app = rng.choice(APPS) if rng.random() < 0.95 else f"Rare {rng.randrange(20)}"
    return _random_url(rng), snapshot, category, app, rng.choice(VERSIONS)


def _random_response(rng: random.Random) -> tuple:
    fragments = rng.choices(HTML_FRAGMENTS, k=rng.randrange(4))
    if rng.random() < 0.3:
        fragments.append(f'href="{_random_url(rng)}"')
    if rng.random() < 0.2:
        fragments.append(
            f'data-account="{rng.choice(["pub", "pub", "PUB"])}-{rng.randrange(30)}"'
        )
    url = rng.choice(
        [_random_url(rng), "HTTPS://CDN.s0.example:1/x", "https://nots0.example/"]
    )
    body = rng.choice(["".join(fragments)] * 9 + [None])
    return (
        _random_url(rng),
        rng.choice(SNAPSHOTS[-5:]),
        url,
        body,
        rng.choice([True, False, None]),
    )
