"""Detect markup and browser API features in response bodies."""

import operator
import re
from functools import reduce

from pyspark.sql import Column

# Feature patterns for the adoption report, keyed by label. `^` anchors to the start of the body.
API_PATTERNS = {
    "script_async": "^<script.*async",
    "script_defer": "^<script.*defer",
    "asset_preload": "^<link.*preload",
    "asset_prefetch": "^<link.*prefetch",
    "preconnect": "^<link.*preconnect",
    "dns_preconnect": "^<link.*dns-prefetch",
    "intersection_observer": "^IntersectionObserver",
    "network_information": "^NetworkInformation.effectiveType",
    "service_worker": "^navigator.serviceWorker.register",
    "image_picture": "<picture>",
    "image_srcset": "srcset=",
}

_WORD_PATTERN = r"[\w<>=-]+"


def matches_pattern(body: Column, pattern: str) -> Column:
    """Return whether `body` contains a regex match, with `.` matching anything but a line feed.

    Patterns made of literals and dot wildcards are prefiltered with a substring search on the raw
    bytes, so most bodies never need to be decoded for the regex engine.
    """
    if not re.fullmatch(rf"\^?{_WORD_PATTERN}(\.\*?{_WORD_PATTERN})*", pattern):
        return body.rlike(f"(?d){pattern}")
    first_literal, *other_literals = re.findall(_WORD_PATTERN, pattern)
    conditions = [
        (
            body.startswith(first_literal)
            if pattern.startswith("^")
            else body.contains(first_literal)
        )
    ]
    conditions += [body.contains(literal) for literal in other_literals]
    if other_literals:
        conditions.append(body.rlike(f"(?d){_limit_backtracking(pattern)}"))
    return reduce(operator.and_, conditions)


def _limit_backtracking(pattern: str) -> str:
    """Rewrite `A.*B` to try only the first A on each line; if it fails, later ones would too.

    Trying every A takes quadratic time on minified pages, which have all their tags on one line.
    """
    match = re.fullmatch(rf"({_WORD_PATTERN})\.\*({_WORD_PATTERN})", pattern)
    return f"(?m)^(?>.*?{match[1]}).*?{match[2]}" if match else pattern
