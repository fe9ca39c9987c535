"""Detect and redact credentials using known patterns and randomness tests.

The scan is a single per-row column expression, so it needs no shuffle and no Python worker.
"""

import codecs
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.llm.columns import (
    let,
    make_struct,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from webvane.llm.randomness import non_random_p_value, benjamini_hochberg_cutoff

FALSE_DISCOVERY_RATE = 0.05
MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for detecting one kind of secret.

    Capture group `group` holds the secret and must end where the match ends. Values shorter than
    `min_length` are ignored.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
# Tokens to test for randomness. Shorter keys are detected only by the patterns, because the tests
# would miss most of them among the many words of similar length.
CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{16,}")
# Each token tested makes the multiple-testing correction stricter. Tokens of at least this length
# are also tested as a separate family, so that ordinary words cannot hide a long key.
LONG_TOKEN_LENGTH = 20


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column of (kind, start, end) spans, in code points and end exclusive.

    Matches are leftmost and non-overlapping within a kind, but different kinds may overlap. They
    are sorted by start, then by pattern order, with the kind `random` last. That kind covers tokens
    classified as randomly generated (see `randomness`) in either of two families: all candidates in
    the text, or those of at least `LONG_TOKEN_LENGTH`. Each family is controlled at
    `false_discovery_rate`, so the combined rate is at most twice that.

    By default a span covers only the secret value to be masked. With `whole_matches` it covers the
    full regex match, such as the variable name in an assignment. The same secrets are detected.

    Null and empty texts have no secrets. Each row's full text is scanned independently, so IDs,
    duplicate rows and empty tables need no special handling.
    """
    kinds = F.lit([pattern.kind for pattern in (*patterns, CANDIDATE_PATTERN)])

    def find_secrets(text: Column) -> Column:
        spans_by_kind = [
            _find_matches(text, pattern, whole_matches) for pattern in patterns
        ]
        spans_by_kind.append(
            _filter_random_tokens(
                _find_matches(text, CANDIDATE_PATTERN), false_discovery_rate
            )
        )
        ranked_spans = F.transform(
            F.array(*spans_by_kind),
            lambda spans, rank: F.transform(
                spans,
                lambda span: make_struct(
                    start=span["start"], rank=rank, end=span["end"]
                ),
            ),
        )
        return F.transform(
            F.sort_array(F.flatten(ranked_spans)),
            lambda span: make_struct(
                kind=kinds[span["rank"]], start=span["start"], end=span["end"]
            ),
        )

    return with_struct_fields(
        docs, make_struct(secrets=let(text_or_empty(), find_secrets))
    )


def redact_secrets(scanned_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each run of overlapping secrets in `text` with `mask`, given `scan_secrets` output."""
    redacted = let(
        # UTF-32 is fixed-width, so substrings can be located without scanning from the start.
        make_struct(
            wide=F.encode(text_or_empty(), "UTF-32"), gaps=_gaps(F.col("secrets"))
        ),
        lambda text: F.array_join(
            F.transform(text["gaps"], lambda gap: _extract_gap_text(text, gap)), mask
        ),
    )
    output_text = F.when(F.size("secrets") > 0, redacted).otherwise(F.col("text"))
    return with_struct_fields(scanned_df, make_struct(text=output_text))


def _find_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return (start, end, value) per secret. Offsets are prefix sums of gap and match lengths."""

    def expand_to_match(span: Column, match: Column) -> Column:
        return make_struct(
            start=span["end"] - F.length(match), end=span["end"], value=span["value"]
        )

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = (
            F.regexp_extract_all(text, regex, pattern.group)
            if pattern.group
            else matches
        )
        spans = F.zip_with(
            prefix_scan(lengths, operator.add),
            values,
            lambda end, value: make_struct(
                start=end - F.length(value), end=end, value=value
            ),
        )
        if whole_matches and pattern.group:
            spans = F.zip_with(spans, matches, expand_to_match)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    regex = F.lit(pattern.regex)
    match_spans = let(F.regexp_extract_all(text, regex, 0), compute_spans)
    return F.filter(
        match_spans, lambda span: F.length(span["value"]) >= pattern.min_length
    )


def _filter_random_tokens(candidates: Column, false_discovery_rate: float) -> Column:
    def is_long(token: Column) -> Column:
        return token["span"]["end"] - token["span"]["start"] >= LONG_TOKEN_LENGTH

    def compute_cutoff(tokens: Column) -> Column:
        return let(
            tokens["chance"],
            lambda p_values: benjamini_hochberg_cutoff(p_values, false_discovery_rate),
        )

    def is_significant(token: Column, cutoffs: Column) -> Column:
        return token["chance"] <= F.greatest(
            cutoffs["all"], F.when(is_long(token), cutoffs["long"])
        )

    def select_significant_spans(tokens: Column) -> Column:
        cutoffs_expr = make_struct(
            all=compute_cutoff(tokens), long=compute_cutoff(F.filter(tokens, is_long))
        )
        return let(
            cutoffs_expr,
            lambda cutoffs: F.filter(
                tokens, lambda token: is_significant(token, cutoffs)
            ),
        )["span"]

    def with_p_value(span: Column) -> Column:
        return make_struct(span=span, chance=non_random_p_value(span["value"]))

    return let(F.transform(candidates, with_p_value), select_significant_spans)


def _gaps(spans: Column) -> Column:
    """Return the (start, end) ranges of the text before, between and after sorted spans."""
    starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"], F.length(text_or_empty()))
    gaps = F.zip_with(
        starts, ends, lambda start, end: make_struct(start=start, end=end)
    )
    return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])


def _extract_gap_text(text: Column, gap: Column) -> Column:
    content = F.substring(
        text["wide"], 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
    )
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), content), "UTF-32")
