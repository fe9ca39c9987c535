"""Extract scores from raw JSON audit reports.

A report is valid only if its entire text is one well-formed JSON object. A score is valid only if
it is a JSON number, so `"0.5"` and `true` are rejected. Sections are parsed as variants, which
preserve each value's JSON type and keep one invalid entry from affecting the others. The parser
rejects reports nested 1,000 levels deep or containing a number with more than 1,000 digits.

Functions that add metrics also accept pre-parsed rows from a load, which already contain them.
"""

import operator
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from webvane.functions.columns import string_array_literal, with_columns_evaluated_once

# Category keys mapped to their labels in the published reports.
CATEGORY_LABELS = {
    "performance": "Performance",
    "accessibility": "Accessibility",
    "best-practices": "BestPractices",
    "seo": "SEO",
    "pwa": "PWA",
}
CATEGORIES = tuple(CATEGORY_LABELS)
SCORE_COLUMNS = {key: key.replace("-", "_") for key in CATEGORIES}

# Keys of the audits that the published reports cover.
STANDARD_AUDITS = (
    "first-contentful-paint",
    "first-meaningful-paint",
    "first-cpu-idle",
    "interactive",
    "speed-index",
    "estimated-input-latency",
    "service-worker",
    "works-offline",
    "without-javascript",
    "is-on-https",
    "redirects-http",
    "load-fast-enough-for-pwa",
    "webapp-install-banner",
    "splash-screen",
    "themed-omnibox",
    "viewport",
    "appcache-manifest",
    "no-websql",
    "uses-http2",
    "uses-passive-event-listeners",
    "no-mutation-events",
    "no-document-write",
    "geolocation-on-start",
    "no-vulnerable-libraries",
    "notification-on-start",
    "deprecations",
    "manifest-short-name-length",
    "password-inputs-can-be-pasted-into",
    "errors-in-console",
    "uses-responsive-images",
    "uses-webp-images",
    "offscreen-images",
    "image-aspect-ratio",
)

# Published audit labels: the key in snake_case, except for three shortened labels.
AUDIT_LABELS = {key: key.replace("-", "_") for key in STANDARD_AUDITS} | {
    "works-offline": "work_offline",
    "redirects-http": "redirect_http",
    "uses-webp-images": "uses_webp",
}

_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def with_sections(reports: DataFrame, *sections: str) -> DataFrame:
    """Parse `report` once, adding `well_formed` and a variant column per requested top-level field.

    Other fields are syntax-checked but not materialized. All sections of a malformed report are
    null, even if the text was truncated after them.
    """
    # Spark's parser ignores text after the first value. Wrapping the report in an array makes
    # trailing text an error unless it closes the array. In that case the array is missing one of
    # its two random sentinels, which the input cannot forge.
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    envelope = F.concat(
        F.lit(f'{{"found":[{sentinel_json},'), "report", F.lit(f",{sentinel_json}]}}")
    )
    fields_ddl = ", ".join(f"`{section}`: variant" for section in sections)
    schema = (
        f"found array<struct<`{_SENTINEL}`: boolean, {fields_ddl}>>, unreadable string"
    )
    parsed = with_columns_evaluated_once(
        reports, parsed=F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )
    first, payload, last = (F.get("parsed.found", index) for index in range(3))
    is_single_document = (
        first[_SENTINEL] & last[_SENTINEL] & F.col("parsed.unreadable").isNull()
    )
    document = F.when(is_single_document, payload)
    columns = {section: document[section] for section in sections}
    return parsed.withColumns({"well_formed": document.isNotNull(), **columns}).drop(
        "parsed"
    )


def _get_score_variant(section: str, key: str) -> Column:
    return F.try_variant_get(section, f"$['{key}'].score", "variant")


def _variant_to_number(value: Column, number_type: str = "double") -> Column:
    """Cast via JSON text, since a direct cast would coerce strings and booleans to numbers."""
    return F.to_json(value).try_cast(number_type)


def score(section: str, key: str, number_type: str = "double") -> Column:
    """Return the score of a section entry, or null if it is not a JSON number."""
    return _variant_to_number(_get_score_variant(section, key), number_type)


def has_score(section: str, key: str) -> Column:
    """Return whether a section entry has a non-null score, numeric or not."""
    return F.coalesce(
        F.to_json(_get_score_variant(section, key)) != "null", F.lit(False)
    )


def _section_to_map(section: str) -> Column:
    return F.try_variant_get(section, "$", "map<string, struct<score: variant>>")


def scores(section: str) -> Column:
    """Return a map of each entry's key to its `score`, or null if the section is missing."""
    return F.transform_values(
        _section_to_map(section), lambda _, entry: _variant_to_number(entry["score"])
    )


def explode_section(parsed: DataFrame, section: str, key: str) -> DataFrame:
    """Explode a section into one row per entry, replacing it with `key` and a nullable `score`.

    The section may be a variant or a map already produced by `scores`.
    """
    if isinstance(parsed.schema[section].dataType, MapType):
        return parsed.select("*", F.explode(section).alias(key, "score")).drop(section)
    exploded = parsed.select(
        "*", F.explode(_section_to_map(section)).alias(key, "member")
    )
    return exploded.withColumn("score", _variant_to_number(F.col("member.score"))).drop(
        section, "member"
    )


def _filter_audit_keys(predicate: Callable[[Column], Column]) -> Column:
    entries = F.map_entries(_section_to_map("audits"))
    return F.filter(
        entries, lambda entry: predicate(_variant_to_number(entry["value"]["score"]))
    )["key"]


def passed_audits() -> Column:
    """Return the keys of passing audits (score above 0) in the `audits` section."""
    return _filter_audit_keys(lambda score: score > 0)


def failed_audits() -> Column:
    return _filter_audit_keys(lambda score: score <= 0)


def category_score_columns() -> dict[str, Column]:
    """Build SCORE_COLUMNS and `all_rated` (true if every category has a score, numeric or not)."""
    all_rated = reduce(
        operator.and_, (has_score("categories", key) for key in CATEGORIES)
    )
    score_columns = {
        name: score("categories", key) for key, name in SCORE_COLUMNS.items()
    }
    return {**score_columns, "all_rated": all_rated}


def _is_preparsed(reports: DataFrame) -> bool:
    return "report" not in reports.columns


def with_category_scores(reports: DataFrame) -> DataFrame:
    """Replace the raw JSON with the columns from `category_score_columns`."""
    if _is_preparsed(reports):
        return reports
    parsed = with_sections(reports, "categories").withColumns(category_score_columns())
    return parsed.drop("report", "well_formed", "categories")


def with_passed_audits(reports: DataFrame) -> DataFrame:
    """Replace the raw JSON with `passed`, the keys of each report's passing audits."""
    if _is_preparsed(reports):
        return reports
    parsed = with_sections(reports, "audits").withColumn("passed", passed_audits())
    return parsed.drop("report", "well_formed", "audits")


def with_scores_and_passes(reports: DataFrame) -> DataFrame:
    """Replace the raw JSON with `category_score_columns` and `passed`, parsing it only once."""
    if _is_preparsed(reports):
        return reports
    metric_columns = {**category_score_columns(), "passed": passed_audits()}
    parsed = with_sections(reports, "categories", "audits").withColumns(metric_columns)
    return parsed.drop("report", "well_formed", "categories", "audits")


def with_audit_pass_flags(reports: DataFrame, audits: Sequence[str]) -> DataFrame:
    """Add `verdicts`, an array with one pass flag for each key in a short list of `audits`."""
    if _is_preparsed(reports):
        pass_flags = (F.array_contains("passed", key) for key in audits)
    else:
        reports = with_sections(reports, "audits")
        pass_flags = (score("audits", key) > 0 for key in audits)
    return reports.withColumn(
        "verdicts", F.array(*(flag.eqNullSafe(True) for flag in pass_flags))
    )


def with_performance(reports: DataFrame) -> DataFrame:
    """Replace the raw JSON with the `performance` score, dropping reports that have none."""
    if not _is_preparsed(reports):
        parsed = with_sections(reports, "categories")
        scored = with_columns_evaluated_once(
            parsed, performance=score("categories", "performance")
        )
        reports = scored.drop("report", "well_formed", "categories")
    return reports.filter(F.col("performance").isNotNull())


def with_audit_scores(reports: DataFrame) -> DataFrame:
    """Replace the raw JSON with `audit_scores`, a compact input for `explode_audit_outcomes`."""
    if _is_preparsed(reports):
        return reports
    scored = with_columns_evaluated_once(
        with_sections(reports, "audits"), audit_scores=scores("audits")
    )
    return scored.drop("report", "well_formed", "audits")


def explode_audit_outcomes(reports: DataFrame) -> DataFrame:
    """Return one row per report and scored `audit`, with a boolean `passes` column."""
    if "audit_scores" in reports.columns:
        audit_scores = explode_section(reports, "audit_scores", "audit")
    elif _is_preparsed(reports):
        indexed_audits = F.posexplode(F.concat("passed", "failed"))
        exploded = reports.select("*", indexed_audits.alias("place", "audit"))
        return exploded.withColumn("passes", F.col("place") < F.size("passed")).drop(
            "place"
        )
    else:
        audit_scores = explode_section(
            with_sections(reports, "audits"), "audits", "audit"
        )
    return with_columns_evaluated_once(audit_scores, passes=F.col("score") > 0).dropna(
        subset="passes"
    )


def category_score_rows(reports: DataFrame) -> DataFrame:
    """Return one row per report and standard `category` with its `score`, without the raw JSON."""
    if _is_preparsed(reports):
        scores_by_category = F.map_from_arrays(
            string_array_literal(CATEGORIES), F.array(*SCORE_COLUMNS.values())
        )
        exploded = reports.select(
            "*", F.explode(scores_by_category).alias("category", "score")
        )
        return exploded.dropna(subset="score")
    parsed = with_sections(reports, "categories").drop("report", "well_formed")
    return explode_section(parsed, "categories", "category").filter(
        F.col("category").isin(*CATEGORIES)
    )
