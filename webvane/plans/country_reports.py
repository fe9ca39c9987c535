"""Resumable job that publishes the connection report for every listed country."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.files import Files, safe_name
from webvane.functions.columns import lookup_value
from webvane.operators.lookup import Lookup
from webvane.origins import get_origins_for_months
from webvane.plans.origin_sets import get_listed_country_months
from webvane.reports import measures
from webvane.runtime import get_output_dir
from webvane.sinks.publish import FORMATS, Publisher, Report
from webvane.sources.tables import read_table

log = logging.getLogger(__name__)


class _ProgressTracker:
    """Track attempts and completed countries, using empty marker files to avoid partial writes."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._files = Files(spark)
        self._folder = f"{output_dir}/_progress"

    def begin_attempt(self) -> int:
        attempt = len(self._files.names(f"{self._folder}/attempts")) + 1
        self._files.write(f"{self._folder}/attempts/{attempt}")
        return attempt

    def finish(self, country: str, attempt: int) -> None:
        self._files.write(f"{self._folder}/finished/{safe_name(country)}.{attempt}")

    def finished(self, countries: Iterable[str]) -> dict[str, str]:
        """Map each completed country in `countries` to the attempt that completed it."""
        markers = dict(
            marker.split(".")
            for marker in self._files.names(f"{self._folder}/finished")
        )
        return {
            code: markers[safe_name(code)]
            for code in countries
            if safe_name(code) in markers
        }


def publish_country_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    country_file: str | None = None,
    output_dir: str | None = None,
    on_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Publish each listed country's connection report, resuming from any earlier attempt.

    Countries are processed in country code order and marked complete once both files are published.
    A rerun with the same `output_dir` skips completed countries and overwrites any partial output,
    so use a separate directory for each monthly run. `on_published` is called with the path of each
    new file. Returns the published rows, with the `attempt` that completed them.
    """
    month_by_country = get_listed_country_months(spark, data_dir, country_file)
    file_names = {country: f"efconn_monthly_{country}" for country in month_by_country}
    run_name = "-".join(["country-reports", *sorted(set(month_by_country.values()))])
    publisher = Publisher(spark, output_dir or get_output_dir(spark, run_name))
    progress = _ProgressTracker(spark, publisher.output_dir)

    completed = progress.finished(month_by_country)
    pending = {
        country: month
        for country, month in month_by_country.items()
        if country not in completed
    }
    if pending:
        attempt = progress.begin_attempt()
        counts_df = _count_connection_types(spark, data_dir, pending)
        counts_df = counts_df.withColumn(
            "file", lookup_value("country", file_names)
        ).drop("country")
        report = Report(
            counts_df,
            [file_names[country] for country in pending],
            order=["name", "month"],
        )
        rendered = publisher.render(report)
        for country in pending:
            for file_format in FORMATS:
                path = publisher.release(rendered, file_names[country], file_format)
                if on_published:
                    on_published(path)
            progress.finish(country, attempt)
            log.info(
                "Attempt %d finished %s in %s", attempt, country, publisher.output_dir
            )

    country_col = lookup_value(
        "file", {name: country for country, name in file_names.items()}
    )
    return (
        publisher.read_back(
            list(file_names.values()), "month string, name string, counts bigint"
        )
        .select(country_col.alias("country"), "month", "name", "counts")
        .withColumn(
            "attempt",
            lookup_value("country", progress.finished(month_by_country)).cast("int"),
        )
    )


def _count_connection_types(
    spark: SparkSession, data_dir: str, month_by_country: dict[str, str]
) -> DataFrame:
    histograms = read_table(spark, data_dir, "country_histograms").filter(
        F.col("country").isin(*month_by_country)
    )
    origin_lookup = Lookup.of(
        get_origins_for_months(spark, data_dir, month_by_country).drop("month")
    )
    return measures.connection_types(histograms, origin_lookup)
