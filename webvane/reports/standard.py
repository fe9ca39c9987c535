"""Source data and origin set selection for a country's standard reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane import origins
from webvane.defaults import ORIGINS_TABLE
from webvane.functions.snapshots import is_crawl, is_snapshot
from webvane.operators.grouping import union_by_name
from webvane.operators.lookup import Lookup
from webvane.reports import measures
from webvane.sinks.warehouse import Warehouse
from webvane.sources.audits import read_latest_mobile_audits, read_audits
from webvane.sources.latest import get_latest_crawl_date, read_latest_mobile_snapshot
from webvane.sources.tables import read_table


@dataclass(frozen=True)
class StandardReports:
    """Reports on snapshots up to the month `as_of`. Trends are sorted by `sort_for_publishing`.

    If `warehouse_dir` is set, sites are read from the tables written by the setup job, and a
    missing table is an error. Otherwise they are derived from the sources. If `audits_dir` is set,
    the loaded audits are read instead of the raw reports.
    """

    spark: SparkSession
    data_dir: str
    country: str
    as_of: str | None = None
    warehouse_dir: str | None = None
    audits_dir: str | None = None

    def local_sites(self) -> Lookup:
        return Lookup.of(self._local_origins())

    def users_of(self, technologies: Sequence[str] | None) -> Lookup:
        """Return the local sites segmented by `technologies`, defaulting to the tracked ones.

        If several names map to the same table, only the last is stored, so the others are always
        derived from the sources.
        """
        names = origins.resolve_technologies(self.spark, self.data_dir, technologies)
        tables = origins.map_tables_to_technologies(names) if self.warehouse_dir else {}
        origin_sets = [
            self._stored(table).select(F.lit(name).alias("technology"), "origin")
            for table, name in tables.items()
        ]
        names_to_derive = [name for name in names if name not in tables.values()]
        if names_to_derive or not origin_sets:
            detections = self._source("page_technologies").filter(
                is_crawl(self._crawl())
            )
            origin_sets.append(
                origins.find_technology_users(
                    self._local_origins(), detections, names_to_derive
                )
            )
        return Lookup.of(union_by_name(origin_sets))

    def category_scores(self, sites: Lookup) -> DataFrame:
        audits = read_audits(self.spark, self.data_dir, self.audits_dir, self.as_of)
        return sort_for_publishing(measures.category_scores(audits, sites))

    def audit_passes(
        self, sites: Lookup, all_segments: DataFrame | None = None
    ) -> DataFrame:
        audits = read_latest_mobile_audits(
            self.spark, self.data_dir, self.audits_dir, self.as_of
        )
        return measures.audit_passes(audits, sites, all_segments)

    def paint_shares(self, sites: Lookup) -> DataFrame:
        return sort_for_publishing(
            measures.paint_shares(self._source("metrics_summary"), sites)
        )

    def connection_types(self, sites: Lookup) -> DataFrame:
        histograms = self._source("country_histograms").filter(
            F.col("country") == self.country
        )
        return sort_for_publishing(measures.connection_types(histograms, sites))

    def page_weights(self, sites: Lookup, year: int) -> DataFrame:
        return sort_for_publishing(
            measures.page_weights(self._source("summary_pages"), sites, year)
        )

    def resource_weights(self, sites: Lookup) -> DataFrame:
        return sort_for_publishing(
            measures.resource_weights(self._source("summary_pages"), sites)
        )

    def technology_counts(self, sites: Lookup, device: str = "mobile") -> DataFrame:
        detections = self._source("page_technologies").filter(
            is_snapshot(self._crawl(), device)
        )
        return measures.technology_counts(detections, sites)

    def api_counts(self, sites: Lookup) -> DataFrame:
        responses = read_latest_mobile_snapshot(
            self.spark, self.data_dir, "response_bodies", self.as_of
        )
        return measures.api_counts(responses, sites)

    def _local_origins(self) -> DataFrame:
        if self.warehouse_dir:
            return self._stored(ORIGINS_TABLE)
        return origins.get_country_origins(
            self.spark, self.data_dir, self.country, self.as_of
        )

    def _crawl(self) -> str | None:
        return get_latest_crawl_date(self.spark, self.data_dir, self.as_of)

    def _source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.as_of)

    def _stored(self, table: str) -> DataFrame:
        return Warehouse(self.spark, self.warehouse_dir).read(
            self.country, table, "origin string"
        )


def sort_for_publishing(report: DataFrame) -> DataFrame:
    """Sort a report by segment, label and then month. The last column must be the metric."""
    sort_cols = sorted(report.columns[:-1], key=lambda name: name == "month")
    # Reports are small, and a global sort would compute them twice to sample the range boundaries.
    return report.repartition(1).sortWithinPartitions(*sort_cols)
