"""Named tables that jobs overwrite in full."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webvane.errors import MissingTableError
from webvane.files import Files, escape_catalog_name, safe_name
from webvane.runtime import checkpoint, run_in_parallel, get_output_dir
from webvane.sources.arrivals import changed_snapshots
from webvane.sources.tables import read_table

# Written after a table's data, because some clusters disable Spark's own _SUCCESS marker.
_COMPLETE_MARKER = "_COMPLETE"

log = logging.getLogger(__name__)


class Warehouse:
    """Parquet tables at `<folder>/<namespace>/<table>`, also registered in the session's catalog.

    With `folder`, a later session can read the tables even if they are missing from its catalog.
    Without it, tables are written under `get_output_dir` and reads fall back to the catalog.
    Catalog names match the table names, apart from characters escaped by `escape_catalog_name`.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._files = Files(spark)
        self._reads_from_catalog = folder is None
        self._folder = (
            self._files.absolute(folder) if folder else get_output_dir(spark, "tables")
        )

    def replace(self, namespace: str, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, creating its namespace if needed, and return the stored rows."""
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{escape_catalog_name(namespace)}` LOCATION :folder",
            args={"folder": self._path(namespace)},
        )
        path = self._path(namespace, table)
        rows.write.saveAsTable(
            _qualified_name(namespace, table), "parquet", "overwrite", path=path
        )
        self._files.write(f"{path}/{_COMPLETE_MARKER}")
        log.info("Stored table %s at %s", _qualified_name(namespace, table), path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def replace_all(
        self, tables: Mapping[tuple[str, str], DataFrame]
    ) -> list[DataFrame]:
        """Overwrite several tables, keyed by (namespace, table), in parallel."""
        return run_in_parallel(lambda key: self.replace(*key, tables[key]), tables)

    def refresh(
        self,
        namespace: str,
        table: str,
        aggregate: Callable[[DataFrame], DataFrame],
        snapshot_column: str,
        source: tuple[str, str],
        incremental: bool,
    ) -> DataFrame:
        """Rebuild a small per-snapshot summary table from `source`, a (data_dir, table) pair.

        If `incremental`, recompute only the snapshots whose files changed and keep the other rows.
        The filter is pushed down to the source scan, so unchanged snapshots are not read.
        """
        path = self._path(namespace, table)
        can_resume = incremental and self._files.exists(f"{path}/{_COMPLETE_MARKER}")
        with changed_snapshots(
            self._spark, *source, f"{path}.arrivals", can_resume
        ) as changed:
            summary_df = aggregate(read_table(self._spark, *source))
            if changed is not None:
                is_changed = F.col(snapshot_column).isin(changed)
                unchanged_df = self.read(namespace, table, summary_df.schema).filter(
                    ~is_changed
                )
                summary_df = checkpoint(
                    unchanged_df.unionByName(summary_df.filter(is_changed))
                )
            return self.replace(namespace, table, summary_df)

    def read(self, namespace: str, table: str, schema: StructType | str) -> DataFrame:
        path = self._path(namespace, table)
        if self._files.exists(f"{path}/{_COMPLETE_MARKER}"):
            return self._spark.read.schema(schema).parquet(path)
        identifier = _qualified_name(namespace, table)
        if self._reads_from_catalog and self._spark.catalog.tableExists(identifier):
            return self._spark.table(identifier)
        location = "the catalog" if self._reads_from_catalog else self._folder
        raise MissingTableError(
            f"Table {namespace}.{table} is not in {location}. Run the job that builds it first."
        )

    def _path(self, *names: str) -> str:
        return "/".join([self._folder, *map(safe_name, names)])


def _qualified_name(namespace: str, table: str) -> str:
    return f"`{escape_catalog_name(namespace)}`.`{escape_catalog_name(table)}`"


def read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, materializing it first if missing, so all job runs share it."""
    fs = Files(spark)
    if not fs.exists(f"{path}/{_COMPLETE_MARKER}"):
        compute().write.parquet(path, mode="overwrite")
        fs.write(f"{path}/{_COMPLETE_MARKER}")
    return spark.read.parquet(path)
