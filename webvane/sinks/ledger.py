"""Streaming deduplication state, laid out so that a batch reads little beyond its own keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from webvane.operators.lookup import Lookup
from webvane.runtime import checkpoint, checkpoint_with_metrics
from webvane.sinks.segments import SegmentedTable

KEY_BUCKETS = 256


class Ledger:
    """Deduplicated crawl rows, partitioned by snapshot and sorted by a hash bucket of `keys`.

    A restarted stream replays its last batch with the same files. Each batch is compared only with
    earlier batches, so the replay produces the same rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ):
        table_schema = StructType([*schema, StructField("bucket", IntegerType())])
        self._keys = keys
        self._table = SegmentedTable(
            spark, folder, table_schema, partition_by="table_suffix", sort_by="bucket"
        )

    def append_unseen(
        self, batch_id: int, df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Deduplicate `df` and append the rows that are not in any earlier batch.

        Returns the appended rows and the existing rows whose keys match a row in `df`. Keys must
        not be null. Only the matching existing rows are shuffled, and snapshots and buckets that
        are not in the batch are pruned.
        """
        bucket = F.pmod(F.hash(*self._keys), F.lit(KEY_BUCKETS))
        new_rows = df.distinct().withColumn("bucket", bucket)
        self._table.compact(batch_id)
        existing = self._table.read(before=batch_id)
        if batch_id > 0:
            incoming, snapshots, buckets = checkpoint_with_metrics(
                new_rows, F.collect_set("table_suffix"), F.collect_set("bucket")
            )
            pruning_filter = F.col("table_suffix").isin(snapshots) & F.col(
                "bucket"
            ).isin(buckets)
            batch_keys = Lookup.of(incoming.select(*self._keys).distinct())
            existing = checkpoint(
                batch_keys.join(existing.filter(pruning_filter), self._keys).to(
                    existing.schema
                )
            )
            new_rows = incoming.subtract(existing)
        return self._table.append(batch_id, new_rows).drop("bucket"), existing.drop(
            "bucket"
        )
