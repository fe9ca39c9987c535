"""Joins between a large, possibly skewed table and a smaller lookup table.

Origin sets are the typical case. They are small relative to a crawl but grow with it, so the join
strategy is chosen from their measured size:

* up to `spark.webvane.broadcastBytes`: a broadcast join, which avoids shuffling the large table;
* above that: a shuffle join, with the hot keys of either side salted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.operators.salting import salted_join
from webvane.runtime import Materializer, checkpoint, checkpoint_with_metrics

BROADCAST_BYTES_SETTING = "spark.webvane.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialised once, with its size statistics."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, keep: Materializer = checkpoint) -> "Lookup":
        return cls(*checkpoint_with_metrics(rows, *_size_aggregates(rows), keep=keep))

    @classmethod
    def of_stored(cls, rows: DataFrame) -> "Lookup":
        """Build a lookup directly from a table or checkpoint without materialising it again."""
        return cls(rows, *rows.agg(*_size_aggregates(rows)).first())

    @property
    def fits_broadcast(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
        return self.size_bytes <= int(threshold or DEFAULT_BROADCAST_BYTES)

    @property
    def hinted(self) -> DataFrame:
        """The rows, with a broadcast hint if they are small enough.

        Use for unsalted joins to tables whose key skew has been removed by aggregation.
        """
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def named(self, *columns: str) -> "Lookup":
        """Return a copy of the lookup with its columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))

    def prefilter(self, facts: DataFrame, on: str | Sequence[str]) -> DataFrame:
        """Drop unmatched `facts` with a semi join, but only if the lookup can be broadcast."""
        join_keys = [on] if isinstance(on, str) else list(on)
        return (
            facts.join(self.hinted, join_keys, "left_semi")
            if self.fits_broadcast
            else facts
        )

    def join(
        self,
        facts: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Compute `narrow(facts).join(self.rows, on, how)`. Supports inner and left joins.

        `narrow` projects large text columns down to the values needed. It runs after `prefilter`
        and before the join, so each row is processed once regardless of its number of matches, and
        the text is never shuffled.

        Hot key detection takes a pass over the key columns. If `facts` is an aggregate, pass its
        source scan as `keys_from` to avoid repeating the shuffle.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        if how == "inner" and narrow:
            facts = self.prefilter(facts, join_keys)
        projected = narrow(facts) if narrow else facts
        if self.fits_broadcast:
            return projected.join(self.hinted, join_keys, how)
        key_source = facts if keys_from is None else keys_from
        return salted_join(projected, self.rows, join_keys, how, key_source)


def _size_aggregates(rows: DataFrame) -> tuple[Column, Column]:
    """Return aggregates for row count and byte size, estimating field sizes by string length."""
    row_text = F.struct(*rows.columns).cast("string")
    size_bytes = F.sum(F.octet_length(row_text) + BYTES_PER_FIELD * len(rows.columns))
    return F.count("*"), F.coalesce(size_bytes, F.lit(0))
