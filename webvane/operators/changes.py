"""Detection of items added to or removed from a page between consecutive observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webvane.operators.grouping import aggregate_by
from webvane.operators.lookup import Lookup


def detect_presence_changes(
    detections: DataFrame,
    observations: DataFrame,
    page_col: str,
    item_cols: Sequence[str],
) -> DataFrame:
    """Return (page, item, added, before, after) for each change between consecutive observations.

    `observations` contains `page_col`, `table_suffix` and any page metrics for that snapshot;
    `before` and `after` are structs of the suffix and metrics. `detections` records the items
    present on each page per snapshot. Arrays are collected only across time, so their length is
    bounded by the number of snapshots rather than the number of items on a page.
    """
    metric_cols = observations.drop(page_col, "table_suffix").columns
    timeline = F.sort_array(F.collect_set(F.struct("table_suffix", *metric_cols)))
    timelines = aggregate_by(observations, [page_col], timeline=timeline)
    presence = aggregate_by(
        detections, [page_col, *item_cols], seen_in=F.collect_set("table_suffix")
    )

    presence_flags = F.transform(
        "timeline.table_suffix", lambda suffix: F.array_contains("seen_in", suffix)
    )
    change_indices = F.filter(
        F.sequence(F.lit(1), F.size("present")),
        lambda index: F.get("present", index) != F.get("present", index - 1),
    )
    change_index = F.col("turn")
    return (
        Lookup.of(timelines)
        .join(presence, page_col, keys_from=detections)
        .withColumn("present", presence_flags)
        .withColumn("turn", F.explode(change_indices))
        .select(
            page_col,
            *item_cols,
            F.get("present", change_index).alias("added"),
            F.get("timeline", change_index - 1).alias("before"),
            F.get("timeline", change_index).alias("after"),
        )
    )
