"""Spark session setup, with defaults tuned for these jobs."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# These settings affect only performance and housekeeping; results are the same in any session.
SETTINGS = {
    "spark.app.name": "webvane",
    "spark.ui.enabled": "false",
    # Delete checkpoints that no DataFrame references, such as those from earlier iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep sketches and sets per month and segment in a hash map to avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Reports and bodies can be hundreds of kB, so the default 4096-row batch may not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # They also compress so well that even the default minimum split of 4 MB can be slow to parse.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Settings from `spark-submit` or `overrides` take precedence."""
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((overrides or {}).items()))
    )
    conf = SparkConf()
    for name, value in SETTINGS.items():
        conf.setIfMissing(name, value)
    return (
        SparkSession.builder.config(conf=conf).config(map=overrides or {}).getOrCreate()
    )
