"""Read text corpus tables, each stored at `<data_dir>/<name>.parquet`.

* `documents` (doc_id, text, lang, source, n_chars), plus any additional columns;
* `benchmark` (item_id, text): test items that must be excluded from training data;
* `labels` (doc_id, quality): labels for a subset of documents, 1 for high quality and 0 for low.
"""

from pyspark.sql import DataFrame, SparkSession

from webvane.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
