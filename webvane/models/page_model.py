"""Model training and prediction using a page's size metrics and detected technologies.

All technologies, however rare, use feature hashing, so there is no vocabulary to maintain or cap.
"""

import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.files import Files
from webvane.operators.grouping import KEY_HASH, with_key_hash
from webvane.runtime import checkpoint
from webvane.sources.schemas import SIZE_COLUMNS

PAGE_COLUMNS = ["url", "table_suffix"]
PAGE_KEYS = [KEY_HASH, *PAGE_COLUMNS]
METRIC_COLUMNS = ("req_total", *SIZE_COLUMNS)
NUM_TECHNOLOGY_FEATURES = 2**15

_VERSION_PREFIX = "version="

log = logging.getLogger(__name__)


def aggregate_per_page(crawl_table: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by page and snapshot. Results can be joined on PAGE_KEYS with no extra shuffle."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return with_key_hash(crawl_table, PAGE_COLUMNS).groupBy(*PAGE_KEYS).agg(*agg_exprs)


def get_latest_tests(summaries: DataFrame) -> DataFrame:
    """Return the metrics of the latest test that loaded JavaScript, per page and snapshot."""
    tests_with_js = summaries.filter(F.col("url").isNotNull() & (F.col("bytes_js") > 0))
    return aggregate_per_page(
        tests_with_js, **{name: F.max_by(name, "page_id") for name in METRIC_COLUMNS}
    )


def train(
    estimator: Estimator,
    examples: DataFrame,
    detections: DataFrame,
    num_technology_features: int,
    model_dir: str,
) -> str:
    """Fit `estimator` on labelled `get_latest_tests` rows, save the model and return its path.

    Each run adds a numbered version to `model_dir`, so a model in use is never overwritten.
    If there are no examples, a warning is logged and the model predicts 0.5 for every page.
    """
    training_data = checkpoint(_with_features(examples, detections))
    if training_data.isEmpty():
        log.warning("There are no labelled examples to learn from.")
        dummy_labels = examples.sparkSession.range(2).select(
            F.col("id").cast("double").alias("label")
        )
        dummy_examples = training_data.unionByName(
            dummy_labels, allowMissingColumns=True
        ).select(*examples.columns)
        training_data = _with_features(dummy_examples, detections.limit(0))
    hashing_tf = HashingTF(
        inputCol="apps",
        outputCol="technologies",
        numFeatures=num_technology_features,
        binary=True,
    )
    numeric_cols = [
        f"{prefix}_{name}" for name in METRIC_COLUMNS for prefix in ("log", "lacks")
    ]
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "technologies"], outputCol="features"
    )
    model = Pipeline(stages=[hashing_tf, assembler, estimator]).fit(training_data)
    version_dirs = Files(examples.sparkSession).names(model_dir, prefix=_VERSION_PREFIX)
    latest_version = max(
        (int(name.removeprefix(_VERSION_PREFIX)) for name in version_dirs), default=0
    )
    path = f"{model_dir}/{_VERSION_PREFIX}{latest_version + 1}"
    model.save(path)
    log.info("Stored the model at %s", path)
    return path


def predict(examples: DataFrame, detections: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to `get_latest_tests` rows, adding its output columns."""
    return PipelineModel.load(model_path).transform(
        _with_features(examples, detections)
    )


def _with_features(examples: DataFrame, detections: DataFrame) -> DataFrame:
    """Add `apps`, plus a log transform and a missing-or-zero indicator for each metric."""
    apps = aggregate_per_page(
        detections.filter(F.col("app").isNotNull()), apps=F.collect_set("app")
    )
    feature_exprs = {"apps": F.coalesce("apps", F.array())}
    for name in METRIC_COLUMNS:
        is_positive = F.col(name) > 0
        feature_exprs[f"log_{name}"] = F.when(is_positive, F.ln(name)).otherwise(0.0)
        feature_exprs[f"lacks_{name}"] = F.when(is_positive, 0.0).otherwise(1.0)
    return examples.join(apps, PAGE_KEYS, "left").withColumns(feature_exprs)
