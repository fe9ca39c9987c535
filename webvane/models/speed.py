"""Page speed prediction from resource sizes and technologies.

Both models use a time-based split, as in production: they train on data before `predict_from` and
predict on the rest. They are linear in the log sizes, so coefficients can be read as effects.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions.audit_json import with_performance
from webvane.functions.snapshots import crawl_month, is_mobile, is_monthly_mobile
from webvane.functions.urls import home_page_origin
from webvane.models.page_model import (
    PAGE_COLUMNS,
    PAGE_KEYS,
    NUM_TECHNOLOGY_FEATURES,
    get_latest_tests,
    aggregate_per_page,
    predict,
    train,
)
from webvane.runtime import get_output_dir
from webvane.sources.tables import read_table

SLOW_SHARE = 0.3


def performance_score_model(
    spark: SparkSession,
    data_dir: str,
    *,
    predict_from: str = "2019_11_01",
    technology_features: int = NUM_TECHNOLOGY_FEATURES,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a mobile lab performance score model, then predict on the holdout period.

    Pages without a usable audit get a prediction too; their `actual` score is null.
    """
    model_dir = model_dir or get_output_dir(spark, "score-model")

    def load_split(is_holdout: bool) -> tuple[DataFrame, DataFrame]:
        suffix = F.col("table_suffix")
        split_filter = is_mobile() & (
            suffix >= predict_from if is_holdout else suffix < predict_from
        )
        reports, summaries, detections = (
            read_table(spark, data_dir, name).filter(split_filter)
            for name in ("audit_reports", "summary_pages", "page_technologies")
        )
        labels = aggregate_per_page(
            with_performance(reports), label=F.max("performance")
        )
        examples = get_latest_tests(summaries).join(
            labels, PAGE_KEYS, "left" if is_holdout else "inner"
        )
        return examples, detections

    # Disabling standardisation regularises rare technologies the most, which is where it is needed.
    ridge = LinearRegression(
        solver="l-bfgs", regParam=2e-4, standardization=False, tol=1e-3
    )
    model_path = train(
        ridge, *load_split(is_holdout=False), technology_features, model_dir
    )
    clipped_prediction = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return predict(*load_split(is_holdout=True), model_path).select(
        *PAGE_COLUMNS,
        F.col("label").alias("actual"),
        clipped_prediction.alias("predicted"),
    )


def slow_origin_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    predict_from: str = "201910",
    technology_features: int = NUM_TECHNOLOGY_FEATURES,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a model that predicts from crawl data which origins are slow for real users.

    An origin is slow in a month if at least 30% of its first contentful paints are slow. Field
    metrics arrive weeks after the crawl; the result pairs the observed label with the predicted
    `probability` for the holdout months.
    """
    model_dir = model_dir or get_output_dir(spark, "slow-origin-model")

    def load_split(is_holdout: bool) -> tuple[DataFrame, DataFrame]:
        crawl_filter, field_metrics_filter = (
            month >= predict_from if is_holdout else month < predict_from
            for month in (crawl_month(), F.col("yyyymm"))
        )
        summaries, detections = (
            read_table(spark, data_dir, name).filter(is_monthly_mobile() & crawl_filter)
            for name in ("summary_pages", "page_technologies")
        )
        labels = (
            read_table(spark, data_dir, "metrics_summary")
            .filter(field_metrics_filter & F.col("slow_fcp").isNotNull())
            .groupBy("origin", F.col("yyyymm").alias("month"))
            .agg((F.max("slow_fcp") >= SLOW_SHARE).cast("double").alias("label"))
        )
        tests = get_latest_tests(summaries).withColumns(
            {"origin": home_page_origin("url"), "month": crawl_month()}
        )
        return tests.join(labels, ["origin", "month"]), detections

    classifier = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    model_path = train(
        classifier, *load_split(is_holdout=False), technology_features, model_dir
    )
    return predict(*load_split(is_holdout=True), model_path).select(
        "origin",
        "month",
        (F.col("label") == 1).alias("is_slow"),
        F.get(vector_to_array("probability"), 1).alias("probability"),
    )
