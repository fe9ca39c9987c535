"""Test model accuracy on held-out months and the clustering of pages into weight profiles."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, query_sql_rows
from tests.tables import add_file, make_page_test, make_audit_report, write_tables
from webvane.models.page_model import PAGE_COLUMNS, get_latest_tests, predict
from webvane.models.profiles import RESOURCE_SIZE_COLUMNS, page_weight_profiles
from webvane.models.speed import performance_score_model, slow_origin_classifier
from webvane.runtime import session_settings
from webvane.sources.tables import read_table

EARLIER = "2019_09_01_mobile"
LATER = "2019_11_01_mobile"


@pytest.fixture(scope="module")
def pages() -> pd.DataFrame:
    """Generate pages whose slowness depends on script size, image size and one technology."""
    rng, num_pages = np.random.default_rng(8), 1600
    script_z, image_z, noise = rng.normal(size=(3, num_pages))
    has_slow_app = rng.random(num_pages) < 0.3
    slowness = 0.08 * script_z + 0.08 * image_z + 0.2 * has_slow_app + 0.04 * noise
    return pd.DataFrame(
        {
            "origin": [f"https://s{i}.example" for i in range(num_pages)],
            "snapshot": [EARLIER, LATER] * (num_pages // 2),
            "bytes_js": np.exp(12 + script_z).astype(int),
            "bytes_img": np.exp(13 + image_z).astype(int),
            "app": np.where(has_slow_app, "Drag", "Plain"),
            "score": (0.6 - slowness).clip(0, 1).round(2),
            "slow_fcp": (0.2 + slowness).clip(0, 1),
        }
    )


def write_pages(folder, pages: pd.DataFrame) -> str:
    page_tests = []
    reports = []
    detections = []
    metrics = []
    for page in pages.itertuples():
        url = f"{page.origin}/"
        month = page.snapshot[:7].replace("_", "")
        sizes = {"bytes_js": page.bytes_js, "bytes_img": page.bytes_img}
        sizes["bytes_font"] = [None, -1, 0, 900, 900][page.Index % 5]
        page_tests.append(
            make_page_test(page.Index, url, table_suffix=page.snapshot, **sizes)
        )
        reports.append(
            (
                url,
                page.snapshot,
                make_audit_report(page.score if page.Index % 9 else None),
            )
        )
        detections.append((url, page.snapshot, None, page.app))
        metrics.append((page.origin, month, None, None, page.slow_fcp))
    return write_tables(
        folder,
        summary_pages=page_tests + page_tests[:50],
        audit_reports=reports,
        page_technologies=detections,
        metrics_summary=metrics,
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_score_model_beats_linear_script_weight_baseline(spark, tmp_path, pages):
    data_dir = write_pages(tmp_path / "data", pages)
    model_dir = str(tmp_path / "model")
    predictions = performance_score_model(
        spark, data_dir, model_dir=model_dir
    ).toPandas()
    assert len(predictions) == len(pages) / 2 and predictions.actual.isna().any()
    assert predictions.predicted.between(0, 1).all()

    train = pages[pages.snapshot == EARLIER]
    baseline = np.poly1d(np.polyfit(np.log(train.bytes_js), train.score, 1))
    held_out = predictions.dropna().merge(pages.assign(url=pages.origin + "/"))
    error = np.linalg.norm(held_out.predicted - held_out.actual)
    assert error < 0.5 * np.linalg.norm(
        baseline(np.log(held_out.bytes_js)) - held_out.actual
    )

    page_tests_df = get_latest_tests(read_table(spark, data_dir, "summary_pages"))
    detections_df = read_table(spark, data_dir, "page_technologies")
    rescored = predict(page_tests_df, detections_df, f"{model_dir}/version=1")
    rescored = predictions.merge(rescored.select("url", "prediction").toPandas())
    assert np.allclose(rescored.prediction.clip(0, 1), rescored.predicted)


def test_classifier_beats_script_weight_baseline(spark, tmp_path, pages):
    predictions = (
        slow_origin_classifier(spark, write_pages(tmp_path, pages))
        .toPandas()
        .merge(pages)
    )
    assert (
        len(predictions) == len(pages) / 2
        and (predictions.is_slow == (predictions.slow_fcp >= 0.3)).all()
    )
    baseline_auc = area_under_curve(predictions.is_slow, predictions.bytes_js)
    assert (
        area_under_curve(predictions.is_slow, predictions.probability)
        > baseline_auc + 0.1
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.is_slow.mean(), abs=0.05
    )


@pytest.mark.parametrize("job", [performance_score_model, slow_origin_classifier])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, pages, job):
    mislabeled_pages = pages.copy()
    mislabeled_pages.loc[pages.snapshot == LATER, ["score", "slow_fcp"]] = 1.0
    results = (
        job(
            spark, write_pages(tmp_path / name, rows), model_dir=str(tmp_path)
        ).collect()
        for name, rows in {"true": pages, "misleading": mislabeled_pages}.items()
    )
    expected, actual = ({row[0]: row[-1] for row in rows} for rows in results)
    assert actual == pytest.approx(expected, abs=1e-6)
    assert {path.name for path in tmp_path.glob("version=*")} == {
        "version=1",
        "version=2",
    }


def test_models_beat_script_weight_baseline_on_sample_tables(spark, sample_dir):
    examples_sql = """
        SELECT url, table_suffix, ln(arg_max(bytes_js, page_id)), max(performance)
        FROM summary_pages LEFT JOIN performance_scores USING (url, table_suffix)
        WHERE url IS NOT NULL AND bytes_js > 0 AND table_suffix LIKE '%mobile' GROUP BY ALL
    """
    page_tests = pd.DataFrame(
        query_sql_rows(sample_dir, examples_sql),
        columns=[*PAGE_COLUMNS, "script", "score"],
    )
    train = page_tests[page_tests.table_suffix < LATER].dropna()
    baseline = np.poly1d(np.polyfit(train.script, train.score, 1))
    scored = (
        performance_score_model(spark, sample_dir).toPandas().dropna().merge(page_tests)
    )
    error = np.linalg.norm(scored.predicted - scored.score)
    assert error <= 0.92 * np.linalg.norm(baseline(scored.script) - scored.score)

    classified = slow_origin_classifier(spark, sample_dir).toPandas()
    snapshot = classified.month.str[:4] + "_" + classified.month.str[4:] + "_01_mobile"
    classified = classified.assign(
        url=classified.origin + "/", table_suffix=snapshot
    ).merge(page_tests)
    baseline_auc = area_under_curve(classified.is_slow, classified.script)
    assert (
        area_under_curve(classified.is_slow, classified.probability)
        >= baseline_auc + 0.01
    )


def test_predicts_score_for_every_edge_case_page(spark, odd_dir):
    predictions = performance_score_model(spark, odd_dir).collect()
    expected_sql = """
        SELECT url, table_suffix, max(performance)
        FROM summary_pages LEFT JOIN performance_scores USING (url, table_suffix)
        WHERE url IS NOT NULL AND bytes_js > 0
          AND table_suffix LIKE '%mobile' AND table_suffix >= '2019_11_01'
        GROUP BY ALL
    """
    assert_same_rows(
        [row[:3] for row in predictions], query_sql_rows(odd_dir, expected_sql)
    )
    assert all(0 <= row.predicted <= 1 for row in predictions)


def test_predicts_probability_for_every_edge_case_origin(spark, odd_dir):
    predictions = slow_origin_classifier(spark, odd_dir).collect()
    expected_sql = """
        SELECT origin, yyyymm, max(slow_fcp) >= 0.3
        FROM metrics_summary JOIN summary_pages
          ON url = origin || '/' AND table_suffix = yyyymm[:4] || '_' || yyyymm[5:] || '_01_mobile'
        WHERE bytes_js > 0 AND slow_fcp IS NOT NULL AND yyyymm >= '201910'
        GROUP BY ALL
    """
    assert_same_rows(
        [row[:3] for row in predictions], query_sql_rows(odd_dir, expected_sql)
    )
    assert all(0 <= row.probability <= 1 for row in predictions)


@pytest.mark.parametrize("job", [performance_score_model, slow_origin_classifier])
def test_predictions_default_to_one_half_without_training_data(
    spark, tmp_path, pages, job
):
    predictions = job(
        spark, write_pages(tmp_path, pages[pages.snapshot == LATER].head(5))
    ).collect()
    assert [row[-1] for row in predictions] == pytest.approx([0.5] * 5)


@pytest.mark.parametrize(
    "job, slower", [(performance_score_model, -1), (slow_origin_classifier, 1)]
)
def test_learns_rare_technology_in_high_cardinality_features(
    spark, tmp_path, pages, job, slower
):
    labeled_pages = pages.assign(app="Plain", score=0.8, slow_fcp=0.1)
    labeled_pages.loc[:19, ["app", "score", "slow_fcp"]] = "Rare", 0.2, 0.9
    data_dir = write_pages(tmp_path, labeled_pages)
    common_detections = [
        (f"{page.origin}/", page.snapshot, None, f"Common{app}")
        for page in labeled_pages.itertuples()
        for app in random.Random(page.Index).sample(range(600), 25)
    ]
    add_file(data_dir, "page_technologies", common_detections)
    slowness_by_origin = {
        row[0].rstrip("/"): slower * row[-1] for row in job(spark, data_dir).collect()
    }
    slowness_by_app = labeled_pages.origin.map(slowness_by_origin).groupby(
        labeled_pages.app
    )
    assert slowness_by_app.min()["Rare"] > slowness_by_app.max()["Plain"]


def test_profiles_are_independent_of_partition_count(spark, sample_dir):
    def compute_profiles(num_partitions: int) -> list:
        settings = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with session_settings(spark, settings):
            return page_weight_profiles(spark, sample_dir).collect()

    assert_same_rows(compute_profiles(4), compute_profiles(7))


def test_profiles_recover_five_clusters_ordered_by_script_weight(spark, tmp_path):
    rng = random.Random(9)
    centroids = [
        (9, 8, 6, 14),
        (12, 8, 8, 9),
        (7, 12, 10, 12),
        (11, 11, 12, 15),
        (8, 7, 14, 8),
    ]
    expected_profiles = {
        page_id: rng.choice([0, 0, 0, 1, 2, 3, 4]) for page_id in range(600)
    }
    page_tests = []
    for page_id, profile in expected_profiles.items():
        sizes = (
            int(rng.lognormvariate(log_mean, 0.2)) for log_mean in centroids[profile]
        )
        page_tests.append(
            make_page_test(page_id, None, **dict(zip(RESOURCE_SIZE_COLUMNS, sizes)))
        )
    page_tests += page_tests[:40] + [
        make_page_test(-1, "u", bytes_css=0),
        make_page_test(-2, "u", bytes_js=None),
    ]
    data_dir = write_tables(tmp_path, summary_pages=page_tests)
    assert_same_rows(page_weight_profiles(spark, data_dir), expected_profiles.items())


def test_profiles_converge_and_are_deterministic_on_edge_case_pages(spark, odd_dir):
    actual = page_weight_profiles(spark, odd_dir).collect()
    assert_same_rows(page_weight_profiles(spark, odd_dir), actual)
    positive_filter = " AND ".join(f"{column} > 0" for column in RESOURCE_SIZE_COLUMNS)
    sizes_sql = f"SELECT DISTINCT page_id, {', '.join(RESOURCE_SIZE_COLUMNS)} FROM summary_pages WHERE {positive_filter}"
    sizes = np.array(sorted(query_sql_rows(odd_dir, sizes_sql)))
    assignments = np.array(sorted(actual))
    assert (sizes[:, 0] == assignments[:, 0]).all()
    points = np.log(sizes[:, 1:])
    labels = assignments[:, 1]
    centroids = np.array(
        [points[labels == profile].mean(axis=0) for profile in range(5)]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == labels).mean() >= 0.95


@pytest.mark.parametrize("mixes", [0, 1, 5])
def test_few_distinct_points_get_separate_profiles(spark, tmp_path, mixes):
    expected_profiles = list(range(mixes)) + [0] * 30 * mixes
    page_tests = [
        make_page_test(page_id, "u", bytes_js=100 + profile)
        for page_id, profile in enumerate(expected_profiles)
    ]
    data_dir = write_tables(tmp_path, summary_pages=page_tests)
    assert_same_rows(
        page_weight_profiles(spark, data_dir), enumerate(expected_profiles)
    )
