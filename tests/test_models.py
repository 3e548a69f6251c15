"""Test that models beat naive baselines on holdout data, avoid leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.compare import assert_same_rows, run_named_query
from tests.made_up import make_reading
from trendmill.models.categories import suggest_categories
from trendmill.models.next_day import forecast_views, predict_exits
from trendmill.models.topics import discover_topics
from trendmill.plans import models as jobs
from trendmill.plans.inputs import load_lookup, load_readings

DAY = timedelta(1)


def observed_views(data_dir: str) -> tuple[dict[tuple, int | None], date]:
    """Return views keyed by (video_id, trending_date), and the holdout start date."""
    rows = run_named_query("daily_observations", data_dir).to_pylist()
    views = {(row["video_id"], row["trending_date"]): row["views"] for row in rows}
    return views, max(day for _, day in views) - 90 * DAY


@pytest.fixture(params=["made up", "sample"])
def folder(request, awkward_dir, sample_data) -> str:
    return awkward_dir if request.param == "made up" else str(sample_data / "sf0.01")


def test_view_forecasts(spark, folder, awkward_dir):
    views, cutoff = observed_views(folder)
    pairs = [
        (*key, count, views.get((key[0], key[1] + DAY))) for key, count in views.items()
    ]
    expected = [
        pair
        for pair in pairs
        if pair[1] >= cutoff and all(n and n > 0 for n in pair[2:])
    ]
    predictions, metrics = forecast_views(load_readings(spark, folder))
    assert_same_rows(predictions.drop("predicted_views"), expected)

    pdf = predictions.toPandas()
    assert np.isfinite(pdf.predicted_views).all() and (pdf.predicted_views > 0).all()
    error = np.abs(np.log(pdf.predicted_views / pdf.next_views)).mean()
    baseline_error = np.abs(np.log(pdf.views / pdf.next_views)).mean()
    assert metrics == pytest.approx(
        {"cases": len(expected), "error": error, "no_change_error": baseline_error}
    )
    assert folder == awkward_dir or error <= 0.7 * baseline_error


def test_exit_predictions(spark, folder, awkward_dir):
    views, cutoff = observed_views(folder)
    collection_dates = {day for _, day in views}
    expected = [
        (video, day, (video, day + DAY) not in views)
        for video, day in views
        if day >= cutoff and day + DAY in collection_dates
    ]
    predictions, metrics = predict_exits(load_readings(spark, folder))
    assert_same_rows(predictions.drop("exit_probability"), expected)

    pdf = predictions.toPandas()
    assert pdf.exit_probability.between(0, 1).all()
    pos_scores, neg_scores = (
        pdf.exit_probability[pdf.exited == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-9)
    assert folder == awkward_dir or auc >= 0.6


def test_exit_model_is_robust_to_single_day_volume_spike(spark, sample_data):
    spike_rows = [
        make_reading(f"w{n}", "2023-04-10", views=10 * n) for n in range(1, 20_000)
    ]
    sample_df = load_readings(spark, str(sample_data / "sf0.01"))
    skewed_df = sample_df.unionByName(made_up.readings(spark, spike_rows))
    assert predict_exits(skewed_df).metrics["area_under_roc"] >= 0.6


@pytest.mark.parametrize("model", [forecast_views, predict_exits])
def test_predictions_do_not_leak_future_data(spark, model):
    start = date(2023, 1, 2)
    cutoff = date(2023, 1, 26)

    def get_predictions(future_multiplier: int) -> dict[tuple, float]:
        rows = []
        for video in range(60):
            for age in range(2 + video % 5):
                day = start + (video // 2 + age) * DAY
                views = (
                    (video + 9) * (age + 2) * (future_multiplier if day > cutoff else 1)
                )
                rows.append(make_reading(f"v{video}", day.isoformat(), views=views))
        holdout_rows = model(
            made_up.readings(spark, rows), holdout_days=15
        ).predictions.collect()
        return {row[:2]: row[-1] for row in holdout_rows if row.trending_date <= cutoff}

    baseline = get_predictions(future_multiplier=1)
    assert baseline and get_predictions(future_multiplier=50) == pytest.approx(baseline)


def test_models_fall_back_to_defaults_without_training_data(spark, awkward_dir):
    rows = [
        make_reading(day="2023-01-05", views=10),
        make_reading(day="2023-01-06", views=20),
    ]
    readings_df = made_up.readings(spark, rows)
    assert forecast_views(readings_df).predictions.first().predicted_views == 10
    assert predict_exits(readings_df).predictions.first().exit_probability == 0.5
    suggestions = suggest_categories(
        readings_df, load_lookup(spark, awkward_dir)
    ).predictions
    assert suggestions.collect() == [("a", "test", "1", None)]


def test_category_suggestions(spark, folder, awkward_dir):
    lookup = load_lookup(spark, folder)
    known_categories = {row.category_id for row in lookup.collect()}
    videos = run_named_query("last_observations", folder).to_pylist()
    cutoff = max(video["trending_date"] for video in videos) - 90 * DAY
    train_categories, expected = set(), []
    for video in videos:
        category = video["category_id"]
        if category in known_categories and video["trending_date"] <= cutoff:
            train_categories.add(category)
        else:
            subset = "test" if category in known_categories else "unlabelled"
            expected.append((video["video_id"], subset, category))
    predictions, metrics = suggest_categories(load_readings(spark, folder), lookup)
    assert_same_rows(predictions.drop("predicted_category_id"), expected)

    pdf = predictions.toPandas()
    assert set(pdf.predicted_category_id) <= train_categories
    test_pdf = pdf[pdf.subset == "test"]
    accuracy = (test_pdf.category_id == test_pdf.predicted_category_id).mean()
    majority_class_share = test_pdf.category_id.value_counts(normalize=True).max()
    assert metrics == pytest.approx(
        {"accuracy": accuracy, "commonest_share": majority_class_share}
    )
    assert folder == awkward_dir or accuracy >= majority_class_share + 0.25


def test_recovers_synthetic_topics_despite_shared_tag(spark):
    rng = random.Random(13)
    rows = [make_reading("untagged"), make_reading("loner", tags="nobody else")]
    for video in range(300):
        topic_tags = [f"topic{video % 6} tag{n}" for n in rng.sample(range(8), 4)]
        noise_tag = f"topic{rng.randrange(6)} tag{rng.randrange(8)}"
        rows.append(
            make_reading(
                str(video),
                tags="|".join([*topic_tags, noise_tag, "viral", f"only{video}"]),
            )
        )
    videos = {
        row.video_id: row
        for row in discover_topics(made_up.readings(spark, rows)).collect()
    }
    assert (
        videos.pop("untagged").topic_id is None and videos.pop("loner").topic_id is None
    )

    label_counts = defaultdict(Counter)
    for video, row in videos.items():
        label_counts[row.topic_id][int(video) % 6] += 1
    majority_counts = sorted(
        (max(counts.values()) for counts in label_counts.values()), reverse=True
    )
    assert sum(majority_counts[:6]) >= 0.9 * len(videos) == 270
    for row in videos.values():
        assert row.topic_videos == label_counts[row.topic_id].total()
        assert row.topic_tags.startswith(
            f"topic{label_counts[row.topic_id].most_common(1)[0][0]}"
        )


def test_unsupervised_topics_subdivide_categories(spark, sample_data):
    pdf = pd.DataFrame(
        jobs.tag_topics(spark, str(sample_data / "sf0.01")).toArrow().to_pylist()
    )
    assert pdf.video_id.is_unique
    assigned_pdf = pdf.dropna(subset=["topic_tags", "category_id"])
    contingency_table = pd.crosstab(assigned_pdf.topic_tags, assigned_pdf.category_id)
    assert len(assigned_pdf) > 0.8 * len(pdf)
    assert (
        assigned_pdf.category_id.nunique()
        < len(contingency_table)
        < len(assigned_pdf) / 10
    )
    assert contingency_table.max(axis=1).sum() > 0.7 * len(assigned_pdf)
