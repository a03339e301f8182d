"""Test that the models outperform their baselines on holdout data, without data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from shutterhouse.frames import create_local_df
from shutterhouse.plans.models import (
    forecast,
    jobs,
    segments,
    suggestions,
    themes,
    topics,
)
from shutterhouse.plans.models import sql as models_sql
from shutterhouse.plans.reports.uploads import daily_uploads
from shutterhouse.schemas.operational import MEDIAFILES, TAG_LINKS, TAGS
from shutterhouse.sources.extracts import (
    EXTRACT_DATE,
    ExtractArchive,
    dataset_path,
    read_latest_extract,
)
from tests.helpers import (
    assert_same_rows,
    day,
    collect_sorted_rows,
    run_sql,
    make_table_df,
)


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_trashing,
        jobs.forecast_user_uploads,
        jobs.segment_users,
        jobs.recommend_tags,
        jobs.discover_tag_themes,
    ],
)
def test_models_handle_edge_cases_and_empty_input(spark, job, awkward_dir, empty_dir):
    edge_case_df = job(spark, awkward_dir)
    empty_df = job(spark, empty_dir)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert not edge_case_df.dropna().isEmpty() and empty_df.isEmpty()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.predict_trashing, models_sql.DISCARDED_FILES),
        (jobs.forecast_user_uploads, models_sql.UPLOADS_IN_LAST_PERIODS),
        (jobs.segment_users, models_sql.USER_FEATURES),
    ],
    ids=["trashing", "forecast", "segments"],
)
def test_features_and_labels_match_reference_sql(spark, sample_dir, job, sql):
    expected = run_sql(sql, sample_dir)
    assert_same_rows(
        collect_sorted_rows(job(spark, sample_dir), *expected.column_names),
        collect_sorted_rows(expected),
    )


def test_every_period_since_first_upload_produces_an_example(spark):
    uploads = [(1, day("2019-01-01"), 5), (1, day("2019-01-20"), 7)]
    daily_df = create_local_df(
        spark, uploads, "user_id long, full_date date, uploads long"
    )
    examples_df = forecast.histories(daily_df, day("2020-12-01"))
    columns = (
        "period",
        "actual_uploads",
        "uploads_1",
        "uploads_2",
        "days_idle",
        "days_known",
    )
    assert collect_sorted_rows(examples_df, *columns)[:2] == [
        (-49, 7, 5, 5, 14, 14),
        (-48, 0, 7, 12, 9, 28),
    ]
    assert examples_df.count() == 50


def test_trashing_model_meets_minimum_auc(spark, large_sample_dir):
    scores_pdf = jobs.predict_trashing(spark, large_sample_dir).toArrow().to_pandas()
    num_positives = scores_pdf.was_discarded.sum()
    u_statistic = (
        scores_pdf.score.rank()[scores_pdf.was_discarded].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert scores_pdf.score.between(0, 1).all()
    assert u_statistic / (num_positives * (len(scores_pdf) - num_positives)) >= 0.65


def test_latest_extract_does_not_leak_into_scores(spark, sample_dir, tmp_path):
    archive = ExtractArchive.open(spark, sample_dir, MEDIAFILES)
    is_latest = F.col(EXTRACT_DATE) == archive.dates[-1]
    modified_df = archive.histories[MEDIAFILES].withColumns(
        {
            "is_favorite": F.col("is_favorite") | is_latest,
            "trashed_datetime": F.when(~is_latest, F.col("trashed_datetime")),
        }
    )
    modified_df.write.parquet(dataset_path(str(tmp_path), MEDIAFILES))
    before_df, after_df = (
        jobs.predict_trashing(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert collect_sorted_rows(
        before_df, "mediafile_id", "score"
    ) == collect_sorted_rows(after_df, "mediafile_id", "score")


def test_forecast_outperforms_last_period_baseline(spark, large_sample_dir):
    log_pdf = np.log1p(
        jobs.forecast_user_uploads(spark, large_sample_dir).toArrow().to_pandas()
    )
    msle = ((log_pdf.forecast_uploads - log_pdf.actual_uploads) ** 2).mean()
    assert log_pdf.forecast_uploads.between(0, 50).all()
    assert (
        msle <= 0.9 * ((log_pdf.previous_uploads - log_pdf.actual_uploads) ** 2).mean()
    )


def test_future_data_does_not_leak_into_forecast(spark, sample_dir):
    daily_df = daily_uploads(
        read_latest_extract(spark, sample_dir, MEDIAFILES)[MEDIAFILES]
    )
    start = day("2020-02-16")
    with_future, without_future = (
        collect_sorted_rows(
            forecast.predict(forecast.train(df, start), df, start),
            "user_id",
            "forecast_uploads",
        )
        for df in (daily_df, daily_df.where(F.col("full_date") < start))
    )
    assert with_future == without_future


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_have_low_within_cluster_variance(request, spark, folder):
    users_pdf = (
        jobs.segment_users(spark, request.getfixturevalue(folder)).toArrow().to_pandas()
    )
    features_pdf = users_pdf[list(segments.USER_FEATURE_COLUMNS)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centroids = scaled_pdf.groupby(users_pdf.segment).mean().to_numpy()
    sq_distances = ((scaled_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(users_pdf)), users_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.62 * (scaled_pdf.to_numpy() ** 2).sum()


def test_tag_suggestions_outperform_popularity_baseline(spark, large_sample_dir):
    archive = ExtractArchive.open(spark, large_sample_dir, TAGS)
    initial_tags, latest_tags = (
        set(collect_sorted_rows(archive.on(archive.dates[i])[TAGS], "user_id", "name"))
        for i in (0, -1)
    )
    user_counts = Counter(name for _, name in initial_tags)
    popular_names = sorted(user_counts, key=lambda name: (-user_counts[name], name))
    users = sorted({user for user, _ in initial_tags})
    baseline_hits = sum(
        (user, name) in latest_tags
        for user in users
        for name in [
            name for name in popular_names if (user, name) not in initial_tags
        ][:10]
    )
    suggested_rows = collect_sorted_rows(jobs.recommend_tags(spark, large_sample_dir))
    assert [row[:2] for row in suggested_rows] == [
        (user, rank) for user in users for rank in range(1, 11)
    ]
    assert len(
        {(user, name) for user, _, name, _ in suggested_rows} - initial_tags
    ) == len(suggested_rows)
    assert all(
        adopted == ((user, name) in latest_tags)
        for user, _, name, adopted in suggested_rows
    )
    assert sum(adopted for *_, adopted in suggested_rows) > baseline_hits


def test_suggests_only_remaining_tags_when_user_has_nearly_all(spark):
    user_tags = [(1, f"name {n}") for n in range(300)] + [
        (2, f"name {n}") for n in range(299, 303)
    ]
    suggestions_df = suggestions.suggest_tags(
        create_local_df(spark, user_tags, "user_id long, name string")
    ).learned
    assert collect_sorted_rows(suggestions_df.where("user_id = 1"), "name") == [
        (f"name {n}",) for n in (300, 301, 302)
    ]
    assert suggestions_df.where("user_id = 2").count() == 10


def test_cooccurring_rare_tag_ranks_first_for_user_with_rare_tags(spark):
    rng = random.Random(0)
    user_tags = [
        (user, f"common {n}") for user in range(400) for n in rng.sample(range(150), 5)
    ]
    user_tags += [
        (user, f"rare {n}")
        for user in range(12)
        for n in range(4)
        if (user, n) != (0, 0)
    ]
    tags_df = create_local_df(spark, user_tags, "user_id long, name string")
    suggestions_df = suggestions.suggest_tags(tags_df).learned
    assert collect_sorted_rows(
        suggestions_df.where("user_id = 0 AND place = 1"), "name"
    ) == [("rare 0",)]


def test_single_user_tags_are_assigned_topics_with_small_feature_space(spark):
    rows = [
        (10 * user + n, user, f"name {n} of {user}")
        for user in range(30)
        for n in range(3)
    ]
    tags_df = create_local_df(spark, rows, "id long, user_id long, name string")
    topics_df = themes.assign_tag_topics(
        tags_df, make_table_df(spark, TAG_LINKS, []), themes=3, width=16
    )
    assert topics_df.where("theme IS NOT NULL").count() == 90


def test_topic_model_separates_synthetic_topics(spark):
    rng = random.Random(0)
    categories = ["sea", "food", "pets"]
    user_tags = [
        (user, f"{categories[user % 3]} {word}")
        for user in range(240)
        for word in [*rng.sample(range(10), 6), f"only of {user}"]
    ]
    rows = [(id_, *tag) for id_, tag in enumerate([*user_tags, (999, "loner")])]
    tags_df = create_local_df(spark, rows, "id long, user_id long, name string")
    topics_df = themes.assign_tag_topics(
        tags_df, make_table_df(spark, TAG_LINKS, [(1, 1, 0), (2, 1, 1)]), themes=6
    )
    categories_by_topic = defaultdict(set)
    for name, topic in collect_sorted_rows(topics_df, "name", "theme"):
        categories_by_topic[topic].add(name.split()[0])
    assert categories_by_topic.pop(None) == {"loner"}
    assert all(
        len(topic_categories) == 1 for topic_categories in categories_by_topic.values()
    )


def test_topic_model_random_restarts_share_spark_jobs(spark, monkeypatch):
    rows = [
        (3 * user + n, user, f"name {user % 2 + n}")
        for user in range(20)
        for n in range(3)
    ]
    tags_df = create_local_df(spark, rows, "id long, user_id long, name string")
    sc = spark.sparkContext

    def count_spark_jobs(num_starts):
        monkeypatch.setattr(themes, "_STARTS", num_starts)
        sc.setLocalProperty("spark.jobGroup.id", f"{num_starts} starts")
        try:
            themes.assign_tag_topics(
                tags_df, make_table_df(spark, TAG_LINKS, []), themes=2, width=16
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{num_starts} starts"))

    assert count_spark_jobs(3) - count_spark_jobs(1) < themes._TRAINING_PASSES


def test_batched_topic_inference_matches_mllib(spark):
    rng, num_features = random.Random(0), 60
    baskets = [
        rng.sample(range(n % 3, num_features, 3), rng.randint(1, 19))
        for n in range(200)
    ]
    rows = [
        (n, indices, [float(i in indices) for i in range(num_features)])
        for n, indices in enumerate(baskets)
    ]
    baskets_df = create_local_df(
        spark, rows, "id long, slots array<long>, flags array<double>"
    )
    vectors_df = baskets_df.select(
        "id", array_to_vector("flags").alias("features")
    ).coalesce(1)
    mllib_lda = LDA(k=3, seed=1, maxIter=10, subsamplingRate=1.0, learningOffset=1.0)
    mllib_lda = mllib_lda.setTopicConcentration(0.01).fit(vectors_df)
    weights = mllib_lda.topicsMatrix().toArray().T
    prior = mllib_lda.estimatedDocConcentration().toArray()
    reference_model, baskets_df = topics.TopicModel(weights, prior), baskets_df.drop(
        "flags"
    )

    expected = mllib_lda.transform(vectors_df).select(
        "id", vector_to_array("topicDistribution")
    )
    actual, expected = (
        dict(collect_sorted_rows(df))
        for df in (topics.mixtures(baskets_df, reference_model), expected)
    )
    assert actual == {
        n: pytest.approx(mixture, abs=0.01) for n, mixture in expected.items()
    }
    fitted_model = topics.fit(baskets_df, 3, num_features, passes=10, seeds=[1, 2, 3])
    reference_loglik, fitted_loglik = topics.compute_log_likelihoods(
        baskets_df, [reference_model, fitted_model]
    )
    assert reference_loglik == pytest.approx(
        mllib_lda.logLikelihood(vectors_df), rel=1e-4
    )
    assert fitted_loglik >= 1.01 * reference_loglik
