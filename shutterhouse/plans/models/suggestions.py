"""Recommend tags by collaborative filtering, without pairwise comparison of users or tag names.

Implicit-feedback ALS learns each user's latent factors from all tags. Each user is then assigned to
three clusters (the `circle` column): users with similar factors, users with the same rarest shared
tag, and all users. A tag's score is the highest share of members using it in any of these clusters.

Tags are ranked once per cluster. For a user with n tags, the best unused tags lie within the first
n + `top_k` entries of a ranking, so the top-k result is exact and the cost stays linear.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.operators.keys import assign_sequential_keys
from shutterhouse.operators.ranking import top_n_per_group
from shutterhouse.workspace import materialize

# Cluster ids: the tag's rank for rarest-tag clusters, 0 for all users, negative for k-means ones.
_GLOBAL_CLUSTER_ID = 0

# Smoothing term added to each cluster's size to down-weight scores from small clusters.
_PRIOR_MEMBERS = 10

_RANKS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Suggestions:
    """Personalized (`learned`) and baseline (`popular`) rows of `user_id`, `place` and `name`."""

    learned: DataFrame
    popular: DataFrame


def suggest_tags(
    tags_df: DataFrame, top_k: int = 10, num_clusters: int = 64, seed: int = 1
) -> Suggestions:
    """For each user with tags, recommend the `top_k` best tag names they do not have yet."""
    vocabulary_df = tags_df.select("user_id", "name").distinct()
    tag_ranks_df = assign_sequential_keys(
        vocabulary_df.groupBy("name").count(), [F.desc("count"), "name"]
    )
    tag_ranks_df = tag_ranks_df.selectExpr(
        "name", "id AS rank", "count > 1 AS is_shared"
    )
    user_tags_df = materialize(
        vocabulary_df.join(tag_ranks_df, "name").drop("name"), "owned-ranks"
    )
    users_df = user_tags_df.groupBy("user_id").agg(
        (F.count("*") + top_k).alias("reach"),
        F.expr("max(rank) FILTER (WHERE is_shared) AS rarest"),
    )
    users_df = materialize(assign_sequential_keys(users_df, ["user_id"]), "users")

    cluster_ids = F.explode(
        F.array_compact(
            F.array(F.lit(_GLOBAL_CLUSTER_ID), "rarest", -1 - F.col("taste"))
        )
    )
    members_df = users_df.join(
        _cluster_user_factors(user_tags_df, users_df, num_clusters, seed), "id", "left"
    )
    members_df = materialize(
        members_df.select("user_id", "reach", cluster_ids.alias("circle")), "circles"
    )
    candidates_df = materialize(
        _rank_candidate_tags(user_tags_df, members_df), "lacking"
    )
    scored_df = candidates_df.groupBy("user_id", "rank").agg(
        F.max("share").alias("score")
    )
    personalized_df = top_n_per_group(
        scored_df, ["user_id"], [F.desc("score"), "rank"], top_k
    )
    baseline_df = top_n_per_group(
        candidates_df.filter(f"circle = {_GLOBAL_CLUSTER_ID}"),
        ["user_id"],
        ["rank"],
        top_k,
    )
    return Suggestions(
        *(
            df.join(tag_ranks_df, "rank").select("user_id", "place", "name")
            for df in (personalized_df, baseline_df)
        )
    )


def with_adoption(suggestions_df: DataFrame, later_tags_df: DataFrame) -> DataFrame:
    """Add an `adopted` flag, true if the user has the suggested name in `later_tags_df`."""
    adopted_df = later_tags_df.selectExpr(
        "user_id", "name", "true AS adopted"
    ).distinct()
    flagged_df = suggestions_df.join(adopted_df, ["user_id", "name"], "left").fillna(
        {"adopted": False}
    )
    return flagged_df.select(*suggestions_df.columns, "adopted")


def _cluster_user_factors(
    user_tags_df: DataFrame, users_df: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Fit ALS on the user-tag matrix and cluster the normalized user factors with k-means."""
    if users_df.isEmpty():
        return users_df.selectExpr("id", "0 AS taste")
    num_blocks = user_tags_df.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=32, maxIter=5, regParam=0.5, implicitPrefs=True, alpha=5.0, seed=seed
    ).setNumBlocks(num_blocks)
    ratings_df = user_tags_df.join(users_df, "user_id").selectExpr(
        "id AS user", "rank AS item", "1F AS rating"
    )
    factors_df = materialize(als.fit(ratings_df).userFactors, "factors")
    normalized_df = Normalizer(inputCol="factors", outputCol="features").transform(
        factors_df.select("id", array_to_vector("features").alias("factors"))
    )
    num_clusters = (
        normalized_df.select("features").distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return users_df.selectExpr("id", "0 AS taste")
    kmeans_model = KMeans(
        k=num_clusters, maxIter=10, predictionCol="taste", seed=seed
    ).fit(normalized_df)
    return kmeans_model.transform(normalized_df).select("id", "taste")


def _rank_candidate_tags(user_tags_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return each user's top unused tags per cluster, with their smoothed `share` of members."""
    tag_counts_df = (
        members_df.join(user_tags_df, "user_id").groupBy("circle", "rank").count()
    )
    rankings_df = materialize(
        assign_sequential_keys(tag_counts_df, ["circle", F.desc("count"), "rank"]),
        "rankings",
    )
    id_ranges_df = rankings_df.groupBy("circle").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    cluster_sizes_df = members_df.groupBy("circle").agg(F.count("*").alias("members"))
    block_end = f"least(start + {_RANKS_PER_BLOCK - 1}, last)"
    return (
        members_df.join(
            materialize(id_ranges_df.join(cluster_sizes_df, "circle"), "circle-sizes"),
            "circle",
        )
        .withColumn("last", F.expr("least(last, first + reach - 1)"))
        .withColumn(
            "start", F.expr(f"explode(sequence(first, last, {_RANKS_PER_BLOCK}L))")
        )
        .repartition("user_id", "start")
        .selectExpr(
            "user_id", "members", f"explode(sequence(start, {block_end})) AS id"
        )
        .join(rankings_df, "id")
        .join(user_tags_df, ["user_id", "rank"], "left_anti")
        .selectExpr(
            "user_id",
            "circle",
            "rank",
            f"count / (members + {_PRIOR_MEMBERS}) AS share",
        )
    )
