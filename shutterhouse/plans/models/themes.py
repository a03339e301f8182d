"""Group user-defined tag names into topics with latent Dirichlet allocation (LDA).

A document is the set of tag names of one user or one file. Feature hashing maps names into a
fixed-width vector, which bounds the size of the model and of each document without dropping any
name. Each name is then assigned the dominant topic of the documents that contain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import create_empty_df
from shutterhouse.operators.ranking import top_n_per_group
from shutterhouse.plans.models import topics
from shutterhouse.workspace import materialize

_TRAINING_PASSES = 15
# A single initialization can converge with two unrelated groups of names merged into one topic.
_STARTS = 3
_NAMES_IN_LABEL = 3


def assign_tag_topics(
    tags: DataFrame,
    links: DataFrame,
    themes: int = 12,
    width: int = 1 << 15,
    seed: int = 1,
) -> DataFrame:
    """Return one row per tag name with its `user_count`, `theme`, `theme_label` and `affinity`.

    `theme` is the dominant topic, `affinity` is its mean weight in the documents containing the
    name, and `theme_label` lists its most used names. All three are null for a name that never
    co-occurs with another.
    """
    tag_names_df = tags.groupBy("name").agg(
        F.count_distinct("user_id").alias("user_count")
    )
    tag_names_df = materialize(tag_names_df, "tag-names")
    file_tags_df = links.join(
        tags.selectExpr("id AS tag_id", "name"), "tag_id"
    ).selectExpr("true AS is_file", "mediafile_id AS holder", "name")
    doc_terms_df = tags.selectExpr(
        "false AS is_file", "user_id AS holder", "name"
    ).union(file_tags_df)
    doc_terms_df = materialize(doc_terms_df.distinct(), "baskets")

    mixtures_df = _fit_topic_mixtures(doc_terms_df, themes, width, seed)
    mean_weights = F.array(*(F.avg(F.col("mixture")[topic]) for topic in range(themes)))
    dominant_topics_df = (
        doc_terms_df.join(mixtures_df, ["is_file", "holder"])
        .groupBy("name")
        .agg(mean_weights.alias("weights"))
        .selectExpr(
            "name",
            "CAST(array_position(weights, array_max(weights)) - 1 AS int) AS theme",
            "array_max(weights) AS affinity",
        )
    )
    assignments_df = materialize(
        tag_names_df.join(dominant_topics_df, "name", "left"), "themed-names"
    )
    top_names_df = top_n_per_group(
        assignments_df, ["theme"], [F.desc("user_count"), "name"], _NAMES_IN_LABEL
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "name")))["name"], " / "
    )
    labels_df = top_names_df.groupBy("theme").agg(label.alias("theme_label"))
    # Safe to broadcast: there is one label per topic, regardless of the number of names.
    return assignments_df.join(F.broadcast(labels_df), "theme", "left").select(
        "name", "user_count", "theme", "theme_label", "affinity"
    )


def _fit_topic_mixtures(
    doc_terms_df: DataFrame, themes: int, width: int, seed: int
) -> DataFrame:
    """Fit the topic model and return the `mixture` of each document with more than one name."""
    spark = doc_terms_df.sparkSession
    term_id = F.pmod(F.xxhash64("name"), F.lit(width))
    # Inference is CPU-heavy relative to its input size, so these partitions must not be coalesced.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents_df = (
        doc_terms_df.groupBy("is_file", "holder")
        .agg(F.collect_set(term_id).alias("slots"), F.count("*").alias("names"))
        .filter("names > 1")
        .repartition(num_partitions, F.xxhash64("is_file", "holder"))
    )
    vectors_df = materialize(documents_df.drop("names"), "basket-vectors")
    if vectors_df.isEmpty():
        return create_empty_df(
            spark, "is_file boolean, holder bigint, mixture array<double>"
        )
    model = topics.fit(
        vectors_df, themes, width, _TRAINING_PASSES, range(seed, seed + _STARTS)
    )
    return topics.mixtures(vectors_df, model)
