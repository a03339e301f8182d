"""Exact Jaccard similarity self-join on word shingle sets, using a token-group matrix.

Similar sets are partitioned into groups of bounded size, each storing the union of its tokens.
A query's overlap with that union is an upper bound on its overlap with any member, so a group is
scanned only for queries whose bound meets the threshold (Li, Yu and Koudas, VLDB 2021).

Three optimisations keep the matrix small without losing any matches. Identical sets are
deduplicated. Sets with too many tokens found in no other set are pruned. Prefix filtering compares
a query only with the groups indexed under its rarest tokens.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.llm import token_sets
from shutterhouse.llm.components import with_component_id
from shutterhouse.llm.corpus import (
    limit_arrow_batch_size,
    deduplicate_by_key,
    null_to_empty,
    stored_result,
)
from shutterhouse.operators.skew import prepare_skew_join_lookup
from shutterhouse.workspace import materialize

# Sets are clustered by their leader and by whether they meet the similarity threshold with it.
_CLUSTER_KEYS = ["leader", "close"]
_NUM_VOTING_TOKENS = 7
_SETS_PER_GROUP = 256


@stored_result
def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_tokens: int = 1 << 16,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Each document becomes a set of ASCII-lowercased shingles of `shingle_words` words; a shorter
    text is a single shingle. Documents are linked if the Jaccard similarity of their sets is at
    least `threshold`, and `component_id` is the minimum id in the connected component. Each matrix
    group holds about `group_tokens` tokens, which affects only performance.

    Null or blank text has an empty set and no links. Other columns are ignored.
    Null and duplicate ids are handled as in `deduplicate_by_key`.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_key(limit_arrow_batch_size(docs)).select(
        F.col("doc_id").cast("bigint").alias("id"), null_to_empty("text").alias("text")
    )
    sketches = texts.mapInArrow(
        partial(token_sets.sketch, width=shingle_words, threshold=min_jaccard),
        "id bigint, size bigint, digest binary, least array<bigint>",
    )
    sketches = materialize(sketches, "sketches")
    distinct_sets = (
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("id").alias("id"))
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    sets = texts.join(
        _filter_candidate_sets(sketches, distinct_sets, min_jaccard), "id", "semi"
    ).mapInArrow(
        partial(token_sets.shingle, width=shingle_words),
        "id bigint, tokens array<bigint>",
    )
    clusters = _cluster_sets(
        _keep_shared_tokens(materialize(sets, "sets"), min_jaccard), min_jaccard
    )
    matches = _group_pairs(
        _split_clusters(clusters, group_tokens), min_jaccard
    ).mapInArrow(
        partial(token_sets.match_groups, threshold=min_jaccard), "a bigint, b bigint"
    )
    edges = matches.union(
        clusters.filter("close AND id <> leader").select("id", "leader")
    )

    components = with_component_id(distinct_sets, edges).select(
        "digest", "component_id"
    )
    return sketches.join(components, "digest", "left").selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(component_id, id) AS component_id",
    )


def _filter_candidate_sets(
    sketches: DataFrame, distinct_sets: DataFrame, share: Fraction
) -> DataFrame:
    """Return the ids of sets whose sketch shares enough tokens with other sketches.

    The smallest tokens shared by two similar sets appear in both sketches. Their guaranteed
    number is the sketch slack of a set the size of the overlap.
    """
    tokens = sketches.join(distinct_sets, "id", "semi").select(
        "id", F.explode("least").alias("token")
    )
    token_counts = tokens.groupBy("token").agg(
        F.min("id").alias("id"), F.count("*").alias("holders")
    )
    unshared_counts = (
        token_counts.filter("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("unshared"))
    )
    sketch_sizes = sketches.select("id", F.size("least").alias("sketched")).join(
        distinct_sets, "id"
    )
    min_overlap = _ceil_size_fraction(share)
    slack = F.floor(min_overlap / token_sets.SPARE_DIVISOR) + token_sets.SPARE_TOKENS
    is_candidate = F.col("sketched") - F.coalesce("unshared", F.lit(0)) >= F.least(
        min_overlap, slack
    )
    return materialize(
        sketch_sizes.join(unshared_counts, "id", "left")
        .filter(is_candidate)
        .select("id"),
        "may-link",
    )


def _keep_shared_tokens(sets: DataFrame, share: Fraction) -> DataFrame:
    """Keep each set's `tokens` that occur in other sets, rarest first, and its original `size`."""
    tokens = sets.selectExpr(
        "id", "bigint(size(tokens)) AS size", "explode(tokens) AS token"
    )
    token_counts = materialize(
        tokens.groupBy("token").count().filter("count > 1"), "token-counts"
    )
    ranked = (
        tokens.join(token_counts, "token")
        .repartition("id")
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            ),
            (F.sum(F.log("count")) / F.col("size")).alias("centrality"),
        )
    )
    return materialize(
        ranked.filter(F.size("tokens") >= _ceil_size_fraction(share)), "shared-tokens"
    )


def _cluster_sets(sets: DataFrame, share: Fraction) -> DataFrame:
    """Cluster similar sets by assigning each a `leader` by plurality vote of its smallest tokens.

    Each token votes for its set with the highest centrality, so even a very large cluster of near
    duplicates agrees on one leader. Sets similar to the leader (`close`) are connected through it
    and need no pairwise comparison.
    """
    voting_tokens = sets.select(
        "id",
        "centrality",
        F.explode(F.slice(F.sort_array("tokens"), 1, _NUM_VOTING_TOKENS)).alias(
            "token"
        ),
    )
    votes = voting_tokens.groupBy("token").agg(
        F.max(F.struct("centrality", "id"))["id"].alias("vote")
    )
    assignments = (
        voting_tokens.join(prepare_skew_join_lookup(votes, "token"), "token")
        .groupBy("id")
        .agg(F.mode("vote", deterministic=True).alias("leader"))
    )
    leaders = sets.selectExpr(
        "id AS leader", "size AS leader_size", "tokens AS leader_tokens"
    )
    overlap = F.size(F.array_intersect("tokens", "leader_tokens")).cast("bigint")
    matches_leader = token_sets.meets_jaccard_threshold(
        overlap, F.col("size"), F.col("leader_size"), share
    )
    members = sets.join(assignments, "id").join(leaders, "leader")
    return materialize(
        members.select("id", "size", "tokens", "leader", matches_leader.alias("close")),
        "families",
    )


def _split_clusters(clusters: DataFrame, group_tokens: int) -> DataFrame:
    """Split each cluster into groups of bounded size, with their `members` and token `union`."""
    weight = F.greatest(F.size("tokens") / group_tokens, F.lit(1 / _SETS_PER_GROUP))
    group_counts = clusters.groupBy(*_CLUSTER_KEYS).agg(
        F.ceil(F.sum(weight)).alias("parts")
    )
    groups = (
        clusters.join(prepare_skew_join_lookup(group_counts, "leader"), _CLUSTER_KEYS)
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        # Repartition so the groupBy does not reuse the join's partitioning by cluster alone.
        .repartition(*_CLUSTER_KEYS, "part")
        .groupBy(*_CLUSTER_KEYS, "part")
        .agg(
            F.min("id").alias("group"),
            F.expr("collect_list((id, size, tokens)) AS members"),
        )
        .withColumn(
            "union", F.sort_array(F.array_distinct(F.flatten("members.tokens")))
        )
    )
    return materialize(groups, "groups")


def _group_pairs(groups: DataFrame, share: Fraction) -> DataFrame:
    """Pair each group, as `queries`, with candidate groups containing one of its rarest tokens.

    Uses prefix filtering: the rarest token shared by two similar sets falls within a prefix of
    both, and within a shorter prefix of the smaller set (Xiao et al., WWW 2008), used as the query.
    """
    query_prefixes = _prefix_tokens(groups, 2 * share / (1 + share), "group").alias(
        "asked"
    )
    prefix_index = prepare_skew_join_lookup(
        _prefix_tokens(groups, share), "token"
    ).alias("listed")
    join_condition = F.expr(
        f"""
        asked.token = listed.token
        AND NOT (asked.leader = listed.leader AND asked.close AND listed.close)
        AND asked.smallest <= listed.largest
        AND asked.largest * {share.denominator} >= listed.smallest * {share.numerator}"""
    )
    candidate_pairs = query_prefixes.join(prefix_index, join_condition).select(
        "group", "listed.leader", "listed.close"
    )
    return (
        candidate_pairs.distinct()
        .join(groups.selectExpr("group", "members AS queries"), "group")
        .join(groups.select(*_CLUSTER_KEYS, "part"), _CLUSTER_KEYS)
        .join(groups.drop("group"), [*_CLUSTER_KEYS, "part"])
        .select("queries", "members", "union")
    )


def _prefix_tokens(groups: DataFrame, overlap_ratio: Fraction, *keys: str) -> DataFrame:
    """Return the prefix tokens of each cluster's members.

    Any overlap of at least `overlap_ratio` of a member's size must include a token in its prefix.
    """
    prefix_length = F.greatest(
        F.size("tokens") - _ceil_size_fraction(overlap_ratio) + 1, F.lit(0)
    ).cast("int")
    return (
        groups.select(*keys, *_CLUSTER_KEYS, F.inline("members"))
        .withColumn("token", F.explode(F.slice("tokens", 1, prefix_length)))
        .groupBy("token", *keys, *_CLUSTER_KEYS)
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )


def _ceil_size_fraction(share: Fraction) -> Column:
    """Return `ceil(size * share)` using exact integer arithmetic."""
    return F.expr(
        f"(size * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )
