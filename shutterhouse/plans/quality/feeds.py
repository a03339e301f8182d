"""Data quality checks for feed records that ingestion would reject, drop or ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.functions.logic import all_true_names, any_of
from shutterhouse.functions.text import as_json, lower_ascii
from shutterhouse.operators.integrity import check_not_null, check_unique
from shutterhouse.plans.ingest.merges import URL
from shutterhouse.schemas.feeds import (
    LIST_FEED,
    MEDIAFILE_FEED,
    PAIR_FEED,
    get_text_fields,
)
from shutterhouse.schemas.table import Table
from shutterhouse.workspace import materialize


def find_incomplete_rows(df: DataFrame, feed: Table) -> DataFrame:
    """Return `table_name`, `missing_columns` and raw `record` for rows missing a required value."""
    with_record = _nullify_empty_timestamps(
        df.withColumn("record", as_json(*df.columns)), feed
    )
    return check_not_null(with_record, _get_required_fields(feed)).select(
        F.lit(feed.name).alias("table_name"), "missing_columns", "record"
    )


def count_missing_per_delivery(df: DataFrame, feed: Table) -> DataFrame:
    """Count checked rows and missing values per required column and delivery date."""
    required_fields = _get_required_fields(feed)
    null_counts = (
        F.count_if(F.col(name).isNull()).alias(name) for name in required_fields
    )
    return (
        _nullify_empty_timestamps(df, feed)
        .groupBy("delivery_date")
        .agg(F.count("*").alias("rows_checked"), *null_counts)
        .unpivot(
            ["delivery_date", "rows_checked"],
            required_fields,
            "column_name",
            "rows_missing",
        )
        .withColumn("table_name", F.lit(feed.name))
        .select(
            "table_name", "column_name", "delivery_date", "rows_checked", "rows_missing"
        )
    )


def find_key_collisions(
    files: DataFrame, pairs: DataFrame, known_users: DataFrame
) -> DataFrame:
    """Return the emails, URLs and pairs that violate a unique key, labelled by `rule_name`.

    `known_users` holds every user with their latest email, as the user dimension would.
    """
    key_columns = ["rule_name", "key_1", "key_2"]

    def select_keys(
        rule: str, df: DataFrame, key_1: Column, key_2: Column | str = ""
    ) -> DataFrame:
        return df.select(F.lit(rule), key_1, F.lit(key_2)).toDF(*key_columns)

    feed_users = files.select("user_email", "user_name").dropna().distinct()
    urls = get_text_fields(PAIR_FEED)
    key_dfs = [
        select_keys("user_email", feed_users, F.col("user_email")),
        select_keys("file_url", files, F.col(URL)),
        select_keys(
            "duplicate_pair",
            pairs.dropna(subset=urls),
            F.least(*urls),
            F.greatest(*urls),
        ),
        select_keys("dim_user_email", known_users, F.col("email")),
    ]
    return check_unique(union_all(key_dfs), key_columns)


def find_unmatched_urls(
    lists: DataFrame, pairs: DataFrame, valid_rows: DataFrame, mediafiles: DataFrame
) -> DataFrame:
    """Return list and pair feed URLs that match neither a stored file nor a valid incoming row.

    `near_match` flags URLs that differ from a known URL only in surrounding spaces or ASCII case.
    """
    known = mediafiles.select(URL).union(
        materialize(valid_rows.select(URL).distinct(), "new-urls")
    )
    references = union_all(
        df.select(F.lit(feed.name).alias("feed"), url.alias(URL), "delivery_date")
        for feed, df, url in (
            (LIST_FEED, lists, F.col(URL)),
            (PAIR_FEED, pairs, F.explode(F.array(*get_text_fields(PAIR_FEED)))),
        )
    )
    normalized_url = lower_ascii(F.trim(URL)).alias("folded")
    unmatched = (
        references.dropna(subset=[URL])
        .groupBy("feed", URL)
        .agg(
            F.count("*").alias("mentions"),
            F.min("delivery_date").alias("first_delivery"),
        )
        .join(known, URL, "left_anti")
    )
    # Materialize this small result for accurate size statistics, to avoid reshuffling known URLs.
    unmatched = materialize(unmatched.select("*", normalized_url), "unmatched")
    near_matches = (
        known.select(normalized_url).join(unmatched, "folded", "left_semi").distinct()
    )
    return unmatched.join(
        near_matches.withColumn("near", F.lit(True)), "folded", "left"
    ).select(
        "feed",
        URL,
        "mentions",
        "first_delivery",
        F.col("near").isNotNull().alias("near_match"),
    )


def find_ignored_updates(
    valid_rows: DataFrame, mediafiles: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the valid feed rows that differ from a stored file, with their `differing_columns`."""
    owners = users.selectExpr("id AS user_id", "email AS user_email")
    stored_values = {"user_email": F.col("owner.user_email")} | {
        name: F.col(f"stored.{name}")
        for name in ("is_favorite", "trashed_datetime", "uploaded_datetime")
    }
    mismatch_conditions = {
        name: ~value.eqNullSafe(F.col(f"fed.{name}"))
        for name, value in stored_values.items()
    }
    return (
        valid_rows.alias("fed")
        .join(mediafiles.alias("stored"), URL)
        .join(owners.alias("owner"), "user_id", "left")
        .filter(any_of(mismatch_conditions.values()))
        .select(
            "line_no",
            "delivery_date",
            F.col("id").alias("mediafile_id"),
            F.array_join(all_true_names(mismatch_conditions), ",").alias(
                "differing_columns"
            ),
        )
    )


def _get_required_fields(feed: Table) -> list[str]:
    return [name for name in get_text_fields(feed) if name in feed.required]


def _nullify_empty_timestamps(df: DataFrame, feed: Table) -> DataFrame:
    """Set empty upload timestamps to null, like ingestion. Other empty strings count as values."""
    if feed is not MEDIAFILE_FEED:
        return df
    return df.withColumn("uploaded_datetime", F.nullif("uploaded_datetime", F.lit("")))
