"""Backfill the preferences table so that every user has a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.operators.integrity import apply_defaults
from shutterhouse.operators.merge import first_per_key
from shutterhouse.plans.ingest.merges import resolve_preferences
from shutterhouse.schemas.operational import PREFERENCE_FLAGS, PREFERENCES


def complete_preferences(
    users: DataFrame, preferences: DataFrame, lines: DataFrame
) -> DataFrame:
    """Select each user's flags by precedence: stored row, first feed line, then defaults.

    `lines` are parsed feed lines. An empty flag in a line is an explicit null and is preserved:
    defaults apply only to omitted values. `origin` records which source was used.
    """
    user_ids = users.selectExpr("id AS user_id")
    well_formed_lines = lines.filter(F.col("status").isin("ok", "missing_value"))
    sources_by_precedence = {
        "stored": preferences.drop("id").join(user_ids, "user_id", "left_semi"),
        "feed": resolve_preferences(well_formed_lines, users),
        "default": apply_defaults(user_ids, PREFERENCES),
    }
    candidates = union_all(
        df.withColumns({"origin": F.lit(origin), "precedence": F.lit(precedence)})
        for precedence, (origin, df) in enumerate(sources_by_precedence.items())
    )
    deduplicated = first_per_key(
        candidates, ["user_id"], F.struct("precedence", "line_no")
    )
    return deduplicated.select("user_id", *PREFERENCE_FLAGS, "origin")
