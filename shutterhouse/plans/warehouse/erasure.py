"""Anonymize the personal data of deleted users in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.functions.text import as_json
from shutterhouse.operators.merge import upsert
from shutterhouse.schemas.logs import VIOLATIONS
from shutterhouse.schemas.warehouse import DIM_USER
from shutterhouse.sources.store import Store


def anonymize_deleted_users(warehouse: Store, users: DataFrame) -> list[str]:
    """Anonymize the email and name of users missing from `users`, a full source extract.

    Rewrites the user dimension and the violations table, the only tables that hold these values.
    Keys are preserved, so facts are unaffected, and the email addresses become available for reuse.

    Returns the superseded folders of both tables, which still contain the original values. They
    are no longer read, but the caller must delete them to complete the erasure: this library never
    deletes data written by an earlier run.
    """
    dim_user = warehouse[DIM_USER]
    violations = warehouse[VIOLATIONS]
    deleted_users = dim_user.read().join(
        users.selectExpr("id AS user_id"), "user_id", "left_anti"
    )
    anonymized = deleted_users.withColumns(
        {
            "email": F.format_string("departed-%d@users.invalid", "user_id"),
            "display_name": F.lit("Departed user"),
        }
    )
    dim_user.replace(
        upsert(dim_user.read(), anonymized, ["user_id"], ["email", "display_name"])
    )

    if violations.last_commit().rows:
        records = anonymized.select(
            "user_id", as_json(*DIM_USER.columns).alias("erased")
        )
        user_id = F.get_json_object("record", "$.user_id").cast("bigint")
        user_violations = violations.read().filter(F.col("table_name") == DIM_USER.name)
        redacted = user_violations.withColumn("user_id", user_id).join(
            records, "user_id", "left"
        )
        redacted = redacted.withColumn("record", F.coalesce("erased", "record"))
        other_violations = violations.read().filter(
            F.col("table_name") != DIM_USER.name
        )
        violations.replace(
            other_violations.union(redacted.select(*other_violations.columns))
        )
    return dim_user.unused_folders() + violations.unused_folders()
