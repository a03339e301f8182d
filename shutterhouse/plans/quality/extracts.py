"""Data quality checks for dated extracts of the operational tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.functions.times import utc_day
from shutterhouse.operators.integrity import check_foreign_keys, check_rules
from shutterhouse.schemas.table import Table
from shutterhouse.sources.extracts import EXTRACT_DATE


def find_implausible_files(history_df: DataFrame) -> DataFrame:
    """Return rule violations for files trashed before upload or uploaded after the extract date."""
    rules = {
        "trash_not_before_upload": F.col("trashed_datetime")
        >= F.col("uploaded_datetime"),
        "upload_not_in_future": utc_day("uploaded_datetime") <= F.col(EXTRACT_DATE),
    }
    return check_rules(history_df, rules)


def find_foreign_key_violations(histories: Mapping[Table, DataFrame]) -> DataFrame:
    """Return every foreign key value whose parent is missing from the same extract."""
    return union_all(
        check_foreign_keys(
            child_df,
            histories[key.parent],
            {EXTRACT_DATE: EXTRACT_DATE, key.column: "id"},
        ).selectExpr(
            EXTRACT_DATE,
            f"'{table.name}' AS child_table",
            f"'{key.column}' AS child_column",
            "id AS child_id",
            f"{key.column} AS missing_id",
        )
        for table, child_df in histories.items()
        for key in table.foreign_keys
    )
