"""Constraint checks. Each returns its violations, so callers can fail or quarantine them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.functions.logic import all_of, all_true_names, any_of
from shutterhouse.functions.text import as_json
from shutterhouse.functions.times import timestamp_literal
from shutterhouse.schemas.table import Default, Table


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with nulls in required columns, listing those in `missing_columns`."""
    is_null = {name: F.col(name).isNull() for name in columns}
    return df.filter(any_of(is_null.values())).withColumn(
        "missing_columns", all_true_names(is_null)
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `occurrences`. Keys containing a null are ignored."""
    key_counts = (
        _drop_null_keys(df, keys).groupBy(*keys).agg(F.count("*").alias("occurrences"))
    )
    return key_counts.filter(F.col("occurrences") > 1)


def check_rules(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Return each row once per violated rule, with its `rule_name`. A null result passes."""
    conditions = _violation_conditions(rules)
    invalid_df = df.filter(any_of(conditions.values()))
    return invalid_df.withColumn("rule_name", F.explode(all_true_names(conditions)))


def check_foreign_keys(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return the child rows without a parent. `on` maps child columns to parent columns.

    Foreign keys containing a null reference no row and are ignored.
    """
    parent_keys = parent.select(*(F.col(pk).alias(fk) for fk, pk in on.items()))
    orphans = _drop_null_keys(child, list(on)).join(parent_keys, list(on), "left_anti")
    return orphans.select(*child.columns)


def enforce_rules(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Return the rows unchanged, but fail the job that evaluates them if any violates a rule."""
    conditions = _violation_conditions(rules)
    names = F.array_join(all_true_names(conditions), ", ")
    error = F.raise_error(
        F.format_string("A row breaks %s: %s", names, as_json(*df.columns))
    )
    return df.filter(F.when(any_of(conditions.values()), error).otherwise(True))


def apply_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Add the table's defaults for columns missing from `df`. Explicit nulls are preserved."""

    def get_default(name: str) -> Column:
        value = table.defaults[name]
        if value is not Default.LOAD_TIME:
            return F.lit(value).cast(table.columns[name])
        if now is None:
            raise ValueError(f"The default of {table.name}.{name} needs the load time.")
        return timestamp_literal(now)

    missing_columns = [name for name in table.defaults if name not in df.columns]
    return df.withColumns({name: get_default(name) for name in missing_columns})


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(all_of(F.col(name).isNotNull() for name in keys))


def _violation_conditions(rules: Mapping[str, Column | str]) -> dict[str, Column]:
    """Convert rules, given as columns or SQL strings, to conditions that are true on violation."""
    return {
        name: ~(F.expr(rule) if isinstance(rule, str) else rule)
        for name, rule in rules.items()
    }
