"""Tests for constraint checks, column defaults, audits and cascading deletes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shutterhouse.frames import create_local_df
from shutterhouse.operators import audit, integrity
from shutterhouse.operators.audit import find_violations
from shutterhouse.operators.deletes import cascade_delete
from shutterhouse.plans.quality.audit import audit_tables
from shutterhouse.schemas import operational
from shutterhouse.schemas.operational import (
    DUPLICATES,
    MEDIAFILES,
    PREFERENCES,
    TAG_LINKS,
    USERS,
)
from shutterhouse.schemas.warehouse import (
    DIM_USER,
    DIM_USER_PREFERENCES,
    WAREHOUSE_TABLES,
)
from shutterhouse.sources.store import Store
from tests.helpers import day, collect_sorted_rows, make_table_df, utc

NOON = utc("2024-01-02 12:00")


@pytest.fixture
def numbers(spark):
    return create_local_df(
        spark,
        [(1, 2), (1, 2), (3, 1), (None, 5), (None, 5), (None, None)],
        "a int, b int",
    )


def test_not_null_check_lists_all_null_columns(numbers):
    violations_df = integrity.check_not_null(numbers, ["a", "b"])
    assert collect_sorted_rows(violations_df, "missing_columns") == [
        (["a"],),
        (["a"],),
        (["a", "b"],),
    ]


def test_unique_check_ignores_keys_containing_null(numbers):
    assert collect_sorted_rows(integrity.check_unique(numbers, ["a", "b"])) == [
        (1, 2, 2)
    ]


def test_rule_evaluating_to_null_passes(numbers):
    rules = {"ordered": "a < b", "small": "a < 3"}
    assert collect_sorted_rows(integrity.check_rules(numbers, rules)) == [
        (3, 1, "ordered"),
        (3, 1, "small"),
    ]
    assert integrity.enforce_rules(numbers, {"positive": "a > 0"}).count() == 6
    with pytest.raises(PySparkException, match="breaks ordered, small"):
        integrity.enforce_rules(numbers, rules).collect()


def test_foreign_key_check_ignores_null_keys(numbers):
    assert collect_sorted_rows(
        integrity.check_foreign_keys(numbers, numbers, {"a": "b"})
    ) == [(3, 1)]


def test_defaults_fill_omitted_columns_only(spark):
    input_df = create_local_df(spark, [(None,)], "is_favorite boolean")
    assert collect_sorted_rows(
        integrity.apply_defaults(input_df, MEDIAFILES, NOON)
    ) == [(None, None, NOON)]
    with pytest.raises(ValueError, match="load time"):
        integrity.apply_defaults(input_df, MEDIAFILES)


def test_all_foreign_keys_are_declared():
    assert sum(len(table.foreign_keys) for table in WAREHOUSE_TABLES) == 15
    assert (
        sum(len(table.foreign_keys) for table in operational.OPERATIONAL_TABLES) == 10
    )


def test_audit_finds_all_injected_violations(spark, tmp_path):
    earlier_date = day("2024-01-01")
    later_date = day("2024-01-05")
    users = [
        (1, 1, "a@x.test", "Ann"),
        (2, 2, "a@x.test", None),
        (2, 3, "A@x.test", "Bo"),
    ]
    versions = [
        (1, 1, 1, earlier_date, later_date, False, True, True),
        (2, 1, 1, later_date, None, True, True, True),
        (3, 1, 1, later_date, earlier_date, True, True, True),
        (4, 1, 9, earlier_date, None, True, True, True),
    ]
    tables = {
        DIM_USER: make_table_df(spark, DIM_USER, users),
        DIM_USER_PREFERENCES: make_table_df(spark, DIM_USER_PREFERENCES, versions),
    }
    assert collect_sorted_rows(find_violations(tables), "checks") == [
        (["not_null(display_name)", "unique(id)", "unique(email)"],),
        (["reference(user_key)"],),
        (
            [
                "rule(end_not_before_start)",
                "rule(current_while_open)",
                "unique(user_key)",
            ],
        ),
        (["unique(email)"],),
        (["unique(id)"],),
        (["unique(user_key)"],),
    ]
    summary_df = audit_tables(Store(spark, str(tmp_path)), tables)
    assert [row[2:] for row in collect_sorted_rows(summary_df)] == [
        *[(3, 1), (3, 0), (3, 0), (3, 3)],
        *[(4, 0), (4, 1), (4, 1), (4, 2)],
    ]


def test_audit_computes_per_value_counts_only_for_failing_keys(spark, monkeypatch):
    ids = [-(1 << 63), -1, 0, 63, 64, (1 << 63) - 1]
    users = [(id_, f"{id_}@x.test", "Ann") for id_ in ids]
    preferences = [
        (id_, user_id, True, True)
        for id_, user_id in [*zip(ids, ids), (63, 62), (65, 127)]
    ]
    tables = {
        t: make_table_df(spark, t, rows)
        for t, rows in ((USERS, users), (PREFERENCES, preferences))
    }
    recorded_checks = []
    original_bad_keys = audit._bad_keys
    monkeypatch.setattr(
        audit,
        "_bad_keys",
        lambda checks, *args: recorded_checks.extend(checks)
        or original_bad_keys(checks, *args),
    )
    assert collect_sorted_rows(find_violations(tables), "checks") == [
        (["reference(user_id)"],),
        (["unique(id)"],),
        (["unique(id)", "reference(user_id)"],),
    ]
    keys = [(check.table, *check.columns) for check in recorded_checks]
    assert keys == [(PREFERENCES, "id"), (PREFERENCES, "user_id")]


@pytest.fixture
def library(spark):
    rows = {
        USERS: [(1, "a@x.test", "Ann"), (2, "b@x.test", "Bo")],
        PREFERENCES: [(1, 1, True, True), (2, 2, True, True)],
        MEDIAFILES: [(id_, 1, f"u/{id_}", False, None, NOON) for id_ in (1, 2, 3)],
        TAG_LINKS: [(1, 1, 1), (2, 2, 1), (3, 99, 1)],
        DUPLICATES: [(1, 1, 2), (2, 2, 3), (3, 1, 3)],
    }
    return {
        table: make_table_df(spark, table, values) for table, values in rows.items()
    }


def test_file_delete_cascades_to_links_and_duplicate_pairs(spark, library):
    result = cascade_delete(
        library, {MEDIAFILES: create_local_df(spark, [(2,), (99,)], "id long")}
    )
    assert {
        table: collect_sorted_rows(df, "id") for table, df in result.remaining.items()
    } == {
        MEDIAFILES: [(1,), (3,)],
        TAG_LINKS: [(1,), (3,)],
        DUPLICATES: [(3,)],
    }


def test_delete_keeps_rows_where_predicate_is_null(library):
    result = cascade_delete(library, {MEDIAFILES: F.expr("nullif(id, 1) > 2")})
    assert collect_sorted_rows(result.remaining[MEDIAFILES], "id") == [(1,), (2,)]
    assert collect_sorted_rows(result.remaining[DUPLICATES], "id") == [(1,)]


def test_file_owner_delete_is_restricted_without_blocking_other_deletes(library):
    result = cascade_delete(library, {USERS: F.lit(True)})
    assert collect_sorted_rows(result.remaining[USERS], "id") == [(1,)]
    assert collect_sorted_rows(result.refused[USERS]) == [(1,)]
    assert {
        table: collect_sorted_rows(ids_df) for table, ids_df in result.deleted.items()
    } == {
        USERS: [(2,)],
        PREFERENCES: [(2,)],
    }
