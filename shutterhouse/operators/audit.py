"""Validate tables against all of their declared constraints."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import create_empty_df, union_all
from shutterhouse.functions.text import as_json
from shutterhouse.schemas.table import Table
from shutterhouse.workspace import materialize_with_metrics

NOT_NULL, UNIQUE, RULE, REFERENCE = KINDS = ("not_null", "unique", "rule", "reference")

_VIOLATION_DDL = "table_name string, checks array<string>, record string"


@dataclass(frozen=True)
class _KeyCheck:
    """A unique or foreign key check. Foreign keys to the same `parent` share a check `number`."""

    number: int
    table: Table
    columns: tuple[str, ...]
    among: str = "true"
    parent: Table | None = None

    @property
    def kind(self) -> str:
        return REFERENCE if self.parent else UNIQUE

    @property
    def slots(self) -> dict[str, str]:
        """Map key columns to type-based slot names, so all checks can share one shuffle."""
        types = [self.table.columns[name] for name in self.columns]
        return {
            name: f"{types[i]}_{types[:i].count(types[i])}"
            for i, name in enumerate(self.columns)
        }

    def entry(self, slots: list[str], weight: int) -> str:
        """Build a SQL struct of the key across all `slots`. `check` is null if the key has nulls."""
        by_slot = {slot: name for name, slot in self.slots.items()}
        values = (
            f"CAST({by_slot.get(s, 'NULL')} AS {s.rpartition('_')[0]}) AS {s}"
            for s in slots
        )
        return f"struct({self._tag}, {', '.join(values)}, {weight} AS holders)"

    def brief_entry(self, weight: int) -> str:
        """Build a SQL struct that encodes the key as one `number`: the id itself, or a hash."""
        key_expr = (
            self.columns[0] if self.is_id else f"xxhash64({', '.join(self.columns)})"
        )
        return f"struct({self._tag}, CAST({key_expr} AS bigint) AS number, {weight} AS holders)"

    @property
    def is_id(self) -> bool:
        return [self.table.columns[name] for name in self.columns] == ["bigint"]

    @property
    def _tag(self) -> str:
        applies = " AND ".join(
            [f"({self.among})", *(f"{c} IS NOT NULL" for c in self.columns)]
        )
        return f"if({applies}, {self.number}, NULL) AS check"


def find_violations(
    tables: Mapping[Table, DataFrame],
    parents: Mapping[Table, DataFrame] | None = None,
    key_only_tables: Collection[Table] = (),
) -> DataFrame:
    """Return each invalid row once, as `table_name`, failed `kinds` and `checks`, and `record`.

    Foreign keys are looked up in `parents`, falling back to `tables`. All rows that share a
    duplicate key are reported. `key_only_tables` are known to satisfy their not-null constraints
    and rules, so only their keys are read.

    One scan of each table's key columns and one aggregation rule out the key checks that pass.
    Only the remaining checks are counted per value, and full rows are only joined to invalid keys,
    so a valid table is scanned but never fully shuffled.
    """
    check_ids = count()
    unique = [
        _KeyCheck(next(check_ids), t, k.columns, k.among)
        for t in tables
        for k in t.unique
    ]
    check_id_by_parent = defaultdict(check_ids.__next__)
    foreign = [
        _KeyCheck(
            check_id_by_parent[key.parent], table, (key.column,), parent=key.parent
        )
        for table in tables
        for key in table.foreign_keys
    ]
    spark, failed = next(iter(tables.values())).sparkSession, []
    bad_keys = create_empty_df(spark, "check int")
    if suspect_checks := _find_suspect_checks(
        [*unique, *foreign], tables, parents or {}
    ):
        bad_keys, failed_ids = materialize_with_metrics(
            _bad_keys(suspect_checks, tables, parents or {}),
            "bad-keys",
            F.collect_set("check"),
        )
        failed = [check for check in suspect_checks if check.number in failed_ids]
    to_scan = {t for t in tables if t not in key_only_tables} | {
        check.table for check in failed
    }
    violation_dfs = [
        _find_violating_rows(
            table, df, [check for check in failed if check.table is table], bad_keys
        )
        for table, df in tables.items()
        if table in to_scan
    ]
    violations = union_all(violation_dfs or [create_empty_df(spark, _VIOLATION_DDL)])
    kinds = F.transform("checks", lambda check: F.substring_index(check, "(", 1))
    return violations.select(
        "table_name", F.array_distinct(kinds).alias("kinds"), "checks", "record"
    )


def _find_suspect_checks(
    checks: list[_KeyCheck],
    tables: Mapping[Table, DataFrame],
    parents: Mapping[Table, DataFrame],
) -> list[_KeyCheck]:
    """Return every failing check, with few false positives.

    Keys are packed into 64-bit bitmaps, so up to 64 adjacent ids are shuffled as one row. A hash
    collision only causes a false positive for a unique key, but it could hide an orphan, so hashed
    foreign key checks are always returned.
    """
    entries = _scan_key_entries(checks, tables, parents, _KeyCheck.brief_entry)
    bits = entries.selectExpr(
        "check",
        "holders",
        "number >> 6 AS word",
        "shiftleft(1L, int(number & 63)) AS bit",
    )
    bitmaps = bits.groupBy("check", "word").agg(
        F.expr("bit_or(bit) AS seen"),
        F.expr("bit_or(bit * holders) AS held"),
        F.expr("sum(holders) AS holders"),
    )
    has_orphans = F.expr("seen <> held")
    has_duplicates = F.expr("holders > bit_count(held)")
    failing = bitmaps.filter(
        F.when(_is_foreign_key_check(checks), has_orphans).otherwise(has_duplicates)
    )
    suspect_ids = {
        check_id for (check_id,) in failing.select("check").distinct().collect()
    }
    return [c for c in checks if c.number in suspect_ids or (c.parent and not c.is_id)]


def _bad_keys(
    checks: list[_KeyCheck],
    tables: Mapping[Table, DataFrame],
    parents: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return duplicated unique key values and foreign key values that have no parent row."""
    slots = sorted({slot for check in checks for slot in check.slots.values()})
    entries = _scan_key_entries(
        checks, tables, parents, lambda check, weight: check.entry(slots, weight)
    )
    key_counts = entries.groupBy("check", *slots).agg(F.sum("holders").alias("holders"))
    row_count = F.col("holders")
    return key_counts.filter(
        F.when(_is_foreign_key_check(checks), row_count == 0).otherwise(row_count > 1)
    )


def _scan_key_entries(
    checks: list[_KeyCheck],
    tables: Mapping[Table, DataFrame],
    parents: Mapping[Table, DataFrame],
    build_entry: Callable[[_KeyCheck, int], str],
) -> DataFrame:
    """Return an entry for every checked key and parent id, scanning each table once."""
    id_checks = {
        c.parent: _KeyCheck(c.number, c.parent, ("id",)) for c in checks if c.parent
    }
    scans = [
        (parents[table], [id_checks[table]]) for table in id_checks if table in parents
    ]
    for table, df in tables.items():
        parent_checks = (
            [id_checks[table]] if table in id_checks and table not in parents else []
        )
        scans.append(
            (df, [check for check in checks if check.table is table] + parent_checks)
        )

    def select_entries(rows: DataFrame, table_checks: list[_KeyCheck]) -> DataFrame:
        structs = ", ".join(
            build_entry(check, int(not check.parent)) for check in table_checks
        )
        return rows.selectExpr(f"inline(array({structs}))")

    return union_all(select_entries(df, keys) for df, keys in scans if keys).filter(
        "check IS NOT NULL"
    )


def _is_foreign_key_check(checks: list[_KeyCheck]) -> Column:
    return F.col("check").isin([check.number for check in checks if check.parent])


def _find_violating_rows(
    table: Table, rows: DataFrame, failed_checks: list[_KeyCheck], bad_keys: DataFrame
) -> DataFrame:
    conditions = [(NOT_NULL, name, f"{name} IS NULL") for name in table.required]
    conditions += [(RULE, name, f"NOT ({rule})") for name, rule in table.rules.items()]
    for i, check in enumerate(failed_checks):
        flag_column = f"_fails_{i}"
        bad_values = bad_keys.filter(f"check = {check.number}").selectExpr(
            *(f"{slot} AS {name}" for name, slot in check.slots.items()),
            f"true AS {flag_column}",
        )
        rows = rows.join(bad_values, list(check.columns), "left")
        conditions.append(
            (check.kind, ", ".join(check.columns), f"{flag_column} AND ({check.among})")
        )
    labels = ", ".join(
        f"if({expr}, '{kind}({detail})', NULL)" for kind, detail, expr in conditions
    )
    return rows.filter(" OR ".join(expr for _, _, expr in conditions)).select(
        F.lit(table.name).alias("table_name"),
        F.expr(f"array_compact(array({labels}))").alias("checks"),
        as_json(*table.columns).alias("record"),
    )
