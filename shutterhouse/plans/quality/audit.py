"""Audit tables against their declared constraints and persist the violations."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.operators.audit import KINDS, find_violations
from shutterhouse.operators.changes import INSERTED
from shutterhouse.schemas.logs import VIOLATIONS
from shutterhouse.schemas.table import Table
from shutterhouse.sources.store import Store, count_rows
from shutterhouse.workspace import scratch_space

log = logging.getLogger(__name__)


def report_violations(
    store: Store,
    tables: Mapping[Table, DataFrame],
    run_date: date | None = None,
    parent_tables: Mapping[Table, DataFrame] | None = None,
    tables_with_valid_rows: Collection[Table] = (),
) -> DataFrame:
    """Check table constraints and return the violating rows, logging a warning if there are any.

    The rows are appended to the `violations` table, dated `run_date` (today by default).
    """
    violations_table = store[VIOLATIONS]
    found_on = F.lit(run_date) if run_date else F.current_date()
    if not violations_table.is_done():
        with scratch_space(store.spark):
            violations_df = find_violations(
                tables, parent_tables, tables_with_valid_rows
            )
            if violation_count := violations_table.append(
                violations_df.withColumn("found_on", found_on)
            )[INSERTED]:
                log.warning(
                    "%d rows break constraints; see %s",
                    violation_count,
                    violations_table.location,
                )
    return violations_table.read_last_write()


def audit_tables(store: Store, tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Report violations and return checked and failing row counts per table and check type."""
    failure_counts_df = (
        report_violations(store, tables)
        .select("table_name", F.explode("kinds").alias("kind"))
        .groupBy("table_name", "kind")
        .agg(F.count("*").alias("rows_failing"))
    )
    row_counts_df = count_rows(tables, "rows_checked").withColumn(
        "kind", F.explode(F.lit(list(KINDS)))
    )
    return row_counts_df.join(failure_counts_df, ["table_name", "kind"], "left").fillna(
        {"rows_failing": 0}
    )
