"""Schemas for the log and audit tables of imports and warehouse loads."""

from __future__ import annotations

from shutterhouse.schemas.table import Table

# One row per completed delivery and operational table.
DELIVERY_LOG = Table(
    "delivery_log",
    {
        "delivery_date": "date",
        "table_name": "string",
        "rows_inserted": "bigint",
        "rows_after": "bigint",
    },
)

# One row per completed warehouse run and table.
LOAD_LOG = Table(
    "load_log",
    {
        "run_date": "date",
        "table_name": "string",
        "rows_inserted": "bigint",
        "rows_changed": "bigint",
        "rows_after": "bigint",
    },
)

# One row per record that failed an audit; `record` holds its values as JSON.
VIOLATIONS = Table(
    "violations",
    {
        "table_name": "string",
        "kinds": "array<string>",
        "checks": "array<string>",
        "record": "string",
        "found_on": "date",
    },
    partition_by="found_on",
)

# One row per record that is missing required values.
MISSING_VALUES = Table(
    "missing_values",
    {"table_name": "string", "missing_columns": "array<string>", "record": "string"},
)
