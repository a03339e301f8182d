"""Parquet tables with atomic writes.

Spark cannot overwrite a directory that the same job reads, and a failed overwrite loses the old
rows. Every write therefore goes to a new directory, and a small commit record then lists the
directories that make up the table:

    <root>/<table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/<table>/_commits/<number>.json

Readers only see committed directories. This module never deletes data; `unused_folders` lists what
a retention job may remove. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shutterhouse.errors import ConstraintError, SchemaMismatchError
from shutterhouse.frames import (
    create_empty_df,
    run_concurrently,
    create_local_df,
    union_all,
)
from shutterhouse.operators.changes import (
    INSERTED,
    KEPT,
    load_metrics,
    with_action,
    filter_changed_rows,
)
from shutterhouse.schemas.table import Table
from shutterhouse.sources.journal import Folder, Journal
from shutterhouse.workspace import new_scratch_path

log = logging.getLogger(__name__)

PartitionValue = int | bool | date


@dataclass(frozen=True)
class Commit:
    """One version of a table: its directories, the run that wrote it and that run's metrics.

    `highest` holds the high-water mark (the greatest value ever stored) of each id column, and
    `rows` is the table's total row count.
    """

    number: int
    schema: str
    run: str | None = None
    folders: list[str] = field(default_factory=list)
    counts: dict[str, int] = field(default_factory=dict)
    highest: dict[str, int] = field(default_factory=dict)
    rows: int = 0


class StoredTable:
    """A stored table with a fixed schema. Writes return row counts per `action`."""

    def __init__(
        self, spark: SparkSession, root: str, table: Table, run: str | None
    ) -> None:
        self.table = table
        self.location = f"{root}/{table.name}"
        self._spark = spark
        self._run = run
        self._commits = Journal(spark, f"{self.location}/_commits")
        self._written_by_run: Commit | None = None

    def last_commit(self) -> Commit:
        """Return this run's commit if any, else the latest. Its number is 0 if none exists."""
        if self._written_by_run:
            return self._written_by_run
        commit_number = len(self._commits)
        commit = (
            Commit(**self._commits.record(commit_number))
            if commit_number
            else Commit(0, self.table.ddl)
        )
        if commit.schema != self.table.ddl:
            raise SchemaMismatchError(
                f"{self.location} holds ({commit.schema}), not ({self.table.ddl})."
            )
        if commit.folders and not commit.rows:
            # Earlier versions of this library did not record the row count.
            return replace(commit, rows=self._read(commit.folders).count())
        return commit

    def history(self) -> list[Commit]:
        """Return all commits of the table, oldest first."""
        return [Commit(**record) for record in self._commits.records()]

    def is_done(self) -> bool:
        """Return whether the store's run has already written this table."""
        return self._run is not None and self.last_commit().run == self._run

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.last_commit().number:
            self._commits.append(asdict(Commit(1, self.table.ddl)), after=0)

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later writes."""
        return self._read(self.last_commit().folders)

    def read_slices(self, partition_values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        partitions = _format_partition_values(partition_values)
        folders = self.last_commit().folders
        return self._read(
            [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given directories of the current or an earlier commit."""
        return self._read(sorted(folders))

    def read_last_write(self) -> DataFrame:
        """Return only the rows that the last commit wrote."""
        commit = self.last_commit()
        prefix = _write_prefix(commit.number)
        return self._read(
            [folder for folder in commit.folders if folder.startswith(prefix)]
        )

    def read_writes_after(self, predicate: Callable[[Commit], bool]) -> DataFrame:
        """Return the current rows written after the last commit that matches `predicate`."""
        commit = self.last_commit()
        commit_number = commit.number
        while commit_number and not predicate(
            Commit(**self._commits.record(commit_number))
        ):
            commit_number -= 1
        return self._read(
            [name for name in commit.folders if name > _write_prefix(commit_number + 1)]
        )

    def reserve_ids(self, max_id: int) -> None:
        """Reserve ids up to and including `max_id`, so new rows avoid ids in use elsewhere."""
        base_commit = self.last_commit()
        if max_id > self.highest():
            id_watermarks = base_commit.highest | {"id": max_id}
            commit = replace(
                base_commit,
                number=base_commit.number + 1,
                run=None,
                counts={},
                highest=id_watermarks,
            )
            self._commits.append(asdict(commit), after=base_commit.number)

    def highest(self, column: str = "id") -> int:
        """Return an id column's high-water mark, or 0, without scanning the data."""
        return self.last_commit().highest.get(column, 0)

    def append(self, rows: DataFrame) -> Counter[str]:
        """Append rows to the table. For a merge result, only the inserted rows are written."""
        base_commit = self.last_commit()
        return self._write(
            filter_changed_rows(with_action(rows, INSERTED)),
            base_commit,
            base_commit.folders,
            base_commit.rows,
        )

    def replace(self, rows: DataFrame) -> Counter[str]:
        """Overwrite the whole table with `rows`."""
        return self._write(rows, self.last_commit(), [], 0)

    def replace_slices(
        self,
        rows: DataFrame,
        partition_values: Iterable[PartitionValue],
        metrics: Sequence[Column] = (),
    ) -> Counter[str]:
        """Drop the given partitions and append `rows`, which may be empty.

        `metrics` are additional named counts to compute over the written rows.
        """
        base_commit = self.last_commit()
        partitions = _format_partition_values(partition_values)
        retained_folders = [
            folder
            for folder in base_commit.folders
            if _parse_partition_value(folder) not in partitions
        ]
        dropped_folders = [
            folder
            for folder in base_commit.folders
            if _parse_partition_value(folder) in partitions
        ]
        retained_row_count = (
            base_commit.rows
            - (self._read(dropped_folders).count() if dropped_folders else 0)
            if retained_folders
            else 0
        )
        return self._write(
            rows, base_commit, retained_folders, retained_row_count, metrics
        )

    def compact(self) -> None:
        """Compact small files from repeated appends into well-sized ones. Call between runs."""
        partition_columns = [self.table.partition_by] if self.table.partition_by else []
        self.replace(
            with_action(self.read().hint("rebalance", *partition_columns), KEPT)
        )

    def unused_folders(self) -> list[str]:
        """List fully replaced or uncommitted write directories, excluding writes in progress."""
        commit = self.last_commit()
        referenced_writes = {folder.split("/")[0] for folder in commit.folders}
        return [
            f"{self.location}/{name}"
            for name in Folder(self._spark, self.location).names()
            if _write_prefix(0) < name < _write_prefix(commit.number + 1)
            and name not in referenced_writes
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self.table.ddl)
        reader = self._spark.read.schema(f"{self.table.ddl}, write string")
        paths = [f"{self.location}/{folder}" for folder in folders]
        return (
            reader.option("basePath", self.location)
            .parquet(*paths)
            .select(*self.table.columns)
        )

    def _write(
        self,
        rows: DataFrame,
        base_commit: Commit,
        retained_folders: list[str],
        retained_row_count: int,
        metrics: Sequence[Column] = (),
    ) -> Counter[str]:
        table = self.table
        commit_number = base_commit.number + 1
        write_folder = _write_prefix(commit_number) + uuid.uuid4().hex
        stats = self._write_files(rows, write_folder, metrics)
        id_watermarks = {
            column: max(
                stats.pop(f"max_{column}") or 0, base_commit.highest.get(column, 0)
            )
            for column in table.id_columns
        }
        if incomplete_count := stats.pop("incomplete"):
            raise ConstraintError(
                f"{incomplete_count} rows of {table.name} lack a required value."
            )

        folders = retained_folders + (
            self._folders_of(write_folder) if stats["written"] else []
        )
        total_row_count = retained_row_count + stats["written"]
        commit = Commit(
            commit_number,
            table.ddl,
            self._run,
            folders,
            stats,
            id_watermarks,
            total_row_count,
        )
        self._commits.append(asdict(commit), after=base_commit.number)
        if self._run is not None:
            self._written_by_run = commit
        summary = ", ".join(f"{count} {metric}" for metric, count in stats.items())
        log.info(
            "%s (%s): %s", table.name, self._run or f"commit {commit_number}", summary
        )
        return Counter(stats)

    def _write_files(
        self, rows: DataFrame, write_folder: str, metrics: Sequence[Column]
    ) -> dict[str, int]:
        """Write rows to a new directory and return the metrics observed during the write.

        Metrics are collected in the write stage, where Spark counts a retried task only once.
        """
        table, observation = self.table, Observation()
        missing_value_sql = (
            " OR ".join(f"{column} IS NULL" for column in table.required) or "false"
        )
        rule_violation_sql = (
            " OR ".join(f"NOT ({rule})" for rule in table.rules.values()) or "false"
        )
        observed_df = with_action(rows, INSERTED).observe(
            observation,
            F.expr("count(*) AS written"),
            F.expr(f"count_if({missing_value_sql}) AS incomplete"),
            F.expr(f"count_if({rule_violation_sql}) AS breaking_rules"),
            *(F.expr(f"max({column}) AS max_{column}") for column in table.id_columns),
            *load_metrics(),
            *metrics,
        )
        typed_df = observed_df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in table.columns.items()
            )
        )
        typed_df.write.parquet(
            f"{self.location}/{write_folder}", partitionBy=table.partition_by
        )
        return dict(observation.get)

    def _folders_of(self, write_folder: str) -> list[str]:
        if not self.table.partition_by:
            return [write_folder]
        names = Folder(self._spark, f"{self.location}/{write_folder}").names()
        return [
            f"{write_folder}/{name}"
            for name in names
            if name.startswith(self.table.partition_by)
        ]


class Store:
    """A collection of stored tables under one root directory.

    Commits are tagged with the `run` name, if set, so a job restarted under the same name can
    detect which tables it has already written.
    """

    def __init__(self, spark: SparkSession, root: str, run: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = run
        self._opened: dict[Table, StoredTable] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Store:
        """Open an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def __getitem__(self, table: Table) -> StoredTable:
        if table not in self._opened:
            self._opened[table] = StoredTable(self.spark, self.root, table, self.run)
        return self._opened[table]

    def for_run(self, run: str) -> Store:
        """Return a store at the same root that tags its commits with `run`."""
        return Store(self.spark, self.root, run)

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written."""
        return self[table].read()

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Return a DataFrame for each of the given tables."""
        return {table: self.read(table) for table in tables}

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently, each in a separate commit."""
        run_concurrently(
            self.spark,
            [partial(self[table].replace, df) for table, df in tables.items()],
        )


def count_rows(tables: Mapping[Table, DataFrame], alias: str) -> DataFrame:
    """Count rows per `table_name` in a single job, including empty tables."""
    tagged_dfs = [
        df.selectExpr(f"'{table.name}' AS table_name", "1 AS row")
        for table, df in tables.items()
    ]
    zero_counts = [(table.name, 0) for table in tables]
    zero_counts_df = create_local_df(
        tagged_dfs[0].sparkSession, zero_counts, "table_name string, row int"
    )
    return (
        union_all([zero_counts_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("row").alias(alias))
    )


def _write_prefix(commit_number: int) -> str:
    return f"write={commit_number:010d}-"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _format_partition_values(values: Iterable[PartitionValue]) -> set[str]:
    return {str(value).lower() for value in values}
