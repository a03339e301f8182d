"""Types for defining table schemas and the constraints that file storage cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto


class OnDelete(Enum):
    """The referential action to take when a parent row is deleted."""

    REFUSE = auto()
    CASCADE = auto()
    ORPHAN = auto()


class Default(Enum):
    """Column defaults that are resolved at load time."""

    LOAD_TIME = auto()


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the `id` of a row in `parent`."""

    column: str
    parent: Table
    on_delete: OnDelete = OnDelete.REFUSE


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on `columns`, limited to rows that match the SQL predicate `among`."""

    columns: tuple[str, ...]
    among: str = "true"


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table's name, typed columns and constraints.

    `rules` are named check constraints: SQL predicates that must not be false for any row.
    `partition_by` names the partition column; each partition can be read or overwritten separately.
    """

    name: str
    columns: Mapping[str, str]
    nullable: tuple[str, ...] = ()
    unique: tuple[UniqueKey, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    partition_by: str | None = None

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The non-nullable columns."""
        return [name for name in self.columns if name not in self.nullable]

    @property
    def grain(self) -> tuple[str, ...]:
        """The columns of the first unique key, which define the table's grain."""
        return self.unique[0].columns

    @property
    def id_columns(self) -> list[str]:
        """The id and surrogate key columns, including those that reference other tables."""
        return [
            name
            for name in self.columns
            if name == "id" or name.endswith(("_id", "_key"))
        ]

    def with_ancestors(self) -> set[Table]:
        """Return this table and all tables it references, directly or transitively."""
        return {self}.union(*(key.parent.with_ancestors() for key in self.foreign_keys))


def unique(*columns: str, among: str = "true") -> UniqueKey:
    """Define a unique key."""
    return UniqueKey(columns, among)


PRIMARY_KEY = unique("id")
