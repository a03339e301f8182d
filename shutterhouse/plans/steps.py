"""Write tables in dependency order, skipping already committed tables on restart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from threading import Event

from shutterhouse.errors import LoadStopped
from shutterhouse.frames import run_concurrently
from shutterhouse.schemas.table import Table
from shutterhouse.sources.store import Store
from shutterhouse.workspace import scratch_space

# Maps each table to its write function, in dependency order (parents first).
Steps = Mapping[Table, Callable[[], object]]


def run_steps(
    store: Store, steps: Steps, stop_after: Table | None = None
) -> dict[Table, Counter[str]]:
    """Write each table once its parent tables are committed, and return each commit's row counts.

    Tables that the store's run has already written are skipped, and no step starts after another
    has failed. With `stop_after`, the steps listed after that table are skipped and `LoadStopped`
    is raised.
    """
    tables = list(steps)
    if stop_after in steps:
        run_series(
            [(store, {t: steps[t] for t in tables[: tables.index(stop_after) + 1]})]
        )
        raise LoadStopped(f"Run {store.run} stopped after {stop_after.name}.")
    run_series([(store, steps)])
    return {table: Counter(store[table].last_commit().counts) for table in tables}


def run_series(runs: Sequence[tuple[Store, Steps]]) -> None:
    """Execute successive runs over the same tables, with one concurrent writer per table.

    A parent table may be several runs ahead of its children. This is safe because a named run
    keeps reading the table version it committed.
    """
    if not runs:
        return
    first_store, tables = runs[0]
    done_events_by_run = [{table: Event() for table in tables} for _ in runs]
    failure_event = Event()

    def write_table(table: Table) -> None:
        parents = {fk.parent for fk in table.foreign_keys} & tables.keys()
        try:
            for (store, steps), done_events in zip(runs, done_events_by_run):
                for parent in parents:
                    done_events[parent].wait()
                if not failure_event.is_set() and not store[table].is_done():
                    with scratch_space(store.spark):
                        steps[table]()
                done_events[table].set()
        except BaseException:
            failure_event.set()
            for done_events in done_events_by_run:
                done_events[table].set()
            raise

    run_concurrently(
        first_store.spark, [partial(write_table, table) for table in tables]
    )
