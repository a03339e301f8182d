"""Half-open spans within texts, stored as one Arrow list per text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shutterhouse.llm.arrays import list_array, counts_to_run_ids

SPANS_DDL = "array<struct<start: int, end: int>>"


class Spans(NamedTuple):
    """Sorted, disjoint spans, each with the row index of its text."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def covered(self, row_count: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.rows, self.ends - self.starts, row_count).astype(
            np.int64
        )

    def to_arrow(self, row_count: int) -> pa.ListArray:
        """Return one list of spans per text."""
        bounds = [pa.array(self.starts, pa.int32()), pa.array(self.ends, pa.int32())]
        records = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return list_array(np.bincount(self.rows, minlength=row_count), records)


def merge_spans(span_lists: pa.ListArray) -> Spans:
    """Merge each text's overlapping or adjacent spans. A null list is treated as empty."""
    records = span_lists.flatten()
    rows = counts_to_run_ids(span_lists.value_lengths().fill_null(0).to_numpy())
    starts = np.sort(rows << 32 | records.field("start").to_numpy())
    ends = np.sort(rows << 32 | records.field("end").to_numpy())
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return Spans(
        rows[is_start],
        starts[is_start] & 0xFFFFFFFF,
        ends[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )
