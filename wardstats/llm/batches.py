"""Arrow batches from rows that a task produces one by one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Rows in a batch.
ROWS = 4096


def batches_of(rows: Iterable[tuple], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of ``ROWS``, with the given column names and types."""
    waiting: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), columns.values())], list(columns))

    for row in rows:
        waiting.append(row)
        if len(waiting) == ROWS:
            yield batch()
            waiting = []
    if waiting:
        yield batch()
