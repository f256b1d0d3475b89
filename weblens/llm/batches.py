"""Arrow batches in Python functions."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def small(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as texts take several times their size
    once they are Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
