"""Helpers for processing a task's Arrow record batches row by row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa

_BATCH_ROWS = 256


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting small slices at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Invert :func:`batches_to_rows`, dropping keys that are not in ``schema``."""
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)
