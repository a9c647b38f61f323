"""Reading sorted partitions key by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def keyed_runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (the last may be shorter) that hold every value of the first column whole."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) < rows:
            continue
        table = pa.Table.from_batches(kept).combine_chunks()
        keys = table[0].to_numpy()
        end = int(np.searchsorted(keys, keys[-1]))
        if end:
            yield table.slice(0, end)
        kept = table.slice(end).to_batches()
    if kept:
        yield pa.Table.from_batches(kept)
