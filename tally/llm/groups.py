"""Whole groups out of a stream of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of whole groups, about ``rows`` rows each, from batches sorted by ``keys``."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        key = np.stack([table[k].to_numpy() for k in keys])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
        begin = 0
        while len(cuts) and cuts[-1] - begin >= rows:
            end = int(cuts[np.searchsorted(cuts, begin + rows)])
            yield table.slice(begin, end - begin)
            begin = end
        held, size = table.slice(begin).to_batches(), table.num_rows - begin
    if size:
        yield pa.Table.from_batches(held).combine_chunks()
