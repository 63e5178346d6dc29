"""Arrow batches cut to the size that a task can work on at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batch: pa.RecordBatch, text_col: str, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of an Arrow batch with about ``size`` bytes of text each.

    What a task makes of a part (words, numbers, labels) then stays small, however many
    long texts the batch holds.  A text is never cut, so a longer one is a part of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes, dtype=np.int64) - sizes // 2) // size)) + 1
    for first, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(first, end - first)
