"""Cutting Arrow arrays by size, so that long texts do not add up in one call."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def byte_slices(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut an array of strings or binaries into runs of about ``limit`` bytes, one value at least."""
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(values), 0).to_pylist()):
        if size and size + n > limit:
            yield values[start:i]
            start, size = i, 0
        size += n
    yield values[start:]
