"""Small helpers for functions that receive text columns as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20


def texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string array as UTF-8; a null is an empty text."""
    for value in column:
        yield value.as_buffer().to_pybytes() if value.is_valid else b""


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about `limit` bytes, so that working
    memory follows the slice and not the Arrow batch.  A longer text is a
    slice of its own."""
    held, size = [], 0
    for text in texts(column):
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
