"""Reading the rows of each group in order, without holding a group in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 1000
CHARS_AT_ONCE = 4 << 20


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= ROWS_AT_ONCE or chars >= CHARS_AT_ONCE:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()


def stream_groups(
    df: DataFrame, key: str, order: list[str], columns: list[str], work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType
) -> DataFrame:
    """Passes the `columns` of all rows through `work`, which sees each key's rows
    together and sorted by `order`, one row after the other.

    A group is read by one task, but neither Spark nor `work` need hold it.
    """
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(work(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), target)

    return df.repartition(df[key]).sortWithinPartitions(key, *order).select(*columns).mapInArrow(run, schema)
