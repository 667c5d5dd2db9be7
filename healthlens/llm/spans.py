"""Spans of regular expressions in text columns, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def running(values: Column, combine: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """The running results of `combine` over an array of ints, such as its
    running totals.

    Appending to an array copies it, so the array is taken in blocks, whose
    results are then continued by those of the blocks before.
    """

    def step(total: Column, out: Column) -> Column:
        return F.struct(total.alias("total"), out.alias("out"))

    first = F.lit(start)
    ints = F.array().cast("array<int>")
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))),
        lambda b: F.aggregate(
            F.slice(values, b * BLOCK + 1, F.lit(BLOCK)),
            step(first, ints),
            lambda acc, v: step(combine(acc["total"], v), F.concat(acc["out"], F.array(combine(acc["total"], v)))),
        ),
    )
    joined = F.aggregate(
        blocks,
        step(first, F.array().cast("array<array<int>>")),
        lambda acc, block: step(
            combine(acc["total"], block["total"]),
            F.concat(acc["out"], F.array(F.transform(block["out"], lambda v: combine(acc["total"], v)))),
        ),
    )
    return F.flatten(joined["out"])


def located(text: Column, pattern: str, hits: Column) -> Column:
    """Array of (start, end, hit) for `hits`, all matches of `pattern` in `text`.

    Positions count code points and `end` is exclusive.  They are running totals
    of the lengths of the matches and of the texts between them.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda t: F.char_length(t))
    lengths = F.transform(hits, lambda t: F.char_length(t))
    ends = running(F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), lengths, lambda g, n: g + n), lambda a, b: a + b)
    found = F.zip_with(ends, hits, lambda end, hit: F.struct((end - F.char_length(hit)).alias("start"), end.alias("end"), hit.alias("hit")))
    nothing = F.array().cast("array<struct<start:int,end:int,hit:string>>")
    return F.when(F.size(hits) > 0, found).otherwise(nothing)
