"""Test passages inside training documents, found by Wu-Manber search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from healthlens.llm.text import free_name, slices
from healthlens.session import checkpointed

WINDOW_WORDS = 10
#: Lower-cases A-Z; every ASCII character but letters and digits ends a word.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
RESULT = "n_words long, n_hit long, runs array<struct<first:int,last:int>>, item_ids array<string>"
RESULT_TYPE = f"struct<{RESULT.replace(' long', ':long').replace(' array', ':array')}>"
ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("item_ids", pa.list_(pa.string())),
])
#: Test texts searched for in one pass; more of them are searched in further passes.
PASS_BYTES = 32 << 20


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def windows(text: bytes, size: int) -> set[bytes]:
    """The runs of `size` words of a text, each with a space around every word;
    a shorter text is one run, and one without words has none."""
    words = words_of(text)
    return {b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))} if words else set()


@dataclass
class PatternGroup:
    """Search tables of patterns that are at least `least` bytes long.

    A block is the last `block` bytes of a pattern's first `least` bytes.
    `shift` tells by a block's hash how far the search may move on without
    passing the end of such a prefix, and `buckets` holds, by the same hash,
    the patterns whose prefix ends in that block.
    """

    least: int
    block: int
    bits: int
    shift: np.ndarray
    buckets: dict[int, list[bytes]]

    @classmethod
    def build(cls, patterns: list[bytes]) -> PatternGroup:
        least = min(map(len, patterns))
        block = min(8, least)
        bits = min(22, max(12, math.ceil(math.log2(len(patterns) * least)) + 3))
        shift = np.full(1 << bits, least - block + 1, np.int32)
        buckets: dict[int, list[bytes]] = {}
        heads = np.frombuffer(b"".join(p[:least] for p in patterns), np.uint8).reshape(len(patterns), least)
        for at in range(least - block + 1):
            hashes = _hash(_load(np.ascontiguousarray(heads[:, at : at + block]), block), bits)
            np.minimum.at(shift, hashes, least - block - at)
        for pattern, h in zip(patterns, hashes.tolist()):
            buckets.setdefault(h, []).append(pattern)
        return cls(least, block, bits, shift, buckets)

    def find(self, text: bytes, lanes: int = 8192) -> Iterator[tuple[int, bytes]]:
        """(position, pattern) of every occurrence.  The text is searched from
        many starting points at once; each moves on by its own shifts."""
        last = len(text) - self.least
        if last < 0:
            return
        data = np.frombuffer(text + bytes(8), np.uint8)
        at64 = np.ndarray(len(text), "<u8", data, strides=(1,))
        mask = np.uint64((1 << 8 * self.block) - 1)
        step = max(256, -(-(last + 1) // lanes))
        position = np.arange(0, last + 1, step)
        stop = np.minimum(position + step, last + 1)
        while len(position):
            hashes = _hash(at64[position + (self.least - self.block)] & mask, self.bits)
            move = self.shift[hashes]
            for i in np.flatnonzero(move == 0).tolist():
                where = int(position[i])
                for pattern in self.buckets[int(hashes[i])]:
                    if text.startswith(pattern, where):
                        yield where, pattern
            position = position + np.maximum(move, 1)
            going = position < stop
            position, stop = position[going], stop[going]


def _load(blocks: np.ndarray, width: int) -> np.ndarray:
    padded = np.zeros((len(blocks), 8), np.uint8)
    padded[:, :width] = blocks
    return padded.view("<u8")[:, 0]


def _hash(blocks: np.ndarray, bits: int) -> np.ndarray:
    return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def pattern_groups(patterns: list[bytes]) -> list[PatternGroup]:
    """Search tables by length, as one short pattern makes all shifts short."""
    by_size: dict[int, list[bytes]] = {}
    for p in sorted(patterns):
        by_size.setdefault(min(5, len(p).bit_length()), []).append(p)
    return [PatternGroup.build(group) for group in by_size.values()]


def search(
    texts: list[bytes], earlier: list[dict | None], groups: list[PatternGroup], owners: dict[bytes, list[str]]
) -> Iterator[dict]:
    """What each text shares with the patterns, joined to what an earlier pass found."""
    split = [words_of(t) for t in texts]
    lines = [b" " + b" ".join(w) + b" " for w in split]
    # A line feed is in no pattern, so no occurrence spans two texts.
    joined = b"\n".join(lines)
    starts = np.cumsum([0, *(len(x) + 1 for x in lines)])
    cover = np.zeros(len(joined) + 1, np.int32)
    found: dict[int, set[str]] = {}
    for group in groups:
        for where, pattern in group.find(joined):
            cover[where] += 1
            cover[where + len(pattern) - 1] -= 1
            found.setdefault(int(np.searchsorted(starts, where, "right")) - 1, set()).update(owners[pattern])
    inside = np.cumsum(cover) > 0
    for i, words in enumerate(split):
        before = earlier[i] or {"runs": [], "item_ids": []}
        hit = np.zeros(len(words) + 2, bool)
        if i in found:
            # One space stands before every word, and one after the last.
            spaces = np.frombuffer(lines[i], np.uint8) == 32
            hit[1:-1] = inside[starts[i] : starts[i] + len(spaces)][spaces][: len(words)]
        for run in before["runs"]:
            hit[run["first"] + 1 : run["last"] + 2] = True
        edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
        yield {
            "n_words": len(words),
            "n_hit": int(hit.sum()),
            "runs": [{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])],
            "item_ids": sorted(found.get(i, set()).union(before["item_ids"])),
        }


def _searcher(spark, items: DataFrame, window_words: int):
    """A function of (text, earlier result) that searches for all windows of `items`."""
    owners: dict[bytes, set[str]] = {}
    for item in items.toLocalIterator():
        for window in windows(item["text"].encode(), window_words):
            owners.setdefault(window, set()).update([item["id"]] if item["id"] is not None else [])
    tables = spark.sparkContext.broadcast((pattern_groups(list(owners)), owners))

    @arrow_udf(RESULT)
    def searched(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        groups, named = tables.value
        for column, earlier in batches:
            rows, done = [], 0
            for part in slices(column):
                rows += search(part, earlier[done : done + len(part)].to_pylist(), groups, named)
                done += len(part)
            yield pa.array(rows, ARROW_RESULT)

    return searched


def find_test_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Adds to each document what it shares with a benchmark's texts.

    The new columns, which replace columns of the same names, are n_words,
    n_hit (words inside an occurrence of any run of `window_words` words of an
    item), runs (first and last word of each stretch of such words, from 0) and
    item_ids (the items with an occurrence, as sorted strings).  A-Z match in
    either case; punctuation and white space separate words.  A null or empty
    text has no words.  Items without words match nothing, and an item without
    an id marks words but is not listed.

    Search tables of about `pass_bytes` of test text go to all executors.  A
    larger benchmark is dealt into several passes over the documents, each of
    which adds to the last one's result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    items = items.where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    found = free_name(docs, "found")
    marked = docs.withColumn(found, F.lit(None).cast(RESULT_TYPE))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i)
        marked = marked.withColumn(found, _searcher(spark, part, window_words)(F.col(text_col), F.col(found)))
        if i + 1 < passes:
            marked = marked.transform(checkpointed)  # one pass's tables in memory at a time
    return marked.withColumns({c: F.col(found)[c] for c in ("n_words", "n_hit", "runs", "item_ids")}).drop(found)
