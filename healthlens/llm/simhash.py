"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from healthlens.llm.graph import connected_components
from healthlens.llm.text import texts
from healthlens.session import checkpointed

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z is lower-cased; words end at ASCII white space; shingles count as often
    as they occur.  A text with fewer words is one shingle, and one without
    words has the fingerprint 0.  A bit is set when it is set in more than half
    of the shingles' XXH64 values.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(spans), HASHES_AT_ONCE):
        part = spans[i : i + HASHES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[s:e], HASH_SEED) for s, e in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(spans), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a long; a null text counts as empty."""

    @arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([fingerprint(t, shingle_words) for t in texts(column)], pa.int64())

    return fingerprints(text)


def near_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most `max_bits` bits.

    The 64 bits are cut into so few segments that one of them differs by one
    bit at most.  Every segment is indexed as it is, and looked up both as it is
    and with each of its set bits deleted: of two segments that differ in one
    bit, one becomes the other by that deletion.  The join is an equality on
    (segment, value), and the whole fingerprints are compared in it.
    """
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    fp = F.col("fingerprint")

    def piece(lo, hi):
        return F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) if hi - lo < 64 else fp

    cuts = [(i, piece(lo, hi), hi - lo) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    index = distinct.select(
        fp.alias("other"), F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), v.alias("value")) for i, v, _ in cuts])).alias("k")
    ).select("other", "k.*")
    variants = []
    for i, value, width in cuts:
        # XOR of a bit that is not set would set it: those repeat the segment and are dropped below.
        deleted = [F.when(value.bitwiseAND(F.lit(1 << b if b < 63 else -(1 << 63))) != 0,
                          F.struct(F.lit(i).alias("segment"), value.bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))).alias("value")))
                   for b in range(width)]
        variants += [F.struct(F.lit(i).alias("segment"), value.alias("value")), *deleted]
    looked_up = distinct.select("fingerprint", F.explode(F.array_compact(F.array(*variants))).alias("k")).select("fingerprint", "k.*")
    near = F.bit_count(fp.bitwiseXOR(F.col("other"))) <= max_bits
    return looked_up.join(index, ["segment", "value"]).where((fp != F.col("other")) & near).select("fingerprint", "other")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document with its fingerprint and near-duplicate group.

    Returns (`id_col`, fingerprint long, component_id), where component_id is
    the smallest id that can be reached over fingerprints at most `max_bits`
    bits apart.  Documents with one fingerprint are one node of that graph, so
    many copies cost no more than one.  Empty texts share the fingerprint 0.
    Repeated rows stay repeated; a null id belongs to its group but never
    names it, so a group of null ids alone has a null component_id.
    """
    prints = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")).transform(checkpointed)
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).transform(checkpointed)
    groups = connected_components(near_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    member = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component").select("fingerprint", "component_id").transform(checkpointed)
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
