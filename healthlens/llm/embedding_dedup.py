"""Near-duplicate embeddings by binary codes of randomly rotated vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from healthlens.llm.graph import connected_components
from healthlens.session import checkpointed

BUCKET_ROWS = 1000
TILE_ROWS = 2048
MISSED = 0.002
#: Standard deviations of the estimate's error within which a pair is recomputed.
CONFIDENCE = 4.0


@lru_cache(maxsize=4)
def rotations(size: int, bits: int) -> np.ndarray:
    """Random orthogonal matrices, stacked until there are `bits` rows.  The
    first one makes the codes; the signs along all of them make the buckets."""
    draw = np.random.default_rng(size)
    blocks = [np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(max(1, -(-bits // size)))]
    return np.concatenate(blocks)


def bands_for(rows: int, cosine: float) -> tuple[int, int]:
    """(bits of a bucket's key, number of bands): buckets of about BUCKET_ROWS
    rows, and so many bands that a pair at the wanted cosine shares a bucket in
    all but MISSED of cases.  Closer pairs are missed less."""
    bits = max(2, round(math.log2(max(4, rows / BUCKET_ROWS))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(MISSED) / math.log(1 - same)))


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of huge and tiny components finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _encoder(bits: int, bands: int):
    @arrow_udf("keys array<int>, code binary, factor double")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        powers = 1 << np.arange(bits)
        for column in batches:
            out: list = [None] * len(column)
            vectors = column.to_pylist()
            for size in {len(v) for v in vectors}:
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                y = _unit([vectors[i] for i in at]) @ rotations(size, bits * bands).T
                keys = (y[:, : bits * bands] > 0).reshape(len(at), bands, bits) @ powers
                codes = np.packbits(y[:, :size] > 0, axis=1)
                factors = np.abs(y[:, :size]).sum(axis=1) / math.sqrt(size)
                for i, k, c, f in zip(at, keys.tolist(), codes, factors.tolist()):
                    out[i] = {"keys": k, "code": c.tobytes(), "factor": f}
            yield pa.array(out, pa.struct([("keys", pa.list_(pa.int32())), ("code", pa.binary()), ("factor", pa.float64())]))

    return encoded


def _comparer(cosine: float):
    def compared(table: pa.Table) -> pa.Table:
        """Links within one tile pair of a bucket: for each vector its number of
        links that no earlier band has counted, and the first vector of those
        it hangs together with here."""
        table = table.sort_by("node")
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        band, low, high = (table[c][0].as_py() for c in ("band", "low", "high"))
        x = _unit(table["vector"].to_pylist())
        n, size = x.shape
        keys = np.array(table["keys"].to_pylist(), np.int32)
        tile, factor = table["tile"].to_numpy(), table["factor"].to_numpy()
        y = (x @ rotations(size, size)[:size].T).astype(np.float32)
        code = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(n, -1)
        signs = (np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1) / math.sqrt(size)
        doubt = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor**2) / max(1, size - 1)) / factor
        links, root = np.zeros(n, np.int64), np.arange(n)
        for start in range(0, n, 64):
            part = slice(start, start + 64)
            likely = (signs[part] @ y.T) / factor[part, None] >= cosine - doubt[part, None] - 1e-5
            i, j = np.nonzero(likely)
            i += start
            wanted = (i < j) if low == high else (tile[i] == low) & (tile[j] == high)
            i, j = i[wanted], j[wanted]
            close = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
            i, j = i[close], j[close]
            new = ~(keys[i, :band] == keys[j, :band]).any(axis=1)
            np.add.at(links, i[new], copies[j[new]])
            np.add.at(links, j[new], copies[i[new]])
            while len(i):
                a, b = root[i], root[j]
                apart = a != b
                if not apart.any():
                    break
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                root = root[root]
        while (root != root[root]).any():
            root = root[root]
        kept = (links > 0) | (root != np.arange(n))
        return pa.table({"node": node[kept], "near": node[root[kept]], "links": links[kept]})

    return compared


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """One row per vector with its links and its group.

    Two vectors of one length link if their cosine, in double precision, is at
    least `cosine`.  Returns (`id_col`, n_links, component_id): the number of
    other ids linked directly, and the smallest id reachable by links.  Vectors
    that are null, empty or zero or hold null or non-finite components link with
    nothing, and neither do those without an id.

    Equal vectors are one node.  A vector's signs along random rotations give it
    a bucket in each band, and only vectors that share a bucket are compared.
    There, the binary code of one vector and its stored correction factor
    estimate the inner product with the other without bias; pairs whose
    confidence interval reaches the wanted cosine are computed exactly.  Full
    buckets are compared in tiles by many tasks, none of them is cut short, and
    links are counted where they are found instead of being listed.
    """
    vector = F.col(vector_col).cast("array<double>")
    size = F.aggregate(vector, F.lit(0.0), lambda most, v: F.greatest(most, F.abs(v)))
    finite = ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(
        F.col(id_col).alias("id"), vector.alias("vector"), F.coalesce(finite & (size > 0) & F.col(id_col).isNotNull(), F.lit(False)).alias("usable"),
    ).withColumn("class", F.when(F.col("usable"), F.struct(F.xxhash64("vector"), F.hash("vector"))))
    classes = rows.where("usable").groupBy("class").agg(
        F.min("id").alias("node"), F.countDistinct("id").alias("copies"), F.any_value("vector").alias("vector")
    ).transform(checkpointed)
    bits, bands = bands_for(classes.count(), cosine)
    coded = classes.select("node", "copies", "vector", _encoder(bits, bands)(F.col("vector")).alias("c")).select("node", "copies", "vector", "c.*")
    placed = coded.select("*", F.posexplode("keys").alias("band", "bucket")).withColumn("length", F.size("vector"))
    place = ["length", "band", "bucket"]
    tiles = placed.groupBy(place).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    tiled = placed.join(tiles, place).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = tiled.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other", "tiles")
    found = tiled.groupBy(*place, "low", "high").applyInArrow(_comparer(cosine), "node long, near long, links long").transform(checkpointed)
    groups = connected_components(found.select("node", "near"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.select("class", "node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    ).transform(checkpointed)
    return rows.join(named, "class", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
