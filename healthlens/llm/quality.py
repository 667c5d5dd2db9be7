"""Document quality by hashed word n-grams and logistic regression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from healthlens.llm.text import texts

#: A word, or a run of punctuation, which tells junk from prose as well as words do.
TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")
BUCKET_BITS = 18
TRAINING_ROWS = 8000
SHORT = 60


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of a text's word 1- and 2-grams.

    Weights are the square roots of the n-grams' shares, so long texts weigh no
    more than others.  Each text is taken as `SHORT` n-grams longer than it is:
    the few words of a short one then say little against the constant, which is
    bucket 0 and all that an empty text has.  All pairs of a word with itself
    are one 2-gram, as any word may be repeated without end.
    """
    tokens = TOKEN.findall(text.lower())
    if not tokens:
        return np.zeros(1, np.int64), np.ones(1)
    known: dict[bytes, int] = {t: xxhash.xxh64_intdigest(t) for t in set(tokens)}
    one = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (one[1:] >> np.uint64(7))
    two[one[:-1] == one[1:]] = 1
    grams = np.concatenate([one, two]) * np.uint64(0xD6E8FEB86659FD93)
    buckets, times = np.unique((grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), return_counts=True)
    return np.append(buckets + 1, 0), np.append(np.sqrt(times / (len(grams) + SHORT)), 1.0)


@dataclass
class FollowTheLeader:
    """Logistic regression fitted by follow-the-regularised-leader updates:
    each weight has its own step size, and small ones stay exactly zero."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    size: int = (1 << BUCKET_BITS) + 1

    def __post_init__(self):
        self.z, self.n = np.zeros(self.size), np.zeros(self.size)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    max_rows: int = TRAINING_ROWS, updates: int = 24_000,
) -> np.ndarray:
    """Weights of the quality model, learned from labelled documents.

    Of the labelled ids about `max_rows` at most are taken, by their hash, so
    the same ids serve every time.  Only their features come to the driver, where
    the model passes over them until it has made about `updates` updates.
    Ids or labels that are null and ids with contradicting labels teach
    nothing.  Without any labels all texts score 0.5.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"), F.max(label_col).alias("most"))
    known = known.where("id is not null and label = most and label in (0, 1)").select("id", F.col("label").cast("int").alias("label"))
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < int(1e6 * max_rows / total))
    taken = F.broadcast(known.limit(max_rows))  # at most max_rows small rows

    @arrow_udf("at array<int>, x array<float>")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows = [features(t) for t in texts(column)]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())), pa.array([r[1].astype(np.float32) for r in rows], pa.list_(pa.float32()))],
                names=["at", "x"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(taken, "id").limit(max_rows)
    rows = rows.select("id", "label", extracted("text").alias("f")).select("id", "label", "f.*").toArrow()
    order = np.argsort([xxhash.xxh64_intdigest(str(i)) for i in rows["id"].to_pylist()], kind="stable").tolist()
    label = rows["label"].to_pylist()
    at, x = rows["at"].combine_chunks(), rows["x"].combine_chunks()
    model = FollowTheLeader()
    for _ in range(min(40, -(-updates // max(1, len(order))))):
        for i in order:
            model.learn(at[i].values.to_numpy(), x[i].values.to_numpy(), label[i])
    return model.weights()


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability that each whole text is of good quality, as a sparse dot
    product of its n-grams with the model's non-zero weights.  A null text
    counts as empty and gets the constant's score."""
    kept = np.flatnonzero(weights).astype(np.int32)
    values = weights[kept].astype(np.float32)

    @arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        full = np.zeros((1 << BUCKET_BITS) + 1)
        full[kept] = values
        for column in batches:
            sums = np.array([full[at] @ x for at, x in map(features, texts(column))], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return scored(text)
