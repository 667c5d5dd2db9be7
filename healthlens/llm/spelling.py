"""How likely a word's spelling is, by logistic mixing of predictors over its bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes of the word so far that each predictor sees.
ORDERS = (1, 2, 3, 4, 5)
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
GATES = 4 * (len(ORDERS) + 1)
LEVELS = 33
BYTES_AT_ONCE = 100_000
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_bits(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bits of the words and of the space that ends each, by pieces of the
    joined words: (word number of each byte, bits [bytes, 8], slots [predictor,
    bytes, 8]).  A slot hashes a predictor's context and the byte's bits so far."""
    flat = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(flat)) - starts[word]
    contexts = []
    for i, order in enumerate(ORDERS):
        seen = np.zeros(len(flat), np.uint64)
        for back in range(1, order + 1):
            earlier = np.zeros(len(flat), np.uint64)
            earlier[back:] = _BYTE[flat[: max(0, len(flat) - back)]]
            seen = (seen + np.where(place >= back, earlier, np.uint64(back))) * np.uint64(0x100000001B3)
        contexts.append((seen ^ np.uint64(i * 7919 + 1)) * _MIX)
    shifts = np.arange(8)
    for at in range(0, len(flat), BYTES_AT_ONCE):
        part = slice(at, at + BYTES_AT_ONCE)
        byte = flat[part].astype(np.int64)[:, None]
        nodes = ((byte | 256) >> (8 - shifts)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        slots = np.stack([(((c[part, None] ^ nodes) * _MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + i * SLOTS for i, c in enumerate(contexts)])
        yield word[part], (byte >> (7 - shifts)) & 1, slots


def _odds(ones: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log odds of a 1; none for a context that is not known."""
    return np.log((ones + 0.02) / (times - ones + 0.02)).astype(np.float32)


def _seen(times: np.ndarray) -> np.ndarray:
    """0 for an unknown context, then 1 to 4 by how often it was seen."""
    return sum((times > least).astype(np.uint8) for least in (0, 1.5, 3.5, 15.5))


@dataclass
class ContextMixer:
    """Mixes the predictors' log odds by weights that a gate picks: how many
    contexts are known, and how often the longest of them was seen.  The mix is
    then refined by what became of equal mixes at the same bits."""

    ones: np.ndarray
    times: np.ndarray

    def __post_init__(self):
        self.weights = np.full((GATES, len(ORDERS)), 0.3, np.float32)
        self.slopes = np.zeros((GATES, len(ORDERS)))
        self.refined_ones = np.zeros(256 * LEVELS)
        self.refined_times = np.zeros(256 * LEVELS)

        # What scoring looks up, worked out once for each slot.
        self.odds, self.seen = _odds(self.ones, self.times), _seen(self.times)

    def predict(self, odds: np.ndarray, seen: np.ndarray, nodes: np.ndarray) -> tuple:
        """(probability of a 1, gates, refinement cells)."""
        depth = (seen > 0).sum(axis=0)
        longest = np.take_along_axis(seen, np.maximum(0, depth - 1)[None], axis=0)[0]
        gate = np.minimum(depth * 4 + np.maximum(longest, 1) - 1, GATES - 1)
        mixed = np.zeros(gate.shape, np.float32)
        for i in range(len(ORDERS)):
            mixed += self.weights[:, i][gate] * odds[i]
        mixed = np.clip(mixed, -12, 12)
        cell = nodes * LEVELS + np.rint((mixed + 12) * ((LEVELS - 1) / 24)).astype(np.int64)
        return 1 / (1 + np.exp(-mixed)), gate, cell

    def refine(self, p: np.ndarray, cell: np.ndarray) -> np.ndarray:
        return np.clip((p + (self.refined_ones[cell] + 20 * p) / (self.refined_times[cell] + 20)) / 2, 1e-6, 1 - 1e-6)

    def learn(self, words: list[bytes], rate: float = 0.05, batch: int = 100) -> None:
        """One pass over the words, with an update after each few.  A word's own
        occurrence is taken out of the counts first, so rare words are met as
        new ones will be."""
        for at in range(0, len(words), batch):
            for _, bits, slots in word_bits(words[at : at + batch]):
                times = np.maximum(0, self.times[slots] - 1)
                ones = np.clip(self.ones[slots] - bits, 0, times)
                odds = _odds(ones, times)
                p, gate, cell = self.predict(odds, _seen(times), _nodes(bits))
                miss = bits - p
                for i in range(len(ORDERS)):
                    slope = np.bincount(gate.ravel(), (miss * odds[i]).ravel(), GATES)
                    self.slopes[:, i] += slope * slope
                    self.weights[:, i] += (rate * slope / np.sqrt(self.slopes[:, i] + 1e-9)).astype(np.float32)
                self.refined_times += np.bincount(cell.ravel(), minlength=len(self.refined_times))
                self.refined_ones += np.bincount(cell.ravel(), bits.ravel(), len(self.refined_ones))

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of each word with the space that ends it."""
        total = np.zeros(len(words))
        for word, bits, slots in word_bits(words) if words else ():
            p, _, cell = self.predict(self.odds[slots], self.seen[slots], _nodes(bits))
            p = self.refine(p, cell)
            total += np.bincount(word, np.log10(np.where(bits == 1, p, 1 - p)).sum(axis=1), len(words))
        return total


def _nodes(bits: np.ndarray) -> np.ndarray:
    """For each bit, 1 followed by the bits before it in its byte."""
    nodes = np.ones(bits.shape, np.int64)
    for i in range(1, 8):
        nodes[:, i] = nodes[:, i - 1] * 2 + bits[:, i - 1]
    return nodes
