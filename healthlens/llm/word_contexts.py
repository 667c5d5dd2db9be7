"""How likely a word is after the words before it, by logistic context mixing.

Every word has a binary code, and each bit of the code is predicted from the
bits before it together with what came before the word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import xxhash

#: The token that ends a text.  No word holds a line feed.
END = b"\n"
#: Bits of a word's code that are predicted in context.
DEPTH = 12
#: Contexts: the word before, and the kinds of the two words before.
CONTEXTS = 2
SEEN = 8
GATES = SEEN**CONTEXTS
LEVELS = 24 * 8 + 1
KEPT_WORDS = 400_000
#: Few enough for the arrays to stay in a processor's cache.
TOKENS_AT_ONCE = 2_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NODE, _SPREAD = np.uint32(0x85EBCA6B), np.uint32(0x9E3779B1)


@dataclass
class Vocabulary:
    """The codes of the known words, sorted by hash; the last code is the escape,
    which stands for all other words.

    Codes keep the alphabetical order, so words that begin alike share their
    first bits.  A code has about as many bits as the word's share calls for.
    Beyond DEPTH bits `tail` holds the log10 share of the word among the words
    that are still possible.
    """

    hashes: np.ndarray
    times: np.ndarray
    code: np.ndarray
    length: np.ndarray
    tail: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, times: np.ndarray, escape: float) -> Vocabulary:
        """From hashes and counts in alphabetical order of the words."""
        n = np.append(times, escape).astype(float)
        share = n / n.sum()
        bits = np.ceil(-np.log2(share)).astype(np.int64) + 1
        code = np.minimum((np.cumsum(share) - share / 2) * (1 << DEPTH), (1 << DEPTH) - 1).astype(np.int64)
        length = np.minimum(bits, DEPTH)
        ways = np.zeros((1 << DEPTH, 2))
        for depth in range(DEPTH):
            on = length > depth
            node = (1 << depth) | (code[on] >> (DEPTH - depth))
            ways += np.bincount(node * 2 + ((code[on] >> (DEPTH - 1 - depth)) & 1), n[on], 2 << DEPTH).reshape(-1, 2)
        deep = bits > DEPTH
        tail = np.where(deep, np.log10(n / np.maximum(n, np.bincount(code, n * deep, 1 << DEPTH)[code])), 0)
        order = np.append(np.argsort(hashes), len(hashes))
        odds = np.clip(np.log((ways[:, 1] + 1e-3) / (ways[:, 0] + 1e-3)), -12, 12).astype(np.float32)
        return cls(hashes[order[:-1]], times[order[:-1]], code[order], length[order], tail[order], odds)

    def find(self, own: np.ndarray) -> np.ndarray:
        """The place of each hash, or that of the escape."""
        if not len(self.hashes):
            return np.zeros(len(own), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
        return np.where(self.hashes[at] == own, at, len(self.hashes))


class Lexicon:
    """The words that a task has met so far, each looked up once."""

    def __init__(self, vocabulary: Vocabulary, spell: Callable[[list[bytes]], np.ndarray] | None = None):
        self.vocabulary, self.spell = vocabulary, spell
        self.forget()

    def forget(self) -> None:
        self.number: defaultdict = defaultdict()
        self.number.default_factory = self.number.__len__
        self.hashes, self.places, self.spelled = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(tokens of each text, number of each token)."""
        if len(self.number) > KEPT_WORDS:
            self.forget()
        split = [[*text.lower().split(), END] for text in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        number = self.number
        of = np.fromiter((number[w] for words in split for w in words), np.int64, int(lengths.sum()))
        new = list(islice(number, len(self.hashes), None))
        own = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in new), np.uint64, len(new)).view(np.int64)  # as Spark's xxhash64
        self.hashes = np.append(self.hashes, own)
        places = self.vocabulary.find(own)
        self.places = np.append(self.places, places)
        spelled = np.zeros(len(new))
        if self.spell:
            unknown = np.flatnonzero(places == len(self.vocabulary.hashes))
            spelled[unknown] = self.spell([new[i] for i in unknown.tolist()])
        self.spelled = np.append(self.spelled, spelled)
        return lengths, of

    def contexts(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in the vocabulary, hashed contexts [context, token]).  A text
        begins as if two ends came before it."""
        end = self.number[END]
        before = np.append(end, of[:-1])
        earlier = np.where(before == end, end, np.append(end, before[:-1]))
        kind = self.vocabulary.code[self.places]
        near, far = kind[before].astype(np.uint64), kind[earlier].astype(np.uint64)
        four = np.uint64(DEPTH - 8)
        seen = np.stack([self.hashes[before].view(np.uint64), (near >> four << np.uint64(8)) + (far >> four)])
        return self.places[of], ((seen + np.arange(1, CONTEXTS + 1, dtype=np.uint64)[:, None]) * _MIX >> np.uint64(32)).astype(np.uint32)


def _odds_and_seen(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log odds of a 1, how often the context was seen: 0 for never, then one
    more for each fourfold up to SEEN - 1)."""
    a, b = zeros.astype(np.float32), ones.astype(np.float32)
    exponent = np.frexp(a + b)[1]
    return np.log((b + np.float32(0.4)) / (a + np.float32(0.4))), np.minimum((exponent + 1) >> 1, SEEN - 1).astype(np.uint8)


class WordMixer:
    """Mixes the log odds that the contexts and the word counts give for a bit.
    The weights are picked by how often each context was seen.  The mix is then
    refined by what became of equal mixes at the same bits."""

    def __init__(self, vocabulary: Vocabulary, slot_bits: int):
        self.vocabulary, self.slot_bits = vocabulary, slot_bits
        self.ways = np.zeros((CONTEXTS << slot_bits) * 2, np.uint32)  # zeros and ones of each slot in turn
        # At first, what was seen more often weighs more.
        often = np.stack([np.full(GATES, 2), *np.unravel_index(np.arange(GATES), (SEEN,) * CONTEXTS)], axis=1)
        self.weights = (often / often.sum(axis=1, keepdims=True)).astype(np.float32)
        self.slopes = np.zeros((GATES, CONTEXTS + 1))
        self.met = np.zeros(GATES)
        self.refined = np.zeros((256 * LEVELS, 2))

    def bits(self, places: np.ndarray, contexts: np.ndarray) -> tuple:
        """(token, node, bit, slots [context, bit]) of all bits of the tokens."""
        length = self.vocabulary.length[places]
        token = np.repeat(np.arange(len(places)), length)
        depth = np.arange(len(token)) - (np.cumsum(length) - length).take(token)
        code = self.vocabulary.code[places].take(token)
        node = (1 << depth) | (code >> (DEPTH - depth))
        hashed = contexts.take(token, axis=1, mode="clip")
        hashed ^= node.astype(np.uint32) * _NODE
        hashed *= _SPREAD
        hashed >>= np.uint32(32 - self.slot_bits)
        hashed += (np.arange(CONTEXTS, dtype=np.uint32) << np.uint32(self.slot_bits))[:, None]
        return token, node, (code >> (DEPTH - 1 - depth)) & 1, hashed.astype(np.int64)

    def mix(self, odds: np.ndarray, seen: np.ndarray, node: np.ndarray) -> tuple:
        """(mixed log odds of a 1, gates, refinement cells)."""
        gate = seen[0].astype(np.int64)
        for level in seen[1:]:
            gate = gate * SEEN + level.astype(np.int64)
        weights = self.weights.take(gate, axis=0, mode="clip")
        mixed = np.clip(sum(o * weights[:, i] for i, o in enumerate(odds)), -12, 12)
        cell = np.minimum(node, 255) * LEVELS + (mixed * 8 + np.float32(96.5)).astype(np.int64)
        return mixed, gate, cell

    def learn(self, places: np.ndarray, contexts: np.ndarray, rate: float = 0.02) -> None:
        """Reads the tokens in order and counts their bits.  Each stretch is first
        predicted from what came before it, to correct the weights."""
        for at in range(0, len(places), TOKENS_AT_ONCE):
            part = slice(at, at + TOKENS_AT_ONCE)
            _, node, bit, slots = self.bits(places[part], contexts[:, part])
            odds, seen = _odds_and_seen(self.ways.take(slots * 2), self.ways.take(slots * 2 + 1))
            odds = np.concatenate([self.vocabulary.odds.take(node)[None], odds])
            mixed, gate, cell = self.mix(odds, seen, node)
            miss = bit - 1 / (1 + np.exp(-mixed))
            slope = np.stack([np.bincount(gate, miss * o, GATES) for o in odds], axis=1)
            self.slopes += slope * slope
            self.weights += (rate * slope / np.sqrt(self.slopes + 1e-9)).astype(np.float32)
            self.met += np.bincount(gate, minlength=GATES)
            np.add.at(self.refined.reshape(-1), cell * 2 + bit, 1.0)
            np.add.at(self.ways, (slots * 2 + bit).ravel(), np.uint32(1))

    def learned(self) -> tuple[np.ndarray, np.ndarray]:
        """All that was learned as (places, pairs); the pairs of several mixers can be added."""
        weighed = np.stack([self.weights * self.met[:, None], np.repeat(self.met[:, None], CONTEXTS + 1, 1)], axis=2).reshape(-1, 2)
        # Only the slots in use are copied, as most are not.
        ways, others = self.ways.reshape(-1, 2), np.concatenate([weighed, self.refined])
        used, met = np.flatnonzero(ways[:, 0] | ways[:, 1]), np.flatnonzero(others.any(axis=1))
        return np.append(used, len(ways) + met), np.concatenate([ways[used], others[met]])

    def restore(self, places: np.ndarray, pairs: np.ndarray) -> WordMixer:
        """Takes over added-up pairs, and works out what scoring looks up."""
        whole = np.zeros((len(self.ways) // 2 + self.weights.size + len(self.refined), 2))
        whole[places] = pairs
        ways, weighed, self.refined = np.split(whole, [len(self.ways) // 2, len(self.ways) // 2 + self.weights.size])
        weighed = weighed.reshape(GATES, CONTEXTS + 1, 2)
        self.weights = np.where(weighed[..., 1] > 0, weighed[..., 0] / np.maximum(weighed[..., 1], 1), self.weights).astype(np.float32)
        odds, seen = _odds_and_seen(*ways.T)
        self.packed = (odds.view(np.uint32) & ~np.uint32(SEEN - 1)) | seen  # in the last bits of the odds, so that both are one look-up
        p = np.tile(1 / (1 + np.exp(12 - np.arange(LEVELS) / 8)), 256)
        zeros, ones = self.refined.T
        p = np.clip((p + (ones + 20 * p) / (zeros + ones + 20)) / 2, 1e-6, 1 - 1e-6)
        self.outcomes = np.log10(np.stack([1 - p, p], axis=1)).ravel()
        self.ways = self.slopes = self.refined = None
        return self

    def log10(self, places: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """The log10 probability of each token, up to the spelling of unknown words."""
        total = self.vocabulary.tail[places]
        for at in range(0, len(places), TOKENS_AT_ONCE):
            part = slice(at, at + TOKENS_AT_ONCE)
            token, node, bit, slots = self.bits(places[part], contexts[:, part])
            packed = self.packed.take(slots, mode="clip")
            _, _, cell = self.mix([self.vocabulary.odds.take(node), *packed.view(np.float32)], packed & np.uint32(SEEN - 1), node)
            total[part] += np.bincount(token, self.outcomes.take(cell * 2 + bit, mode="clip"), len(places[part]))
        return total
