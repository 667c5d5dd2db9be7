"""Periodic runs in texts: stretches of words that repeat with a fixed period.

For each period q, pairs of words q apart are tried on a grid that no long run
can miss.  How far two places of a text agree (their common extension) is
answered by sorting only the suffixes that start at places of a difference
cover: from any two places a few words lead to two places of the cover, whose
agreement is a range minimum over the sorted suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from healthlens.llm.text import slices

#: Between any two of these places there is every distance, modulo MODULUS.
COVER = (0, 1, 2, 5, 8)
MODULUS = 16
GRID_AT_ONCE = 1 << 20
NO_RUNS = np.zeros((4, 0), np.int64)


def _names(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers, which follow the keys' order."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64).ravel()


class Extensions:
    """Answers how many words agree from two places of a text on.

    `words` are numbers; no two places may agree up to the end, as when each text
    ends with a number of its own.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.zeros(2 * MODULUS, words.dtype)])
        place = np.arange(MODULUS)
        covered = np.isin((place[:, None] + place) % MODULUS, COVER)
        #: Words from places with these remainders to the next two of the cover.
        self.ahead = np.argmax(covered[:, None] & covered[None], axis=2)
        self.number = np.searchsorted(COVER, place)
        samples = np.flatnonzero(np.isin(np.arange(len(words)) % MODULUS, COVER))
        blocks = np.ascontiguousarray(self.words[samples[:, None] + place])
        ranks = [_names(blocks.view(np.dtype((np.void, blocks.itemsize * MODULUS))).ravel())]
        step = len(COVER)
        while len(samples) and ranks[-1].max() + 1 < len(samples):
            after = np.concatenate([ranks[-1][step:], np.full(min(step, len(samples)), -1)])
            ranks.append(_names(ranks[-1] * (len(samples) + 1) + after + 1))
            step *= 2
        self.rank = ranks[-1]
        self.minima = self._range_minima(samples, ranks)

    def _range_minima(self, samples: np.ndarray, ranks: list[np.ndarray]) -> list[np.ndarray]:
        """The agreement of neighbours in the sorted suffixes, and its minima over
        2, 4, 8 and so on of them."""
        order = np.argsort(self.rank)
        a, b = order[:-1], order[1:]
        blocks = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            x, y = a + blocks * len(COVER), b + blocks * len(COVER)
            inside = np.maximum(x, y) < len(samples)
            x, y = np.where(inside, x, 0), np.where(inside, y, 0)
            blocks += (inside & (ranks[level][x] == ranks[level][y])).astype(np.int64) << level
        done = blocks * MODULUS
        minima = [done + self._compared(samples[a] + done, samples[b] + done, np.full(len(a), MODULUS))]
        while len(minima[-1]) > 1 << (len(minima) - 1):
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return minima

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next `most` words agree, found word by word."""
        same = np.zeros(len(i), np.int64)
        left = np.flatnonzero(most > 0)
        while len(left):
            left = left[self.words[i[left] + same[left]] == self.words[j[left] + same[left]]]
            same[left] += 1
            left = left[same[left] < most[left]]
        return same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from `i` and `j` on, which differ pairwise."""
        ahead = self.ahead[i % MODULUS, j % MODULUS]
        same = self._compared(i, j, ahead)
        on = np.flatnonzero(same == ahead)
        x, y = i[on] + ahead[on], j[on] + ahead[on]
        x, y = (self.rank[p // MODULUS * len(COVER) + self.number[p % MODULUS]] for p in (x, y))
        first, count = np.minimum(x, y), np.abs(x - y)
        level = np.frexp(count)[1] - 1
        for k in np.unique(level):
            at = level == k
            table = self.minima[k]
            same[on[at]] += np.minimum(table[first[at]], table[first[at] + count[at] - (1 << k)])
        return same


def _grid(starts: np.ndarray, lengths: np.ndarray, shortest: int, repeats: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, place, period, step) of the pairs to try, in portions.

    Words that agree with those one period on make up a stretch of at least two
    steps in every run, so the pair at one of its first places agrees for a step.
    """
    most = np.where(lengths >= shortest, lengths // repeats, 0)
    text = np.repeat(np.arange(len(starts)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = np.maximum((shortest - period) // 2, period * (repeats - 1) // 2)
    count = -(-(lengths[text] - period) // step)
    ends = np.cumsum(count)
    begin = 0
    while begin < len(text):
        before = ends[begin] - count[begin]
        end = max(begin + 1, int(np.searchsorted(ends, before + GRID_AT_ONCE, "right")))
        n = count[begin:end]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        t, p, s = (np.repeat(a[begin:end], n) for a in (text, period, step))
        yield t, starts[t] + number * s, p, s
        begin = end


def find_runs(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """All runs as rows text, start, length, period, sorted.

    `words` holds texts of numbers, each followed by a number of its own.
    """
    tried = []
    for text, place, period, step in _grid(starts, lengths, shortest, repeats):
        # Few pairs agree for even a few words, and most texts have none.
        left = np.arange(len(place))
        for k in range(int(min(MODULUS, step.min()))):
            left = left[words[place[left] + k] == words[place[left] + period[left] + k]]
        tried.append(np.stack([text[left], place[left], period[left], step[left]]))
    text, place, period, step = np.concatenate(tried, axis=1) if tried else NO_RUNS
    if not len(text):
        return NO_RUNS
    # Only the texts that may hold runs are sorted.
    kept = np.unique(text)
    sizes = lengths[kept] + 1
    begins = np.cumsum(sizes) - sizes
    parts = np.concatenate([words[s : s + n] for s, n in zip(starts[kept], sizes)])
    agree = Extensions(parts)
    moved = np.searchsorted(kept, text)
    place = place - starts[text] + begins[moved]
    same = agree(place, place + period)
    long = same >= step
    moved, place, period = moved[long], place[long], period[long]
    end = place + same[long] + period
    # One place per period and end suffices to look for the start.
    _, one = np.unique(np.stack([period, end]), axis=1, return_index=True)
    moved, place, period, end = moved[one], place[one], period[one], end[one]
    low, high = begins[moved].copy(), place.copy()
    while (low < high).any():
        middle = (low + high) // 2
        reaches = agree(middle, middle + period) >= place - middle
        low, high = np.where(reaches, low, middle + 1), np.where(reaches, middle, high)
    length = end - low
    long = length >= np.maximum(shortest, repeats * period)
    found = np.stack([kept[moved], low - begins[moved], length, period])[:, long]
    # A stretch also repeats with the multiples of its period; the smallest counts.
    found = found[:, np.lexsort(found[[3, 2, 1, 0]])]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:3, 1:] != found[:3, :-1]).any(axis=0)
    found = found[:, new]
    return found[:, np.lexsort(found[[3, 1, 0]])]


def _collapsed(split: list[list[bytes]], runs: np.ndarray) -> list[bytes]:
    """Each text's words joined by one space, without the repetitions."""
    texts = [b" ".join(words) if words else b"" for words in split]
    for text in np.unique(runs[0]):
        words = split[text]
        change = np.zeros(len(words) + 1, np.int64)
        _, start, length, period = runs[:, runs[0] == text]
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        texts[text] = b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)])
    return texts


def word_runs(text: Column, shortest: int = 24, repeats: int = 3) -> Column:
    """The periodic runs of each whole text: a struct of n_words, runs and collapsed.

    Words end at ASCII white space and are numbered from 0.  A run (start, length,
    period) is a longest stretch of words in which words one period apart are
    equal, the period being its smallest; it has at least `shortest` words and
    `repeats` periods (3 or more).  Runs are sorted by start, then period, and may overlap.
    `collapsed` has the words joined by single spaces, without those that a run
    repeats after its first period.  A null text counts as empty, and an empty one has no
    words and no runs.
    """

    @arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            sizes, counts, runs, collapsed = [], [], [], []
            for part in slices(column):
                split = [t.split() for t in part]
                known: dict[bytes, int] = {}
                numbers: list[int] = []
                for i, words in enumerate(split):
                    numbers += [known.setdefault(w, len(known)) for w in words]
                    numbers.append(-1 - i)
                lengths = np.fromiter(map(len, split), np.int64, len(split))
                starts = np.cumsum(lengths + 1) - lengths - 1
                part_runs = find_runs(np.array(numbers, np.int32), starts, lengths, shortest, repeats)
                sizes.append(lengths)
                counts.append(np.bincount(part_runs[0], minlength=len(split)))
                runs.append(part_runs[1:])
                collapsed += _collapsed(split, part_runs)
            start, length, period = np.concatenate(runs, axis=1) if runs else NO_RUNS[1:]
            offsets = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
            listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"]))
            n_words = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
            yield pa.StructArray.from_arrays([n_words, listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    return found(text)
