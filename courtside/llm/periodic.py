"""Passages that repeat the same words over and over: maximal runs of a word period, found and collapsed.

A run is a stretch of words with smallest period q (words q apart are the same), at least ``MIN_REPEATS`` periods and
``MIN_WORDS`` words long, that no neighbouring word extends. Runs are found by internal pattern matching:

1. ``SuffixOrder`` sorts the suffixes of a batch of texts by prefix doubling, which gives each aligned (dyadic) block of
   2, 4, 8, ... words the interval of suffixes that begin with the same words.
2. A run of period q holds such a block of about q words whose next occurrence, q words later, is in the run too. A wavelet
   tree over the suffix array finds the block's occurrences in that neighbouring window (range successor).
3. One or two occurrences give their distances as candidate periods. More than two form an arithmetic progression: the
   block itself repeats a shorter period, and the distance between the ends of the two stretches of that shorter period
   is the only candidate.
4. Each candidate is extended word by word to its full length and checked.

Words carry the number of their text, so nothing matches across texts, and a batch is searched at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtside.llm.text import map_rows

MIN_REPEATS = 4
MIN_WORDS = 6
#: Words remembered by a task with their numbers before the memory starts anew.
MAX_REMEMBERED = 300_000


class WordNumbers(dict):
    """A number for each word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


class WaveletTree:
    """Counts and finds the values of any interval of an array, many intervals at once."""

    def __init__(self, values: np.ndarray, limit: int) -> None:
        """All values lie below ``limit``."""
        self.levels = []
        for bit in reversed(range(limit.bit_length())):
            ones = (values >> bit) & 1 == 1
            zeros_before = np.concatenate(([0], np.cumsum(~ones)))
            self.levels.append((bit, zeros_before))
            values = np.concatenate((values[~ones], values[ones]))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest value of at least ``least`` in each interval [low, high), or ``none``."""
        smaller = np.zeros_like(low)
        left, right = low, high
        for bit, zeros_before in self.levels:
            left_0, right_0, zeros = zeros_before[left], zeros_before[right], zeros_before[-1]
            up = (least >> bit) & 1 == 1
            smaller += np.where(up, right_0 - left_0, 0)
            left, right = np.where(up, zeros + left - left_0, left_0), np.where(up, zeros + right - right_0, right_0)
        found = smaller < high - low
        left, right, value = np.where(found, low, 0), np.where(found, high, 0), np.zeros_like(low)
        for bit, zeros_before in self.levels:
            left_0, right_0, zeros = zeros_before[left], zeros_before[right], zeros_before[-1]
            up = smaller >= right_0 - left_0
            smaller = np.where(up, smaller - (right_0 - left_0), smaller)
            value += np.where(up, 1 << bit, 0)
            left, right = np.where(up, zeros + left - left_0, left_0), np.where(up, zeros + right - right_0, right_0)
        return np.where(found, value, none)


class SuffixOrder:
    """The suffix array of a word sequence, and the intervals of its aligned blocks that occur more than once."""

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        self.suffixes = np.argsort(words, kind="stable")
        self.first = np.empty(n, dtype=np.int64)  # by position: where the suffixes with the same beginning start
        self.count = np.empty(n, dtype=np.int64)  # and how many they are
        self.blocks: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []  # block length, positions, intervals
        self.repeated = np.empty(0, dtype=np.int64)  # places in the suffix array whose first two words recur
        places = self._group(np.arange(n), words[self.suffixes])
        length = 1
        while len(places):
            at = self.suffixes[places]
            following = np.where(at + length < n, self.first[np.minimum(at + length, n - 1)], -1)
            order = np.lexsort((following, self.first[at]))
            self.suffixes[places] = at[order]
            places = self._group(places, self.first[at[order]] * (n + 1) + following[order] + 1)
            length *= 2
            if length == 2:
                self.repeated = places
            aligned = self.suffixes[places]
            aligned = np.sort(aligned[aligned % length == 0])
            self.blocks.append((length, aligned, self.first[aligned], self.first[aligned] + self.count[aligned]))

    def _group(self, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Note the groups of equal neighbouring keys at these places; return the places in groups of two or more."""
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, dtype=np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        at = self.suffixes[places]
        self.first[at] = np.repeat(places[starts], sizes)
        self.count[at] = np.repeat(sizes, sizes)
        return places[np.repeat(sizes, sizes) > 1]


class Stretches:
    """Longest stretches in which words a given distance apart are the same; the last one of each distance is remembered."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.last: dict[int, tuple[int, int]] = {}

    def around(self, at: int, distance: int) -> tuple[int, int]:
        """(start, end) of the stretch of this period that holds the word ``at`` and the one ``distance`` after it."""
        start, end = self.last.get(distance, (0, 0))
        if not start <= at < end - distance:
            start, end = self._reach(at, distance, -1), self._reach(at, distance, 1) + distance
            self.last[distance] = start, end
        return start, end

    def _reach(self, at: int, distance: int, step: int) -> int:
        words, size, last = self.words, 32, len(self.words) - distance
        while 0 < at if step < 0 else at < last:
            low, high = (max(0, at - size), at) if step < 0 else (at, min(last, at + size))
            other = np.flatnonzero(words[low:high] != words[low + distance : high + distance])
            if len(other):
                return low + int(other[-1]) + 1 if step < 0 else low + int(other[0])
            at, size = (low if step < 0 else high), 4 * size
        return at


def _has_shorter_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of two periods or more also repeats a part of its period."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if np.array_equal(words[start : start + period], words[start + part : start + part + period]):
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of word numbers, by start and period."""
    n = len(words)
    if n < MIN_WORDS:
        return []
    order = SuffixOrder(words)
    if not len(order.repeated):
        return []
    # Only suffixes whose first two words recur can be in an interval.
    tree = WaveletTree(order.suffixes[order.repeated], n)
    stretches, found = Stretches(words), set()
    for length, at, low, high in order.blocks:
        # A run of period q and 4 q words holds an aligned block of up to (3 q + 1) / 2 words and its next occurrence.
        shortest, longest = -(-(2 * length - 1) // 3), -(-(4 * length - 1) // 3) - 1
        low, high = np.searchsorted(order.repeated, low), np.searchsorted(order.repeated, high)
        occurrences = []
        least, last = at + shortest, at + longest
        for _ in range(3):
            following = tree.successor(low, high, np.minimum(least, n), n)
            hit = following <= np.minimum(last, n - 1)
            at, low, high, last = at[hit], low[hit], high[hit], last[hit]
            occurrences = [o[hit] for o in occurrences] + [following[hit]]
            if len(occurrences) < 3:
                for position, occurrence in zip(at.tolist(), occurrences[-1].tolist()):
                    _note_run(stretches, position, occurrence - position, found)
            least = following[hit] + 1
        for position, one, two in zip(at.tolist(), occurrences[0].tolist(), occurrences[1].tolist()):
            own, other = stretches.around(position, two - one)[1], stretches.around(one, two - one)[1]
            if other > own:
                _note_run(stretches, position, other - own, found)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _note_run(stretches: Stretches, at: int, period: int, found: set[tuple[int, int, int]]) -> None:
    words = stretches.words
    if at + period >= len(words) or words[at] != words[at + period]:
        return
    start, end = stretches.around(at, period)
    run = start, end - start, period
    if run not in found and run[1] >= max(MIN_WORDS, MIN_REPEATS * period) and not _has_shorter_period(words, start, period):
        found.add(run)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Return (doc_id, runs, text): the runs of each whole text, and the words outside them and in their first periods.

    ``runs`` holds (start, length, period) in words from 0, by start and period. Words are joined by one space. A NULL text,
    or one without words, has no runs and becomes an empty one.
    """

    def start():
        numbers = WordNumbers()

        def run(batch: pa.RecordBatch) -> dict:
            if len(numbers) > MAX_REMEMBERED:
                numbers.clear()
            texts = [(text or b"").split() for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(words) for words in texts])
            known = np.fromiter((numbers[word] for words in texts for word in words), dtype=np.int64, count=ends[-1])
            owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
            runs: list[list[dict]] = [[] for _ in texts]
            for first, length, period in find_runs(known + owner * (len(numbers) + 1)):
                text = int(owner[first])
                runs[text].append({"start": first - int(ends[text]) + len(texts[text]), "length": length, "period": period})
            kept = [_outside(words, some) if some else words for words, some in zip(texts, runs)]
            return {"doc_id": batch.column("doc_id"), "runs": runs, "text": [b" ".join(words).decode() for words in kept]}

        return run

    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS BINARY) AS text")
    return map_rows(texts, start, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def _outside(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """The words that no run holds after its first period."""
    dropped = np.zeros(len(words), dtype=bool)
    for run in runs:
        dropped[run["start"] + run["period"] : run["start"] + run["length"]] = True
    return [word for word, gone in zip(words, dropped.tolist()) if not gone]
