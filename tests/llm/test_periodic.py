"""Periodic runs against a plain search, on small invented sequences and texts."""

import random

import numpy as np

from courtside.llm import periodic


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            shorter = any(part[k:] == part[: length - k] for k in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_plain_search():
    rng, total = random.Random(11), 0
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(1, 6)):
            unit = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(1, 12))]
            if rng.random() < 0.4:  # a period that itself repeats something shorter
                unit = [0] * rng.randint(1, 9) + [1] * rng.randint(1, 2) + unit[: rng.randint(0, 3)]
            words += (unit * 8)[: rng.randint(1, 7 * len(unit))]
        expected = plain_runs(words)
        total += len(expected)
        assert periodic.find_runs(np.array(words, dtype=np.int64)) == expected, words
    assert total > 3000


def test_very_long_runs():
    words = np.array([0] * 200_000 + [1] + [2, 3, 4] * 50_000, dtype=np.int64)
    assert periodic.find_runs(words) == [(0, 200_000, 1), (200_001, 150_000, 3)]
