"""Groups by shingle similarity against all pairs, on small invented texts."""

import itertools
import random

import numpy as np
import pytest

from courtside.llm import similar_sets


def edited(text: str, changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
    return " ".join(words)


def shingles(text, length):
    words = (text or "").translate({u: u + 32 for u in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


def test_sketches_bound_the_difference():
    rng = np.random.default_rng(5)
    for size in (3, 30, 300):
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        other = np.unique(np.concatenate((one[size // 5 :], rng.integers(0, 2**63, size // 7 + 1).astype(np.uint64))))
        differing = len(np.setxor1d(one, other))
        bits = np.bitwise_xor(similar_sets.bit_sketch(one), similar_sets.bit_sketch(other))
        assert sum(int(b).bit_count() if b >= 0 else (int(b) + 2**64).bit_count() for b in bits) <= differing
        keys = [similar_sets.block_keys(s, 9, 80)[0] for s in (one, other)]
        assert (keys[0] != keys[1]).sum() <= differing
