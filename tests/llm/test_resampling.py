"""Importance resampling against a plain version, on small invented texts."""

import hashlib
import math
import re
import zlib

import pytest

from courtside.llm import resampling


def plain_features(text, longest):
    lower = (text or "").translate({u: u + 32 for u in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % resampling.BUCKETS for r in runs]


def test_long_strings_are_not_remembered():
    words = resampling.FeatureWords()
    assert words.split([b"short " + b"x" * 5000 + b"-Y", None]) == [["short", "x" * 5000, "y"], []]
    assert set(words.known) == {b"short"}
