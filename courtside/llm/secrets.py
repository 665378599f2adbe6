"""Secret scans: credentials by their shape, and strings too random to be words.

Three patterns find assigned credentials, cloud access keys and hexadecimal digests. Beside them, a
window slides over each long unbroken string and keeps the counts of its characters up to date; where
the Shannon entropy of some window is that of random characters and its letters do not follow each other
as in words, the string is reported as ``entropy``. Of a string that other findings cover in part, the rest is judged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import map_rows

#: Kinds in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8

#: Letters and digits that run on from a key; one or two, as in ``0x``, tell nothing.
RUN_ON = re.compile(r"(?:[A-Za-z0-9]{3,})?")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: What a random window reaches, by the characters that it is made of: bits per character, and oddness of its letter
#: pairs. The bits are those that all but about one in 200 random strings have. Short names between marks are odder than
#: unbroken words, and numbers may have a unit or an exponent.
CLASS_LIMITS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.8, 8),
    (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.2, 4),
    (re.compile(r"[A-Za-z0-9]+"), 3.5, 2),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.5, 10),
)
#: Random looking, but public.
IDENTIFIER = re.compile(r"(?<![0-9a-f])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-f])", re.IGNORECASE)

#: Pairs of letters that words and names are mostly made of: each first letter with those that follow it.
FOLLOWERS = {
    "a": "bcdgilmnprstuvy", "b": "acelorsu", "c": "adehiklortu", "d": "adeiosu", "e": "acdefgilmnopqrstuvxz",
    "f": "aefgiloru", "g": "aehirs", "h": "aeiot", "i": "abcdefgjlmnoprstvz", "j": "ak", "k": "els",
    "l": "adeilmostuy", "m": "aeimnopu", "n": "acdefgikostuv", "o": "bcdilmnoprstuvw", "p": "aefilopqrtuy", "q": "ru",
    "r": "adegimnorstuy", "s": "acehiopstu", "t": "acehiorstuyz", "u": "abeilmnprstvx", "v": "aeiw", "w": "ahiox",
    "x": "pty", "y": "ptz", "z": "eu",
}
#: How much each pair tells against words, near its log-likelihood. Marks, numbers and a capital after a small
#: letter stand between words, so they tell nothing.
ODDNESS = {
    a + b: -2 if b.lower() in FOLLOWERS.get(a.lower(), "") else 3
    for a, b in product("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", repeat=2)
    if not (a.isdigit() and b.isdigit() or a.islower() and b.isupper())
}

_TERMS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]


def entropies(string: str, window: int = WINDOW) -> Iterator[float]:
    """Shannon entropy, in bits a character, of each window of the string.

    Moving the window by one character changes two counts, so a string costs one step for each character.
    """
    counts: dict[str, int] = {}
    total = 0.0
    for at, new in enumerate(string):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _TERMS[n + 1] - _TERMS[n]
        if at >= window:
            old = string[at - window]
            n = counts[old]
            counts[old] = n - 1
            total += _TERMS[n - 1] - _TERMS[n]
        if at >= window - 1:
            yield math.log2(window) - total / window


def highest_entropy(string: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy of any window of the string; 0 for a string that is shorter than a window."""
    return max(entropies(string, window), default=0.0)


def is_random(string: str) -> bool:
    """Whether some window of a candidate string, public identifiers left out, is random and not made of words."""
    for part in IDENTIFIER.split(string):
        oddness = sum(ODDNESS.get(part[k : k + 2], 0) for k in range(WINDOW - 2))
        for start, entropy in enumerate(entropies(part)):
            end = start + WINDOW
            oddness += ODDNESS.get(part[end - 2 : end], 0) - (ODDNESS.get(part[start - 1 : start + 1], 0) if start else 0)
            if oddness > 0:
                window = part[start : start + WINDOW]
                bits, least = next(limits for pattern, *limits in CLASS_LIMITS if pattern.fullmatch(window))
                if entropy >= bits and oddness >= least:
                    return True
    return False


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding by start, then kind; positions in code points, end exclusive."""
    text = text or ""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    covered = sorted((start, end, kind) for kind, start, end in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        over = []
        while at + len(over) < len(covered) and covered[at + len(over)][0] < m.end():
            over.append(covered[at + len(over)])
        if not over:
            if is_random(m[0]):
                found.append(("entropy", *m.span()))
        else:
            found += [("entropy", start, end) for start, end in _rest(text, m.span(), over)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _rest(text: str, span: tuple[int, int], covered: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """What an unbroken string holds beside its findings: random parts, and letters and digits that run on from a key."""
    start, before = span[0], ""
    for low, high, kind in [*covered, (span[1], span[1], "")]:
        if low > start:
            part = text[start:low]
            if is_random(part):
                yield start, low
            else:
                ahead = RUN_ON.match(part).end() if before in ("access", "hex") else 0
                behind = RUN_ON.match(part[::-1]).end() if kind in ("access", "hex") else 0
                if ahead:
                    yield start, start + ahead
                if behind and ahead < len(part):
                    yield low - behind, low
        if high >= start:
            start, before = high, kind


def secret_spans(docs: DataFrame) -> DataFrame:
    """Return (doc_id, findings): an array of (kind, start, end) for each document, empty without any."""

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            found = [
                [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)]
                for text in batch.column("text").to_pylist()
            ]
            return {"doc_id": batch.column("doc_id"), "findings": found}

        return run

    schema = "doc_id long, findings array<struct<kind: string, start: long, end: long>>"
    return map_rows(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), start, schema)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each run of overlapping findings replaced by a mark; NULL stays NULL."""
    if text is None:
        return None
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn("text", redacted("text"))
