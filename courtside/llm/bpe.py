"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

The encoder treats the new words of a batch together. It keeps, for every pair of neighbouring tokens, the
places where the pair stands, and a heap of the merge ranks that occur. It takes the lowest rank, merges
the pair everywhere at once and updates the lists of the pairs beside each merge. The pieces that this gives
are kept for the next texts of the task, since words repeat.
"""

from __future__ import annotations

import heapq
import itertools
import json
import re
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from courtside.llm.text import map_rows

#: Splits text into contractions, words, numbers, marks and white space, each with the space before it.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space that does not lead into a word.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Pieces remembered in a task before the memory starts anew. Longer ones are not remembered.
MAX_REMEMBERED = 300_000
REMEMBERED_LENGTH = 64
#: Stand in the working array between pieces, and where a token went into the one before it.
END, GONE = 2**20 - 1, 2**20 - 2


@cache
def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, to the byte.

    Printable Latin-1 characters stand for themselves, the others for the letters from U+0100 on.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(other)}


class Vocabulary:
    """Merges, token bytes and special tokens of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        keys = np.array([left << 20 | right for left, right, _ in self.merges])
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.token_bytes |= {i: content.encode() for content, i in self.special.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens, -1 for pairs that never merge."""
        keys = left << 20 | right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.by_key[found], -1)


class Encoder:
    """Encodes texts to token ids packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text; none for NULL and empty texts."""
        known = self.known
        if len(known) > MAX_REMEMBERED:
            known.clear()
        parts = [self._parts(text or "") for text in texts]
        unknown = set().union(*parts).difference(known)
        new = {part: self._pieces(part) for part in sorted(unknown)}
        fresh = list({piece for pieces in new.values() for piece in pieces if piece not in known})
        known.update(zip(fresh, self._merged(fresh)))
        for part, pieces in new.items():
            if part not in known:
                known[part] = b"".join([known[p] for p in pieces])
        encoded = [b"".join([known[p] for p in some]) for some in parts]
        for piece in (*new, *fresh):
            if len(piece) > REMEMBERED_LENGTH:
                known.pop(piece, None)
        return encoded

    def _parts(self, text: str) -> list[str]:
        """Cut a text before each space that a word follows, where pieces always end; odd spacing is cut piece by piece."""
        if "\0" in text or LOOSE_SPACE.search(text) or (self.special and self.special.search(text)):
            return self._pieces(text)
        return text.replace(" ", "\0 ").split("\0")

    def _pieces(self, text: str) -> list[str]:
        special = self.vocabulary.special
        if not self.special or not self.special.search(text):
            return PIECES.findall(text)
        sections = self.special.split(text)
        return [p for section in sections for p in ([section] if section in special else PIECES.findall(section))]

    def _merged(self, pieces: list[str]) -> list[bytes]:
        """Merge all pieces together, one rank after the other."""
        if not pieces:
            return []
        vocabulary = self.vocabulary
        special = vocabulary.special
        parts = [b"\0" if p in special else p.encode() for p in pieces]
        lengths = np.array([len(p) for p in parts])
        ends = np.cumsum(lengths + 1)  # an END stands before the first piece and after each
        tokens = np.full(ends[-1] + 1, END, dtype=np.int64)
        inside = np.ones(len(tokens), dtype=bool)
        inside[0] = inside[ends] = False
        tokens[inside] = vocabulary.byte_ids[np.frombuffer(b"".join(parts), dtype=np.uint8)]
        for at, piece in enumerate(pieces):
            if piece in special:
                tokens[ends[at] - 1] = special[piece]
        after = np.arange(1, len(tokens) + 1)
        before = np.arange(-1, len(tokens) - 1)
        places: dict[int, list[np.ndarray]] = {}  # by rank of the pair: where its left token stands
        active: list[int] = []

        def note(at: np.ndarray) -> None:
            ranks = vocabulary.ranks(tokens[at], tokens[after[at]])
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, start, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(at)]):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[start:end])

        note(np.arange(len(tokens) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = vocabulary.merges[rank]
            lists = places.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            at = at[(tokens[at] == left) & (tokens[after[at]] == right)]  # others went into earlier merges
            if left == right:
                at = _apart(np.sort(at), after)
            if not len(at):
                continue
            taken = after[at]
            following = after[taken]
            tokens[at], tokens[taken] = merged, GONE
            after[at], before[following] = following, at
            note(np.concatenate((before[at], at)))
        left_over = tokens[tokens != GONE]
        packed = left_over[left_over != END].astype("<u4").tobytes()
        cuts = 4 * (np.flatnonzero(left_over == END) - np.arange(len(pieces) + 1))
        return [packed[a:b] for a, b in itertools.pairwise(cuts.tolist())]


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping places of a pair of equal tokens, keep every second one from the left."""
    kept, free = [], -1
    for place, beside in zip(at.tolist(), after[at].tolist()):
        if place != free:
            kept.append(place)
            free = beside
    return np.array(kept, dtype=np.int64)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder for each Python worker, so that the words of earlier tasks stay known."""
    return Encoder(Vocabulary(definition))


def _shared(frame: DataFrame, tokenizer_path: str):
    """Send the tokenizer file's text, a few MB, from the driver to all executors."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return (doc_id, tokens): ids of each whole text, packed as little-endian unsigned 32-bit numbers.

    A NULL text counts as empty and has no tokens. Strings of special tokens become those tokens.
    """
    definition = _shared(docs, tokenizer_path)

    def start():
        encoder = _encoder(definition.value)
        return lambda batch: {"doc_id": batch.column("doc_id"), "tokens": encoder.encode(batch.column("text").to_pylist())}

    return map_rows(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), start, "doc_id long, tokens binary")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the encoded rows with their text again: (doc_id, tokens, text)."""
    definition = _shared(encoded, tokenizer_path)

    def start():
        token_bytes = _encoder(definition.value).vocabulary.token_bytes

        def text_of(tokens: bytes) -> str:
            return b"".join([token_bytes[i] for i in memoryview(tokens).cast("I")]).decode("utf-8", "replace")

        def run(batch: pa.RecordBatch) -> dict:
            packed = batch.column("tokens").to_pylist()
            return {"doc_id": batch.column("doc_id"), "tokens": packed, "text": [text_of(t) for t in packed]}

        return run

    return map_rows(encoded.select("doc_id", "tokens"), start, "doc_id long, tokens binary, text string")
