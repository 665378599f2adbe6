"""Removal of passages that an earlier document already holds, by suffix automata.

A window is ``WINDOW`` consecutive words. Every word inside a window that also stands in a document with a
smaller doc_id is removed. Comparing all documents with all automata would cost the square of their number,
so each text only meets the automata of texts that share something with it:

1. ``anchors``: in each window, the run of ``RUN`` words with the smallest hash. Equal windows have equal anchors.
2. An anchor that several documents hold belongs to the smallest doc_id among them. The windows that such an
   anchor stands for are cut out, and sent to the anchor's owner.
3. ``match_pieces``: the owner's stretches become a suffix automaton. The other documents' stretches stream
   through it, which gives the longest match ending at each word, and so the windows that the owner holds.
4. Windows that the owner lacks may still repeat among the others. Few are left, mostly at the edges of
   passages and around edits; they are compared by hash.

An owner whose text is repeated very often is served in parts: each part has its own copy of the automaton
and a bounded share of the stretches. No part is larger than one document and ``ANCHORS_A_PART`` anchors.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import map_rows

WINDOW = 50
RUN = 16
ANCHORS_A_PART = 4_000
#: Words of the owner in one automaton; longer texts are searched in blocks.
WORDS_AN_AUTOMATON = 100_000

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8: runs of characters other than ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def anchors_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and hash of each anchor of a text; none if it is shorter than a window.

    An anchor stands for the consecutive windows in which it has the smallest hash.
    """
    if len(words) < WINDOW:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.array([digest(w) for w in words], dtype=np.uint64)
    # A run's hash is a polynomial in its words' hashes modulo 2**64, a difference of two running sums.
    ups = np.cumprod(np.full(len(words), _BASE, dtype=np.uint64))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes * ups, dtype=np.uint64)))
    runs = (sums[RUN:] - sums[:-RUN]) * np.cumprod(np.full(len(words) - RUN + 1, _BACK, dtype=np.uint64))
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - RUN + 1)
    places, first, count = np.unique(windows.argmin(axis=1) + np.arange(len(windows)), return_index=True, return_counts=True)
    return first, count, runs[places]


def anchors(docs: DataFrame) -> DataFrame:
    """Return (doc_id, first, count, anchor) for all anchors of all documents."""

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            found = [anchors_of(words_of(text)) for text in batch.column("text").to_pylist()]
            first, count, hashes = (np.concatenate(column) for column in zip(*found))
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found])
            return {"doc_id": ids, "first": first, "count": count, "anchor": hashes.view(np.int64)}

        return run

    return map_rows(docs.where("doc_id IS NOT NULL AND text IS NOT NULL"), start, "doc_id long, first int, count int, anchor long")


class SuffixAutomaton:
    """Suffix automaton of a sequence of words: its states are the sets of places where a run of words ends."""

    def __init__(self, words: list):
        self.steps: list[dict] = [{}]
        self.links = [-1]
        self.lengths = [0]
        steps, links, lengths = self.steps, self.links, self.lengths
        last = 0
        for word in words:
            new = len(steps)
            steps.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
            at = last
            while at >= 0 and word not in steps[at]:
                steps[at][word] = new
                at = links[at]
            if at >= 0:
                target = steps[at][word]
                if lengths[target] == lengths[at] + 1:
                    links[new] = target
                else:
                    copy = len(steps)
                    steps.append(dict(steps[target]))
                    links.append(links[target])
                    lengths.append(lengths[at] + 1)
                    while at >= 0 and steps[at].get(word) == target:
                        steps[at][word] = copy
                        at = links[at]
                    links[target] = links[new] = copy
            last = new

    def matches(self, words: list, length: int) -> list[int]:
        """Starts of the runs of ``length`` words that the automaton's sequence holds too."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state = matched = 0
        found = []
        for at, word in enumerate(words, 1):
            while state and word not in steps[state]:
                state = links[state]
                matched = lengths[state]
            if word in steps[state]:
                state = steps[state][word]
                matched += 1
                if matched >= length:
                    found.append(at - length)
        return found


def cut_pieces(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Return (owner, parts, doc_id, first, words): the stretches of each document that hold windows of one owner's anchors."""
    by_doc = shared.groupBy("doc_id").agg(F.collect_list(F.struct("owner", "first", "count", "parts")).alias("marks"))

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            out = {"owner": [], "parts": [], "doc_id": [], "first": [], "words": []}
            for doc_id, text, marks in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "marks"))):
                words = words_of(text)
                marks = sorted((m["owner"], m["first"], m["count"], m["parts"]) for m in marks)
                for (owner, parts), own in itertools.groupby(marks, key=lambda m: (m[0], m[3])):
                    spans: list[list[int]] = []
                    for _, first, count, _ in own:
                        if spans and first <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], first + count)
                        else:
                            spans.append([first, first + count])
                    for low, high in spans:
                        piece = b" ".join(words[low : high - 1 + WINDOW])
                        for column, value in zip(out.values(), (owner, parts, doc_id, low, piece)):
                            column.append(value)
            return out

        return run

    return map_rows(docs.join(by_doc, "doc_id"), start, "owner long, parts long, doc_id long, first int, words binary")


def match_pieces(pieces: DataFrame) -> DataFrame:
    """Return (doc_id, first, last, window): runs of window starts that the owner holds, and windows that it lacks.

    ``window`` is NULL for the former and the window's hash for the latter. The owner's own stretches go to
    each of its parts, another document's to one of them.
    """
    dealt = pieces.selectExpr(
        "owner",
        "explode(if(doc_id = owner, sequence(0L, parts - 1), array(pmod(xxhash64(doc_id), parts)))) AS part",
        "doc_id",
        "first",
        "words",
    )
    schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("window", pa.binary())])

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["doc_id", "first", "words", "owner"]).to_pylist(), key=lambda r: (r["doc_id"], r["first"]))
        held: list = []
        for row in rows:
            if row["doc_id"] == row["owner"]:
                held += [*row["words"].split(), None]  # None parts the stretches and equals no word
        others = [(r["doc_id"], r["first"], r["words"].split()) for r in rows if r["doc_id"] != r["owner"]]
        starts: list[set[int]] = [set() for _ in others]
        for at in range(0, len(held) if others else 0, WORDS_AN_AUTOMATON):
            automaton = SuffixAutomaton(held[at : at + WORDS_AN_AUTOMATON + WINDOW - 1])
            for found, (_, _, words) in zip(starts, others):
                found.update(automaton.matches(words, WINDOW))
        out = []
        for found, (doc_id, first, words) in zip(starts, others):
            out += [(doc_id, first + low, first + high, None) for low, high in _runs(sorted(found))]
            for at in range(len(words) - WINDOW + 1):
                if at not in found:
                    window = xxhash.xxh3_128_digest(b" ".join(words[at : at + WINDOW]))
                    out.append((doc_id, first + at, first + at + 1, window))
        return pa.table([list(c) for c in zip(*out)] if out else [[], [], [], []], schema=schema)

    return dealt.groupBy("owner", "part").applyInArrow(run, "doc_id long, first int, last int, window binary")


def _runs(places: list[int]) -> list[tuple[int, int]]:
    """Consecutive places as (first, end)."""
    found: list[list[int]] = []
    for place in places:
        if found and found[-1][1] == place:
            found[-1][1] = place + 1
        else:
            found.append([place, place + 1])
    return [(a, b) for a, b in found]


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Return (doc_id, first, last): where windows start that stand in a document with a smaller doc_id too."""
    marked = anchors(docs)  # computed twice: reading the texts again takes less than keeping all anchors
    owners = (
        marked.groupBy("anchor")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"), F.count("*").alias("n"))
        .where("latest > owner")
        .withColumn("parts", F.sum("n").over(Window.partitionBy("owner")))  # no more rows than one text has anchors
        .selectExpr("anchor", "owner", f"parts div {ANCHORS_A_PART} + 1 AS parts")
        .checkpoint()  # a plain table on this side lets Spark split the partition of a very common anchor
    )
    found = match_pieces(cut_pieces(docs, marked.join(owners, "anchor"))).checkpoint()
    left = found.where("window IS NOT NULL")
    earliest = left.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    again = left.join(earliest.where("latest > earliest"), "window").where("doc_id > earliest")
    return found.where("window IS NULL").select("doc_id", "first", "last").unionByName(again.select("doc_id", "first", "last"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept_text) for each document; kept words are joined by one space.

    Windows are judged on the texts as they come, not on what is left of them. A NULL text has no words. Rows
    without a doc_id keep all their words and take none from others. Rows that share a doc_id count as copies
    of one document, from which the same places are removed.
    """
    docs = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    spans = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            out = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "kept_text": []}
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = words_of(text)
                keep = np.ones(len(words), dtype=bool)
                for mark in marks or ():
                    keep[mark["first"] : mark["last"] - 1 + WINDOW] = False
                kept = list(itertools.compress(words, keep)) if marks else words
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["kept_text"].append(b" ".join(kept).decode("utf-8", "surrogatepass"))
            return out

        return run

    return map_rows(docs.join(spans, "doc_id", "left"), start, "doc_id long, n_words long, n_removed long, kept_text string")
