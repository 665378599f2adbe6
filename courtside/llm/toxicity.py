"""Toxicity scores learned from weak evidence.

Many simple voters look at a text: each entry of a lexicon votes when it occurs, and a few patterns vote
on tone. A generative model of the votes, with the true label hidden, estimates how often each voter
fires on toxic and on clean texts, and which voters repeat each other; repeated evidence counts once.
Its posterior labels train a linear classifier over lexicon entries, which scores every text.

Labels serve to choose the lexicon and to tell the share of toxic texts. The model is fitted on a sample
of about ``SAMPLE_ROWS`` labelled texts; scoring reads every text whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import map_rows

SAMPLE_ROWS = 12_000
LEXICON_SIZE = 600
LEXICON_VOTERS = 200
#: Voters that agree more than this within a class count once.
MAX_CORRELATION = 0.7
MIN_TOXIC_TEXTS = 4
#: English insults that are in the lexicon whatever the labels say.
INSULTS = "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
#: An entry is a whole word or a beginning of this many letters, which catches inflected and compound words.
STEMS = (4, 5, 7)
#: Patterns of tone, each of which is a voter.
PATTERNS = (r"(?i)\b(you|your|tu|du|sie|usted)\s+(\w+\s+)?(idiot|moron|loser|clown|scum)", r"(?i)\bshut\s+up\b", r"(?i)\bgo\s+to\s+hell\b")

_LETTERS = re.compile(r"[^\W\d_]+")
_PATTERNS = tuple(map(re.compile, PATTERNS))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of lexicon entries and the bias of the linear classifier."""

    weights: dict[str, float]
    bias: float


def entries_of(text: str | None) -> set[str]:
    """Possible lexicon entries in a text: its lower-cased words and their beginnings."""
    words = set(_LETTERS.findall((text or "").lower()))
    return words.union(w[:n] for w in words for n in STEMS)


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Labelled texts: about ``rows`` of them, picked by a hash of doc_id; all if there are fewer."""
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").selectExpr("CAST(doc_id AS LONG) AS doc_id", "toxic")
    share = min(1.0, rows / max(1, labels.count()))
    picked = labels.where(f"pmod(xxhash64(doc_id), 1000000) < {round(1_000_000 * share)}")
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").join(F.broadcast(picked), "doc_id")


def _lexicon(sample: DataFrame) -> list[str]:
    """The entries that tell toxic texts apart best, by smoothed log odds times the root of their count."""

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            return {"toxic": batch.column("toxic").to_pylist(), "entries": [list(entries_of(t)) for t in batch.column("text").to_pylist()]}

        return run

    found = map_rows(sample.selectExpr("CAST(toxic AS INT) AS toxic", "text"), start, "toxic int, entries array<string>")
    counts = found.selectExpr("toxic", "explode(entries) AS entry").groupBy("entry").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n")
    )
    odds = counts.where(f"bad >= {MIN_TOXIC_TEXTS} AND bad > 0.5 * n").withColumn(
        "gain", F.expr("ln((bad + 0.5) / (n - bad + 0.5)) * sqrt(bad)")
    )
    best = [r.entry for r in odds.orderBy(F.desc("gain"), "entry").limit(LEXICON_SIZE).collect()]
    return list(dict.fromkeys([*best, *INSULTS]))


def _votes(sample: DataFrame, lexicon: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Votes of every voter on every sampled text, and the labels."""
    place = {entry: k for k, entry in enumerate(lexicon)}

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            fired = []
            for text in batch.column("text").to_pylist():
                hits = [place[e] for e in entries_of(text) if e in place]
                hits += [len(place) + k for k, p in enumerate(_PATTERNS) if p.search(text or "")]
                fired.append(sorted(hits))
            return {"toxic": batch.column("toxic"), "fired": fired}

        return run

    rows = map_rows(sample.selectExpr("CAST(toxic AS INT) AS toxic", "text"), start, "toxic int, fired array<int>").toPandas()
    votes = np.zeros((len(rows), len(lexicon) + len(PATTERNS)), dtype=np.float64)
    for at, fired in enumerate(rows["fired"]):
        votes[at, np.asarray(fired, dtype=int)] = 1
    order = np.lexsort((*votes.T[:8], rows["toxic"].to_numpy()))  # any order of the rows gives the same sums
    return votes[order], rows["toxic"].to_numpy(dtype=np.float64)[order]


def posterior_labels(votes: np.ndarray, prior: float, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic under the generative model of the votes.

    Expectation-maximisation estimates how often each voter fires in either class, from a start at "some
    voter fired". A silent voter abstains; only the silence of all of them is evidence. Voters that are
    correlated within the classes above MAX_CORRELATION repeat each other, and the first one speaks for all.
    """
    silent = ~votes.any(axis=1)
    belief = np.where(silent, 0.02, 0.9)
    for _ in range(rounds):
        on_toxic = (belief @ votes + 0.1) / (belief.sum() + 1)
        on_clean = ((1 - belief) @ votes + 0.01) / ((1 - belief).sum() + 1)
        rest = votes - belief[:, None] * on_toxic - (1 - belief[:, None]) * on_clean
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
        repeats = np.triu(correlation > MAX_CORRELATION, k=1).any(axis=0)
        evidence = np.where(repeats, 0.0, np.log(on_toxic / on_clean))
        silence = np.log((belief @ silent + 0.1) / (belief.sum() + 1) / (((1 - belief) @ silent + 0.1) / ((1 - belief).sum() + 1)))
        logit = np.log(prior / (1 - prior)) + votes @ evidence + silence * silent
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def train_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient descent with momentum."""
    weights, bias = np.zeros(features.shape[1]), 0.0
    step_w, step_b = np.zeros_like(weights), 0.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(features @ weights + bias, -30, 30))) - target
        step_w = 0.9 * step_w - 2.0 * (features.T @ error / len(features) + penalty * weights)
        step_b = 0.9 * step_b - 2.0 * error.mean()
        weights, bias = weights + step_w, bias + step_b
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on documents (doc_id, text) and labels (doc_id, toxic 0/1). Without labels the stated insults decide."""
    sample = _sample(docs, labels, sample_rows).checkpoint()
    lexicon = _lexicon(sample)
    votes, toxic = _votes(sample, lexicon)
    if not toxic.any():
        return ToxicityModel({word: 5.0 for word in INSULTS}, -3.0)
    voters = np.r_[0 : min(LEXICON_VOTERS, len(lexicon)), len(lexicon) : votes.shape[1]]
    belief = posterior_labels(votes[:, voters], prior=float(np.clip(toxic.mean(), 0.001, 0.5)))
    weights, bias = train_linear(votes[:, : len(lexicon)], belief)
    return ToxicityModel({e: float(w) for e, w in zip(lexicon, weights) if w > 1e-4 or w < -1e-4}, bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score): 0 to 1, higher for texts likelier toxic. Texts without words get the bias alone."""
    weights, bias, shortest = model.weights, model.bias, min(STEMS)
    starts = {entry[:shortest] for entry in weights}

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            totals = []
            for text in batch.column("text").to_pylist():
                words = [w for w in set(_LETTERS.findall((text or "").lower())) if w[:shortest] in starts]
                hits = set(words).union(w[:n] for w in words for n in STEMS)
                totals.append(bias + sum(sorted(weights[h] for h in hits if h in weights)))
            return {"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(totals, -30, 30)))}

        return run

    return map_rows(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), start, "doc_id long, score double")
