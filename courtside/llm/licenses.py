"""License scans: which license notices a text holds, and where.

``license_scan`` finds fixed phrases by their words, and recognises notices that were edited: it looks up
the rarest words of each notice template in a text, takes from every hit the place
where the notice would start, and keeps the starts where enough telling words stand in their places and the
notice's key phrase does too. All of it is Spark SQL; a NULL text counts as empty.

A word is a run of letters, digits and characters beyond ASCII; case does not matter for A-Z.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import let, quoted

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, text of a common notice, and the phrase that must stand in any match of it.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted"),
    ("mit", "released under the mit license", "mit license"),
    ("gpl", "licensed under the gnu general public license version 3", "general public license"),
    ("lgpl", "licensed under the gnu lesser general public license version 3", "lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by", "licensed under cc by 4 0", "cc by"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "public domain"),
    ("agpl", "licensed under the gnu affero general public license version 3", "affero general public license"),
    ("epl", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
)
#: Words of the templates that say nothing about licenses.
PLAIN_WORDS = "the a to of is in and or with this any are use under by free 0 1 2 3 4 v person charge copy source forms".split()
#: Keeps the places of edited notices that would start before the text from being negative.
MARGIN = 1000
#: Share of a template's indexed words that must agree on its place.
MIN_AGREEMENT = 0.6


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _array(words) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def _with_words(docs: DataFrame) -> DataFrame:
    """Add n_words, and _words for the texts that hold the longest word of some phrase, else an empty array."""
    words = "array_remove(split({0}, " + quoted(BETWEEN_WORDS) + "), '')"
    longest = sorted({max(p.split(), key=len) for p in [*PHRASES, *(phrase for _, _, phrase in TEMPLATES)]})
    telling = " OR ".join(f"contains(_lower, '{w}')" for w in longest)
    return docs.withColumn("_lower", F.expr("lower(text)")).selectExpr(
        *docs.columns,
        f"CAST(coalesce(size({words.format('text')}), 0) AS LONG) AS n_words",
        f"""CASE WHEN {telling} THEN {words.format(f"translate(text, '{_UPPER}', '{_LOWER}')")}
            ELSE CAST(array() AS ARRAY<STRING>) END AS _words""",
    )


def _stands(phrase: list[str], place: str) -> str:
    """SQL text: whether the words of a phrase stand in ``words`` from a place on; places count from 0."""
    return " AND ".join(f"get(words, {place} + {k}) <=> '{word}'" for k, word in enumerate(phrase))


def _index() -> dict[str, list[tuple[int, int]]]:
    """Postings of the templates: for each telling word, the templates and offsets where it stands."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, (_, text, _) in enumerate(TEMPLATES):
        for offset, word in enumerate(text.split()):
            if word not in PLAIN_WORDS:
                index.setdefault(word, []).append((number, offset))
    return index


def _rarest(index: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """The postings to look up: of each template, the words that the fewest templates hold.

    A match may lack a share of 1 - MIN_AGREEMENT of a template's words, so one word more than that finds every match.
    """
    kept: dict[str, list[tuple[int, int]]] = {}
    for number in range(len(TEMPLATES)):
        places = [(len({n for n, _ in hits}), word, offset) for word, hits in index.items() for n, offset in hits if n == number]
        needed = math.ceil(MIN_AGREEMENT * len(places) - 1e-9)
        for _, word, offset in sorted(places)[: len(places) - needed + 1]:
            kept.setdefault(word, []).append((number, offset))
    return kept


def license_scan(docs: DataFrame) -> DataFrame:
    """Add n_words, places and matches to the documents.

    ``places`` lists (start, label) of every phrase of PHRASES, ``matches`` lists (start, label, score) of
    every template that stands at a start with a score of MIN_AGREEMENT or more. Columns of the documents
    with these names give way.
    """
    docs = docs.drop("n_words", "places", "matches")
    index = _index()
    rarest = _rarest(index)
    opening = _array(dict.fromkeys(phrase.split()[0] for phrase in PHRASES))
    label = " ".join(f"WHEN {_stands(phrase.split(), 's')} THEN '{name}'" for phrase, name in PHRASES.items())
    postings = ", ".join(
        f"'{word}', array(" + ", ".join(f"{number * 2**40 - offset}L" for number, offset in places) + ")" for word, places in rarest.items()
    )
    score, mandatory, names = [], [], []
    for number, (name, text, phrase) in enumerate(TEMPLATES):
        words = text.split()
        told = [(offset, word) for offset, word in enumerate(words) if word in index]
        agreeing = " + ".join(f"if(get(words, start + {offset}) <=> '{word}', 1, 0)" for offset, word in told)
        key = phrase.split()
        at = next(k for k in range(len(words)) if words[k : k + len(key)] == key)
        score.append(f"WHEN {number} THEN ({agreeing}) / {len(told)}D")
        mandatory.append(f"WHEN {number} THEN {_stands(key, f'start + {at}')}")
        names.append(f"'{name}'")
    at_case = lambda cases: " ".join(cases).replace("start +", "c.start +")
    places = let(
        "starts",
        f"filter(transform(words, (w, i) -> if(array_contains({opening}, w), i, -1)), i -> i >= 0)",
        f"filter(transform(starts, s -> struct(s AS start, CASE {label} END AS label)), x -> x.label IS NOT NULL)",
    )
    # A posting and a hit give the template's number and the place where its text would start, as one number.
    listed = ", ".join(f"'{word}'" for word in rarest)
    votes = f"""array_distinct(flatten(transform(filter(transform(words, (w, i) -> struct(w, i)), x -> x.w IN ({listed})),
        x -> transform(map({postings})[x.w], p -> p + x.i + {MARGIN}))))"""
    cases = f"transform({votes}, v -> struct(CAST(v div {2**40} AS INT) AS template, CAST(v % {2**40} AS INT) - {MARGIN} AS start))"
    matches = f"""filter(transform(filter({cases}, c -> CASE c.template {at_case(mandatory)} END),
        c -> struct(c.start AS start, array({", ".join(names)})[c.template] AS label, CASE c.template {at_case(score)} END AS score)),
        m -> m.score >= {MIN_AGREEMENT})"""
    # The outer binding holds a text's words while everything else is computed.
    found = let("words", "_words", f"struct({places} AS places, {matches} AS matches)")
    return (
        _with_words(docs)
        .withColumn("_found", F.expr(found))
        .select(*docs.columns, "n_words", "_found.places", "_found.matches")
    )
