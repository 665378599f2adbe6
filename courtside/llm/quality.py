"""Quality rules: text statistics, and how far a text's make-up lies from its language's.

``common_words`` finds the words that most texts of a language hold. ``text_measures`` reads each text for plain
counts and for two histograms: of character classes and of its language's common words, with one bin for all other
words. ``judge`` compares the histograms with those of the whole language by Jensen-Shannon distance. Every language
is treated alike, however rare. All of it is Spark SQL.

A NULL text has no words. A text too short for a histogram is not judged by it, and a text of no language has
nothing to be compared with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import SPACE, WORD, broadcast_up_to, let, quoted

#: Capitals, digits, punctuation, other marks, and characters beyond ASCII. The rest is small letters and spaces.
CHARACTER_CLASSES = (r"[A-Z]+", r"[0-9]+", r"[.,;:'\x22?()\x2D]+", r"[!#$%&*+/<=>@\x5B-\x60\x7B-\x7E]+", r"[^\x00-\x7F]+")

#: So many common words of each language have a bin of their own; one more bin holds all other words.
COMMON_WORDS = 12
#: A table with one row for each language is broadcast up to this many rows, about 30 MB.
BROADCAST_LANGUAGES = 100_000

MIN_CHARACTERS = 200
#: From this length on, chance alone does not take good prose beyond MAX_WORD_DISTANCE.
MIN_WORDS = 100
MAX_CHARACTER_DISTANCE = 0.3
#: Good prose of MIN_WORDS stays below 0.22; a text without any common word lies at about 0.29.
MAX_WORD_DISTANCE = 0.25

#: Columns that the rules add. Columns of the documents with these names give way.
ADDED = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common", "common_words", "words_lang",
    "base_failed", "character_distance", "word_distance", "diverges", "kept",
)


_TEXT = "coalesce(text, '')"
_WORDS = f"split(btrim({_TEXT}, ' \\t\\n\\u000B\\u000C\\r'), {quoted(SPACE)})"
_N_WORDS = "if(words[0] = '', 0, size(words))"
#: Occurrences of each common word of the text's language in ``words``, then of all other words.
_COMMON = let(
    "n",
    let("found", "filter(words, w -> array_contains(common_words, w))", "transform(common_words, c -> size(filter(found, w -> w = c)))"),
    f"concat(n, array({_N_WORDS} - aggregate(n, 0, (s, v) -> s + v)))",
)


def common_words(docs: DataFrame) -> DataFrame:
    """The words that the most texts of each language hold: (words_lang, common_words), stored.

    A language with fewer than COMMON_WORDS words fills up with NULL.
    """
    held = docs.where("lang IS NOT NULL").selectExpr("lang", f"explode(array_distinct({_WORDS})) AS word").where("word <> ''")
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    most = held.groupBy("lang", "word").count().withColumn("place", F.row_number().over(order)).where(f"place <= {COMMON_WORDS}")
    listed = most.groupBy(F.col("lang").alias("words_lang")).agg(F.sort_array(F.collect_list("word")).alias("w"))
    return listed.selectExpr("words_lang", f"concat(w, array_repeat(CAST(NULL AS STRING), {COMMON_WORDS} - size(w))) AS common_words").checkpoint()


def _with_common_words(docs: DataFrame, words: DataFrame | None) -> DataFrame:
    words = common_words(docs) if words is None else words
    return docs.join(broadcast_up_to(BROADCAST_LANGUAGES, words), F.col("lang") == F.col("words_lang"), "left")


def _characters() -> str:
    classes = ", ".join(f"length({_TEXT}) - length(regexp_replace({_TEXT}, {quoted(c)}, ''))" for c in CHARACTER_CLASSES)
    return f"{let('n', f'array({classes})', f'concat(n, array(length({_TEXT}) - aggregate(n, 0, (s, v) -> s + v)))')} AS characters"


def text_histograms(docs: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """(lang, characters, common) of each text: all that ``language_references`` needs."""
    return _with_common_words(docs.select("text", "lang"), words).selectExpr("lang", _characters(), f"{let('words', _WORDS, _COMMON)} AS common")


def text_measures(docs: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """Add the counts, all long, and the histograms ``characters`` and ``common``.

    The counts are n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line) and n_repeat_words (words inside three-word windows that occur at least twice).
    To find the windows, their hashes are sorted within the row, if any repeats; no row leaves its task.
    ``words`` is what ``common_words`` found, if the caller has it already.
    """
    docs = docs.drop(*ADDED)
    hashes = "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"
    repeated = let(
        "places",
        "array_sort(transform(hashes, (h, i) -> struct(h, i)))",
        "filter(places, (p, k) -> p.h <=> get(places, k - 1).h OR p.h <=> get(places, k + 1).h)",
    )
    covered = f"size(array_distinct(flatten(transform({repeated}, p -> array(p.i, p.i + 1, p.i + 2)))))"
    n_repeat = let("hashes", hashes, f"CASE WHEN size(array_distinct(hashes)) = size(hashes) THEN 0 ELSE {covered} END")
    counts = f"""struct(CAST({_N_WORDS} AS LONG) AS n_words,
        CAST(length(array_join(words, '')) AS LONG) AS word_chars, CAST({n_repeat} AS LONG) AS n_repeat_words,
        {_COMMON} AS common)"""
    lines = f"filter(split({_TEXT}, '\\n'), line -> line RLIKE {quoted(WORD)})"
    return _with_common_words(docs, words).withColumn("_counts", F.expr(let("words", _WORDS, counts))).selectExpr(
        *docs.columns,
        "_counts.n_words",
        "_counts.word_chars",
        f"CAST(regexp_count({_TEXT}, '[#*$%&|<>]') AS LONG) AS n_symbols",
        f"CAST({let('lines', lines, 'size(lines) - size(array_distinct(lines))')} AS LONG) AS n_dup_lines",
        "_counts.n_repeat_words",
        _characters(),
        "_counts.common",
    )


def language_references(measured: DataFrame) -> DataFrame:
    """Histograms of each language over all its texts, stored: ref_lang, ref_characters, ref_common."""
    bins = {"characters": len(CHARACTER_CLASSES) + 1, "common": COMMON_WORDS + 1}
    sums = [F.array(*(F.sum(F.get(column, F.lit(i))) for i in range(n))).alias(f"ref_{column}") for column, n in bins.items()]
    return measured.where("lang IS NOT NULL").groupBy(F.col("lang").alias("ref_lang")).agg(*sums).checkpoint()


def jensen_shannon(left: str, right: str) -> str:
    """SQL text: Jensen-Shannon distance (0 to 1) of two histograms of counts; NULL if either is empty."""
    total = "aggregate({0}, 0D, (s, v) -> s + v)"
    term = "CASE WHEN x.{0} > 0 THEN x.{0} * log2(2 * x.{0} / (x.p + x.q)) ELSE 0D END"
    divergence = f"""aggregate(zip_with({left}, {right}, (a, b) -> struct(try_divide(a, n.a) AS p, try_divide(b, n.b) AS q)),
        0D, (s, x) -> s + ({term.format("p")} + {term.format("q")}) / 2, s -> greatest(s, 0D))"""
    distance = let("n", f"struct({total.format(left)} AS a, {total.format(right)} AS b)", f"if(n.a > 0 AND n.b > 0, {divergence}, NULL)")
    return f"sqrt({distance})"


def judge(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Add base_failed, character_distance, word_distance, diverges and kept to measured texts."""
    return (
        measured.join(broadcast_up_to(BROADCAST_LANGUAGES, references), F.col("lang") == F.col("ref_lang"), "left")
        .selectExpr(
            *(c for c in measured.columns if c not in ("characters", "common")),
            "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
            f"if(aggregate(characters, 0, (s, n) -> s + n) >= {MIN_CHARACTERS}, {jensen_shannon('characters', 'ref_characters')}, NULL) AS character_distance",
            f"if(n_words >= {MIN_WORDS}, {jensen_shannon('common', 'ref_common')}, NULL) AS word_distance",
        )
        .withColumn(
            "diverges",
            F.expr(f"""coalesce(character_distance > {MAX_CHARACTER_DISTANCE}, false)
                OR coalesce(word_distance > {MAX_WORD_DISTANCE}, false)"""),
        )
        .withColumn("kept", F.expr("NOT base_failed AND NOT diverges"))
    )
