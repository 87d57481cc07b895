"""Rule-based quality by how far a text's make-up lies from its language's.

Two histograms describe a document: its characters by class and its words by
the language whose common words they are. Each is compared with the average of
every reference language by Jensen-Shannon distance; a document is kept when
some language is close in both. Texts too short for a histogram to mean much are
not judged by it, nor are texts whose ``lang`` has no reference: nothing says what
clean text of that language looks like. The averages count every distinct text once and leave out those
that repeat themselves, so that copies of one bad text cannot move them. Everything
is a DataFrame expression, and the texts are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import materialize

#: Frequent words found in one of these languages and not in the others.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "is", "that", "it", "was", "for", "with", "are", "this", "by", "from", "which"],
    "de": ["der", "die", "und", "das", "von", "zu", "mit", "den", "im", "ist", "nicht", "ein", "eine", "auf", "für"],
    "fr": ["le", "et", "les", "des", "est", "dans", "qui", "une", "pour", "pas", "du", "au", "sur", "ne", "avec"],
    "es": ["el", "los", "y", "las", "del", "con", "por", "su", "una", "lo", "como", "para", "más", "pero", "al"],
}

#: Character classes in the order in which they are taken out of a text; the rest is a class of its own.
CHARACTER_CLASSES = {"lower": r"\\p{Ll}+", "upper": r"\\p{Lu}+", "digit": r"\\p{Nd}+", "stop": "[.,;:?\"()-]+"}

_BLANK = r"' \u0009\u000A\u000B\u000C\u000D'"
_CHARACTERS = [f"n_{name}" for name in CHARACTER_CLASSES] + ["n_rest"]
_WORDS = [f"n_{language}" for language in COMMON_WORDS] + ["n_uncommon"]
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    ``max_character_distance`` and ``max_word_distance`` are Jensen-Shannon
    distances (0 to 1) to the best reference; ``min_words`` guards both.
    """

    max_character_distance: float = 0.25
    max_word_distance: float = 0.15
    min_words: int = 50


def _prefix(docs: DataFrame) -> str:
    """The start of a name that no column of ``docs`` has."""
    start = "q_"
    while any(c.lower().startswith(start) for c in docs.columns):
        start = f"_{start}"
    return start


def _histograms(docs: DataFrame, q: str) -> DataFrame:
    """Add words, word characters, character classes and common words, under names starting with ``q``."""
    split = f"split(btrim({q}text, {_BLANK}), '[\\\\x20\\\\x09-\\\\x0D]+')"
    df = docs.withColumn(f"{q}text", F.expr("coalesce(text, '')"))
    df = df.withColumn(f"{q}words", F.expr(f"filter({split}, w -> w <> '')"))
    df = df.withColumn(f"{q}left", F.expr(f"array_join({q}words, '')"))
    df = df.withColumns({f"{q}n_words": F.expr(f"size({q}words)"), f"{q}word_chars": F.expr(f"char_length({q}left)")})
    for name, pattern in CHARACTER_CLASSES.items():
        df = df.withColumn(f"{q}after", F.expr(f"regexp_replace({q}left, '{pattern}', '')"))
        df = df.withColumn(f"{q}n_{name}", F.expr(f"char_length({q}left) - char_length({q}after)"))
        df = df.withColumn(f"{q}left", F.col(f"{q}after"))
    every = sorted({v for words in COMMON_WORDS.values() for w in words for v in (w, w.capitalize(), w.upper())})
    listed = lambda words: ", ".join(f"'{w}'" for w in words)
    df = df.withColumn(f"{q}n_rest", F.expr(f"char_length({q}left)"))
    df = df.withColumn(f"{q}common", F.expr(f"transform(filter({q}words, w -> w IN ({listed(every)})), w -> lower(w))"))
    counts = {
        f"{q}n_{language}": F.expr(f"size(filter({q}common, w -> w IN ({listed(words)})))")
        for language, words in COMMON_WORDS.items()
    }
    return df.withColumns(counts | {f"{q}n_uncommon": F.expr(f"{q}n_words - size({q}common)")})


def _measured(docs: DataFrame, q: str, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (by default all) with what the rules need to know of each text, under names starting with ``q``."""
    df = _histograms(docs, q)
    window = f"xxhash64(get({q}words, i), get({q}words, i + 1), get({q}words, i + 2))"
    df = df.withColumn(
        f"{q}windows",
        F.expr(f"if({q}n_words < 3, array(), transform(sequence(0, greatest({q}n_words - 3, 0)), i -> {window}))"),
    )
    # Most texts repeat no window, and only the others need their windows sorted.
    again = f"size(array_distinct({q}windows)) < size({q}windows)"
    df = df.withColumn(
        f"{q}sorted", F.expr(f"if({again}, sort_array(transform({q}windows, (h, i) -> struct(h, i))), array())")
    )
    twin = f"get({q}sorted, k - 1).h = s.h OR get({q}sorted, k + 1).h = s.h"
    df = df.withColumn(f"{q}twins", F.expr(f"transform(filter({q}sorted, (s, k) -> {twin}), s -> s.i)"))
    covered = f"concat({q}twins, transform({q}twins, i -> i + 1), transform({q}twins, i -> i + 2))"
    df = df.withColumn(f"{q}lines", F.expr(f"filter(split({q}text, '\\n'), l -> btrim(l, {_BLANK}) <> '')"))
    df = df.withColumns(
        {
            f"{q}n_symbols": F.expr(f"regexp_count({q}text, '[#*$%&|<>]')"),
            f"{q}n_dup_lines": F.expr(f"size({q}lines) - size(array_distinct({q}lines))"),
            f"{q}n_repeat_words": F.expr(f"size(array_distinct({covered}))"),
            f"{q}text_hash": F.expr(f"xxhash64({q}text)"),
            f"{q}lang": F.col("lang"),
        }
    )
    df = df.withColumn(
        f"{q}base_failed", F.expr(f"{q}n_words < 50 OR 100L * {q}n_repeat_words > 50L * {q}n_words")
    )
    own = [F.col(f"`{c}`") for c in (docs.columns if columns is None else columns)]
    return df.select(*own, *[f"{q}{c}" for c in [*_COUNTS, *_CHARACTERS, *_WORDS, "text_hash", "lang", "base_failed"]])


def _references(measured: DataFrame, q: str, min_words: int) -> dict[str, dict[str, float]]:
    sound = measured.filter(F.col(f"{q}lang").isin(list(COMMON_WORDS)))
    sound = sound.filter(f"NOT {q}base_failed AND {q}n_words >= {min_words}")
    bins = [f"{q}{c}" for c in ["n_words", "word_chars", *_CHARACTERS, *_WORDS]]
    texts = sound.select(f"{q}lang", f"{q}text_hash", *bins).distinct()
    shares = [F.expr(f"avg({q}{c} / {q}word_chars)").alias(c) for c in _CHARACTERS]
    shares += [F.expr(f"avg({q}{c} / {q}n_words)").alias(c) for c in _WORDS]
    rows = texts.groupBy(F.col(f"{q}lang").alias("lang")).agg(*shares).collect()
    return {r["lang"]: {c: r[c] for c in _CHARACTERS + _WORDS} for r in rows}


def language_references(docs: DataFrame, min_words: int = 50) -> dict[str, dict[str, float]]:
    """Average share of each histogram bin per reference language.

    Taken over the language's distinct texts of ``min_words`` or more that do
    not fail the base rules (see ``with_rules``). At most one row per language
    of ``COMMON_WORDS`` reaches the driver.
    """
    q = _prefix(docs)
    return _references(materialize(_measured(docs, q, []), "rule-measures"), q, min_words)


def _distance(q: str, columns: list[str], total: str, reference: dict[str, float]) -> str:
    """SQL for the Jensen-Shannon distance (base 2) between a document's shares and a reference's."""
    terms = []
    for c in columns:
        p, r = f"({q}{c} / {q}{total})", f"{reference[c]!r}D"
        terms.append(f"if({q}{c} > 0, {p} * log2(2 * {p} / ({p} + {r})), 0D)")
        if reference[c] > 0:
            terms.append(f"{r} * log2(2 * {r} / ({p} + {r}))")
    return f"sqrt(greatest(0D, ({' + '.join(terms)}) / 2))"


def _judged(measured: DataFrame, q: str, references: dict[str, dict[str, float]], rules: Rules) -> DataFrame:
    """Add the struct that ``with_rules`` describes, under the name ``q`` and "verdict"."""
    pairs = [
        f"struct({_distance(q, _CHARACTERS, 'word_chars', r)} AS characters, {_distance(q, _WORDS, 'n_words', r)} AS words)"
        for r in references.values()
    ]
    # The smallest struct has the smallest first field.
    ranked = f"transform(array({', '.join(pairs)}), d -> struct(d.characters + d.words AS both, d AS pair))"
    best = f"array_min({ranked}).pair"
    nothing = "CAST(NULL AS struct<characters: double, words: double>)"
    df = measured.withColumn(f"{q}best", F.expr(f"if({q}n_words > 0, {best}, {nothing})" if pairs else nothing))
    close = (
        f"{q}best.characters <= {rules.max_character_distance} AND {q}best.words <= {rules.max_word_distance}"
    )
    df = df.withColumn(f"{q}judged", F.coalesce(F.col(f"{q}lang").isin(list(references)), F.lit(False)))
    near = f"{q}n_words < {rules.min_words} OR NOT {q}judged OR coalesce({close}, true)"
    verdict = F.struct(
        *[F.col(f"{q}{c}").cast("long").alias(c) for c in _COUNTS],
        F.col(f"{q}best.characters").alias("character_distance"),
        F.col(f"{q}best.words").alias("word_distance"),
        F.col(f"{q}base_failed").alias("base_failed"),
        F.expr(f"NOT {q}base_failed AND ({near})").alias("kept"),
    )
    return df.withColumn(f"{q}verdict", verdict)


def with_rules(docs: DataFrame, references: dict[str, dict[str, float]], rules: Rules = Rules()) -> DataFrame:
    """``docs`` with a struct column ``rules`` of counts, distances and the verdict.

    Counts: n_words, word_chars, n_symbols (``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words inside
    three-word windows that occur twice or more). ``base_failed`` marks texts
    under 50 words or with more than half their words in repeated windows.
    ``kept`` is false for those, and for texts far from every reference if their
    own ``lang`` is among the references. Texts of other or unknown languages
    have to pass the base rules only. Null texts count as empty. A column already
    called ``rules`` is replaced.

    Write the result before filtering on it: the steps build on each other, and
    Spark's optimizer copies them into every filter that it moves towards the scan.
    """
    q = _prefix(docs)
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "rules"]
    return _judged(_measured(docs, q), q, references, rules).select(*own, F.col(f"{q}verdict").alias("rules"))


def verdicts(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """doc_id and ``rules`` as in ``with_rules`` for every row, with references from ``docs`` itself."""
    q = _prefix(docs)
    measured = materialize(_measured(docs, q, ["doc_id"]), "rule-measures")
    judged = _judged(measured, q, _references(measured, q, rules.min_words), rules)
    return judged.select("doc_id", F.col(f"{q}verdict").alias("rules"))


def keep_by_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    q = _prefix(docs)
    measured = materialize(_measured(docs, q), "rule-measures")
    judged = _judged(measured, q, _references(measured, q, rules.min_words), rules)
    return judged.filter(f"{q}verdict.kept").select(*[F.col(f"`{c}`") for c in docs.columns])
