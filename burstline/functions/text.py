"""Text expressions: tokens, word-list hits and team-name clean-up."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token of the word vote: a maximal run of letters of any script.
LETTER_RUN = r"\p{L}+"
# A token of the word-list jobs: a maximal run of letters, digits or underscore.
WORD_RUN = r"[\p{L}\p{Nd}_]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def letter_tokens(body: Column | str) -> Column:
    """Runs of letters in the lower-cased text; a null body has no tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(_c(body), F.lit(""))), F.lit(LETTER_RUN), 0)


def word_tokens(body: Column | str, stopwords: Iterable[str] = ()) -> Column:
    """Runs of letters, digits or underscore in the lower-cased text, minus stop words.

    Order and repeats are kept, so this is a filter rather than a set difference.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(_c(body), F.lit(""))), F.lit(WORD_RUN), 0)
    stop = [w.lower() for w in stopwords]
    if not stop:
        return tokens
    stop_arr = F.array(*[F.lit(w) for w in stop])
    return F.filter(tokens, lambda t: ~F.array_contains(stop_arr, t))


def lemmatize(tokens: Column | str, lemmas: dict[str, str]) -> Column:
    """Replace word forms by their lemma from a small dictionary; other tokens pass through.

    For dictionaries too large for a literal map, use
    :func:`burstline.operators.lexicon.lemmatize_with_table`.
    """
    if not lemmas:
        return _c(tokens)
    pairs = []
    for form, lemma in lemmas.items():
        pairs += [F.lit(form), F.lit(lemma)]
    table = F.create_map(*pairs)
    return F.transform(_c(tokens), lambda t: F.coalesce(F.try_element_at(table, t), t))


def lexicon_hit(tokens: Column | str, lexicon: Iterable[str]) -> Column:
    """1 when any token is a word of the lexicon, else 0."""
    words = F.array(*[F.lit(w.lower()) for w in lexicon])
    return F.coalesce(F.arrays_overlap(_c(tokens), words), F.lit(False)).cast("int")


def ascii_letters(col: Column | str) -> Column:
    """Keep only ASCII letters and spaces."""
    return F.regexp_replace(_c(col), r"[^A-Za-z ]", "")


def title_first_team(title: Column | str) -> Column:
    """First team of a league game-thread title.

    Characters 14 to 113, cut before the first ``" - "``, reduced to ASCII
    letters and spaces, cut before the first ``" at "`` and trimmed.
    """
    part = F.substring_index(F.substring(_c(title), 14, 100), " - ", 1)
    return F.trim(F.substring_index(ascii_letters(part), " at ", 1))


def slug(*parts: Column, sep: str = "_", space: str = "_") -> Column:
    """Join parts with ``sep`` and replace every space."""
    return F.translate(F.concat_ws(sep, *parts), " ", space)


def matchup(away: Column, home: Column) -> Column:
    """``Away_at_Home`` with spaces as underscores."""
    return F.translate(F.concat(away, F.lit("_at_"), home), " ", "_")
