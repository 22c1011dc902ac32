"""Column expressions for n-gram text: tokens, canonical keys, classes and stop words.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

# The six ASCII whitespace characters that separate tokens: space, tab, LF, VT, FF, CR.
# A no-break space or any other Unicode space is part of a token.
TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"
ASCII_SPACE_CLASS = r"[ \t\n\x0B\f\r]"

# The default stop words of the phrase finder: the 15 standard English function words,
# matched as whole, case-sensitive tokens.
DEFAULT_STOPWORDS = ("i", "the", "to", "and", "a", "an", "of", "it", "you", "that",
                     "in", "my", "is", "was", "for")

# The default foreground year; every other year is background.
DEFAULT_FOREGROUND_YEAR = 1960


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Maximal runs of characters other than ASCII whitespace, in order."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def key_from_tokens(toks) -> Column:
    """Canonical key: the tokens joined by single spaces ('' when there are none)."""
    return F.array_join(_col(toks), " ")


def ngram_class(toks) -> Column:
    """1 for a one-token n-gram, 2 for two or more tokens (scored on the first two)."""
    return F.when(F.size(_col(toks)) == 1, F.lit(1)).otherwise(F.lit(2))


def class_of_key(key) -> Column:
    """The class of a canonical key: keys hold single spaces, so a space means a phrase."""
    return F.when(F.instr(_col(key), " ") > 0, F.lit(2)).otherwise(F.lit(1))


def first_word(key) -> Column:
    """First token of a canonical key."""
    return F.substring_index(_col(key), " ", 1)


def second_word(key) -> Column:
    """Second token of a canonical key; later tokens are ignored."""
    return F.substring_index(F.substring_index(_col(key), " ", 2), " ", -1)


def stopword_array(stopwords: Iterable[str]) -> Column:
    """The distinct stop words as a sorted array literal."""
    words = sorted(set(stopwords))
    return F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")


def has_stopword(toks, stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> Column:
    """True when any token equals a stop word (exact, case-sensitive)."""
    words = list(stopwords)
    if not words:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(_col(toks), stopword_array(words)), F.lit(False))


def fold_case(text) -> Column:
    """Unicode full lower-case mapping, the same under every locale of the JVM.

    Only a collation fixes the rules; without one, a Turkish JVM turns ``I`` into a dotless i.
    """
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def trim_ascii(text) -> Column:
    """Strip leading and trailing ASCII whitespace only."""
    return F.regexp_replace(_col(text), rf"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")
