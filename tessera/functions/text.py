"""Tokenizers and string helpers as Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of corpus words when building the newsgroup vocabulary.
VOCABULARY_STRIP = ".,<>()-[]:;?!"
# ASCII punctuation, stripped from both ends of counted newsgroup words.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Whitespace as Python's str.split() sees it: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, next-line \x85 and every Unicode space separator.
WHITESPACE_RUN = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_tokens(c) -> Column:
    """Runs of ASCII letters, lower-cased: 'Cat9dog' gives ['cat', 'dog'], 'café' gives ['caf']."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit("[a-zA-Z]+"), 0), lambda t: F.lower(t))


def trimmed_tokens(c) -> Column:
    """Whitespace-separated words, lower-cased, stripped of edge punctuation, longer than one."""
    words = F.filter(F.split(_col(c), WHITESPACE_RUN), lambda t: t != "")
    cleaned = F.transform(words, lambda t: F.btrim(F.lower(t), F.lit(VOCABULARY_STRIP)))
    return F.filter(cleaned, lambda t: F.length(t) > 1)


def wordlike_tokens(c) -> Column:
    """Words split on single spaces that hold an ASCII letter followed by a word character.

    They are lower-cased, stripped of ASCII punctuation at both ends and kept when longer
    than two characters. Word characters include letters and digits of any script.
    """
    words = F.split(_col(c), " ", -1)
    wordlike = F.filter(words, lambda t: t.rlike(r"[A-Za-z][\p{L}\p{N}_]"))
    cleaned = F.transform(wordlike, lambda t: F.btrim(F.lower(t), F.lit(ASCII_PUNCTUATION)))
    return F.filter(cleaned, lambda t: F.length(t) > 2)


def strip_tags(c) -> Column:
    """Delete every markup tag ``<...>``."""
    return F.regexp_replace(_col(c), "<[^>]+>", "")


def trim_chars(c, chars: str) -> Column:
    """Remove any of ``chars`` from both ends."""
    return F.btrim(_col(c), F.lit(chars))
