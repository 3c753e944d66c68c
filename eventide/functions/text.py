"""Tokenizers for word counts.

Both follow the usual split semantics of the word jobs: leading and inner empty
tokens are kept, trailing empty tokens are dropped, an empty line gives one empty
token, and a non-empty line made only of separators gives none. Tokens keep their
case, punctuation and Unicode form. Length is counted in code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
# A run of characters outside the ASCII word class.
NON_WORD_RUN = "[^A-Za-z0-9_]+"
MIN_WORD_LENGTH = 3


def _tokens(text: Column, separator_run: str, split_pattern: str) -> Column:
    stripped = F.regexp_replace(text, separator_run + r"\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", empty)
            .otherwise(F.split(stripped, split_pattern, -1)))


def space_tokens(text: Column) -> Column:
    """Tokens of ``text`` split at every U+0020 (tabs and the rest stay inside tokens)."""
    return _tokens(text, " +", " ")


def nonword_tokens(text: Column) -> Column:
    """Tokens of ``text`` split at runs of characters other than ``[A-Za-z0-9_]``.

    Accented letters, other scripts, emoji, apostrophes and hyphens all separate.
    """
    return _tokens(text, NON_WORD_RUN, NON_WORD_RUN)


def long_enough(word: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Words of at least ``min_length`` code points."""
    return F.length(word) >= min_length
