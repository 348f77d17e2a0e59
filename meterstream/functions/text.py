"""Word rule of the text jobs.

Lines are split at maximal runs of characters outside ASCII ``[A-Za-z0-9_]``
(the ``\\W+`` separator), so every non-ASCII letter is a boundary. Following
the usual ``String.split`` convention, trailing empty tokens are dropped and a
leading empty token is kept only when the line starts with a separator and
still holds a word character; an empty line gives one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that form words; everything else separates them.
WORD_CHAR_CLASS = "[A-Za-z0-9_]"
SEPARATOR_PATTERN = r"\W+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_text(line: Column | str) -> Column:
    """Unicode default lower-case mapping, independent of any locale rule."""
    return F.lower(_c(line))


def split_words(line: Column | str) -> Column:
    """Tokens of a line, case kept, by the word rule above."""
    c = _c(line)
    tokens = F.split(c, SEPARATOR_PATTERN, -1)
    keep_leading_empty = (c == F.lit("")) | c.rlike(WORD_CHAR_CLASS)
    return F.filter(
        tokens,
        lambda token, i: (token != F.lit("")) | ((i == F.lit(0)) & keep_leading_empty),
    )
