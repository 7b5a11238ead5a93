"""Tokenisers and line-splitting expressions.

Two tokenisers are offered, matching two common ways of counting words:

* ``space_tokens``: split on the single space U+0020 only, keeping empty tokens
  (adjacent, leading or trailing spaces, empty lines). A value holding line
  feeds is several lines, so the line feed separates tokens as well.
* ``whitespace_tokens``: split on runs of white space as Python's ``str.split()``
  understands it (every Zs character, tab, line feed, vertical tab, form feed,
  carriage return, U+0085, U+2028, U+2029 and U+001C to U+001F); empty pieces
  are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the space tokeniser: the space character and the line feed.
SPACE_OR_LINE_FEED = "[ \n]"

# Java regex for one run of white space as str.split() sees it.
WHITESPACE_RUN = r"[\s\p{Zs}\u0085\u2028\u2029\x1c-\x1f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text: Column | str, split_lines: bool = True) -> Column:
    """Array of U+0020-separated tokens, empty tokens kept.

    With ``split_lines`` the line feed also ends a token (a multi-line value
    is several lines); without it the line feed is an ordinary character.
    """
    pattern = SPACE_OR_LINE_FEED if split_lines else " "
    return F.split(_col(text), pattern, -1)


def whitespace_tokens(text: Column | str) -> Column:
    """Array of white-space-delimited words, no empty entries."""
    return F.array_remove(F.split(_col(text), WHITESPACE_RUN, -1), "")


def head_field(text: Column | str) -> Column:
    """Text before the first space, or the whole value when it has none."""
    return F.substring_index(_col(text), " ", 1)


def tail_field(text: Column | str) -> Column:
    """Text after the first space (further spaces kept); NULL when there is none."""
    t = _col(text)
    pos = F.instr(t, " ")
    return F.when(pos > 0, t.substr(pos + 1, F.length(t)))


def strip_line_ending(text: Column | str) -> Column:
    """Remove one final ``\\r\\n`` or ``\\n``, nothing else."""
    return F.regexp_replace(_col(text), r"\r?\n\z", "")


def strip_quotes(text: Column | str) -> Column:
    """Delete every double-quote character."""
    return F.translate(_col(text), '"', "")


def utf8_text(binary: Column | str) -> Column:
    """Decode a binary UTF-8 payload to a string (NULL stays NULL)."""
    return _col(binary).cast("string")
