"""Text expressions shared by cleaning, normalization and search.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTIST_SEPARATOR = ";"


def strip_spaces(col: Column | str) -> Column:
    """Remove ASCII spaces (U+0020 only) at both ends; tabs and other white space stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(" "))


def rstrip_spaces(col: Column | str) -> Column:
    """Remove trailing ASCII spaces only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c, F.lit(" "))


def is_filled(col: Column | str) -> Column:
    """True when the value is present and not blank after stripping ASCII spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (strip_spaces(c) != F.lit(""))


def artist_tokens(col: Column | str) -> Column:
    """The raw ``;``-separated tokens of an artist list, blanks and spaces kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, ARTIST_SEPARATOR, -1)


def primary_artist(col: Column | str) -> Column:
    """The stripped first token of an artist list; ``""`` when the first token is blank."""
    return strip_spaces(F.element_at(artist_tokens(col), 1))


def char_length(col: Column | str) -> Column:
    """Length in characters (code points), not bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c)


def like_pattern(term: str) -> str:
    """Make a user's LIKE term safe for Spark's matcher without changing its meaning.

    ``%`` and ``_`` stay wildcards.  A backslash escapes the next character, as
    in PostgreSQL; before an ordinary character it is dropped, since Spark
    refuses an escape of an ordinary character.  A trailing backslash is an error.
    """
    out: list[str] = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 >= len(term):
                raise ValueError("LIKE pattern must not end with an escape character")
            nxt = term[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)
