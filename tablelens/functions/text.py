"""Tokenisers and line measures for plain text.

Words: the line is lower-cased with full Unicode case mapping (Java's, which maps a
final capital sigma to the final small sigma and dotted capital I to ``i`` plus a
combining dot), then cut into maximal runs of Unicode letters, Unicode numbers and
underscore. Everything else separates words: combining marks, apostrophes, hyphens,
punctuation, tabs, carriage returns and spaces.

Space tokens: the line is split at every U+0020 and nowhere else, so a line with k
spaces gives k + 1 tokens and empty tokens are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, Unicode numbers and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line: Column | str) -> Column:
    """Array of the lower-case words of ``line`` in order."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(WORD_PATTERN), 0)


def word_count(line: Column | str) -> Column:
    """Number of words in ``line`` without materialising them."""
    return F.regexp_count(F.lower(_col(line)), F.lit(WORD_PATTERN))


def space_tokens(line: Column | str) -> Column:
    """Array of the tokens between single spaces, empty ones included."""
    return F.split(_col(line), " ", -1)


def space_count(line: Column | str) -> Column:
    """Number of U+0020 characters in ``line``."""
    c = _col(line)
    return F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))


def is_blank(line: Column | str) -> Column:
    """True when the line holds only spaces, tabs and carriage returns (or nothing)."""
    return _col(line).rlike(r"\A[ \t\r]*\z")


def python_tuple_repr(text: Column, number: Column) -> Column:
    """Format ``(text, number)`` the way Python prints a ``(str, int)`` tuple.

    Backslashes, tabs, newlines and carriage returns are escaped; the text is quoted
    with single quotes unless it holds a single quote and no double quote.
    """
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("\t"), F.lit("\\t"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    use_double = F.contains(text, F.lit("'")) & ~F.contains(text, F.lit('"'))
    quoted = F.when(use_double, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )
    return F.concat(F.lit("("), quoted, F.lit(", "), number.cast("string"), F.lit(")"))


# Parses one line written by python_tuple_repr for a word (words never need escapes).
TUPLE_LINE_PATTERN = r"(?s)\A\('(.*)', (-?[0-9]+)\)\z"


def parse_python_tuple_text(line: Column) -> Column:
    """The text part of a line written by :func:`python_tuple_repr`, unescaped.

    Escaped backslashes are split off first, so each remaining backslash starts
    exactly one escape (``\\t``, ``\\n``, ``\\r`` or a quote).
    """
    body = F.regexp_extract(line, r"""(?s)\A\((['"])(.*)\1, -?[0-9]+\)\z""", 2)
    pieces = F.split(body, r"\\\\", -1)

    def unescape(piece: Column) -> Column:
        piece = F.replace(piece, F.lit("\\t"), F.lit("\t"))
        piece = F.replace(piece, F.lit("\\n"), F.lit("\n"))
        piece = F.replace(piece, F.lit("\\r"), F.lit("\r"))
        return F.replace(piece, F.lit("\\'"), F.lit("'"))

    return F.array_join(F.transform(pieces, unescape), "\\")
