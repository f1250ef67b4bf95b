"""Generic text-rule builders over string columns.

Four shapes cover nearly every field rule: the first capture of a pattern, all captures
of a pattern, a labelled choice on match, and the first non-blank line. Each builder
returns a plain Spark ``Column`` made of built-in expressions, so rules stay inside
whole-stage code generation and run unchanged in batch and streaming plans. Patterns
are Java regular expressions passed as literals, which Spark compiles once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks and odd spaces that a flat text replaces by one space each:
# a CRLF pair, then CR, LF, tab, form feed, vertical tab and no-break space.
FLATTEN_PATTERN = r"\r\n|[\r\n\t\f\x0B\xA0]"

# First non-blank line: skip white space, no-break spaces and byte-order marks,
# then take the line up to CR/LF, ending on its last non-blank character.
FIRST_LINE_PATTERN = r"([^\s\xA0\x{FEFF}](?:[^\r\n]*[^\s\xA0])?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten(text: Column | str) -> Column:
    """Replace every line break, tab and no-break space by one space, so patterns span lines."""
    return F.regexp_replace(_col(text), FLATTEN_PATTERN, " ")


def clean_carriage_returns(text: Column | str) -> Column:
    """Turn each carriage return into a space (for titles copied from CRLF files)."""
    return F.translate(_col(text), "\r", " ")


def blank_to_null(c: Column) -> Column:
    """An empty string becomes NULL."""
    return F.nullif(c, F.lit(""))


def first_line(text: Column | str) -> Column:
    """The first non-blank line of a raw text, trimmed; NULL for empty or blank text."""
    return blank_to_null(F.regexp_extract(_col(text), FIRST_LINE_PATTERN, 1))


def first_capture(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the leftmost match of ``pattern``; NULL when nothing matches."""
    return blank_to_null(F.regexp_extract(_col(text), pattern, group))


def trimmed_capture(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Like :func:`first_capture`, with surrounding spaces removed; an all-blank capture is NULL."""
    return blank_to_null(F.trim(F.regexp_extract(_col(text), pattern, group)))


def all_captures(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of every non-overlapping match, in order, as an array; NULL when none."""
    found = F.regexp_extract_all(_col(text), F.lit(pattern), group)
    return F.when(F.size(found) > 0, found)


def label_on_match(text: Column | str, pattern: str, hit: str, miss: str) -> Column:
    """``hit`` when ``pattern`` occurs in the text, else ``miss``; NULL text stays NULL."""
    return F.when(_col(text).rlike(pattern), F.lit(hit)).when(_col(text).isNotNull(), F.lit(miss))
