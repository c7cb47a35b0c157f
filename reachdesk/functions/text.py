"""Scalar text expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, as a regex character class body: tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad .. hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space.  Java's plain \s and Spark's trim() cover only part of this set.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def blank_if_null(col: Column | str) -> Column:
    """Null becomes the empty string; other values are unchanged."""
    return F.coalesce(_col(col), F.lit(""))


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    pattern = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
    return F.regexp_replace(_col(col), pattern, "")


def stripped_prefix_test(col: Column | str, prefix: str) -> Column:
    """True when the value, stripped of surrounding white space, starts with ``prefix``
    compared case-insensitively.

    Trailing white space cannot change a prefix test, so only leading white
    space is skipped; the test is one anchored regex instead of a strip, a
    case fold and a comparison.
    """
    letters = "".join(_either_case(ch) for ch in prefix)
    return blank_if_null(col).rlike(f"^[{WHITESPACE_CLASS}]*{letters}")


def normalised_name(col: Column | str) -> Column:
    """Stripped of surrounding white space and lower-cased, for near-match checks."""
    return F.lower(strip_whitespace(blank_if_null(col)))


def empty_as_null(col: Column | str) -> Column:
    """The empty string becomes null, as an empty spreadsheet cell would be."""
    c = _col(col)
    return F.when(c != F.lit(""), c)


def non_empty(col: Column | str) -> Column:
    """True when the value is neither null nor the empty string."""
    c = _col(col)
    return c.isNotNull() & (c != F.lit(""))


def _either_case(ch: str) -> str:
    lower, upper = ch.lower(), ch.upper()
    if lower == upper:
        return _regex_literal(ch)
    return f"[{_regex_literal(lower)}{_regex_literal(upper)}]"


def _regex_literal(ch: str) -> str:
    return "\\" + ch if not ch.isalnum() else ch


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
