"""String column expressions with the white-space rules the collector's text needs.

Spark's ``trim`` only removes ASCII spaces and ``split`` keeps empty ends, while
link texts and names carry tabs, newlines and no-break spaces. These helpers
use Java regular expressions in Unicode mode (``(?U)``) so ``\\s`` covers every
Unicode white-space character; the information separators U+001C..U+001F are
added because Python's ``str.split``/``str.strip`` treat them as white space too.
All expressions are native Catalyst expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character class of white space: Unicode White_Space plus U+001C..U+001F.
WS = r"[\s\x{1C}-\x{1F}]"
NON_WS = r"[^\s\x{1C}-\x{1F}]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(col) -> Column:
    """Split on runs of white space, dropping empty tokens (like ``str.split()``)."""
    return F.regexp_extract_all(_c(col), F.lit(f"(?U){NON_WS}+"), 0)


def token(col, i: int) -> Column:
    """Zero-based token ``i`` or NULL when there are fewer tokens."""
    return F.get(tokens(col), i)


def last_token(col) -> Column:
    t = tokens(col)
    return F.when(F.size(t) > 0, F.element_at(t, -1))


def ustrip(col) -> Column:
    """Remove white space at both ends (like ``str.strip()``)."""
    return F.regexp_replace(_c(col), f"(?U)^{WS}+|{WS}+$", "")


def is_blank(col) -> Column:
    """True when NULL or nothing but white space.

    Tested as "contains no non-white-space character": the regular expression
    stops at the first such character instead of rewriting the whole string.
    """
    c = _c(col)
    return c.isNull() | ~c.rlike(f"(?U){NON_WS}")


def squash_ws(col) -> Column:
    """Every run of white space becomes one space; ends trimmed.

    After the squash the only white space left is single ASCII spaces, so a
    plain ``trim`` finishes the job without a second regular expression.
    """
    return F.trim(F.regexp_replace(_c(col), f"(?U){WS}+", " "))


def normal_name(col) -> Column:
    """Normal form of a name: white space squashed and trimmed, lower-cased.

    ``lower`` follows Java's Unicode case mapping (root locale), which matches
    Python's ``str.lower`` for the Latin letters names use.
    """
    return F.lower(squash_ws(col))


def arr_key(col) -> Column:
    """Competition identifier inside a URL.

    The text after the first ``arr=`` up to the next ``arr=`` or ``&`` (or the
    end), not decoded; NULL when the URL has no ``arr=``. ``parse_url`` is not
    used on purpose: for ``?narr=5&arr=7`` it returns 7 while the collector's
    rule (first substring match) gives 5.
    """
    c = _c(col)
    return F.when(
        c.contains("arr="),
        F.split_part(F.split_part(c, F.lit("arr="), F.lit(2)), F.lit("&"), F.lit(1)),
    )


def iso_date_number(col) -> Column:
    """``yyyymmdd`` as an integer when the text starts with ``dddd-dd-dd``, else NULL.

    Integers order like the ISO strings and aggregate with fixed-width
    buffers, so minimum and maximum run as hash aggregates instead of sorting.
    """
    c = _c(col)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        (F.substring(c, 1, 4).cast("int") * 10000 + F.substring(c, 6, 2).cast("int") * 100 + F.substring(c, 9, 2).cast("int")),
    )


def iso_date_text(number) -> Column:
    """Back from ``yyyymmdd`` to ``yyyy-mm-dd`` text (NULL stays NULL)."""
    digits = F.lpad(_c(number).cast("string"), 8, "0")
    return F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))


def empty_if_null(col) -> Column:
    return F.coalesce(_c(col), F.lit(""))
