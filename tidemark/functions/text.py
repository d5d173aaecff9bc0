"""String column helpers with the exact semantics the rules need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def strip(col: Column) -> Column:
    """Remove white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _STRIP, "")


def strip_lower(col: Column) -> Column:
    return F.lower(strip(col))


def nonempty(col: Column) -> Column:
    """The value, or null when it is null or the empty string."""
    return F.nullif(col, F.lit(""))


def first_nonempty(*cols: Column) -> Column:
    """First argument that is neither null nor empty (Python's ``a or b``)."""
    return F.coalesce(*[nonempty(c) for c in cols])


def regex_escape(text: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def contains_any(lowered: Column, keywords: list[str]) -> Column:
    """True when any keyword is a substring of the (already lower-cased) text."""
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | lowered.contains(kw)
    return cond


def sql_literal(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def count_contained(lowered: Column | str, keywords: list[str]) -> Column:
    """Number of distinct keywords found as substrings.

    Given a column name, the sum is built as one SQL expression (one call to
    the JVM instead of several per keyword); plan building matters because a
    stream rebuilds its plan every micro-batch.
    """
    kws = list(dict.fromkeys(keywords))
    if isinstance(lowered, str):
        ref = "`" + lowered.replace("`", "``") + "`"
        terms = " + ".join(f"CAST(contains({ref}, {sql_literal(k)}) AS INT)" for k in kws)
        return F.expr(f"({terms or '0'})")
    total = F.lit(0)
    for kw in kws:
        total = total + lowered.contains(kw).cast("int")
    return total


def sql_map(pairs: dict) -> Column:
    """A literal string-to-string map, built as one SQL expression."""
    items = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in sorted(pairs.items()))
    return F.expr(f"map({items})")


def code_point_class(ranges: list[tuple[int, int]]) -> str:
    """A Java character class for the given inclusive code-point ranges."""
    parts = "".join(f"\\x{{{lo:04X}}}-\\x{{{hi:04X}}}" for lo, hi in ranges)
    return f"[{parts}]"


def quote_json_numbers(value: Column) -> Column:
    """A JSON text with every number outside a string put in quotes, so that
    reading it as text keeps its digits (``1.50``, ``1e3``)."""
    before = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    return F.regexp_replace(value, before + r"(-?\d[\d.eE+-]*+)", '$1"$2"')


def percent_encode(col: Column) -> Column:
    """Percent-encode like Python's ``urllib.parse.quote`` with safe ``/``.

    ``url_encode`` is form encoding: it writes spaces as ``+``, escapes ``/``
    and ``~`` and leaves ``*`` alone, so those four are put right afterwards.
    """
    enc = F.url_encode(col)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return enc
