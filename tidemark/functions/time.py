"""Timestamp parsing and formatting, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 in extended or basic form; the time, its parts and the offset are
# optional; only a time can have an offset, and no offset means UTC.
_ISO = (
    r"^(?=\d{8}|\d{4}-\d{2}-)(\d{4})-?(\d{2})-?(\d{2})"
    r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)
# The common shape, which a plain cast already reads exactly.
_CANONICAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_instant(col: Column) -> Column:
    """ISO-8601 text to a timestamp; null when it is not a date or date-time.

    Accepts ``2026-04-03``, ``20260403T143000``, ``2026-04-03T14:30:00Z``,
    ``…+02:00``, fractions and basic offsets.  Anything else, an empty string
    or null gives null.  The common shape is cast directly; other shapes are
    rewritten once into ``y|m|d|H|M|S|fraction|offset`` and rebuilt.
    """
    s = col
    p = F.split(F.regexp_replace(s, _ISO, "$1|$2|$3|$4|$5|$6|$7|$8"), r"\|", -1)

    def part(i: int, default: str) -> Column:
        return F.coalesce(F.nullif(F.get(p, i), F.lit("")), F.lit(default))

    frac = F.get(p, 6)
    frac = F.when(frac == "", F.lit("")).otherwise(
        F.concat(F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0"))
    )
    off = F.regexp_replace(F.get(p, 7), ":", "")
    offset = (
        F.when((off == "") | (off == "Z"), F.lit("+00:00"))
        .when(F.length(off) == 3, F.concat(off, F.lit(":00")))
        .otherwise(F.concat(F.substring(off, 1, 3), F.lit(":"), F.substring(off, 4, 2)))
    )
    text = F.concat(
        F.get(p, 0), F.lit("-"), F.get(p, 1), F.lit("-"), F.get(p, 2), F.lit("T"),
        part(3, "00"), F.lit(":"), part(4, "00"), F.lit(":"), part(5, "00"), frac, offset,
    )
    slow = F.when(s.rlike(_ISO), text.try_cast("timestamp"))
    return F.when(s.rlike(_CANONICAL), s.try_cast("timestamp")).otherwise(slow)


def hour_bucket(ts: Column) -> Column:
    """The UTC hour ``yyyy-MM-ddTHH`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH")


def _fraction(ts: Column) -> Column:
    return F.when(
        F.unix_micros(ts) % 1_000_000 != 0,
        F.concat(F.lit("."), F.date_format(ts, "SSSSSS")),
    ).otherwise(F.lit(""))


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``, as Python prints a UTC instant."""
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _fraction(ts), F.lit("+00:00")
    )


def iso_naive(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]`` in UTC without an offset."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _fraction(ts))


def stamp_to_timestamp(col: Column) -> Column:
    """A compact ``yyyyMMddHHmmss`` stamp to a UTC timestamp, else null."""
    return F.when(
        col.rlike(r"^\d{14}$"), F.try_to_timestamp(col, F.lit("yyyyMMddHHmmss"))
    )
