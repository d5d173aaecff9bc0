"""Identifier helpers: name-based UUIDs and UUID text checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID text: 32 hex digits, bare or grouped 8-4-4-4-12, optionally in
# braces or after ``urn:uuid:``, in any case.
_UUID_TEXT = (
    r"^(?i)(?:urn:uuid:)?\{?([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    r"|[0-9a-f]{32})\}?$"
)


def _uuid_hexits(col: Column) -> Column:
    """The 32 hex digits (lower case) of a UUID text, else null."""
    return F.when(
        col.rlike(_UUID_TEXT),
        F.lower(F.replace(F.regexp_extract(col, _UUID_TEXT, 1), F.lit("-"), F.lit(""))),
    )


def is_uuid_text(col: Column) -> Column:
    """True when the text is a UUID (32 hex digits, optionally grouped with
    dashes, in braces or after ``urn:uuid:``, any case)."""
    return F.coalesce(_uuid_hexits(col).isNotNull(), F.lit(False))


def canonical_uuid(col: Column) -> Column:
    """Lower-case 8-4-4-4-12 form of a UUID text (null if it is not one)."""
    return _dashed(_uuid_hexits(col))


def _dashed(h: Column) -> Column:
    """8-4-4-4-12 grouping of 32 hex digits (null stays null)."""
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-"),
        F.substring(h, 13, 4), F.lit("-"),
        F.substring(h, 17, 4), F.lit("-"),
        F.substring(h, 21, 12),
    )


def uuid5(namespace: str, name: Column) -> Column:
    """RFC 4122 version-5 UUID of ``name`` (UTF-8) in ``namespace``."""
    ns_hex = namespace.replace("-", "")
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(name, "UTF-8")))
    variant_nibble = F.lower(
        F.hex(
            (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3))
            .bitwiseOR(8)
        )
    )
    h = F.concat(
        F.substring(digest, 1, 12),
        F.lit("5"),
        F.substring(digest, 14, 3),
        variant_nibble,
        F.substring(digest, 18, 15),
    )
    return _dashed(h)
