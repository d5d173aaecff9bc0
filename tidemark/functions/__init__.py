"""Column expression helpers shared by the operators."""

from tidemark.functions.ids import canonical_uuid, is_uuid_text, uuid5
from tidemark.functions.text import (
    code_point_class,
    contains_any,
    count_contained,
    first_nonempty,
    nonempty,
    percent_encode,
    regex_escape,
    sql_literal,
    sql_map,
    strip,
    strip_lower,
)
from tidemark.functions.time import (
    hour_bucket,
    iso_naive,
    iso_utc,
    parse_iso_instant,
    stamp_to_timestamp,
)

__all__ = [
    "canonical_uuid",
    "code_point_class",
    "contains_any",
    "count_contained",
    "first_nonempty",
    "hour_bucket",
    "is_uuid_text",
    "iso_naive",
    "iso_utc",
    "nonempty",
    "parse_iso_instant",
    "percent_encode",
    "regex_escape",
    "stamp_to_timestamp",
    "sql_literal",
    "sql_map",
    "strip",
    "strip_lower",
    "uuid5",
]
