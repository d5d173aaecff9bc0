"""Raw and enriched topic dumps: distinct messages, typed envelopes, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import rules
from tidemark.functions import is_uuid_text
from tidemark.functions.text import quote_json_numbers
from tidemark.schemas import ENRICHED_ENVELOPE, ENVELOPE, MESSAGE_KEY


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, kafka_partition, kafka_offset).

    A consumer re-read delivers the whole message twice, so the copies are
    equal and a plain hash-based distinct over the message columns removes
    them (partially in every map task, before the shuffle).
    """
    return messages.select(*MESSAGE_KEY, "ingest_ts", "value").distinct()


def is_json_object(value: Column) -> Column:
    """Whether a text is exactly one JSON object.

    Read as the only element of an array, text after the object and strings
    in single quotes are errors, which the lenient object functions accept."""
    one = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(one) == 1) & F.get(one, 0).isNotNull(), F.lit(False))


# Numbers that do not come out as they went in when read and printed again:
# 1.50, 1e3, 0.0001, 12345678.9, -0 and those with very many decimals.
_REPRINTED = r"[:,\[{]\s*-?(?:\d+\.\d+0(?!\d)|\d+(?:\.\d+)?[eE]|0\.000|\d{8,}\.|\d+\.\d{15})|-0(?![.\d])"


def exact_metadata(value: Column) -> Column:
    """The metadata map with the JSON text of its numbers, where a plain read
    of the message could change that text; else null."""
    quoted = F.from_json(quote_json_numbers(value), "metadata map<string,string>")
    return F.when(value.rlike(_REPRINTED), quoted["metadata"])


def _typed(messages: DataFrame, schema) -> DataFrame:
    return messages.select(
        *MESSAGE_KEY,
        "ingest_ts",
        "value",
        is_json_object(F.col("value")).alias("_is_object"),
        F.from_json("value", schema).alias("_env"),
        exact_metadata(F.col("value")).alias("_exact"),
    )


def with_exact_metadata(rows: DataFrame) -> DataFrame:
    """Puts the metadata of ``exact_metadata`` (``_exact``) in its place."""
    return rows.withColumn("metadata", F.coalesce("_exact", "metadata")).drop("_exact")


def _expanded(typed: DataFrame, keep: list, schema) -> DataFrame:
    """The parsed members as columns, produced by a generator.

    Filters and projections downstream then read the parsed columns; the
    optimizer cannot inline the JSON parse into them (which would parse the
    value once per member reference).
    """
    return with_exact_metadata(typed.filter("_is_object").select(*keep, "_exact", F.inline(F.array(F.col("_env")))))


def read_raw_envelopes(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed envelopes with arrival order from a raw topic dump.

    Members are read with the declared envelope schema: a member of the wrong
    JSON type becomes null or, for text members, its JSON text.  Values that
    are not JSON objects are left out (see ``quarantined_messages``).

    ``distinct=False`` keeps consumer re-reads; callers that deduplicate by
    story hash anyway (the consumer) skip a shuffle that way, because both
    copies of a message carry the same hash and the same arrival order.
    """
    base = distinct_messages(messages) if distinct else messages
    typed = _typed(base, ENVELOPE)
    keep = ["topic", "kafka_partition", F.col("kafka_offset").alias("seq"), "ingest_ts"]
    return _expanded(typed, keep, ENVELOPE)


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, with their coordinates."""
    typed = _typed(distinct_messages(messages), ENVELOPE)
    return typed.filter(~F.col("_is_object")).select(*MESSAGE_KEY, "ingest_ts", "value")


def read_live_events(messages: DataFrame) -> DataFrame:
    """Parsed values of the distinct messages of the enriched topic.

    Keeps the message coordinates and the raw value text; arrival order is
    (ingest_ts, kafka_partition, kafka_offset).
    """
    typed = _typed(distinct_messages(messages), ENRICHED_ENVELOPE)
    return _expanded(typed, [*MESSAGE_KEY, "ingest_ts", "value"], ENRICHED_ENVELOPE)


def _member_type(variant: Column, member: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{member}", "variant"))


def validate_envelopes(messages: DataFrame) -> DataFrame:
    """Schema errors of each distinct raw message, in a fixed order.

    ``unparsable`` alone when the value is not a JSON object; otherwise
    ``missing:F`` for absent required members, ``bad_id``, ``bad_source``,
    ``bad_timestamp``, ``bad_geo`` or ``missing_geo:F``, ``bad_title``,
    ``bad_url`` and ``bad_metadata``.  ``valid`` is true with no errors.
    """
    msgs = distinct_messages(messages)
    # Two parses per message: members as raw JSON texts (which also tells an
    # absent member from a null one) and a variant for member types.
    members = ["event_id", "source", "timestamp", "geo", "title", "source_url", "metadata"]
    parsed = msgs.select(
        *MESSAGE_KEY,
        is_json_object(F.col("value")).alias("_object"),
        F.from_json("value", "map<string,string>").alias("_m"),
        F.try_parse_json("value").alias("_v"),
    )
    staged = parsed.select(
        *MESSAGE_KEY,
        F.when(F.col("_object"), F.map_keys("_m")).alias("_keys"),
        F.map_keys(F.from_json(F.col("_m")["geo"], "map<string,string>")).alias("_geo_keys"),
        F.col("_m")["event_id"].alias("_id"),
        F.col("_m")["source"].alias("_source"),
        F.col("_m")["timestamp"].alias("_ts"),
        *[_member_type(F.col("_v"), m).alias(f"_t_{m}") for m in members],
    )

    def has(k: str) -> Column:
        return F.array_contains(F.col("_keys"), k)

    def typ(m: str) -> Column:
        return F.col(f"_t_{m}")

    def err(cond: Column, code: str) -> Column:
        return F.when(cond, F.lit(code))

    checks = [err(~has(f), f"missing:{f}") for f in ("event_id", "source", "raw_text", "timestamp", "geo")]
    checks.append(
        err(has("event_id") & ~(F.coalesce(typ("event_id") == "STRING", F.lit(False))
                                & is_uuid_text(F.col("_id"))), "bad_id")
    )
    checks.append(
        err(~F.coalesce((typ("source") == "STRING") & F.col("_source").isin(*rules.KNOWN_SOURCES),
                        F.lit(False)), "bad_source")
    )
    checks.append(
        err(~F.coalesce((typ("timestamp") == "STRING") & (F.length("_ts") >= 10), F.lit(False)),
            "bad_timestamp")
    )
    geo_is_object = F.coalesce(typ("geo").startswith("OBJECT"), F.lit(False))
    checks.append(err(~geo_is_object, "bad_geo"))
    for g in ("lat", "lon", "country_code", "location_name"):
        checks.append(
            err(geo_is_object & ~F.array_contains(F.col("_geo_keys"), g), f"missing_geo:{g}")
        )

    def bad_text(m: str, code: str) -> Column:
        return err(has(m) & (typ(m) != "VOID") & (typ(m) != "STRING"), code)

    checks.append(bad_text("title", "bad_title"))
    checks.append(bad_text("source_url", "bad_url"))
    checks.append(
        err(has("metadata") & ~F.coalesce(typ("metadata").startswith("OBJECT"), F.lit(False)),
            "bad_metadata")
    )
    errors = F.when(F.col("_keys").isNull(), F.array(F.lit("unparsable"))).otherwise(
        F.array_compact(F.array(*checks))
    )
    return staged.select(*MESSAGE_KEY, errors.alias("errors")).select(
        *MESSAGE_KEY, (F.size("errors") == 0).alias("valid"), "errors"
    )
