"""Content, id and feed-key deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import hour_bucket, parse_iso_instant, strip
from tidemark.operators.gates import filter_located


def dedupe_key_text(title: Column, raw_text: Column) -> Column:
    """Title if non-empty, else the first 100 characters of the text; then
    stripped and lower-cased (a title of spaces gives '' with no fallback)."""
    base = F.when(title.isNotNull() & (title != ""), title).otherwise(
        F.substring(F.coalesce(raw_text, F.lit("")), 1, 100)
    )
    return F.lower(strip(base))


def dedupe_hash(title: Column, raw_text: Column, source: Column, event_time: Column) -> Column:
    """First 16 hex digits of SHA-256 over ``key text|source|hour bucket``."""
    bucket = F.coalesce(hour_bucket(event_time), F.lit("unknown"))
    payload = F.concat(
        dedupe_key_text(title, raw_text), F.lit("|"), F.coalesce(source, F.lit("")),
        F.lit("|"), bucket,
    )
    return F.substring(F.sha2(payload, 256), 1, 16)


def with_dedupe_hash(envelopes: DataFrame) -> DataFrame:
    t = parse_iso_instant(F.col("timestamp"))
    return envelopes.withColumn(
        "dedupe_hash", dedupe_hash(F.col("title"), F.col("raw_text"), F.col("source"), t)
    )


ARRIVAL = ["ingest_ts", "seq", "kafka_partition"]


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row of every key by ``order``.

    ``row_number() = 1`` is planned as a window group limit: every map task
    keeps one row per key before the shuffle, so a hot key costs one row per
    task, not a third of the data in one task.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dedup_content(envelopes: DataFrame) -> DataFrame:
    """Keep the first arrival of every story hash (adds ``dedupe_hash``)."""
    hashed = with_dedupe_hash(envelopes)
    return first_per_key(
        hashed, ["dedupe_hash"], [F.col(c).asc_nulls_last() for c in ARRIVAL] + [F.col("topic")]
    )


def dedup_ids(live: DataFrame) -> DataFrame:
    """First located live copy of every non-empty event id, by arrival.

    An unlocated copy never claims the id.
    """
    located = filter_located(live).filter(
        F.col("event_id").isNotNull() & (F.col("event_id") != "")
    )
    return first_per_key(
        located,
        ["event_id"],
        [F.col("ingest_ts").asc_nulls_last(), F.col("kafka_partition"), F.col("kafka_offset"),
         F.col("topic")],
    )
