"""The consumer job: gate, deduplicate, enrich, store and publish envelopes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import rules
from tidemark.functions import parse_iso_instant
from tidemark.functions import count_contained
from tidemark.operators.classify import (
    acled_class,
    cameo_class,
    enrichment_text,
    metadata_value,
    severity,
    text_class_from_hits,
)
from tidemark.operators.dedup import ARRIVAL, dedupe_hash
from tidemark.operators.gates import is_fresh, is_latin, latin_letters, latin_sample, non_latin_letters
from tidemark.operators.places import located_geo, with_place_mentions
from tidemark.schemas import ENRICHED_ENVELOPE, ENVELOPE_FIELDS, ENVELOPE_KEY

ENRICHED_COLUMNS = (
    ENVELOPE_KEY
    + ENVELOPE_FIELDS
    + ["ingest_ts", "event_type", "confidence", "severity", "entities", "dedupe_hash"]
)


def flag_envelopes(envelopes: DataFrame, as_of: str | datetime, gates: bool = True) -> DataFrame:
    """Every envelope with its gate results and story hash.

    Adds ``_t`` (parsed time), ``_fresh``, ``_latin`` and ``dedupe_hash``
    (computed for every row; only rows passing both gates are deduplicated).
    """
    t = parse_iso_instant(F.col("timestamp"))
    flagged = envelopes.withColumn("_t", t)
    if gates:
        sample = latin_sample(F.col("title"), F.col("raw_text"))
        flagged = flagged.withColumn("_sample", sample).withColumns(
            {
                "_fresh": is_fresh(F.col("source"), F.col("_t"), F.col("title"), as_of),
                "_latin": is_latin(latin_letters(F.col("_sample")), non_latin_letters(F.col("_sample"))),
            }
        ).drop("_sample")
    else:
        flagged = flagged.withColumns({"_fresh": F.lit(True), "_latin": F.lit(True)})
    return flagged.withColumn(
        "dedupe_hash", dedupe_hash(F.col("title"), F.col("raw_text"), F.col("source"), F.col("_t"))
    )


def survivors(envelopes: DataFrame, as_of: str | datetime, gates: bool = True) -> DataFrame:
    """Envelopes passing both gates and first to arrive with their story hash.

    Rows that fail a gate are left out before the shuffle by story hash.
    """
    return first_arrivals(flag_envelopes(envelopes, as_of, gates))


def first_arrivals(flagged: DataFrame) -> DataFrame:
    """Of the rows that passed both gates, the first arrival of every story hash."""
    w = Window.partitionBy("dedupe_hash").orderBy(*[F.col(c).asc_nulls_last() for c in ARRIVAL], F.col("topic"))
    passed = flagged.filter(F.col("_fresh") & F.col("_latin"))
    return passed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def enrich(rows: DataFrame, gazetteer, keep: list[str] | None = None) -> DataFrame:
    """Classify, locate and score deduplicated envelopes.

    Coded sources (``gdelt``, ``acled``) are classified from their codes and
    keep their geo; every other source is read from its text: place mentions,
    then a position from the best mention, then keyword classes.  Coded rows
    carry null text into place matching, so they generate no candidates.
    ``gazetteer`` is the lookup table or a prepared ``PlaceIndex``;
    ``keep`` names extra input columns to carry through (such as ``_t``,
    the parsed time, which spares the event-table step a second parse).
    """
    structured = F.coalesce(F.col("source").isin(*rules.STRUCTURED_SOURCES), F.lit(False))
    text = enrichment_text(F.col("raw_text"), F.col("title"))
    # Few projections on purpose: every DataFrame step re-analyzes the whole
    # plan on the driver, which a stream pays on every micro-batch.
    staged = rows.select("*", structured.alias("_structured"), text.alias("_text"))
    staged = staged.select(
        "*", F.when(~F.col("_structured"), F.col("_text")).alias("_mtext"),
        F.lower(F.col("_text")).alias("_lc"),
    )
    joined = with_place_mentions(staged, ["dedupe_hash"] + ENVELOPE_KEY, "_mtext", gazetteer)
    hit_cols = {f"_hits_{name}": count_contained("_lc", kw) for name, _, kw in rules.TEXT_CLASSES}
    joined = joined.select("*", *[c.alias(n) for n, c in hit_cols.items()])
    t_kind, t_conf = text_class_from_hits(F.col("_text"), [F.col(n) for n in hit_cols])
    empty = F.array().cast("array<string>")
    geo, _ = located_geo(F.col("geo"), F.col("entities"), F.col("best"))
    c_kind, c_conf = cameo_class(metadata_value("event_code"))
    a_kind, a_conf = acled_class(metadata_value("event_type"))
    src = F.col("source")
    kind = F.when(src == "gdelt", c_kind).when(src == "acled", a_kind).otherwise(t_kind)
    conf = F.when(src == "gdelt", c_conf).when(src == "acled", a_conf).otherwise(t_conf)
    typed = joined.select(
        "*", kind.alias("_kind"), conf.alias("_conf"),
        F.when(F.col("_structured"), F.col("geo")).otherwise(geo).alias("_geo"),
        F.when(F.col("_structured"), empty).otherwise(F.coalesce(F.col("entities"), empty)).alias("_entities"),
    )
    sev = severity(src, metadata_value("goldstein_scale"), metadata_value("fatalities"), F.col("_kind"))
    outputs = {
        "geo": F.col("_geo"), "entities": F.col("_entities"), "event_type": F.col("_kind"),
        "confidence": F.col("_conf"), "severity": sev,
    }
    return typed.select(
        *[outputs[c].alias(c) if c in outputs else F.col(c) for c in ENRICHED_COLUMNS], *(keep or [])
    )


def process_events(envelopes: DataFrame, gazetteer: DataFrame, as_of: str | datetime,
                   gates: bool = True, keep_time: bool = False) -> DataFrame:
    """Main consumer: freshness gate, language gate, content dedup, enrichment.

    ``gates=False`` runs every envelope straight into the (global) dedup.
    ``keep_time`` also returns ``_t``, the parsed timestamp.
    """
    return enrich(survivors(envelopes, as_of, gates), gazetteer, keep=["_t"] if keep_time else None)


def consumer_funnel(envelopes: DataFrame, as_of: str | datetime,
                    by: list[str] | None = None) -> DataFrame:
    """Processed, stale, non-Latin, dedup-checked, duplicate, distinct-key and
    written counts of one run, in one aggregation; ``by`` splits them by
    columns (``source`` keeps the laws per group, as the story hash
    includes the source).  Messages read twice count once: only their flags
    and hashes are compared, not their texts."""
    flagged = flag_envelopes(envelopes, as_of, gates=True)
    flagged = flagged.select(*ENVELOPE_KEY, *(by or []), "_fresh", "_latin", "dedupe_hash").distinct()
    checked = F.col("_fresh") & F.col("_latin")
    grouped = flagged.groupBy(*by) if by else flagged
    agg = grouped.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~F.col("_fresh")).alias("stale"),
        F.count_if(F.col("_fresh") & ~F.col("_latin")).alias("non_latin"),
        F.count_if(checked).alias("dedup_checked"),
        F.count_distinct(F.when(checked, F.col("dedupe_hash"))).alias("distinct_keys"),
    )
    return agg.select(
        *(by or []),
        "processed", "stale", "non_latin", "dedup_checked",
        (F.col("dedup_checked") - F.col("distinct_keys")).alias("duplicates"),
        "distinct_keys",
        F.col("distinct_keys").alias("written"),
    ).select(
        *(by or []),
        *[F.col(c).cast("bigint") for c in
          ["processed", "stale", "non_latin", "dedup_checked", "duplicates", "distinct_keys", "written"]]
    )


def publish_enriched(enriched: DataFrame, topic: str = "enriched.events",
                     keep: list[str] | None = None) -> DataFrame:
    """One message per enriched row: the whole record as JSON, nulls kept.

    ``keep`` names extra columns to carry next to the message.
    """
    value = F.to_json(
        F.struct(*ENVELOPE_FIELDS, "event_type", "confidence", "severity", "entities", "dedupe_hash"),
        {"ignoreNullFields": "false"},
    )
    return enriched.select(
        F.lit(topic).alias("topic"), "event_id", value.alias("value"), *(keep or [])
    )


def run_consumer(envelopes: DataFrame, gazetteer, as_of: str | datetime, table,
                 feed_path: str, run_id: str, gates: bool = True, dead_letters=None,
                 failure: Column | None = None) -> dict:
    """One consumer run: gate, deduplicate and enrich, append the rows to the
    event table, land the enriched records for ``run_id`` and return the
    funnel counts.

    ``envelopes`` should be read with the message-level distinct (the
    default of ``read_raw_envelopes``) so the funnel counts each message
    once.  The gate counts are observed while the rows flow through the run
    (no second pass over the input).  The enriched rows are written once and
    read by both writes.  Rerunning with the same ``run_id``
    overwrites the landed records, and the table's latest-wins read makes
    the repeated append invisible.

    A row whose enrichment fails goes to ``dead_letters`` (by default next to
    the feed) with the reason, and the run goes on; its story stays taken.
    ``failure`` is described at ``enrich_apart``.
    """
    from pyspark.sql import Observation

    from tidemark.plans.failures import DeadLetters, enrich_apart

    dead = dead_letters or DeadLetters(envelopes.sparkSession, f"{feed_path.rstrip('/')}-failed")
    observed = Observation(f"consumer-{run_id}")
    flagged = flag_envelopes(envelopes, as_of, gates).observe(
        observed,
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~F.col("_fresh")).alias("stale"),
        F.count_if(F.col("_fresh") & ~F.col("_latin")).alias("non_latin"),
        F.count_if(F.col("_fresh") & F.col("_latin")).alias("dedup_checked"),
    )
    enriched = enrich_apart(first_arrivals(flagged), lambda rows: enrich(rows, gazetteer, keep=["_t"]), dead, run_id, failure)
    written = store_and_publish(enriched, table, feed_path, run_id)
    failed = enriched.sparkSession.read.parquet(f"{dead.path}/letters/run_id={run_id}").count()
    counts = observed.get
    checked = int(counts["dedup_checked"])
    return {
        "processed": int(counts["processed"]), "stale": int(counts["stale"]),
        "non_latin": int(counts["non_latin"]), "dedup_checked": checked,
        "duplicates": checked - written - failed, "distinct_keys": written + failed, "written": written, "failed": failed,
    }


def store_and_publish(enriched: DataFrame, table, feed_path: str, run_id: str) -> int:
    """Appends enriched rows to the event table and lands their records, with
    the coordinates of the raw message (``origin``).  Returns their number."""
    from tidemark.operators.store import to_stored
    from tidemark.plans.producers import write_topic

    table.append(to_stored(enriched))
    origin = F.struct(*ENVELOPE_KEY).alias("origin")
    write_topic(publish_enriched(enriched, keep=[origin]), feed_path, run_id)
    return enriched.count()


def replay_failed(dead, gazetteer, table, feed_path: str, run_id: str, failure: Column | None = None) -> int:
    """Enriches, stores and publishes the open dead letters, and marks them as
    done.  Those that fail again stay.  Returns how many were stored.

    The marks come last: a replay that stops before them runs again in full,
    which the table's latest-wins read and the run's folder make harmless."""
    from tidemark.plans.failures import DeadLetters, enrich_apart, written_once

    letters = dead.open()
    if letters is None or letters.isEmpty():
        return 0
    again = DeadLetters(dead.spark, f"{dead.path}/again")
    letters = written_once(letters.drop("reason"))
    enriched = enrich_apart(letters, lambda rows: enrich(rows, gazetteer, keep=["_t"]), again, run_id, failure)
    stored = store_and_publish(enriched, table, feed_path, run_id) if not enriched.isEmpty() else 0
    dead.mark_done(enriched, run_id)
    return stored


def published_events(spark, feed_path: str) -> DataFrame:
    """The landed enriched records as rows again, with the coordinates of
    their raw message and the ``run_id`` that published them."""
    feed = spark.read.parquet(feed_path)
    value = F.from_json("value", ENRICHED_ENVELOPE)
    return feed.select("origin.*", "run_id", F.inline(F.array(value)))
