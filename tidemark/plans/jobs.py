"""Ready-to-run jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding the tables
(``<name>.parquet`` each) and returns a lazy DataFrame.  Reporting
parameters (the reporting instant, limits, search strings) are keyword
arguments with the defaults of the standard reports.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import rules
from tidemark.functions import strip
from tidemark.operators import classify as C
from tidemark.operators import dashboard as DB
from tidemark.operators import latency as L
from tidemark.operators import dedup as D
from tidemark.operators import gates as G
from tidemark.operators import incidents as IN
from tidemark.operators import names as N
from tidemark.operators import nearest as NE
from tidemark.operators import places as P
from tidemark.operators import store as S
from tidemark.plans import backfill as BF
from tidemark.plans import consumer as K
from tidemark.plans import producers as PR
from tidemark.plans import upkeep as UP
from tidemark.plans.dashboard import Dashboard
from tidemark.plans.failures import DeadLetters, written_once
from tidemark.plans.intake import Intake, Payloads
from tidemark.schemas import ENVELOPE_KEY, STORED_KEY
from tidemark.session import ensure_utc, scratch_dir, spread, stream_source_path, table_path
from tidemark.sources import conflict as CF
from tidemark.sources import exports as EX
from tidemark.sources import feeds as FD
from tidemark.sources import places as GZ
from tidemark.sources import posts as PS
from tidemark.sources import raw as R
from tidemark.sources import wiki as WK
from tidemark.streaming import consumer as SC
from tidemark.streaming import live as SL

AS_OF = "2026-12-31T00:00:00Z"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))


def envelopes(spark: SparkSession, base: str, distinct: bool = True) -> DataFrame:
    """Envelopes of the raw topics.  Jobs that return a few columns per message
    read with ``distinct=False`` and drop copies at the end, so filters reach
    the parsed rows and no message text is shuffled."""
    return R.read_raw_envelopes(spread(_table(spark, base, "raw_messages")), distinct)


def gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return GZ.load_gazetteer(_table(spark, base, "places"))


def event_writes(spark: SparkSession, base: str) -> DataFrame:
    return _table(spark, base, "event_store")


def event_rows(spark: SparkSession, base: str) -> DataFrame:
    return S.compact_event_store(event_writes(spark, base))


# -- raw envelopes ---------------------------------------------------------

def read_raw_envelopes_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed envelopes of the raw topic dump, one per distinct message."""
    return envelopes(spark, base)


def validate_envelopes_job(spark: SparkSession, base: str) -> DataFrame:
    """Schema errors of every distinct raw message."""
    return R.validate_envelopes(_table(spark, base, "raw_messages"))


def filter_fresh_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Envelopes that pass the freshness gate at the reporting instant."""
    return G.filter_fresh(envelopes(spark, base, distinct=False), as_of).select(*ENVELOPE_KEY, "event_id", "source").distinct()


def filter_latin_job(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes written mainly in Latin script, with their letter counts."""
    return G.filter_latin(envelopes(spark, base, distinct=False)).select(
        *ENVELOPE_KEY, "event_id", "latin", "non_latin"
    ).distinct()


def dedup_content_job(spark: SparkSession, base: str) -> DataFrame:
    """First arrival of every story hash."""
    return D.dedup_content(envelopes(spark, base, distinct=False)).select(*ENVELOPE_KEY, "event_id", "dedupe_hash")


# -- classification --------------------------------------------------------

def classify_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Keyword class and confidence of every envelope's text."""
    env = envelopes(spark, base, distinct=False).withColumn(
        "_text", C.enrichment_text(F.col("raw_text"), F.col("title"))
    )
    return C.classify_text(env, "_text").select(*ENVELOPE_KEY, "event_type", "confidence").distinct()


def classify_cameo_job(spark: SparkSession, base: str) -> DataFrame:
    """Class and confidence of coded events from their event code."""
    env = envelopes(spark, base, distinct=False).filter(F.col("source") == "gdelt")
    kind, conf = C.cameo_class(C.metadata_value("event_code"))
    return env.select(
        *ENVELOPE_KEY,
        strip(F.coalesce(C.metadata_value("event_code"), F.lit(""))).alias("event_code"),
        kind.alias("event_type"),
        conf.alias("confidence"),
    ).distinct()


def classify_acled_job(spark: SparkSession, base: str) -> DataFrame:
    """Class and confidence of conflict-data records from their label."""
    env = envelopes(spark, base, distinct=False).filter(F.col("source") == "acled")
    kind, conf = C.acled_class(C.metadata_value("event_type"))
    return env.select(
        *ENVELOPE_KEY,
        F.lower(C.metadata_value("event_type")).alias("label"),
        kind.alias("event_type"),
        conf.alias("confidence"),
    ).distinct()


def score_severity_job(spark: SparkSession, base: str) -> DataFrame:
    """Severity of every parsed enriched message, recomputed."""
    live = R.read_live_events(_table(spark, base, "enriched_messages"))
    return C.score_severity(live).select("topic", "kafka_partition", "kafka_offset", "severity")


def enrich_structured_job(spark: SparkSession, base: str) -> DataFrame:
    """Classes and severity of coded and conflict-data envelopes."""
    env = envelopes(spark, base, distinct=False).filter(F.col("source").isin("gdelt", "acled"))
    src = F.col("source")
    c_kind, c_conf = C.cameo_class(C.metadata_value("event_code"))
    a_kind, a_conf = C.acled_class(C.metadata_value("event_type"))
    typed = env.withColumns(
        {
            "event_type": F.when(src == "gdelt", c_kind).otherwise(a_kind),
            "confidence": F.when(src == "gdelt", c_conf).otherwise(a_conf),
            "entities": F.array().cast("array<string>"),
        }
    )
    return C.score_severity(typed).select(
        *ENVELOPE_KEY, "event_type", "confidence", "severity", "entities"
    ).distinct()


def _text_rows(spark: SparkSession, base: str) -> DataFrame:
    env = envelopes(spark, base)
    return env.filter(~F.coalesce(F.col("source").isin("gdelt", "acled"), F.lit(False)))


def enrich_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Places, position, class and severity of free-text envelopes."""
    env = _text_rows(spark, base).withColumn("dedupe_hash", F.lit(""))
    out = K.enrich(env, gazetteer(spark, base))
    return out.select(*ENVELOPE_KEY, "geo", "event_type", "confidence", "severity", "entities")


# -- places ----------------------------------------------------------------

def load_gazetteer_job(spark: SparkSession, base: str) -> DataFrame:
    """One lookup row per lower-cased place name."""
    return gazetteer(spark, base)


def extract_places_job(spark: SparkSession, base: str) -> DataFrame:
    """Gazetteer place names mentioned in every envelope's text."""
    env = envelopes(spark, base, distinct=False).withColumn(
        "_text", C.enrichment_text(F.col("raw_text"), F.col("title"))
    )
    return P.extract_places(env.select(*ENVELOPE_KEY, "_text"), ENVELOPE_KEY, "_text",
                            gazetteer(spark, base)).select(*ENVELOPE_KEY, "entities").distinct()


def geocode_names_job(spark: SparkSession, base: str) -> DataFrame:
    """Place lookup names resolved through the gazetteer."""
    lookups = _table(spark, base, "place_lookups").select("name", "looked_up_at")
    return P.geocode_names(lookups, "name", gazetteer(spark, base))


def geocode_entities_job(spark: SparkSession, base: str) -> DataFrame:
    """Envelope positions filled from their best place mention."""
    env = envelopes(spark, base, distinct=False).withColumn(
        "_text", C.enrichment_text(F.col("raw_text"), F.col("title"))
    )
    joined = P.with_place_mentions(env, ENVELOPE_KEY, "_text", gazetteer(spark, base))
    geo, matched = P.located_geo(F.col("geo"), F.col("entities"), F.col("best"))
    return joined.select(
        *ENVELOPE_KEY,
        geo["lat"].alias("lat"),
        geo["lon"].alias("lon"),
        geo["country_code"].alias("country_code"),
        geo["location_name"].alias("location_name"),
        matched.alias("matched_name"),
    ).distinct()


def assign_region_job(spark: SparkSession, base: str) -> DataFrame:
    """Event-table region of every envelope's country code."""
    env = envelopes(spark, base, distinct=False)
    return env.select(
        *ENVELOPE_KEY,
        F.col("geo.country_code").alias("country_code"),
        P.region_of(F.col("geo.country_code")).alias("region"),
    ).distinct()


def keyword_impact_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """What each class keyword does to the stories read from free text."""
    free = envelopes(spark, base, distinct=False).filter(
        ~F.coalesce(F.col("source").isin(*rules.STRUCTURED_SOURCES), F.lit(False)))
    stories = K.survivors(free, as_of).select(C.enrichment_text(F.col("raw_text"), F.col("title")).alias("text"))
    return C.keyword_impact(stories, "text")


# -- consumer --------------------------------------------------------------

def process_events_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """The consumer's rows: gated, deduplicated and enriched envelopes."""
    # Re-read copies share their story hash, so the hash dedup removes them
    # too and the message-level distinct (a full shuffle) is not needed.
    return K.process_events(envelopes(spark, base, distinct=False), gazetteer(spark, base), as_of)


def process_events_ungated_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """The consumer without the freshness and script gates."""
    return K.process_events(envelopes(spark, base, distinct=False), gazetteer(spark, base), as_of,
                            gates=False)


def to_stored_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """The consumer's rows shaped as event-table rows."""
    rows = K.process_events(envelopes(spark, base, distinct=False), gazetteer(spark, base), as_of,
                            keep_time=True)
    return S.to_stored(rows)


def consumer_funnel_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Processed, dropped, deduplicated and written counts of the consumer."""
    return K.consumer_funnel(envelopes(spark, base, distinct=False), as_of)


def publish_enriched_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Messages of the enriched topic for the consumer's rows."""
    return K.publish_enriched(process_events_job(spark, base, as_of))


def newest_conflict_europe_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """The 100 newest conflict events in Europe over the last seven days,
    from the raw topics to the answer."""
    stored = S.with_event_date(to_stored_job(spark, base, as_of))
    return S.recent_events(stored, as_of, region="europe", event_type="conflict",
                           hours=168, limit=100)


# -- event table -----------------------------------------------------------

def compact_event_store_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of every event-table key."""
    return event_rows(spark, base)


def to_result_job(spark: SparkSession, base: str) -> DataFrame:
    """Event-table rows shaped as query results."""
    return S.to_result(event_rows(spark, base))


def recent_events_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Newest events of the last 168 hours, as results."""
    return S.recent_events(event_rows(spark, base), as_of)


def bucket_events_job(spark: SparkSession, base: str, region: str = "europe",
                      time_bucket: str = "2026-12-20T14") -> DataFrame:
    """One region-hour of the event table, newest first."""
    return S.bucket_events(event_rows(spark, base), region, time_bucket)


def newest_per_bucket_job(spark: SparkSession, base: str, n: int = 76) -> DataFrame:
    """Newest rows of every region-hour, ranked."""
    return S.newest_per_bucket(event_rows(spark, base), n)


def unusual_days_job(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a country has far more events than in the weeks before."""
    return S.unusual_days(event_rows(spark, base))


def group_incidents_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored reports grouped into incidents, with the sources that confirm each."""
    return IN.group_incidents(event_rows(spark, base))


def name_located_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored events with a position but no place name, and the nearest known place."""
    places = GZ.load_gazetteer(_table(spark, base, "places"), spelled=True)
    return NE.name_located_events(event_rows(spark, base), places, STORED_KEY)


def _own_table(spark: SparkSession, base: str, purpose: str) -> S.EventTable:
    """An event table that goes on from the stored history without changing it."""
    return S.EventTable(spark, scratch_dir(spark, purpose), history=[table_path(base, "event_store")])


def reenrich_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Enriches stored free-text events again with the places learned since,
    writes what changed to the event table, and returns the new values."""
    table = _own_table(spark, base, "reenriched")
    places = UP.current_gazetteer(_table(spark, base, "places"), _table(spark, base, "place_lookups"))
    fresh = written_once(UP.reenrich_history(table.latest(), places))
    table.append(UP.changed_rows(fresh))
    return fresh.select(*STORED_KEY, *[F.col(f"new_{c}").alias(c if c != "region" else "new_region") for c in UP.FRESH])


def repair_event_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the published events that the event table lacks, and returns them."""
    return UP.repair(_own_table(spark, base, "repaired"), live_events(spark, base))


def refresh_dashboard_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Builds and publishes the live map's tables; the events that it shows."""
    board = Dashboard(spark, scratch_dir(spark, "dashboard"))
    board.refresh(live_events(spark, base), event_rows(spark, base), as_of)
    return board.tables()["events"]


# -- live working set ------------------------------------------------------

def live_events(spark: SparkSession, base: str) -> DataFrame:
    return R.read_live_events(spread(_table(spark, base, "enriched_messages")))


def working_set(spark: SparkSession, base: str) -> DataFrame:
    return DB.merge_live_history(live_events(spark, base), event_rows(spark, base))


def dedup_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """First located live copy of every event id."""
    return D.dedup_ids(live_events(spark, base)).select("event_id", "kafka_partition", "kafka_offset")


def merge_live_history_job(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard working set: live events plus stored history."""
    return working_set(spark, base).select(*DB.WORKING_SET)


def filter_facets_job(spark: SparkSession, base: str, types=("conflict", "terrorism"),
                      sources=("gdelt", "rss")) -> DataFrame:
    """Working-set events of the chosen types and sources."""
    return DB.filter_facets(working_set(spark, base), set(types), set(sources)).select("event_id")


def search_location_job(spark: SparkSession, base: str, q: str = " VELNA ") -> DataFrame:
    """Working-set events whose place matches a search string."""
    return DB.search_location(working_set(spark, base), q).select("event_id")


def feed_top_job(spark: SparkSession, base: str, q: str = "velna", order: str = "newest",
                 n: int = 200) -> DataFrame:
    """Newest working-set events matching a place search, ranked."""
    found = DB.search_location(working_set(spark, base), q)
    return DB.feed_top(found, order, n).select("event_id", F.col("rank").cast("int"))


def live_tail_job(spark: SparkSession, base: str, n: int = 5000) -> DataFrame:
    """The last live events by arrival, numbered in arrival order."""
    return DB.live_tail(live_events(spark, base), n).select(
        "kafka_partition", "kafka_offset", "event_id", F.col("pos").cast("int")
    )


def to_feed_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Display fields of the working set."""
    return DB.to_feed(working_set(spark, base), as_of)


def classify_fallback_job(spark: SparkSession, base: str) -> DataFrame:
    """Live events' class, filled from a second rule set when missing."""
    live = live_events(spark, base)
    code = F.coalesce(C.metadata_value("event_code"), C.metadata_value("EventCode"))
    kind = C.fallback_class(F.col("source"), F.col("event_type"), C.metadata_value("event_type"),
                            code, F.col("title"), F.col("raw_text"))
    return live.select("kafka_partition", "kafka_offset", kind.alias("event_type"))


def source_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Working-set events per source."""
    return DB.source_counts(working_set(spark, base))


def feed_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Working-set total, active sources and the last live arrival."""
    return DB.feed_stats(working_set(spark, base))


def heat_grid_job(spark: SparkSession, base: str, cell_deg: float = 1.0) -> DataFrame:
    """Severity-weighted working-set density per degree cell."""
    return DB.heat_grid(working_set(spark, base), cell_deg)


def link_consecutive_job(spark: SparkSession, base: str, n: int = 200) -> DataFrame:
    """Links between consecutive recent live events of one source."""
    return DB.link_consecutive(D.dedup_ids(live_events(spark, base)), n)


def events_per_minute_job(spark: SparkSession, base: str) -> DataFrame:
    """Kept live events per minute of arrival, idle minutes included."""
    return DB.events_per_minute(D.dedup_ids(live_events(spark, base)))


def infer_geo_job(spark: SparkSession, base: str) -> DataFrame:
    """Map positions of live events from coordinates, text or country."""
    return P.infer_geo(live_events(spark, base)).select(
        "kafka_partition", "kafka_offset", "lat", "lon", "via"
    )


def live_frames_job(spark: SparkSession, base: str, size: int = 50) -> DataFrame:
    """Live events packed into socket frames of at most 50."""
    return DB.live_frames(live_events(spark, base), size)


def cap_rate_job(spark: SparkSession, base: str) -> DataFrame:
    """Social and wiki envelopes kept by the per-period rate cap."""
    arrivals = envelopes(spark, base, distinct=False).select(*ENVELOPE_KEY, "source", "ingest_ts").distinct()
    return DB.cap_rate(arrivals).select(*ENVELOPE_KEY, "source", "window_start")


def distinct_stories_approx_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate distinct stories per source and day."""
    flagged = K.flag_envelopes(envelopes(spark, base, distinct=False), as_of)
    checked = flagged.filter(F.col("_fresh") & F.col("_latin")).select(*ENVELOPE_KEY, "source", "ingest_ts", "dedupe_hash").distinct()
    # An HLL sketch per group: exact while a group is small (list and set
    # modes), about 0.8% relative error once it is large, a fixed-size
    # buffer per group either way, and mergeable into weekly or monthly
    # figures without rereading the envelopes.
    sketches = checked.groupBy("source", F.to_date("ingest_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.hll_sketch_agg("dedupe_hash", 14).alias("_sketch"),
    )
    return sketches.select("source", "day", "envelopes",
                           F.hll_sketch_estimate("_sketch").alias("stories"))


# -- places upkeep ---------------------------------------------------------

def merge_learned_places_job(spark: SparkSession, base: str) -> DataFrame:
    """The learned gazetteer overlay after adding resolved lookups."""
    return P.merge_learned_places(GZ.learned_layer(_table(spark, base, "places")),
                                  _table(spark, base, "place_lookups"))


def unresolved_places_job(spark: SparkSession, base: str) -> DataFrame:
    """Entity names no gazetteer entry or past lookup answers."""
    return P.unresolved_places(live_events(spark, base), gazetteer(spark, base),
                               _table(spark, base, "place_lookups"))


def geocode_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """How entity lookups are answered: base, learned or not at all."""
    return P.geocode_coverage(live_events(spark, base), gazetteer(spark, base))


def find_unlisted_places_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Place names in free text that the gazetteer does not list.

    A quarter of the listed names is withheld to measure the finder; the
    measured recall and the finder itself are kept in the shared folder."""
    free = process_events_job(spark, base, as_of).filter(~F.coalesce(F.col("source").isin(*rules.STRUCTURED_SOURCES), F.lit(False)))
    texts = written_once(free.select(C.enrichment_text(F.col("raw_text"), F.col("title")).alias("text"), "entities"))
    keys = gazetteer(spark, base).filter(F.trim("key") != "").withColumn("withheld", F.substring(F.sha2("key", 256), 1, 1).isin(*"0123"))
    listed = keys.filter(~F.col("withheld"))
    finder = N.train_names(texts, "text", listed)
    root = scratch_dir(spark, "place-finder")
    finder.save(spark, f"{root}/finder")
    found = written_once(N.find_names(texts, "text", finder, listed))
    withheld = keys.filter("withheld")
    N.recall_of(texts.select(F.explode("entities").alias("name")), withheld, found).write.json(f"{root}/recall")
    return found.join(withheld.select("key", "withheld"), "key", "left").select(
        "key", "texts", F.coalesce("withheld", F.lit(False)).alias("withheld"))


# -- latency probes --------------------------------------------------------

def reconcile_delivery_job(spark: SparkSession, base: str) -> DataFrame:
    """Latency of every sent probe to its first landing."""
    return L.reconcile_delivery(_table(spark, base, "probe_log"))


def latency_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Per probe run: counts, miss rate and latency statistics."""
    return L.latency_summary(reconcile_delivery_job(spark, base))


def latency_percentiles_approx_job(spark: SparkSession, base: str) -> DataFrame:
    """Per probe run: approximate latency percentiles."""
    return L.latency_percentiles_approx(reconcile_delivery_job(spark, base))


# -- sources and producers -------------------------------------------------

def _instant(as_of: str) -> datetime:
    return datetime.fromisoformat(as_of.replace("Z", "+00:00")).astimezone(timezone.utc)


def scan_export_archives_job(spark: SparkSession, base: str) -> DataFrame:
    """Field lists of the lines of every landed export archive."""
    return EX.scan_export_archives(spread(_table(spark, base, "export_files")))


def select_new_exports_job(spark: SparkSession, base: str) -> DataFrame:
    """Export archives announced by the manifest polls, once each."""
    return EX.select_new_exports(_table(spark, base, "export_manifests"))


def scan_conflict_pages_job(spark: SparkSession, base: str) -> DataFrame:
    """Records of the successful conflict-data pages."""
    return CF.scan_conflict_pages(_table(spark, base, "conflict_pages"))


def scan_feed_entries_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per entry of every well-formed feed document."""
    return FD.scan_feed_entries(_table(spark, base, "feed_documents"))


def scan_post_commits_job(spark: SparkSession, base: str) -> DataFrame:
    """Newly created posts with text from the social commits."""
    return PS.scan_post_commits(_table(spark, base, "post_commits"))


def scan_change_log_job(spark: SparkSession, base: str) -> DataFrame:
    """English-wiki change messages and their fields."""
    return WK.scan_change_log(_table(spark, base, "wiki_changes"))


def ingest_coded_exports_job(spark: SparkSession, base: str) -> DataFrame:
    """Conflict envelopes of the announced export archives."""
    return PR.ingest_coded_exports(_table(spark, base, "export_manifests"),
                                   spread(_table(spark, base, "export_files")))


def ingest_conflict_pages_job(spark: SparkSession, base: str, as_of: str = AS_OF,
                              previous_mark: str | None = None) -> DataFrame:
    """Envelopes of the conflict-data records in the pull window."""
    return PR.ingest_conflict_pages(_table(spark, base, "conflict_pages"), _instant(as_of),
                                    previous_mark)


def conflict_high_water_mark_job(spark: SparkSession, base: str, as_of: str = AS_OF,
                                 previous_mark: str | None = None) -> DataFrame:
    """The next cursor of the incremental conflict-data pull."""
    return PR.conflict_high_water_mark(_table(spark, base, "conflict_pages"), _instant(as_of),
                                       previous_mark)


def ingest_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes of new feed entries, each key once."""
    return PR.ingest_feeds(_table(spark, base, "feed_documents"))


def ingest_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes of keyword-gated, rate-capped new posts."""
    return PR.ingest_posts(_table(spark, base, "post_commits"))


def ingest_wiki_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes of keyword-gated English-wiki changes."""
    return PR.ingest_wiki_changes(_table(spark, base, "wiki_changes"))


def backfill_exports_job(spark: SparkSession, base: str, start: datetime | None = None,
                         end: datetime | None = None) -> DataFrame:
    """Event-table rows one backfill over the slot range writes."""
    return BF.backfill_exports(spark, spread(_table(spark, base, "export_files")), start, end)


def backfill_summary_job(spark: SparkSession, base: str, start: datetime | None = None,
                         end: datetime | None = None) -> DataFrame:
    """Slots, empty slots and events written by a backfill."""
    return BF.backfill_summary(spark, spread(_table(spark, base, "export_files")), start, end)


def resume_backfill_job(spark: SparkSession, base: str, start: datetime | None = None,
                        end: datetime | None = None, batch_days: int = 30,
                        stop_after_batches: int = 1) -> DataFrame:
    """Runs a backfill that stops after some batches, restarts it with the
    same arguments, and returns the finished result."""
    files = spread(_table(spark, base, "export_files"))
    runner = BF.ResumableBackfill(spark, scratch_dir(spark, "backfill"))
    runner.run(files, start, end, batch_slots=96 * batch_days, stop_after_batches=stop_after_batches)
    runner.run(files, start, end, batch_slots=96 * batch_days)
    return runner.result()


def upsert_events_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Merges this run's stored rows into the event table (history kept
    read-only, new versions appended to a run folder) and returns the
    table as read latest-wins."""
    table = S.EventTable(spark, scratch_dir(spark, "event-table"),
                         history=[table_path(base, "event_store")])
    S.upsert_events(table, to_stored_job(spark, base, as_of))
    return table.latest().drop("write_version")


def rewrite_closed_dates_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Rewrites the event table's dates before the day of ``as_of`` so that
    only the latest version of each event is kept; rows per date before and
    after."""
    ensure_utc(spark)
    table = S.EventTable(spark, scratch_dir(spark, "event-table"), history=[table_path(base, "event_store")])
    return table.rewrite_closed(_instant(as_of).date())


def produce_raw_topic_job(spark: SparkSession, base: str) -> DataFrame:
    """The messages that the five producers put on the raw topics, landed
    where ``read_raw_envelopes`` can read them."""
    envelopes = PR.union_sources(
        ingest_coded_exports_job(spark, base), ingest_conflict_pages_job(spark, base), ingest_feeds_job(spark, base),
        ingest_posts_job(spark, base), ingest_wiki_changes_job(spark, base))
    return spark.read.parquet(PR.write_topic(PR.raw_messages(envelopes), scratch_dir(spark, "raw-topics"), "1"))


def payloads(spark: SparkSession, base: str) -> Payloads:
    """Everything the five sources have delivered."""
    names = ("export_manifests", "export_files", "conflict_pages", "feed_documents", "post_commits", "wiki_changes")
    return Payloads(*[_table(spark, base, n) for n in names])


def ingest_new_payloads_job(spark: SparkSession, base: str, unit: str = "month") -> DataFrame:
    """The producers run once per month of payloads; the envelopes that each run added."""
    found = Intake(spark, scratch_dir(spark, "intake")).run_all(payloads(spark, base), unit)
    return found.select("run_end", *PR.ENVELOPE_OUT)


def sources_to_event_table_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """The whole system once: source payloads, raw topics, consumer, enriched
    topic, event table."""
    messages = R.read_raw_envelopes(produce_raw_topic_job(spark, base), distinct=False)
    root = scratch_dir(spark, "whole-system")
    table = S.EventTable(spark, f"{root}/events")
    K.run_consumer(messages, gazetteer(spark, base), as_of, table, f"{root}/enriched", "1")
    return table.latest().drop("write_version")


def replay_failed_events_job(spark: SparkSession, base: str, as_of: str = AS_OF,
                             failure: Column | None = None) -> DataFrame:
    """A consumer run in which some events fail, and the replay once the cause
    is mended.  ``failure`` gives the reason per envelope; by default every
    tenth message fails.  Returns all published events."""
    if failure is None:
        failure = F.when(F.col("seq") % 10 == 0, F.lit("made to fail"))
    root = scratch_dir(spark, "replay")
    table, dead, places = S.EventTable(spark, f"{root}/events"), DeadLetters(spark, f"{root}/failed"), gazetteer(spark, base)
    K.run_consumer(envelopes(spark, base, distinct=False), places, as_of, table, f"{root}/enriched", "first", dead_letters=dead,
                   failure=failure)
    K.replay_failed(dead, places, table, f"{root}/enriched", "replay")
    return K.published_events(spark, f"{root}/enriched").select(
        *ENVELOPE_KEY, "event_id", "source", "geo", "event_type", "confidence", "severity", "entities", "dedupe_hash",
        (F.col("run_id") == "replay").alias("replayed"))


# -- streaming -------------------------------------------------------------

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_events_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Runs the streaming consumer over the raw topic dump until drained and
    returns one row per surviving story hash."""
    root = scratch_dir(spark, "stream-events")
    msgs = SC.read_message_stream(spark, stream_source_path(base, "raw_messages"))
    # The topic dump is landed as one file, so each batch is spread over the
    # cores before parsing.
    _run(SC.start_consumer(spark, msgs, gazetteer(spark, base), as_of, S.EventTable(spark, f"{root}/table"),
                           f"{root}/enriched", f"{root}/checkpoint",
                           spread_partitions=spark.sparkContext.defaultParallelism))
    feed = spark.read.parquet(f"{root}/enriched")
    return feed.select("dedupe_hash", "source", "event_id", "event_type", "severity")


def shared_event_table_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """One event table with three writers in turn: stored history, the archive
    backfill and the live stream; the rows that every reader then sees."""
    ensure_utc(spark)
    root = scratch_dir(spark, "shared-table")
    table = S.EventTable(spark, f"{root}/table", history=[table_path(base, "event_store")])
    table.append(backfill_exports_job(spark, base))
    msgs = SC.read_message_stream(spark, stream_source_path(base, "raw_messages"))
    _run(SC.start_consumer(spark, msgs, gazetteer(spark, base), as_of, table, f"{root}/enriched", f"{root}/checkpoint",
                           spread_partitions=spark.sparkContext.defaultParallelism, dedup=SC.stream_spaced_stories))
    return table.latest().drop("write_version")


def stream_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Streaming content dedup (no gates) drained into a table."""
    root = scratch_dir(spark, "stream-dedup")
    msgs = SC.read_message_stream(spark, stream_source_path(base, "raw_messages"))
    SC.use_rocksdb_state(spark)
    deduped = SC.stream_dedup(SC.stream_envelopes(msgs, distinct=False))
    q = (deduped.select("dedupe_hash", "source", "event_id").writeStream.format("parquet")
         .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{root}/out")


def stream_source_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Running events per source from the enriched stream, drained."""
    root = scratch_dir(spark, "stream-source-counts")
    msgs = SC.read_message_stream(spark, stream_source_path(base, "enriched_messages"))
    _run(SL.start_source_counts(spark, msgs, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_cap_rate_job(spark: SparkSession, base: str) -> DataFrame:
    """The rate cap on the raw stream with counts kept in state, drained."""
    root = scratch_dir(spark, "stream-cap-rate")
    msgs = SC.read_message_stream(spark, stream_source_path(base, "raw_messages"))
    SC.use_rocksdb_state(spark)
    capped = SL.stream_cap_rate(SC.stream_envelopes(msgs.repartition(spark.sparkContext.defaultParallelism)))
    q = (capped.writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{root}/out")


def stream_feed_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Feed intake as a stream with checkpointed seen keys, drained."""
    root = scratch_dir(spark, "stream-feed-dedup")
    docs = SL.read_feed_stream(spark, stream_source_path(base, "feed_documents"))
    SC.use_rocksdb_state(spark)
    out = SL.stream_feed_dedup(docs).select(
        "event_id", "source_url", F.col("metadata")["feed_name"].alias("feed_name"), "ingest_ts"
    )
    q = (out.writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{root}/out")


# -- operational reports ---------------------------------------------------

def quarantined_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw messages whose value is not a JSON object, with coordinates."""
    return R.quarantined_messages(_table(spark, base, "raw_messages"))


def export_archive_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Landed export archives by decode status (ok, empty, broken)."""
    return EX.archive_status_counts(spread(_table(spark, base, "export_files")))


def rejected_feed_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Feed documents per feed that are not well-formed or of no known format."""
    return FD.rejected_documents(_table(spark, base, "feed_documents"))


def backfill_slot_status_job(spark: SparkSession, base: str, start: datetime | None = None,
                             end: datetime | None = None) -> DataFrame:
    """Per backfill slot: archives found, archives decoded and lines written."""
    return BF.slot_status(spark, spread(_table(spark, base, "export_files")), start, end)


def stream_events_per_minute_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute counts of kept live events from the enriched stream, with
    checkpointed counts; idle minutes are filled in when read."""
    root = scratch_dir(spark, "stream-per-minute")
    msgs = SC.read_message_stream(spark, stream_source_path(base, "enriched_messages"))
    _run(SL.start_events_per_minute(spark, msgs, f"{root}/out", f"{root}/checkpoint"))
    return DB.with_idle_minutes(SL.minute_counts(spark, f"{root}/out"))


def stream_live_frames_job(spark: SparkSession, base: str, size: int = 50) -> DataFrame:
    """Socket frames packed per micro-batch of the enriched stream."""
    root = scratch_dir(spark, "stream-frames")
    msgs = SC.read_message_stream(spark, stream_source_path(base, "enriched_messages"))
    _run(SL.start_live_frames(spark, msgs, f"{root}/out", f"{root}/checkpoint", size))
    return spark.read.parquet(f"{root}/out").select("batch_id", "frame_no", "size", "value")


def consumer_funnel_by_source_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """The consumer funnel per source: which feed loses envelopes at which gate."""
    return K.consumer_funnel(envelopes(spark, base, distinct=False), as_of, by=["source"])


def region_hour_counts_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Events per region and hour bucket of the event table over the last 168 hours."""
    return S.region_hour_counts(event_rows(spark, base), as_of)
