"""Producers: landed source payloads to raw envelopes on their topics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import rules
from tidemark.functions import iso_utc, percent_encode, strip, uuid5
from tidemark.operators.dedup import first_per_key
from tidemark.operators.gates import integer_text, is_conflict_code, keyword_gate, number_text
from tidemark.session import materialize
from tidemark.sources.conflict import scan_conflict_pages
from tidemark.sources.exports import scan_export_archives, select_new_exports
from tidemark.sources.feeds import scan_feed_entries
from tidemark.sources.wiki import scan_change_log

ENVELOPE_OUT = [
    "event_id", "source", "raw_text", "title", "timestamp", "source_url", "geo", "metadata",
    "ingest_ts",
]


def _geo(lat: Column | None = None, lon: Column | None = None, cc: Column | None = None,
         name: Column | None = None) -> Column:
    def v(c, t):
        return c.cast(t) if c is not None else F.lit(None).cast(t)

    return F.struct(
        v(lat, "double").alias("lat"), v(lon, "double").alias("lon"),
        v(cc, "string").alias("country_code"), v(name, "string").alias("location_name"),
    )


def _metadata(**items: Column) -> Column:
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in items]),
        F.array(*[c.cast("string") for c in items.values()]),
    )


def to_envelope(df: DataFrame, source: str, event_id: Column, raw_text: Column, title: Column,
                timestamp: Column, source_url: Column, geo: Column, metadata: Column,
                ingest_ts: Column) -> DataFrame:
    """The common envelope every producer publishes."""
    return df.select(
        event_id.alias("event_id"), F.lit(source).alias("source"),
        F.coalesce(raw_text, F.lit("")).alias("raw_text"), title.cast("string").alias("title"),
        timestamp.alias("timestamp"), source_url.alias("source_url"), geo.alias("geo"),
        metadata.alias("metadata"), ingest_ts.alias("ingest_ts"),
    )


def publish_raw(envelopes: DataFrame, topic: Column) -> DataFrame:
    """Messages for a raw topic: the envelope as JSON with nulls kept."""
    value = F.to_json(
        F.struct("event_id", "source", "raw_text", "title", "timestamp", "source_url", "geo",
                 "metadata"),
        {"ignoreNullFields": "false"},
    )
    return envelopes.select(topic.alias("topic"), "event_id", "ingest_ts", value.alias("value"))


def union_sources(*envelopes: DataFrame) -> DataFrame:
    """Bag union of the producers' envelopes (columns matched by name)."""
    out = envelopes[0]
    for df in envelopes[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def raw_messages(envelopes: DataFrame) -> DataFrame:
    """Envelopes as messages of the topics ``raw.<source>``, one partition
    each, with offsets from 0 in order of arrival, ties by event id.

    Offsets come from range partitions plus a count per task, so a source
    with most of the envelopes spreads over all tasks."""
    order = ["topic", "ingest_ts", "event_id"]
    messages = publish_raw(envelopes, F.concat(F.lit("raw."), F.col("source")))
    placed = materialize(
        messages.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)))
    counts = placed.groupBy("topic", "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("topic").orderBy("_task")) - F.col("_n")
    starts = counts.select("topic", "_task", (before - F.col("_first")).alias("_shift"))
    return placed.join(starts, ["topic", "_task"]).select(
        "event_id", "topic", F.lit(0).alias("kafka_partition"),
        (F.col("_at") + F.col("_shift")).alias("kafka_offset"), "ingest_ts", "value")


def write_topic(messages: DataFrame, path: str, run_id: str) -> str:
    """Land one run's topic messages in their own folder.

    Each run writes ``run_id=<id>`` with overwrite, so a replayed run
    replaces what it wrote instead of adding copies.  Returns the folder.
    """
    target = f"{path.rstrip('/')}/run_id={run_id}"
    messages.write.mode("overwrite").parquet(target)
    return target


# -- coded event exports ---------------------------------------------------

def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def coded_rows(lines: DataFrame) -> DataFrame:
    """Export lines that describe located conflict events, with their parsed
    fields: conflict code or Goldstein below -5, both coordinates numeric
    (zero valid) and a non-blank global id."""
    g = number_text(_field(30))
    staged = lines.withColumns(
        {
            "_gid": strip(_field(0)),
            "_code": _field(26),
            "_g": g,
            "_lat": number_text(_field(56)),
            "_lon": number_text(_field(57)),
        }
    )
    return staged.filter(
        is_conflict_code(F.col("_code"), F.col("_g"))
        & F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
        & (F.col("_gid") != "")
    )


def coded_text(actor1: Column, actor2: Column, code: Column, goldstein: Column) -> Column:
    """``A1 vs A2 — CAMEO C (Goldstein +G)``; blank actors are left out (the
    dash too when both are); the bracket only with a Goldstein value."""
    actors = F.concat_ws(" vs ", F.nullif(actor1, F.lit("")), F.nullif(actor2, F.lit("")))
    body = F.concat(F.lit("CAMEO "), code)
    with_actors = F.when(actors != "", F.concat(actors, F.lit(" — "), body)).otherwise(body)
    bracket = F.format_string("%+.1f", F.bround(goldstein, 1))
    return F.when(
        goldstein.isNotNull(), F.concat(with_actors, F.lit(" (Goldstein "), bracket, F.lit(")"))
    ).otherwise(with_actors)


def coded_fields(rows: DataFrame) -> DataFrame:
    """Adds the envelope members of coded export rows."""
    a1 = F.when(F.coalesce(_field(6), F.lit("")) != "", strip(_field(6)))
    a2 = F.when(F.coalesce(_field(16), F.lit("")) != "", strip(_field(16)))
    return rows.withColumns(
        {
            "_id": uuid5(rules.ENVELOPE_NAMESPACE, F.concat(F.lit("gdelt:"), F.col("_gid"))),
            "_a1": a1,
            "_a2": a2,
            "_text": coded_text(a1, a2, F.col("_code"), F.col("_g")),
            "_cc": F.nullif(strip(_field(53)), F.lit("")),
            "_url": F.nullif(strip(_field(60)), F.lit("")),
        }
    )


def ingest_coded_exports(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Conflict envelopes of the archives announced by manifest polls."""
    announced = select_new_exports(manifests).select(
        F.regexp_extract("url", r"([^/]+)$", 1).alias("file_name")
    ).distinct()
    chosen = files.join(announced, "file_name", "left_semi")
    return coded_envelopes(coded_fields(coded_rows(scan_export_archives(chosen, keep=["landed_at"]))))


def first_coded_rows(files: DataFrame) -> DataFrame:
    """The rows of ``coded_fields`` in some archives, each event once: from the
    archive that landed first, then the least file name, then the first line."""
    rows = coded_fields(coded_rows(scan_export_archives(files, keep=["landed_at"])))
    return first_per_key(rows, ["_id"], [F.col("landed_at"), F.col("file_name"), F.col("line_no")])


def coded_envelopes(rows: DataFrame) -> DataFrame:
    """Envelopes of the rows of ``coded_fields``."""
    return to_envelope(
        rows, "gdelt", F.col("_id"), F.col("_text"), F.lit(None).cast("string"),
        iso_utc(F.col("landed_at")), F.col("_url"),
        _geo(F.col("_lat"), F.col("_lon"), F.col("_cc")),
        _metadata(event_code=F.col("_code"), goldstein_scale=F.col("_g"), actor1=F.col("_a1"),
                  actor2=F.col("_a2")),
        F.col("landed_at"),
    )


# -- conflict-data pages ---------------------------------------------------

def conflict_window(as_of: datetime, previous_mark: str | None) -> tuple[str, str]:
    """Inclusive ``yyyy-MM-dd`` bounds of the incremental pull."""
    floor = previous_mark or (as_of - timedelta(days=425)).date().isoformat()
    ceiling = (as_of - timedelta(days=370)).date().isoformat()
    return floor, ceiling


def conflict_records_in_window(pages: DataFrame, as_of: datetime,
                               previous_mark: str | None = None) -> DataFrame:
    floor, ceiling = conflict_window(as_of, previous_mark)
    recs = scan_conflict_pages(pages)
    return recs.filter(F.col("event_date").between(floor, ceiling))


def conflict_high_water_mark(pages: DataFrame, as_of: datetime,
                             previous_mark: str | None = None) -> DataFrame:
    """Greatest non-empty event date in the window, else the previous mark."""
    recs = conflict_records_in_window(pages, as_of, previous_mark)
    top = recs.agg(F.max(F.when(F.col("event_date") != "", F.col("event_date"))).alias("m"))
    return top.select(F.coalesce(F.col("m"), F.lit(previous_mark).cast("string")).alias("mark"))


def ingest_conflict_pages(pages: DataFrame, as_of: datetime,
                          previous_mark: str | None = None) -> DataFrame:
    """Envelopes of the records in the pull window, one per record id, taken
    from the latest fetched page (then the highest page number)."""
    recs = conflict_records_in_window(pages, as_of, previous_mark)
    latest = first_per_key(
        recs, ["event_id_cnty"],
        [F.col("fetched_at").desc(), F.col("page_no").desc(), F.col("pos").asc()],
    )
    kind = F.coalesce(F.col("event_type"), F.lit(""))
    a1 = F.coalesce(F.col("actor1"), F.lit(""))
    a2 = F.coalesce(F.col("actor2"), F.lit(""))
    title = (
        F.when((a1 != "") & (a2 != ""), F.concat(kind, F.lit(": "), a1, F.lit(" vs "), a2))
        .when(a1 != "", F.concat(kind, F.lit(": "), a1))
        .otherwise(kind)
    )
    country = F.coalesce(F.col("country"), F.lit(""))
    date = F.coalesce(F.col("event_date"), F.lit(""))
    url = F.when(
        (country != "") & (date != ""),
        F.concat(F.lit(rules.ACLED_DASHBOARD_QUERY), percent_encode(country),
                 F.lit("&event_date="), date),
    ).otherwise(F.lit(rules.ACLED_DASHBOARD_URL))
    staged = latest.withColumn("_title", title)
    return to_envelope(
        staged, "acled",
        uuid5(rules.ENVELOPE_NAMESPACE, F.concat(F.lit("acled:"), F.coalesce("event_id_cnty", F.lit("")))),
        F.coalesce(F.nullif(F.col("notes"), F.lit("")), F.col("_title")),
        F.col("_title"),
        F.concat(F.col("event_date"), F.lit("T00:00:00+00:00")),
        url,
        _geo(number_text(F.col("latitude")), number_text(F.col("longitude")), F.col("iso"),
             F.col("country")),
        _metadata(
            event_type=kind, sub_event_type=F.col("sub_event_type"), actor1=a1, actor2=a2,
            fatalities=integer_text(F.col("fatalities")), source_scale=F.col("source_scale"),
            source_publication=F.coalesce(F.col("source"), F.lit("")),
        ),
        F.col("fetched_at"),
    )


# -- syndication feeds -----------------------------------------------------

def feed_entry_keys(docs: DataFrame) -> DataFrame:
    """Entries with a link, keyed by id if non-empty, else link."""
    entries = scan_feed_entries(docs).filter(F.col("link").isNotNull() & (F.col("link") != ""))
    return entries.withColumn("key", F.coalesce(F.nullif(F.col("id"), F.lit("")), F.col("link")))


def feed_envelopes(entries: DataFrame) -> DataFrame:
    return to_envelope(
        entries, "rss",
        uuid5(rules.ENVELOPE_NAMESPACE, F.concat(F.lit("rss:"), F.col("key"))),
        F.coalesce(F.col("summary"), F.lit("")),
        F.coalesce(F.col("title"), F.lit("")),
        iso_utc(F.coalesce(F.col("published"), F.col("fetched_at"))),
        F.col("link"), _geo(), _metadata(feed_name=F.col("feed_name")), F.col("fetched_at"),
    )


def ingest_feeds(docs: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """New feed entries, each key once across feeds and polls (earliest
    fetch, then feed name, then position).  Keys in ``seen`` (a ``key``
    column from earlier runs) are not emitted again."""
    keyed = feed_entry_keys(docs)
    if seen is not None:
        keyed = keyed.join(seen.select("key"), "key", "left_anti")
    first = first_per_key(keyed, ["key"], [F.col("fetched_at"), F.col("feed_name"), F.col("pos")])
    return feed_envelopes(first)


# -- social posts ----------------------------------------------------------

def scan_posts_with_path(commits: DataFrame) -> DataFrame:
    ops = commits.select(
        "repo", "commit_seq", "received_at", F.posexplode("ops").alias("op_pos", "op")
    )
    kept = ops.filter(
        (F.col("op.action") == "create") & F.col("op.path").startswith("app.bsky.feed.post")
        & F.col("op.record.text").isNotNull() & (F.col("op.record.text") != "")
    )
    return kept.select(
        "repo", "commit_seq", "received_at", F.col("op_pos").cast("int"),
        F.col("op.path").alias("path"),
        F.when(F.col("op.path").contains("/"),
               F.expr("substr(op.path, instr(op.path, '/') + 1)")).alias("rkey"),
        F.col("op.record.text").alias("text"),
    )


def cap_per_window(df: DataFrame, ts: str, order: list[str], n: int, period_s: int,
                   key: list[str] | None = None) -> DataFrame:
    """First ``n`` rows per aligned ``period_s`` window of ``ts``; the rest
    are dropped.  Adds ``window_start``."""
    epoch = F.unix_micros(ts)
    start = F.timestamp_micros(F.floor(epoch / (period_s * 1_000_000)).cast("bigint") * period_s * 1_000_000)
    staged = df.withColumn("window_start", start)
    return first_n(staged, (key or []) + ["window_start"], [F.col(c) for c in order], n)


def first_n(df: DataFrame, key: list[str], order: list[Column], n: int) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def gated_posts(commits: DataFrame, keywords=rules.GATE_KEYWORDS) -> DataFrame:
    """New posts that pass the keyword gate, with their ``event_id``.  A post
    seen again, known by its repo and path, counts at its first arrival."""
    posts = scan_posts_with_path(commits).filter(keyword_gate(F.col("text"), keywords))
    once = first_n(posts, ["repo", "path"], [F.col(c) for c in POST_ORDER], 1)
    return once.withColumn("event_id", uuid5(
        rules.ENVELOPE_NAMESPACE, F.concat(F.lit("bluesky:"), F.col("repo"), F.lit("/"), F.col("path"))))


POST_ORDER = ["received_at", "commit_seq", "op_pos"]


def capped_posts(posts: DataFrame, per_minute: int = 100) -> DataFrame:
    """Envelopes of the rows of ``gated_posts``, at most ``per_minute`` per aligned minute."""
    capped = cap_per_window(posts, "received_at", POST_ORDER, per_minute, 60)
    rkey_ok = F.col("rkey").isNotNull() & (F.col("rkey") != "") & F.col("repo").isNotNull()
    url = F.when(rkey_ok, F.concat(F.lit(rules.POST_URL_PREFIX), F.col("repo"), F.lit("/post/"),
                                   F.col("rkey")))
    return to_envelope(
        capped, "bluesky", F.col("event_id"),
        F.col("text"), F.lit(None).cast("string"), iso_utc(F.col("received_at")), url, _geo(),
        _metadata(did=F.col("repo"), rkey=F.col("rkey")), F.col("received_at"),
    )


def ingest_posts(commits: DataFrame, keywords=rules.GATE_KEYWORDS, per_minute: int = 100) -> DataFrame:
    """Keyword-gated new posts as envelopes, at most ``per_minute`` per aligned minute."""
    return capped_posts(gated_posts(commits, keywords), per_minute)


# -- wiki changes ----------------------------------------------------------

def ingest_wiki_changes(changes: DataFrame, keywords=rules.GATE_KEYWORDS) -> DataFrame:
    """Keyword-gated English-wiki changes (the gate reads the title)."""
    kept = scan_change_log(changes).filter(keyword_gate(F.col("title"), keywords))
    ident = F.concat(
        F.lit("wikipedia:"), F.coalesce(F.col("title"), F.lit("")), F.lit("|"),
        F.coalesce(F.col("user"), F.lit("")), F.lit("|"),
        F.coalesce(F.col("ts").cast("string"), F.lit("")),
    )
    staged = kept.withColumn("_id", uuid5(rules.ENVELOPE_NAMESPACE, ident))
    staged = first_per_key(staged, ["_id"], [F.col("received_at")])
    return to_envelope(
        staged, "wikipedia", F.col("_id"),
        F.coalesce(F.col("comment"), F.lit("")), F.col("title"),
        iso_utc(F.coalesce(
            F.when(F.col("ts").between(-62135596800, 253402300799), F.timestamp_seconds(F.col("ts"))),
            F.col("received_at"),
        )),
        F.col("uri"), _geo(),
        _metadata(wiki=F.lit("enwiki"), user=F.coalesce(F.col("user"), F.lit("")),
                  type=F.coalesce(F.col("type"), F.lit(""))),
        F.col("received_at"),
    )
