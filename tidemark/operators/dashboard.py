"""The live working set and the report tables built from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import parse_iso_instant
from tidemark.operators.dedup import dedup_ids
from tidemark.operators.gates import as_of_literal
from tidemark.operators.store import to_result
from tidemark.session import materialize

ARRIVAL = ["ingest_ts", "kafka_partition", "kafka_offset"]

WORKING_SET = [
    "event_id", "origin", "source", "event_type", "severity", "timestamp", "lat", "lon",
    "location_name", "country_code",
]


def arrival_order(desc: bool = False) -> list[Column]:
    cols = [F.col("ingest_ts"), F.col("kafka_partition"), F.col("kafka_offset"), F.col("topic")]
    return [c.desc() for c in cols] if desc else [c.asc() for c in cols]


def merge_live_history(live: DataFrame, stored: DataFrame) -> DataFrame:
    """Located live events plus located stored history, one per event id.

    The live copy wins; among history rows the greatest timestamp text, then
    the greatest source.  Keeps title, text, link and the live arrival
    coordinates for the reports built on top.
    """
    kept = dedup_ids(live).select(
        "event_id", F.lit("live").alias("origin"), "source", "event_type",
        F.col("severity").cast("int").alias("severity"), "timestamp",
        F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon"),
        F.col("geo.location_name").alias("location_name"),
        F.col("geo.country_code").alias("country_code"),
        "title", "raw_text", "source_url", "ingest_ts", "kafka_partition", "kafka_offset",
    )
    hist = to_result(stored).filter(F.col("geo.lat").isNotNull() & F.col("geo.lon").isNotNull())
    hist = hist.select(
        "event_id", F.lit("history").alias("origin"), "source", "event_type", "severity",
        "timestamp", F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon"),
        F.col("geo.location_name").alias("location_name"),
        F.col("geo.country_code").alias("country_code"),
        "title", "raw_text", "source_url",
        F.lit(None).cast("timestamp").alias("ingest_ts"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
    )
    both = kept.unionByName(hist).filter(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
    w = Window.partitionBy("event_id").orderBy(
        F.when(F.col("origin") == "live", 0).otherwise(1),
        F.col("timestamp").desc_nulls_last(),
        F.col("source").desc_nulls_last(),
        F.col("lat"), F.col("lon"),
    )
    return both.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def filter_facets(ws: DataFrame, types: set[str] | list[str], sources: set[str] | list[str]) -> DataFrame:
    """Rows whose type (null as ``other``) and source are in the chosen sets;
    an empty set matches nothing."""
    if not types or not sources:
        return ws.limit(0)
    kind = F.coalesce(F.col("event_type"), F.lit("other"))
    return ws.filter(kind.isin(*sorted(types)) & F.col("source").isin(*sorted(sources)))


def search_location(ws: DataFrame, q: str | None) -> DataFrame:
    """Rows whose place name or country code contains the trimmed,
    lower-cased search string; a blank string keeps all."""
    needle = (q or "").strip().lower()
    if not needle:
        return ws
    hit = F.coalesce(F.lower(F.col("location_name")).contains(needle), F.lit(False)) | F.coalesce(
        F.lower(F.col("country_code")).contains(needle), F.lit(False)
    )
    return ws.filter(hit)


def feed_top(ws: DataFrame, order: str = "newest", n: int = 200) -> DataFrame:
    """The first ``n`` rows by the instant of their timestamp (unparsable
    last), newest or oldest first, ties by id; adds ``rank``."""
    t = F.col("_t")
    by_time = t.desc_nulls_last() if order == "newest" else t.asc_nulls_last()
    staged = ws.withColumn("_t", parse_iso_instant(F.col("timestamp")))
    top = staged.orderBy(by_time, F.col("event_id").asc()).limit(n)
    w = Window.orderBy(by_time, F.col("event_id").asc())
    return top.withColumn("rank", F.row_number().over(w)).drop("_t")


def live_tail(live: DataFrame, n: int = 5000) -> DataFrame:
    """The last ``n`` live events by arrival, numbered in arrival order."""
    last = live.orderBy(*arrival_order(desc=True)).limit(n)
    w = Window.orderBy(*arrival_order())
    return last.withColumn("pos", F.row_number().over(w))


_JS_WS = r"[\t\n\x0B\f\r \xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def js_trim(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_JS_WS}+|{_JS_WS}+$", "")


def js_trim_end(c: Column) -> Column:
    return F.regexp_replace(c, rf"{_JS_WS}+$", "")


def utf16_length(c: Column) -> Column:
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def utf16_prefix(c: Column, units: int) -> Column:
    """The first ``units`` UTF-16 units, one less if the cut would split a character."""
    code = F.encode(c, "UTF-16BE")
    splits = F.hex(F.substring(code, 2 * units - 1, 1)).between("D8", "DB")
    whole, shorter = F.substring(code, 1, 2 * units), F.substring(code, 1, 2 * units - 2)
    return F.decode(F.when(splits, shorter).otherwise(whole), "UTF-16BE")


def display_title(title: Column, raw_text: Column, source: Column, location_name: Column,
                  country_code: Column) -> Column:
    t = js_trim(F.coalesce(title, F.lit("")))
    text = js_trim(F.coalesce(raw_text, F.lit("")))
    first = js_trim(F.get(F.split(text, rf"(?<=[.!?]){_JS_WS}"), 0))
    snippet = F.when(
        utf16_length(first) > 110,
        F.concat(js_trim_end(utf16_prefix(first, 107)), F.lit("…")),
    ).otherwise(first)
    where = F.coalesce(location_name, country_code)
    src = F.upper(F.coalesce(source, F.lit("event")))
    return (
        F.when(t != "", t)
        .when(text != "", snippet)
        .when(where.isNotNull() & (where != ""), F.concat(src, F.lit(" report from "), where))
        .otherwise(F.concat(src, F.lit(" report")))
    )


def age_label(ts_text: Column, as_of: str | datetime) -> Column:
    t = parse_iso_instant(ts_text)
    now = as_of_literal(as_of)
    secs = F.greatest(
        F.lit(0), F.floor((F.unix_millis(now) - F.unix_millis(t)) / F.lit(1000))
    ).cast("bigint")
    mins = F.floor(secs / 60).cast("bigint")
    hrs = F.floor(mins / 60).cast("bigint")
    days = F.floor(hrs / 24).cast("bigint")
    return (
        F.when(t.isNull(), F.lit(""))
        .when(secs < 5, F.lit("just now"))
        .when(secs < 60, F.concat(secs.cast("string"), F.lit("s ago")))
        .when(mins < 60, F.concat(mins.cast("string"), F.lit(" min ago")))
        .when(hrs < 24, F.concat(hrs.cast("string"), F.lit("h ago")))
        .otherwise(F.concat(days.cast("string"), F.lit("d ago")))
    )


def severity_band(sev: Column) -> Column:
    return F.when(sev >= 7, "high").when(sev >= 4, "medium").otherwise("low")


def to_feed(ws: DataFrame, as_of: str | datetime) -> DataFrame:
    """Display fields of every working-set row."""
    return ws.select(
        "event_id",
        display_title(F.col("title"), F.col("raw_text"), F.col("source"),
                      F.col("location_name"), F.col("country_code")).alias("display_title"),
        F.array(F.col("lon"), F.col("lat")).alias("position"),
        severity_band(F.col("severity")).alias("band"),
        age_label(F.col("timestamp"), as_of).alias("age"),
        F.coalesce(F.col("source_url").startswith("http"), F.lit(False)).alias("link_ok"),
    )


def source_counts(ws: DataFrame) -> DataFrame:
    return ws.groupBy("source").agg(F.count(F.lit(1)).alias("events"))


def feed_stats(ws: DataFrame) -> DataFrame:
    """Total, sorted distinct sources, their number, and the timestamp text of
    the live row that arrived last."""
    live = F.col("origin") == "live"
    arrival = F.struct("ingest_ts", "kafka_partition", "kafka_offset")
    return ws.agg(
        F.count(F.lit(1)).alias("total"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.max_by(F.when(live, F.col("timestamp")), F.when(live, arrival)).alias("last_event_time"),
    ).select("total", "sources", F.size("sources").alias("active_sources"), "last_event_time")


def heat_grid(ws: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Rows and severity weight (null as 5, at least 3) per degree cell."""
    weight = F.greatest(F.coalesce(F.col("severity"), F.lit(5)), F.lit(3))
    return (
        ws.select(
            F.floor(F.col("lat") / cell_deg).cast("bigint").alias("cell_lat"),
            F.floor(F.col("lon") / cell_deg).cast("bigint").alias("cell_lon"),
            weight.alias("_w"),
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("_w").cast("bigint").alias("weight"))
    )


def link_consecutive(kept: DataFrame, n: int = 200) -> DataFrame:
    """Among the last ``n`` kept live events by arrival, links each to the
    very next one when both share a non-null source."""
    last = kept.orderBy(*arrival_order(desc=True)).limit(n)
    w = Window.orderBy(*arrival_order())
    nxt = last.select(
        F.col("event_id").alias("from_event_id"),
        F.lead("event_id").over(w).alias("to_event_id"),
        F.col("source"),
        F.lead("source").over(w).alias("_next_source"),
    )
    return nxt.filter(
        F.col("to_event_id").isNotNull() & F.col("source").isNotNull()
        & (F.col("source") == F.col("_next_source"))
    ).select("from_event_id", "to_event_id", "source")


def with_idle_minutes(counts: DataFrame) -> DataFrame:
    """(``minute_start``, ``events``) for every minute from the first to the
    last, 0 where ``counts`` has none.  Days are dealt to the tasks and each
    is spelled out there, so a stray early minute makes no huge row."""
    span = counts.agg(F.min("minute_start").alias("lo"), F.max("minute_start").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select("lo", "hi", F.explode(F.sequence(
        F.date_trunc("day", "lo"), F.date_trunc("day", "hi"), F.expr("INTERVAL 1 DAY"))).alias("day"))
    last = F.col("day") + F.expr("INTERVAL 23 HOURS 59 MINUTES")
    spine = days.repartition("day").select("lo", "hi", F.explode(
        F.sequence("day", last, F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"))
    return spine.filter(F.col("minute_start").between(F.col("lo"), F.col("hi"))).join(counts, "minute_start", "left").select(
        "minute_start", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")
    )


def events_per_minute(kept: DataFrame) -> DataFrame:
    """Kept live events per minute of arrival, idle minutes included as 0."""
    # The per-minute counts feed both the span and the join below; they are
    # written once so the kept events are not computed twice.
    counts = materialize(kept.groupBy(F.date_trunc("minute", "ingest_ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("events")
    ))
    return with_idle_minutes(counts)


_LOCAL_BITS = 33


def live_frames(live: DataFrame, size: int = 50) -> DataFrame:
    """Live events packed in arrival order into frames of at most ``size``.

    The events are range-partitioned and sorted by arrival, so each task
    holds one contiguous stretch of the stream (a burst is split across
    tasks by the range sampler).  Inside a task the position of a row comes
    from its place in the sorted partition, and frames of ``size`` are cut
    from it; ``frame_no`` combines the task and the frame and increases with
    arrival.
    """
    order = ["ingest_ts", "kafka_partition", "kafka_offset", "topic"]
    ranged = live.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumn("_mid", mid).select(
        "value", *order,
        (F.shiftright("_mid", _LOCAL_BITS) * F.lit(1 << 27)
         + F.floor((F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)) / size)).cast("bigint").alias("frame_no"),
    )
    frames = numbered.groupBy("frame_no").agg(
        F.sort_array(F.collect_list(F.struct(*order, "value"))).alias("_evs")
    )
    value = F.concat(
        F.lit('{"type": "events", "events": ['),
        F.array_join(F.transform("_evs", lambda e: e["value"]), ", "),
        F.lit("]}"),
    )
    return frames.select(
        "frame_no", F.size("_evs").cast("int").alias("size"), value.alias("value"),
    )


def cap_rate(envelopes: DataFrame, caps: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """First ``n`` envelopes per source and aligned period of arrival.

    ``caps`` maps a source to (n, period seconds); other sources pass with a
    null ``window_start``.  Order inside a period is (ingest_ts, seq,
    kafka_partition); excess rows are dropped.
    """
    caps = caps or {"bluesky": (100, 60), "wikipedia": (100, 30)}
    period = None
    limit = None
    for src, (n, secs) in caps.items():
        cond = F.col("source") == src
        period = F.when(cond, F.lit(secs)) if period is None else period.when(cond, F.lit(secs))
        limit = F.when(cond, F.lit(n)) if limit is None else limit.when(cond, F.lit(n))
    epoch = F.unix_micros("ingest_ts")
    start = F.timestamp_micros(
        F.floor(epoch / (period * F.lit(1_000_000))).cast("bigint") * period * F.lit(1_000_000)
    )
    staged = envelopes.withColumns({"_period": period, "_limit": F.coalesce(limit, F.lit(1))}).withColumn(
        "window_start", F.when(F.col("_period").isNotNull(), start)
    )
    # One window over all rows: capped sources group by (source, period);
    # every other row is a group of its own (keyed by its coordinates), so
    # it always ranks first and passes.
    own = F.when(F.col("_period").isNull(),
                 F.concat_ws(":", "topic", F.col("kafka_partition").cast("string"), F.col("seq").cast("string")))
    w = Window.partitionBy("source", "window_start", "_own").orderBy("ingest_ts", "seq", "kafka_partition", "topic")
    top_n = max(n for n, _ in caps.values())
    ranked = staged.withColumn("_own", own).withColumn("_rn", F.row_number().over(w))
    return ranked.filter((F.col("_rn") <= top_n) & (F.col("_rn") <= F.col("_limit"))).drop(
        "_rn", "_own", "_period", "_limit")
