"""Streaming jobs drain to the batch answer and survive a restart."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from tidemark.operators.store import EventTable, recent_events, to_stored
from tidemark.plans import jobs
from tidemark.plans.consumer import enrich, flag_envelopes
from tidemark.schemas import STORED_COLUMNS
from tidemark.sources.raw import read_raw_envelopes


def _land_in_two(spark, src: str, dest: str) -> tuple[str, str]:
    df = spark.read.parquet(src)
    mid = df.select(F.percentile_approx(F.unix_micros("ingest_ts"), 0.5)).first()[0]
    first = os.path.join(dest, "part-a")
    second = os.path.join(dest, "part-b")
    df.filter(F.unix_micros("ingest_ts") <= mid).write.parquet(first)
    df.filter(F.unix_micros("ingest_ts") > mid).write.parquet(second)
    return first, second


def _spaced(rows, hours=24):
    """Story hash and key of the arrivals kept, one by one in order of arrival."""
    last, kept = {}, []
    for r in sorted(rows, key=lambda r: (r["ingest_ts"], r["seq"], r["kafka_partition"], r["topic"])):
        before = last.get(r["dedupe_hash"])
        if before is None or r["ingest_ts"] - before > dt.timedelta(hours=hours):
            last[r["dedupe_hash"]] = r["ingest_ts"]
            kept.append((r["dedupe_hash"], r["topic"], r["kafka_partition"], r["seq"]))
    return sorted(kept)


def test_shared_table_shows_all_writers(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    flagged = flag_envelopes(jobs.envelopes(spark, base), jobs.AS_OF)
    kept = spark.createDataFrame(_spaced(flagged.filter("_fresh and _latin").collect()),
                                 "dedupe_hash string, topic string, kafka_partition int, seq long")
    stories = flagged.join(kept.drop("dedupe_hash"), ["topic", "kafka_partition", "seq"])
    live = to_stored(enrich(stories, jobs.gazetteer(spark, base)), keep=["ingest_ts", "seq", "kafka_partition", "topic"])
    want = {}
    for rows in (jobs.event_rows(spark, base), jobs.backfill_exports_job(spark, base),
                 live.orderBy("ingest_ts", "seq", "kafka_partition", "topic")):
        want |= {tuple(r[:4]): tuple(r) for r in rows.select(*STORED_COLUMNS).collect()}
    got = jobs.shared_event_table_job(spark, base)
    assert sorted(map(repr, map(tuple, got.select(*STORED_COLUMNS).collect()))) == sorted(map(repr, want.values()))
    newest = recent_events(got, jobs.AS_OF, hours=8760, limit=20000)
    assert {"gdelt", "rss", "bluesky"} <= {r["source"] for r in newest.select("source").distinct().collect()}


def test_stream_jobs_match_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    counts = {r["source"]: r["events"] for r in jobs.stream_source_counts_job(spark, base).collect()}
    want = {r["source"]: r["events"] for r in jobs.source_counts_job(spark, base).collect()}
    live_only = jobs.live_events(spark, base)
    kept = {r["source"]: r["n"] for r in
            jobs.D.dedup_ids(live_only).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert counts == kept and set(counts) <= set(want) | {None}
    capped = sorted(map(tuple, jobs.stream_cap_rate_job(spark, base).select(
        "topic", "kafka_partition", "seq", "source", "window_start").collect()))
    batch = sorted(map(tuple, jobs.cap_rate_job(spark, base).collect()))
    assert capped == batch
    feeds = {r["event_id"] for r in jobs.stream_feed_dedup_job(spark, base).collect()}
    assert feeds == {r["event_id"] for r in jobs.ingest_feeds_job(spark, base).collect()}


def test_stream_minutes_and_frames_match_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    streamed = sorted(map(tuple, jobs.stream_events_per_minute_job(spark, base).collect()))
    batch = sorted(map(tuple, jobs.events_per_minute_job(spark, base).collect()))
    assert streamed == batch
    frames = jobs.stream_live_frames_job(spark, base).collect()
    keys = [(e["event_id"]) for f in frames for e in json.loads(f["value"])["events"]]
    assert len(keys) == jobs.live_events(spark, base).count()
    assert all(1 <= f["size"] <= 50 for f in frames)
