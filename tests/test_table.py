"""The event table: reruns are idempotent, a stopped backfill resumes exactly."""

import datetime as dt
import os
import tempfile

from tidemark.operators.store import EventTable, compact_event_store, upsert_events
from tidemark.plans import jobs
from tidemark.plans.backfill import ResumableBackfill, backfill_exports


def test_upsert_twice_changes_nothing(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    stored = jobs.to_stored_job(spark, base).cache()
    table = EventTable(spark, os.path.join(tempfile.mkdtemp(prefix="table-"), "events"),
                       history=[os.path.join(base, "event_store.parquet")])
    first = upsert_events(table, stored).drop("write_version")
    once = sorted(map(tuple, first.collect()))
    again = sorted(map(tuple, upsert_events(table, stored).drop("write_version").collect()))
    assert once == again
    assert compact_event_store(table.writes()).count() == len(once)


def test_date_filter_prunes_through_latest_view(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    table = EventTable(spark, os.path.join(tempfile.mkdtemp(prefix="table-"), "events"))
    table.append(jobs.event_rows(spark, base).drop("event_date", "write_version"))
    view = table.latest().filter("event_date = DATE'2026-12-20'")
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_closed_dates_are_rewritten_once(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    table = EventTable(spark, os.path.join(tempfile.mkdtemp(prefix="table-"), "events"),
                       history=[os.path.join(base, "event_store.parquet")])
    whole = sorted(map(tuple, table.latest().collect()))
    closed = dt.date(2026, 12, 31)
    first = table.rewrite_closed(closed).collect()
    held = {r["event_date"]: r["count"] for r in table.writes().groupBy("event_date").count().collect()}
    assert all(held[r["event_date"]] == r["rows_after"] <= r["rows_before"] for r in first)
    assert any(r["rows_after"] < r["rows_before"] for r in first)
    assert all(r["rows_after"] == r["rows_before"] for r in table.rewrite_closed(closed).collect())
    assert sorted(map(tuple, table.latest().collect())) == whole
    table.append(table.latest())
    again = table.rewrite_closed(closed).collect()
    assert all(r["rows_before"] == 2 * r["rows_after"] for r in again)
    assert sorted(r[:-1] for r in map(tuple, table.latest().collect())) == sorted(r[:-1] for r in whole)


def test_payloads_reach_the_event_table(spark, data_dir):
    from tidemark.sources.raw import read_raw_envelopes, validate_envelopes

    base = os.path.join(data_dir, "sf0.001")
    messages = jobs.produce_raw_topic_job(spark, base).cache()
    rows = messages.select("topic", "kafka_offset", "ingest_ts", "event_id").collect()
    for topic in {r["topic"] for r in rows}:
        own = sorted((r for r in rows if r["topic"] == topic), key=lambda r: (r["ingest_ts"], r["event_id"]))
        assert [r["kafka_offset"] for r in own] == list(range(len(own)))
    assert read_raw_envelopes(messages).count() == len(rows) > 0
    assert validate_envelopes(messages).filter("not valid").isEmpty()
    stored = jobs.sources_to_event_table_job(spark, base)
    ids = [r["event_id"] for r in stored.select("event_id").collect()]
    assert 0 < len(ids) == len(set(ids)) and set(ids) <= {r["event_id"] for r in rows}


def test_resumed_backfill_equals_one_run(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    files = spark.read.parquet(os.path.join(base, "export_files.parquet"))
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 12, 31, 23, 45, tzinfo=dt.timezone.utc)
    runner = ResumableBackfill(spark, tempfile.mkdtemp(prefix="backfill-"))
    runner.run(files, start, end, batch_slots=96 * 20, stop_after_batches=2)
    runner.run(files, start, end, batch_slots=96 * 20)
    runner.run(files, start, end, batch_slots=96 * 20)
    resumed = sorted(map(tuple, runner.result().collect()))
    whole = sorted(map(tuple, backfill_exports(spark, files, start, end).collect()))
    assert resumed == whole and len(whole) > 0


def test_learned_layer_round_trip(spark, data_dir):
    from tidemark.operators.places import merge_learned_places, write_learned_layer
    from tidemark.sources.places import learned_layer

    base = os.path.join(data_dir, "sf0.01")
    places = spark.read.parquet(os.path.join(base, "places.parquet"))
    lookups = spark.read.parquet(os.path.join(base, "place_lookups.parquet"))
    overlay = merge_learned_places(learned_layer(places), lookups)
    path = os.path.join(tempfile.mkdtemp(prefix="learned-"), "layer")
    write_learned_layer(overlay, path)
    back = spark.read.parquet(path)
    assert back.count() == overlay.count() == back.select("pos").distinct().count()
    again = merge_learned_places(learned_layer(back), lookups.limit(0))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, overlay.collect()))


def test_serving_arguments_are_validated(spark, data_dir):
    import pytest

    from tidemark.operators.store import recent_events, region_hour_counts

    rows = jobs.event_rows(spark, os.path.join(data_dir, "sf0.001"))
    for bad in ({"hours": 0}, {"hours": 8761}, {"limit": 0}, {"limit": 20001}):
        with pytest.raises(ValueError):
            recent_events(rows, jobs.AS_OF, **bad)
    with pytest.raises(ValueError):
        region_hour_counts(rows, jobs.AS_OF, hours=0)
    assert recent_events(rows, jobs.AS_OF, hours=8760, limit=20000).count() > 0
    assert _unknown_bucket_rows(spark, rows) == 0


def _unknown_bucket_rows(spark, rows):
    from tidemark.operators.store import bucket_events

    return bucket_events(rows, "nowhere", "1999-01-01T00").count()
