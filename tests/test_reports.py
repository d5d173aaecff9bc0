"""Report operators on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import dashboard as DB
from tidemark.operators import latency as L


def test_percentiles_by_position(spark):
    rows = [("r", f"e{i}", float(i), False) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "run_id string, event_id string, latency_ms double, timed_out boolean")
    r = L.latency_summary(df).first()
    assert (r["median_ms"], r["p95_ms"], r["p99_ms"]) == (11.0, 20.0, None)
    assert (r["measured"], r["missed"], r["miss_pct"], r["mean_ms"]) == (20, 0, 0.0, 10.5)


def test_reconcile_window(spark):
    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    s = dt.timedelta(seconds=1)
    rows = [("a", "r", "sent", t0), ("a", "r", "landed", t0 + 2 * s), ("a", "r", "landed", t0 + s),
            ("b", "r", "sent", t0), ("b", "r", "landed", t0 + 31 * s), ("c", "r", "sent", t0),
            ("c", "r", "landed", t0 - s), ("d", "r", "landed", t0)]
    df = spark.createDataFrame(rows, "event_id string, run_id string, kind string, at timestamp")
    out = {r["event_id"]: (r["latency_ms"], r["timed_out"]) for r in L.reconcile_delivery(df).collect()}
    assert out == {"a": (1000.0, False), "b": (None, True), "c": (None, True)}


def test_links_follow_overall_order(spark):
    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    rows = [(f"e{i}", src, t0 + dt.timedelta(seconds=i), 0, i, "t") for i, src in enumerate("abaa")]
    df = spark.createDataFrame(rows, "event_id string, source string, ingest_ts timestamp, "
                                     "kafka_partition int, kafka_offset bigint, topic string")
    links = [(r["from_event_id"], r["to_event_id"]) for r in DB.link_consecutive(df).collect()]
    assert links == [("e2", "e3")]


def test_display_fields(spark):
    long_text = "A" * 120 + ". Second sentence."
    rows = [("e1", "  Title  ", "x", "rss", None, None, 8, "2026-12-30T23:59:58", "https://a"),
            ("e2", None, long_text, "rss", None, None, 5, "2026-12-30T23:00:00", "ftp://x"),
            ("e3", None, "", "gdelt", "", "UA", 2, "bad", None),
            ("e4", None, "First one! Then more.", "acled", "Harqel", None, None, "2026-12-29T00:00:00", None)]
    df = spark.createDataFrame(rows, "event_id string, title string, raw_text string, source string, "
                                     "location_name string, country_code string, severity int, "
                                     "timestamp string, source_url string").withColumns(
        {"lat": F.lit(1.0), "lon": F.lit(2.0)})
    out = {r["event_id"]: r for r in DB.to_feed(df, "2026-12-31T00:00:00Z").collect()}
    assert out["e1"]["display_title"] == "Title" and out["e1"]["age"] == "just now"
    assert out["e1"]["band"] == "high" and out["e1"]["link_ok"] is True
    assert out["e2"]["display_title"] == "A" * 107 + "…" and out["e2"]["age"] == "1h ago"
    assert out["e3"]["display_title"] == "GDELT report" and out["e3"]["age"] == "" and out["e3"]["band"] == "low"
    assert out["e4"]["display_title"] == "First one!" and out["e4"]["age"] == "2d ago"
    assert out["e4"]["position"] == [2.0, 1.0]


def test_frames_cover_arrival_order(spark):
    import json

    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    # Made-up live events: 130 in one second (a burst) and 7 spread out.
    rows = [(t0, 0, i, "enriched.events", json.dumps({"event_id": f"e{i}"})) for i in range(130)]
    rows += [(t0 + dt.timedelta(minutes=i), 1, 1000 + i, "enriched.events",
              json.dumps({"event_id": f"f{i}"})) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "ingest_ts timestamp, kafka_partition int, kafka_offset bigint, "
                                     "topic string, value string")
    frames = sorted(DB.live_frames(df, 50).collect(), key=lambda r: r["frame_no"])
    ids = [e["event_id"] for f in frames for e in json.loads(f["value"])["events"]]
    assert ids == [f"e{i}" for i in range(130)] + [f"f{i}" for i in range(1, 8)]
    assert all(1 <= f["size"] <= 50 for f in frames)
    assert all(json.loads(f["value"])["type"] == "events" for f in frames)
