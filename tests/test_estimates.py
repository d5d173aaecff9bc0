"""Approximate reports stay within their stated error; caps and text
geocoding on small made-up inputs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators import dashboard as DB
from tidemark.operators import latency as L
from tidemark.operators import places as P
from tidemark.plans import jobs


def test_approx_percentiles_within_one_percent(spark):
    rows = [("hot", f"e{i}", float((i * 7919) % 5003), False) for i in range(5000)]
    rows += [("small", f"s{i}", float(i), False) for i in range(30)]
    rows += [("none", "x", None, True)]
    df = spark.createDataFrame(rows, "run_id string, event_id string, latency_ms double, timed_out boolean")
    got = {r["run_id"]: r for r in L.latency_percentiles_approx(df).collect()}
    for run in ("hot", "small"):
        xs = sorted(r[2] for r in rows if r[0] == run)
        n = len(xs)
        for p, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            pos = [i for i, x in enumerate(xs) if x == got[run][col]]
            assert pos and min(abs(i - int(n * p)) for i in pos) <= 0.01 * n
    assert got["none"]["measured"] == 0 and got["none"]["p50_ms"] is None


def test_distinct_stories_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    approx = {(r["source"], r["day"]): r for r in jobs.distinct_stories_approx_job(spark, base).collect()}
    flagged = jobs.K.flag_envelopes(jobs.envelopes(spark, base), jobs.AS_OF)
    exact = flagged.filter("_fresh AND _latin").groupBy("source", F.to_date("ingest_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("dedupe_hash").alias("d"))
    for r in exact.collect():
        a = approx[(r["source"], r["day"])]
        assert a["envelopes"] == r["n"] and abs(a["stories"] - r["d"]) <= 0.05 * r["d"]


def test_cap_rate_small_caps(spark):
    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    # Made-up envelopes: 4 posts in one minute and 2 in the next, 3 feed entries.
    rows = [("raw.bluesky", 0, i, t0 + dt.timedelta(seconds=10 * i), "bluesky") for i in range(4)]
    rows += [("raw.bluesky", 0, 10 + i, t0 + dt.timedelta(minutes=1, seconds=i), "bluesky") for i in range(2)]
    rows += [("raw.rss", 0, 20 + i, t0, "rss") for i in range(3)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, seq long, ingest_ts timestamp, source string")
    kept = sorted(r["seq"] for r in DB.cap_rate(df, {"bluesky": (2, 60)}).collect())
    assert kept == [0, 1, 10, 11, 20, 21, 22]


def test_text_geocoder_order_and_fallbacks(spark):
    # Made-up live events for the text geocoder.
    rows = [
        (1, 10.0, 20.0, None, "Strikes in Gaza", None),
        (2, None, None, None, "Clashes in South Sudan and Juba", None),
        (3, None, None, "Unrest in the UK today", None, None),
        (4, None, None, None, "Nothing to see", "de"),
        (5, None, None, None, "Nothing to see", "XX"),
        (6, None, None, None, "Ukrainian forces near Kyiv", "FR"),
    ]
    df = spark.createDataFrame(rows, "id int, lat double, lon double, title string, raw_text string, cc string")
    df = df.select("id", "title", "raw_text", F.struct("lat", "lon", F.col("cc").alias("country_code")).alias("geo"))
    out = {r["id"]: (r["lat"], r["lon"], r["via"]) for r in P.infer_geo(df).collect()}
    assert out[1] == (10.0, 20.0, "existing")
    assert out[2] == (15.5, 32.5, "pattern")
    assert out[3] == (51.5, -0.1, "pattern")
    assert out[4] == (51.2, 10.5, "centre")
    assert out[5] == (None, None, None)
    assert out[6] == (49.0, 31.2, "pattern")


def test_feed_top_orders_by_instant(spark):
    rows = [("a", "2026-12-30T10:00:00+02:00"), ("b", "2026-12-30T09:00:00"), ("c", "junk"),
            ("d", "2026-12-30T09:00:00Z")]
    df = spark.createDataFrame(rows, "event_id string, timestamp string")
    newest = [(r["event_id"], r["rank"]) for r in DB.feed_top(df, "newest", 3).orderBy("rank").collect()]
    assert newest == [("b", 1), ("d", 2), ("a", 3)]
    oldest = [r["event_id"] for r in DB.feed_top(df, "oldest", 4).orderBy("rank").collect()]
    assert oldest == ["a", "b", "d", "c"]


def test_funnel_by_source_adds_up(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    whole = jobs.consumer_funnel_job(spark, base).first().asDict()
    parts = jobs.consumer_funnel_by_source_job(spark, base).collect()
    for col in whole:
        assert sum(r[col] for r in parts) == whole[col]
    for r in parts:
        assert r["processed"] == r["stale"] + r["non_latin"] + r["dedup_checked"]
        assert r["dedup_checked"] == r["duplicates"] + r["written"]
