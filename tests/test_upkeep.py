"""History enriched again, lost events repaired, the map's tables, unusual days."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from tidemark.operators.store import EventTable, compact_event_store, recent_events, unusual_days
from tidemark.plans import jobs
from tidemark.plans.dashboard import Dashboard
from tidemark.schemas import STORED_KEY
from test_writers import events, folder


def test_history_of_the_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = jobs.reenrich_history_job(spark, base)
    want = jobs.event_rows(spark, base).filter("source not in ('gdelt', 'acled')")
    assert got.count() == want.count() == got.join(want, STORED_KEY, "left_semi").count() > 0


def test_dashboard_tables_agree(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    live, stored = jobs.live_events(spark, base), jobs.event_rows(spark, base)
    board = Dashboard(spark, folder())
    with pytest.raises(FileNotFoundError):
        board.tables()
    first = board.refresh(live, stored, jobs.AS_OF)
    t = board.tables()
    shown = t["events"].collect()
    assert len(shown) == len({r["event_id"] for r in shown}) > 0
    assert all(r["event_type"] and len(r["position"]) == 2 and r["weight"] >= 3 for r in shown)
    assert t["source_counts"].agg(F.sum("events")).first()[0] == jobs.merge_live_history_job(spark, base).count() == t["feed_stats"].first()["total"]
    heat = t["heat_grid"].agg(F.sum("events"), F.sum("weight")).first()
    assert tuple(heat) == (len(shown), sum(r["weight"] for r in shown))
    assert t["newest"].count() == min(200, len(shown)) and t["newest"].join(t["events"], "event_id").count() == min(200, len(shown))
    # A refresh that stops halfway is not seen.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("tidemark.plans.dashboard.dashboard_tables", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        board.refresh(live, stored, jobs.AS_OF)
    assert board.log.state()[1]["facts"] == {"snapshot": first}


def test_unusual_days_equal_a_plain_count(spark, data_dir):
    rows = compact_event_store(spark.read.parquet(os.path.join(data_dir, "sf0.01", "event_store.parquet")))
    counts = {}
    for r in rows.filter("country_code != ''").select("country_code", F.to_date("event_time").alias("d")).collect():
        own = counts.setdefault(r["country_code"].upper(), {})
        own[r["d"]] = own.get(r["d"], 0) + 1
    got = unusual_days(rows).collect()
    assert len(got) == sum(map(len, counts.values()))
    scored = 0
    for r in got:
        own = counts[r["country"]]
        before = [own.get(r["day"] - dt.timedelta(days=i), 0) for i in range(1, 29)]
        assert r["events"] == own[r["day"]]
        if (r["day"] - min(own)).days < 28:
            assert r["usual"] is r["spread"] is r["score"] is None
        else:
            usual, spread = statistics.fmean(before), statistics.pstdev(before)
            assert (r["usual"], r["spread"]) == (pytest.approx(usual), pytest.approx(spread))
            assert r["score"] == pytest.approx((r["events"] - usual) / max(spread, 1))
            scored += 1
    assert scored
