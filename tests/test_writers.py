"""Writers that die, wake up late or meet; deletions; versions under other dates."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators.store import EventTable
from tidemark.schemas import STORED_COLUMNS, TABLE_SCHEMA


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="writers-"), "events")


def events(spark, rows, deleted=None):
    """(id, hour, text) as event-table rows."""
    base = spark.createDataFrame(rows, "event_id string, hour int, raw_text string")
    t = F.timestamp_seconds(F.lit(1_790_812_800) + F.col("hour") * 3600)
    made = base.withColumns({"region": F.lit("europe"), "event_time": t, "time_bucket": F.date_format(t, "yyyy-MM-dd'T'HH")})
    known = set(made.columns)
    kinds = dict(p.split(" ") for p in TABLE_SCHEMA.split(", "))
    out = made.select(*[F.col(c) if c in known else F.lit(None).cast(kinds[c]).alias(c) for c in STORED_COLUMNS])
    return out if deleted is None else out.withColumn("deleted", F.lit(deleted))


def texts(table):
    return {r["event_id"]: r["raw_text"] for r in table.latest().collect()}


def test_deletions_and_closed_dates(spark):
    table = EventTable(spark, folder())
    table.append(events(spark, [("a", 1, "one"), ("b", 1, "two"), ("c", 30, "three")]))
    table.append(events(spark, [("a", 1, None)], deleted=True))
    assert texts(table) == {"b": "two", "c": "three"}
    report = table.rewrite_closed(dt.date(2026, 10, 2)).collect()
    assert [(r["rows_before"], r["rows_after"]) for r in report] == [(3, 2)]
    assert texts(table) == {"b": "two", "c": "three"} and table.replaced_files().count() > 0
    table.append(events(spark, [("a", 1, "again")]))
    assert texts(table) == {"a": "again", "b": "two", "c": "three"}
    one_day = table.latest(dt.date(2026, 10, 1), dt.date(2026, 10, 1))
    assert {r["event_id"] for r in one_day.collect()} == {"a", "b"}
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().executedPlan().toString()


def test_versions_of_one_key_under_two_dates(spark):
    old = events(spark, [("a", 1, "old"), ("b", 2, "kept")]).withColumns(
        {"event_date": F.lit("2026-09-30").cast("date"), "write_version": F.lit(5).cast("bigint")})
    new = events(spark, [("a", 1, "new")]).withColumns(
        {"event_date": F.lit("2026-10-01").cast("date"), "write_version": F.lit(6).cast("bigint")})
    alone = events(spark, [("a", 1, "older")]).withColumns(
        {"event_date": F.lit("2026-09-01").cast("date"), "write_version": F.lit(4).cast("bigint")})
    history = folder()
    old.unionByName(new).unionByName(alone).write.parquet(history)
    table = EventTable(spark, folder(), history=[history])
    assert texts(table) == {"a": "new", "b": "kept"}
    report = {str(r["event_date"]): (r["rows_before"], r["rows_after"]) for r in table.rewrite_closed(dt.date(2026, 10, 2)).collect()}
    assert report == {"2026-09-01": (1, 0), "2026-09-30": (2, 1), "2026-10-01": (1, 1)}
    again = {str(r["event_date"]): (r["rows_before"], r["rows_after"]) for r in table.rewrite_closed(dt.date(2026, 10, 2)).collect()}
    assert again == {"2026-09-30": (1, 1), "2026-10-01": (1, 1)}
    assert texts(table) == {"a": "new", "b": "kept"}
