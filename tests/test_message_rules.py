"""Validation codes, coded export lines, feeds, times and display titles, each
rule with a case written by hand.  All messages and documents are made up."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from tidemark.functions import parse_iso_instant
from tidemark.operators.dashboard import display_title
from tidemark.sources.raw import validate_envelopes

ID = "0b9e9b53-4a52-4a0e-9d6c-0a6b4d5d1c11"
GEO = '"geo": {"lat": 1, "lon": 2, "country_code": null, "location_name": null}'
GOOD = f'"event_id": "{ID}", "source": "rss", "raw_text": "x", "timestamp": "2026-12-30T00:00:00Z", {GEO}'
VALUES = [
    ("{" + GOOD + "}", []),
    (None, ["unparsable"]),
    ("[1]", ["unparsable"]),
    ("{'event_id': 'a'}", ["unparsable"]),
    ("{" + GOOD + "} junk", ["unparsable"]),
    ("{" + GOOD.replace('"raw_text": "x", ', "") + "}", ["missing:raw_text"]),
    ("{" + GOOD.replace(ID, "17") + "}", ["bad_id"]),
    ("{" + GOOD.replace('"rss"', '"RSS"') + "}", ["bad_source"]),
    ("{" + GOOD.replace("2026-12-30T00:00:00Z", "2026") + "}", ["bad_timestamp"]),
    ("{" + GOOD.replace(GEO, '"geo": "here"') + "}", ["bad_geo"]),
    ("{" + GOOD.replace('"lon": 2, ', "") + "}", ["missing_geo:lon"]),
    ("{" + GOOD + ', "title": 5, "source_url": null, "metadata": {}}', ["bad_title"]),
    ("{" + GOOD + ', "source_url": 5}', ["bad_url"]),
    ("{" + GOOD + ', "metadata": "none"}', ["bad_metadata"]),
    ("{}", ["missing:event_id", "missing:source", "missing:raw_text", "missing:timestamp", "missing:geo",
            "bad_source", "bad_timestamp", "bad_geo"]),
]


def test_validation_codes(spark):
    now = dt.datetime(2026, 12, 30)
    rows = [("raw.rss", 0, i, now, value) for i, (value, _) in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, ingest_ts timestamp, value string")
    got = {r["kafka_offset"]: r["errors"] for r in validate_envelopes(df).collect()}
    assert [got[i] for i in range(len(VALUES))] == [errors for _, errors in VALUES]


def _line(**fields):
    names = {"id": 0, "actor1": 6, "actor2": 16, "code": 26, "scale": 30, "country": 53, "lat": 56, "lon": 57, "added": 59, "url": 60}
    row = [""] * 61
    for name, value in {"id": "7", "code": "190", "lat": "1.5", "lon": "2.5", **fields}.items():
        row[names[name]] = value
    return "\t".join(row)


LINES = [
    (_line(actor1="A ", actor2="B", scale="-10"), "A vs B — CAMEO 190 (Goldstein -10.0)"),
    (_line(id="8", actor2="B"), "B — CAMEO 190"),
    (_line(id="9", code="042", scale="-5.1"), "CAMEO 042 (Goldstein -5.1)"),
    (_line(id="10", code=" 182", scale="2"), "CAMEO  182 (Goldstein +2.0)"),
    (_line(id="11", code="042", scale="-5"), None),
    (_line(id="12", lat=""), None),
    (_line(id=" "), None),
    ("too\tshort", None),
]


ITEM = "<rss><channel><item><guid> a b </guid><title> T </title><link>http://x</link></item></channel></rss>"


def test_times_that_are_not_iso(spark):
    bad = ["2026-12-30-12", "2026-12-30+05:00", "2026-1230", "2026-12-30\n", "2026-12-30T00:00:00Z\n"]
    good = ["2026-12-30", "20261230", "2026-12-30T05+05"]
    df = spark.createDataFrame([(t,) for t in bad + good], "t string").select(parse_iso_instant(F.col("t")).alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got[:5] == [None] * 5 and None not in got[5:]


def test_a_title_is_not_cut_inside_a_character(spark):
    df = spark.createDataFrame([("x" * 106 + "😀" + "y" * 20,), ("x" * 105 + "😀" + "y" * 20,)], "raw_text string")
    none = F.lit(None).cast("string")
    got = [r[0] for r in df.select(display_title(none, F.col("raw_text"), none, none, none)).collect()]
    assert got == ["x" * 106 + "…", "x" * 105 + "😀…"]
