"""Payload readers on small made-up payloads, including broken ones."""

import datetime as dt
import gzip
import io
import zipfile
from tidemark.sources.raw import quarantined_messages, read_raw_envelopes, validate_envelopes

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _line(n_fields: int, tag: str) -> str:
    return "\t".join([tag] + [f"f{i}" for i in range(1, n_fields)])


def _zip(text: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.CSV", text)
    return buf.getvalue()


RSS = ('<?xml version="1.0"?><rss version="2.0"><channel><title>F</title>'
       '<item><title>One &amp; two</title><link>https://a/1</link><guid isPermaLink="false">g1</guid>'
       '<description>&lt;p&gt;Hi&lt;/p&gt;</description><pubDate>Thu, 01 Oct 2026 07:34:48 +0000</pubDate></item>'
       '<item><title>No link</title><description>x</description><pubDate>Fri, 02 Oct 2026 07:00:00 GMT</pubDate></item>'
       '</channel></rss>')
ATOM = ('<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom"><title>A</title>'
        '<entry><id>urn:a:1</id><title>T</title><link href="https://b/1"/><summary>S</summary>'
        '<updated>2026-10-22T03:57:05Z</updated></entry></feed>')
RDF = ('<?xml version="1.0"?><rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" '
       'xmlns="http://purl.org/rss/1.0/" xmlns:dc="http://purl.org/dc/elements/1.1/"><channel><title>R</title></channel>'
       '<item rdf:about="https://c/1"><title>r</title><link>https://c/1</link><description>d</description>'
       '<dc:date>2026-10-01T05:42:39+00:00</dc:date></item></rdf:RDF>')


def test_envelopes_and_quarantine(spark):
    # Made-up raw messages: a clean envelope, a re-read copy, a truncated value and a number.
    good = ('{"event_id": "3266a33a-0000-4206-86f3-0000000000e6", "source": "rss", "raw_text": "x", '
            '"title": 5, "timestamp": "2026-10-18T08:29:39+00:00", "source_url": null, '
            '"geo": {"lat": null, "lon": 1, "country_code": null, "location_name": null}, '
            '"metadata": {"goldstein_scale": -7.0, "event_code": "010", "n": null}}')
    msgs = [(1, "raw.rss", 0, 1, T0, good), (2, "raw.rss", 0, 1, T0, good),
            (3, "raw.rss", 0, 2, T0, good[:40]), (4, "raw.rss", 0, 3, T0, "42"),
            (5, "raw.rss", 0, 4, T0, '{"source": "RSS", "event_id": 7, "geo": [], "metadata": "m"}')]
    df = spark.createDataFrame(msgs, "message_id long, topic string, kafka_partition int, "
                                     "kafka_offset long, ingest_ts timestamp, value string")
    env = read_raw_envelopes(df).orderBy("seq").collect()
    assert [r["seq"] for r in env] == [1, 4]
    assert env[0]["title"] == "5" and env[0]["geo"]["lon"] == 1.0
    assert env[0]["metadata"] == {"goldstein_scale": "-7.0", "event_code": "010", "n": None}
    assert sorted(r["kafka_offset"] for r in quarantined_messages(df).collect()) == [2, 3]
    errs = {r["kafka_offset"]: r["errors"] for r in validate_envelopes(df).collect()}
    assert errs[1] == ["bad_title"] and errs[2] == ["unparsable"] and errs[3] == ["unparsable"]
    assert errs[4] == ["missing:raw_text", "missing:timestamp", "bad_id", "bad_source",
                       "bad_timestamp", "bad_geo", "bad_metadata"]


def test_metadata_keeps_the_text_of_numbers(spark):
    numbers = ["1.50", "1e3", "-7.0", "0", "12345678.9", "0.00001", "-0", "10", "3.141592653589793238", "-2.5E-7", "12345678901234567890"]
    members = ", ".join(f'"n{i}": {n}' for i, n in enumerate(numbers))
    values = ['{"geo": {"lat": 48.250, "lon": 1e1}, "raw_text": "at 1.50, 2", "metadata": {' + members + ', "t": "1.50", "x": null}}',
              '{"metadata": {"a": 1.5}}', '{"metadata": null, "title": 1.50}']
    df = spark.createDataFrame([(i, "raw.rss", 0, i, T0, v) for i, v in enumerate(values)],
                               "message_id long, topic string, kafka_partition int, kafka_offset long, ingest_ts timestamp, value string")
    first, second, third = read_raw_envelopes(df).orderBy("seq").collect()
    assert first["metadata"] == {**{f"n{i}": n for i, n in enumerate(numbers)}, "t": "1.50", "x": None}
    assert (first["geo"]["lat"], first["geo"]["lon"], first["raw_text"]) == (48.25, 10.0, "at 1.50, 2")
    assert second["metadata"] == {"a": "1.5"} and third["metadata"] is None
