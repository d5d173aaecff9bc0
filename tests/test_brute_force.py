"""Jobs without a SQL statement, checked against plain-Python readings of
the same rules over the same tables."""

import datetime as dt
import json
import os
import uuid

import pyarrow.parquet as pq

from tidemark import rules
from tidemark.plans import jobs

NS = uuid.UUID(rules.ENVELOPE_NAMESPACE)
UTC = dt.timezone.utc


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, "sf0.01", f"{name}.parquet")).to_pylist()


def _feed_rows(doc):
    import email.utils
    import xml.etree.ElementTree as ET

    try:
        root = ET.fromstring(doc["body"])
    except ET.ParseError:
        return None
    atom = "{http://www.w3.org/2005/Atom}"
    rss1 = "{http://purl.org/rss/1.0/}"
    rdf = "{http://www.w3.org/1999/02/22-rdf-syntax-ns#}"
    dc = "{http://purl.org/dc/elements/1.1/}"

    def when(text):
        if text is None:
            return None
        text = text.strip()
        try:
            return email.utils.parsedate_to_datetime(text).astimezone(UTC).replace(tzinfo=None)
        except (TypeError, ValueError):
            pass
        try:
            t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
            return (t if t.tzinfo else t.replace(tzinfo=UTC)).astimezone(UTC).replace(tzinfo=None)
        except ValueError:
            return None

    def txt(el, tag):
        # Element text with surrounding white space removed, as feed readers do.
        found = el.find(tag)
        return None if found is None else (found.text or "").strip()

    out = []
    if root.tag == "rss":
        for pos, it in enumerate(root.iter("item")):
            link = txt(it, "link")
            out.append((pos, txt(it, "guid"), link or None, txt(it, "title"), txt(it, "description"),
                        when(txt(it, "pubDate"))))
    elif root.tag == f"{atom}feed":
        for pos, it in enumerate(root.iter(f"{atom}entry")):
            links = it.findall(f"{atom}link")
            alt = [ln for ln in links if ln.get("rel") in (None, "alternate")]
            href = (alt or links)[0].get("href") if links else None
            out.append((pos, txt(it, f"{atom}id"), href or None, txt(it, f"{atom}title"),
                        txt(it, f"{atom}summary"), when(txt(it, f"{atom}updated"))))
    elif root.tag == f"{rdf}RDF":
        for pos, it in enumerate(root.iter(f"{rss1}item")):
            link = txt(it, f"{rss1}link")
            out.append((pos, it.get(f"{rdf}about"), link or None, txt(it, f"{rss1}title"),
                        txt(it, f"{rss1}description"), when(txt(it, f"{dc}date"))))
    else:
        return None
    return out


def test_feed_entries_match_python(spark, data_dir):
    want = set()
    for doc in _table(data_dir, "feed_documents"):
        rows = _feed_rows(doc)
        for r in rows or []:
            want.add((doc["feed_name"], doc["fetched_at"].replace(tzinfo=None)) + r)
    got = set()
    for r in jobs.scan_feed_entries_job(spark, os.path.join(data_dir, "sf0.01")).collect():
        got.add((r["feed_name"], r["fetched_at"], r["pos"], r["id"], r["link"], r["title"], r["summary"],
                 r["published"]))
    assert got == want and len(want) > 0


def _py_strip_lower(s):
    return s.strip().lower() if s is not None else None


def _gazetteer_keys(data_dir):
    best = {}
    for p in _table(data_dir, "places"):
        if p["layer"] not in ("base", "learned"):
            continue
        rank = (1 if p["layer"] == "learned" else 0, p["pos"])
        k = p["name"].lower()
        if k not in best or best[k][0] < rank:
            best[k] = (rank, p)
    return {k: v[1] for k, v in best.items()}


def _mentions(text, keys):
    low = text[:5000].lower()
    found = []
    for key in keys:
        start = low.find(key)
        while start >= 0:
            s, e = start, start + len(key)
            if (s == 0 or not low[s - 1].isalnum()) and (e >= len(low) or not low[e].isalnum()):
                found.append((s, e))
            start = low.find(key, start + 1)
    found.sort(key=lambda x: (-(x[1] - x[0]), x[0]))
    kept = []
    for s, e in found:
        if all(e <= a or s >= b for a, b in kept):
            kept.append((s, e))
    out, seen = [], set()
    for s, e in sorted(kept):
        name = text[s:e]
        if name.lower() not in seen:
            seen.add(name.lower())
            out.append(name)
    return out


def test_place_mentions_on_the_raw_topic(spark, data_dir):
    keys = _gazetteer_keys(data_dir)
    want = {}
    seen = set()
    for m in _table(data_dir, "raw_messages"):
        k = (m["topic"], m["kafka_partition"], m["kafka_offset"])
        if k in seen:
            continue
        seen.add(k)
        try:
            ev = json.loads(m["value"])
        except (TypeError, ValueError):
            continue
        if not isinstance(ev, dict):
            continue
        raw, title = ev.get("raw_text"), ev.get("title")
        raw = raw if isinstance(raw, str) else (None if raw is None else json.dumps(raw))
        title = title if isinstance(title, str) else (None if title is None else json.dumps(title))
        text = raw or title or ""
        want[k] = _mentions(text, keys)
    got = {(r["topic"], r["kafka_partition"], r["seq"]): r["entities"]
           for r in jobs.extract_places_job(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert got == want


def test_published_records_round_trip(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = {r["event_id"]: r for r in jobs.process_events_job(spark, base).collect()}
    published = jobs.publish_enriched_job(spark, base).collect()
    assert len(published) == len(rows)
    for p in published:
        value = json.loads(p["value"])
        r = rows[p["event_id"]]
        assert p["topic"] == "enriched.events"
        assert set(value) == {"event_id", "source", "raw_text", "title", "timestamp", "source_url", "geo",
                              "metadata", "event_type", "confidence", "severity", "entities", "dedupe_hash"}
        assert (value["dedupe_hash"], value["severity"], value["entities"], value["title"]) == (
            r["dedupe_hash"], r["severity"], r["entities"], r["title"])
        assert value["geo"] == (r["geo"].asDict() if r["geo"] is not None else None)
        assert value["confidence"] == r["confidence"]


def test_newest_conflict_europe_from_stored_rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    stored = jobs.to_stored_job(spark, base).collect()
    lo, hi = "2026-12-24T01", "2026-12-31T00"
    picked = [r for r in stored if r["region"] == "europe" and r["event_type"] == "conflict"
              and lo <= r["time_bucket"] <= hi]
    picked.sort(key=lambda r: r["event_id"])
    picked.sort(key=lambda r: r["event_time"], reverse=True)
    want = [r["event_id"] for r in picked[:100]]
    got = [r["event_id"] for r in jobs.newest_conflict_europe_job(spark, base).collect()]
    assert got == want and len(want) > 0


def test_feed_intake_matches_python(spark, data_dir):
    entries = []
    for doc in _table(data_dir, "feed_documents"):
        for pos, eid, link, title, summary, published in _feed_rows(doc) or []:
            if not link:
                continue
            key = eid if eid else link
            entries.append(((doc["fetched_at"], doc["feed_name"], pos), key, link, published,
                            doc["fetched_at"]))
    entries.sort(key=lambda e: e[0])
    want = {}
    for order, key, link, published, fetched in entries:
        eid = str(uuid.uuid5(NS, "rss:" + key))
        if eid not in want:
            t = published if published is not None else fetched.astimezone(UTC).replace(tzinfo=None)
            want[eid] = (link, t.isoformat())
    got = {}
    for r in jobs.ingest_feeds_job(spark, os.path.join(data_dir, "sf0.01")).collect():
        got[r["event_id"]] = (r["source_url"], r["timestamp"].replace("+00:00", ""))
    assert got == want and len(want) > 0


def test_envelopes_match_python(spark, data_dir):
    want = {}
    for m in _table(data_dir, "raw_messages"):
        try:
            ev = json.loads(m["value"])
        except (TypeError, ValueError):
            continue
        if not isinstance(ev, dict):
            continue
        geo = ev.get("geo") if isinstance(ev.get("geo"), dict) else {}
        lat = geo.get("lat")
        want[(m["topic"], m["kafka_partition"], m["kafka_offset"])] = (
            ev.get("event_id") if isinstance(ev.get("event_id"), str) else None,
            ev.get("source") if isinstance(ev.get("source"), str) else None,
            ev.get("raw_text") if isinstance(ev.get("raw_text"), str) else None,
            ev.get("timestamp") if isinstance(ev.get("timestamp"), str) else None,
            float(lat) if isinstance(lat, (int, float)) and not isinstance(lat, bool) else None,
        )
    got = {}
    for r in jobs.read_raw_envelopes_job(spark, os.path.join(data_dir, "sf0.01")).collect():
        got[(r["topic"], r["kafka_partition"], r["seq"])] = (
            r["event_id"] if r["event_id"] is not None and not r["event_id"].startswith(("{", "[")) else None,
            r["source"], r["raw_text"], r["timestamp"], r["geo"]["lat"] if r["geo"] is not None else None)
    # Members of another JSON type are left open; compare the string members
    # where the value is a string and the number members where it is a number.
    for k, v in want.items():
        g = got[k]
        for a, b in zip(v, g):
            if a is not None:
                assert a == b, (k, v, g)
    assert set(got) == set(want)


def test_geocode_entities_on_the_raw_topic(spark, data_dir):
    keys = _gazetteer_keys(data_dir)
    want = {}
    for m in _table(data_dir, "raw_messages"):
        try:
            ev = json.loads(m["value"])
        except (TypeError, ValueError):
            continue
        if not isinstance(ev, dict):
            continue
        raw, title = ev.get("raw_text"), ev.get("title")
        raw = raw if isinstance(raw, str) else (None if raw is None else json.dumps(raw))
        title = title if isinstance(title, str) else (None if title is None else json.dumps(title))
        ents = _mentions(raw or title or "", keys)
        geo = ev.get("geo") if isinstance(ev.get("geo"), dict) else None
        lat = geo.get("lat") if geo else None
        lon = geo.get("lon") if geo else None
        num = (int, float)
        lat = float(lat) if isinstance(lat, num) and not isinstance(lat, bool) else None
        lon = float(lon) if isinstance(lon, num) and not isinstance(lon, bool) else None
        cc = geo.get("country_code") if geo else None
        name = geo.get("location_name") if geo else None
        matched = None
        if (not lat or not lon) and ents:
            best = sorted(ents, key=len, reverse=True)[0]
            entry = keys[best.lower()]
            matched = best
            lat, lon = entry["lat"], entry["lon"]
            if entry["country_code"] and not cc:
                cc = entry["country_code"]
            name = ents[0]
        want[(m["topic"], m["kafka_partition"], m["kafka_offset"])] = (lat, lon, cc, name, matched)
    got = {}
    for r in jobs.geocode_entities_job(spark, os.path.join(data_dir, "sf0.01")).collect():
        got[(r["topic"], r["kafka_partition"], r["seq"])] = (
            r["lat"], r["lon"], r["country_code"], r["location_name"], r["matched_name"])
    assert got == want
