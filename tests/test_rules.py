"""Rule cases with exact expected values, built from small made-up rows."""

import uuid
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from tidemark import rules
from tidemark.functions import iso_utc, parse_iso_instant, percent_encode, uuid5
from tidemark.operators import classify as C
from tidemark.operators import dedup as D
from tidemark.operators import gates as G
from tidemark.operators import places as P
from tidemark.sources.places import load_gazetteer


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,kind,conf",
    [
        ("Soldiers attacked a village near the border.", "conflict", 0.75),
        ("Thousands marched in protest against the government.", "protest", 0.75),
        ("A massive earthquake struck the coastal region.", "disaster", 0.75),
        ("A suicide bomb attack was carried out by terrorists.", "terrorism", 0.85),
        ("The election results sparked debate in parliament.", "political", 0.65),
        ("The weather will be sunny tomorrow with clear skies.", "other", 0.10),
        ("An attack occurred.", "conflict", 0.65),
        ("Soldiers attacked the village, killing many in the assault with artillery.", "conflict", 0.90),
        ("Humanitarian crisis", "terrorism", 0.75),
        ("Flood and riot", "protest", 0.70),
        ("war troops soldiers military shelling artillery missile rocket", "conflict", 0.95),
        ("", "other", 0.10),
    ],
)
def test_text_classes(spark, text, kind, conf):
    df = C.classify_text(spark.createDataFrame([(text,)], "t string"), "t").first()
    assert (df["event_type"], df["confidence"]) == (kind, conf)


@pytest.mark.parametrize(
    "code,kind,conf",
    [("190", "conflict", 0.9), ("141", "protest", 0.85), ("010", "political", 0.7),
     ("172", "other", 0.3), ("200", "conflict", 0.9), ("", "other", 0.3), (None, "other", 0.3),
     (" 183 ", "conflict", 0.9)],
)
def test_cameo_classes(spark, code, kind, conf):
    k, c = C.cameo_class(F.col("v"))
    row = spark.createDataFrame([(code,)], "v string").select(k.alias("k"), c.alias("c")).first()
    assert (row["k"], row["c"]) == (kind, conf)


@pytest.mark.parametrize(
    "label,kind,conf",
    [("Battles", "conflict", 0.9), ("Protests", "protest", 0.9), ("riots ", "other", 0.3),
     ("Strategic developments", "political", 0.9), (None, "other", 0.3)],
)
def test_acled_classes(spark, label, kind, conf):
    k, c = C.acled_class(F.col("v"))
    row = spark.createDataFrame([(label,)], "v string").select(k.alias("k"), c.alias("c")).first()
    assert (row["k"], row["c"]) == (kind, conf)


@pytest.mark.parametrize(
    "source,g,f,kind,expected",
    [("gdelt", "-8", None, "other", 7), ("gdelt", "-5", None, "other", 6),
     ("gdelt", "-2", None, "other", 4), ("gdelt", None, None, "other", 5),
     ("gdelt", "-7.0", None, "conflict", 8), ("gdelt", "-9.0", None, "conflict", 10),
     ("acled", None, "0", "other", 4), ("acled", None, "5", "other", 6),
     ("acled", None, "10", "other", 7), ("acled", None, "20", "other", 8),
     ("acled", None, "50", "other", 9), ("acled", None, "51", "other", 10),
     ("acled", None, "", "other", 5), ("rss", None, None, "terrorism", 7)],
)
def test_severity(spark, source, g, f, kind, expected):
    df = spark.createDataFrame([(source, g, f, kind)], "s string, g string, f string, k string")
    got = df.select(C.severity(F.col("s"), F.col("g"), F.col("f"), F.col("k")).alias("r")).first()["r"]
    assert got == expected


def test_dedup_hash_known_value(spark):
    df = spark.createDataFrame([("Explosion in Kyiv", None, "rss", "2026-04-03T14:30:00Z")],
                               "title string, raw_text string, source string, ts string")
    h = df.select(D.dedupe_hash(F.col("title"), F.col("raw_text"), F.col("source"),
                                parse_iso_instant(F.col("ts"))).alias("h")).first()["h"]
    assert h == "4517cb9195bc86a3"


@pytest.mark.parametrize(
    "other,duplicate",
    [(("Explosion in Kyiv", None, "rss", "2026-04-03T14:30:00Z"), True),
     (("Explosion in Kyiv", None, "bluesky", "2026-04-03T14:30:00Z"), False),
     (("Explosion in Kyiv", None, "rss", "2026-04-03T15:30:00Z"), False),
     (("explosion in kyiv", None, "rss", "2026-04-03T14:05:00Z"), True),
     (("  EXPLOSION IN KYIV ", None, "rss", "2026-04-03T14:55:00+00:00"), True)],
)
def test_dedup_pairs(spark, other, duplicate):
    base = ("Explosion in Kyiv", None, "rss", "2026-04-03T14:30:00Z")
    df = spark.createDataFrame([base, other], "title string, raw_text string, source string, ts string")
    hashes = [r["h"] for r in df.select(
        D.dedupe_hash(F.col("title"), F.col("raw_text"), F.col("source"),
                      parse_iso_instant(F.col("ts"))).alias("h")).collect()]
    assert (hashes[0] == hashes[1]) == duplicate


def test_dedup_edges(spark):
    rows = [(None, "same text", "rss", "2026-04-03T14:59:00Z"),
            (None, "same text", "rss", "2026-04-03T15:00:00Z"),
            ("   ", "fallback text", "rss", "x"), ("", "   Same Text", "rss", "2026-04-03T14:10:00Z")]
    df = spark.createDataFrame(rows, "title string, raw_text string, source string, ts string")
    keys = [r["k"] for r in df.select(D.dedupe_key_text(F.col("title"), F.col("raw_text")).alias("k")).collect()]
    assert keys == ["same text", "same text", "", "same text"]
    hashes = [r["h"] for r in df.select(D.dedupe_hash(F.col("title"), F.col("raw_text"), F.col("source"),
                                                      parse_iso_instant(F.col("ts"))).alias("h")).collect()]
    assert hashes[0] != hashes[1] and hashes[0] == hashes[3]


@pytest.mark.parametrize(
    "text,expected",
    [("2026-04-03T14:30:00Z", "2026-04-03T14:30:00+00:00"),
     ("2026-04-03T16:30:00+02:00", "2026-04-03T14:30:00+00:00"),
     ("2026-04-03T14:30:00", "2026-04-03T14:30:00+00:00"),
     ("20261103T143000", "2026-11-03T14:30:00+00:00"),
     ("2026-04-03", "2026-04-03T00:00:00+00:00"),
     ("2026-04-03T14:30:00.5-0130", "2026-04-03T16:00:00.500000+00:00"),
     ("2026", None), ("", None), ("not-a-date", None), ("31/12/2026 10:00", None), (None, None),
     ("2026-13-01T00:00:00Z", None)],
)
def test_iso_parse(spark, text, expected):
    assert one(spark, iso_utc(parse_iso_instant(F.col("v"))), text) == expected


@pytest.mark.parametrize(
    "source,ts,title,keep",
    [("rss", "2026-11-16T00:00:00Z", "x", True), ("rss", "2026-11-15T23:59:59Z", "x", False),
     ("acled", "2025-08-01", "x", True), ("rss", "junk", "x", True),
     ("rss", "2027-03-01T00:00:00Z", "x", True), ("wikipedia", "2026-12-30T00:00:00Z", "2015 attack", False),
     ("rss", "2026-12-30T00:00:00Z", "2015 attack", True)],
)
def test_freshness(spark, source, ts, title, keep):
    df = spark.createDataFrame([(source, ts, title)], "s string, ts string, title string")
    got = df.select(G.is_fresh(F.col("s"), parse_iso_instant(F.col("ts")), F.col("title"),
                               "2026-12-31T00:00:00Z").alias("r")).first()["r"]
    assert got == keep


def test_new_year_makes_december_stale(spark):
    df = spark.createDataFrame([("rss", "2026-12-31T23:00:00Z", "x")], "s string, ts string, title string")
    got = df.select(G.is_fresh(F.col("s"), parse_iso_instant(F.col("ts")), F.col("title"),
                               "2027-01-01T00:00:00Z").alias("r")).first()["r"]
    assert got is False


@pytest.mark.parametrize(
    "title,text,keep",
    [(None, "abcd", False), (None, "abcde", True), (None, "", False),
     ("a" * 20, "Ж" * 6, True), ("a" * 19, "Ж" * 6, False), ("Élection à Paris", "", True)],
)
def test_latin_gate(spark, title, text, keep):
    df = spark.createDataFrame([(title, text)], "title string, raw_text string")
    out = G.filter_latin(df).count()
    assert (out == 1) == keep


@pytest.mark.parametrize("code,g,keep", [("141", -5.0, False), ("141", -5.1, True), ("180", None, True),
                                         (" 19", None, True), ("010", None, False)])
def test_conflict_codes(spark, code, g, keep):
    df = spark.createDataFrame([(code, g)], "c string, g double")
    assert df.select(G.is_conflict_code(F.col("c"), F.col("g")).alias("r")).first()["r"] == keep


@pytest.mark.parametrize("code,region", [("ua", "europe"), ("804", "other"), ("GN", "other"),
                                         ("", "unknown"), (None, "unknown"), ("PS", "middle_east")])
def test_regions(spark, code, region):
    assert one(spark, P.region_of(F.col("v")), code) == region


@pytest.mark.parametrize("name", ["gdelt:12345", "rss:https://example.org/a", "héllo wörld", ""])
def test_uuid5_matches_python(spark, name):
    want = str(uuid.uuid5(uuid.UUID(rules.ENVELOPE_NAMESPACE), name))
    assert one(spark, uuid5(rules.ENVELOPE_NAMESPACE, F.col("v")), name) == want


@pytest.mark.parametrize("text", ["Côte d'Ivoire", "a b/c~d*e+f", "Bosnia & Herzegovina", "日本"])
def test_percent_encoding_matches_python(spark, text):
    assert one(spark, percent_encode(F.col("v")), text) == quote(text)


def test_gazetteer_layers(spark):
    # Made-up places for the test.
    places = spark.createDataFrame(
        [("Kyiv", "base", 0, 50.45, 30.52, "UA"), ("KYIV", "base", 5, 1.0, 1.0, "XX"),
         ("kyiv", "learned", 0, 2.0, 2.0, None), ("Gaza", "base", 1, 31.35, 34.31, "PS")],
        "name string, layer string, pos int, lat double, lon double, country_code string")
    rows = {r["key"]: r for r in load_gazetteer(places).collect()}
    assert (rows["kyiv"]["lat"], rows["kyiv"]["layer"]) == (2.0, "learned")
    assert rows["gaza"]["country_code"] == "PS"


@pytest.mark.parametrize(
    "text,expected",
    [("3266A33A-0000-4206-86F3-0000000000E6", "3266a33a-0000-4206-86f3-0000000000e6"),
     ("{3266a33a-0000-4206-86f3-0000000000e6}", "3266a33a-0000-4206-86f3-0000000000e6"),
     ("urn:uuid:3266a33a0000420686f30000000000e6", "3266a33a-0000-4206-86f3-0000000000e6"),
     ("3266a33a-00004206-86f3-0000000000e6", None), ("not-a-uuid", None), ("", None), (None, None)],
)
def test_uuid_texts(spark, text, expected):
    from tidemark.functions import canonical_uuid

    assert one(spark, canonical_uuid(F.col("v")), text) == expected


def test_stored_rows_replace_bad_ids(spark):
    from tidemark.operators.store import to_stored

    rows = [("raw.rss", 0, 1, "not-a-uuid"), ("raw.rss", 0, 2, None),
            ("raw.rss", 0, 3, "3266A33A-0000-4206-86F3-0000000000E6")]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, seq long, event_id string").select(
        "*", F.lit("rss").alias("source"), F.lit(None).cast("string").alias("timestamp"),
        F.current_timestamp().alias("ingest_ts"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("raw_text"), F.lit(None).cast("string").alias("source_url"),
        F.lit(None).cast("string").alias("event_type"), F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("int").alias("severity"),
        F.struct(F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
                 F.lit(None).cast("string").alias("country_code"),
                 F.lit(None).cast("string").alias("location_name")).alias("geo"))
    ids = [r["event_id"] for r in to_stored(df).collect()]
    assert ids[2] == "3266a33a-0000-4206-86f3-0000000000e6"
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids) and len(set(ids)) == 3


def _python_instant(text):
    import datetime as dt

    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_iso_parsing_agrees_with_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    digits = st.integers
    parts = st.tuples(
        digits(1990, 2030), digits(1, 12), digits(1, 28), st.booleans(), st.booleans(),
        digits(0, 23), digits(0, 59), digits(0, 59), st.sampled_from(["", ".5", ".123456", ".1234"]),
        st.sampled_from(["", "Z", "+00:00", "+02:00", "-05:30", "+0130"]),
    )
    collected = []

    @settings(max_examples=60, deadline=None)
    @given(parts)
    def gather(p):
        y, mo, d, basic, with_time, h, mi, s, frac, off = p
        date = f"{y:04d}{mo:02d}{d:02d}" if basic else f"{y:04d}-{mo:02d}-{d:02d}"
        if not with_time:
            collected.append(date)
            return
        time = f"{h:02d}{mi:02d}{s:02d}" if basic else f"{h:02d}:{mi:02d}:{s:02d}"
        collected.append(f"{date}T{time}{frac}{off}")

    gather()
    df = spark.createDataFrame([(t,) for t in collected], "v string")
    got = {r["v"]: r["t"] for r in df.select("v", parse_iso_instant(F.col("v")).alias("t")).collect()}
    for text in collected:
        assert got[text] == _python_instant(text), text
