"""Place mentions against a brute-force reading of the same rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import places as P

# Made-up gazetteer for the test: overlapping names, punctuation, a zero latitude.
GAZ = [
    ("port velna", 48.6123, 35.0412, "UA"), ("velna", 48.7, 35.21, "UA"),
    ("st. orlan bay", 1.0, 2.0, "CD"), ("ka'lun", 3.0, 4.0, "US"), ("nor-vessa", 5.0, 6.0, "HT"),
    ("new port", 7.0, 8.0, None), ("kyiv", 50.4501, 30.5234, "UA"), ("gaza", 31.3547, 34.3088, "PS"),
    ("aden", 12.8, 45.03, "YE"), ("khartoum", 15.5, 32.56, "SD"), ("dunmar", 0.0, 12.5, "CD"),
    ("washington d.c.", 38.9, -77.04, "US"), ("'s-hertogenbosch", 51.69, 5.3, "NL"),
]


def gazetteer(spark):
    return spark.createDataFrame(GAZ, "key string, lat double, lon double, country_code string")


def brute_force(text: str) -> list[str]:
    """Every occurrence of every key at word boundaries, longest first, then
    earliest; overlapping ones dropped; text order; first spelling kept."""
    low = text[:5000].lower()
    found = []
    for key, *_ in GAZ:
        for m in re.finditer(re.escape(key), low):
            s, e = m.start(), m.end()
            if s > 0 and (low[s - 1].isalnum()):
                continue
            if e < len(low) and low[e].isalnum():
                continue
            found.append((s, e))
    found.sort(key=lambda x: (-(x[1] - x[0]), x[0]))
    kept = []
    for s, e in found:
        if all(e <= a or s >= b for a, b in kept):
            kept.append((s, e))
    kept.sort()
    out, seen = [], set()
    for s, e in kept:
        name = text[s:e]
        if name.lower() not in seen:
            seen.add(name.lower())
            out.append(name)
    return out


def extract(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    rows = P.extract_places(df, ["id"], "t", gazetteer(spark)).collect()
    return {r["id"]: r["entities"] for r in rows}


def test_fixed_cases(spark):
    texts = [
        "Shelling near Port Velna, then Velna and VELNA again.",
        "St. Orlan Bay and Ka'lun and Nor-Vessa; Kavelna is not Velna2.",
        "New Port Velna",
        "",
        "Kyiv and Gaza",
    ]
    got = extract(spark, texts)
    assert got[0] == ["Port Velna", "Velna"]
    assert got[1] == ["St. Orlan Bay", "Ka'lun", "Nor-Vessa"]
    assert got[2] == ["Port Velna"]
    assert got[3] == []
    assert got[4] == ["Kyiv", "Gaza"]


WORDS = st.sampled_from(["port", "Velna", "new", "Port", "kyiv", "gaza", "St.", "orlan", "bay",
                         "Ka'lun", "nor-vessa", "x", "velna2", "ADEN", "khartoum", "é"])
SEPS = st.sampled_from([" ", "  ", ", ", ". ", "-", "'", "\n", "("])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(WORDS, SEPS), min_size=0, max_size=12))
def test_matches_brute_force(spark, parts):
    text = "".join(w + s for w, s in parts)
    assert extract(spark, [text])[0] == brute_force(text)


def test_names_that_begin_or_end_in_punctuation(spark):
    texts = ["From Washington D.C. to 'S-Hertogenbosch.", "Washington D.C, x's-hertogenbosch", "washington d.c.x; 's-hertogenbosch2",
             "Kyiv, 's-hertogenbosch, Washington D.C., Aden"]
    assert extract(spark, texts) == {i: brute_force(t) for i, t in enumerate(texts)}
    assert extract(spark, texts)[3] == ["Kyiv", "'s-hertogenbosch", "Washington D.C.", "Aden"]


def test_geocode_entities_rules(spark):
    rows = [
        (1, None, None, None, "Kyiv and Gaza"),
        (2, None, None, "", "Aden then Khartoum"),
        (3, 0.0, 30.0, "UA", "Kyiv"),
        (4, 10.0, 20.0, "FR", "Kyiv"),
        (5, None, None, None, "nothing here"),
    ]
    df = spark.createDataFrame(rows, "id int, lat double, lon double, cc string, t string").select(
        "id", "t", F.struct("lat", "lon", F.col("cc").alias("country_code"),
                            F.lit(None).cast("string").alias("location_name")).alias("geo"))
    found = P.place_mentions(df, ["id"], "t", gazetteer(spark))
    joined = df.join(found, "id", "left")
    geo, matched = P.located_geo(F.col("geo"), F.col("entities"), F.col("best"))
    out = {r["id"]: r for r in joined.select("id", geo.alias("g"), matched.alias("m")).collect()}
    assert (out[1]["g"]["lat"], out[1]["g"]["location_name"], out[1]["m"]) == (50.4501, "Kyiv", "Kyiv")
    assert (out[2]["g"]["lat"], out[2]["g"]["country_code"], out[2]["g"]["location_name"]) == (15.5, "SD", "Aden")
    assert (out[3]["g"]["lat"], out[3]["g"]["country_code"]) == (50.4501, "UA")
    assert (out[4]["g"]["lat"], out[4]["m"]) == (10.0, None)
    assert (out[5]["g"]["lat"], out[5]["m"]) == (None, None)


def test_geocode_names(spark):
    df = spark.createDataFrame([("KYIV",), ("  kyiv ",), ("Gaza",), ("",), (None,), ("Atlantis",)], "n string")
    out = [(r["lat"], r["country_code"]) for r in P.geocode_names(df, "n", gazetteer(spark)).collect()]
    assert out.count((50.4501, "UA")) == 2 and (31.3547, "PS") in out and out.count((None, None)) == 3


def test_join_path_equals_in_row_path(spark):
    texts = ["Shelling near Port Velna, then Velna and VELNA again.",
             "St. Orlan Bay and Ka'lun and Nor-Vessa; Kavelna is not Velna2.",
             "New Port Velna", "", None, "'s-hertogenbosch or Washington D.C.", "Aden then Khartoum, kyiv and Gaza"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    inline = P.with_place_mentions(df, ["id"], "t", gazetteer(spark))
    joined = P.with_place_mentions(df, ["id"], "t", P.PlaceIndex(gazetteer(spark), max_inline_keys=0))
    a = {r["id"]: (r["entities"], r["best"]) for r in inline.collect()}
    b = {r["id"]: (r["entities"], r["best"]) for r in joined.collect()}
    assert a == b
