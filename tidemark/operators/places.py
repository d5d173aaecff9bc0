"""Place mentions, gazetteer lookups and region assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import rules
from tidemark.functions import sql_literal, sql_map, strip_lower
from tidemark.operators.broadcast import bounded

# A word is a run of letters or digits; a mention may start only where a word
# starts and end only where a word ends.
_WORD = r"[\p{L}\p{N}]"
_WORD_START = rf"(?<!{_WORD})(?={_WORD})"
MAX_TEXT_CHARS = 5000


def key_words(key: Column) -> Column:
    """Number of words in a gazetteer key."""
    return F.size(F.filter(F.split(key, rf"(?U)[^\p{{L}}\p{{N}}]+"), lambda w: w != ""))


def max_words(gazetteer: DataFrame) -> int:
    """The longest key in words; mentions are looked up up to this length."""
    row = gazetteer.agg(F.max(key_words(F.col("key"))).alias("k")).first()
    return max(int(row["k"] or 1), 1)


_NON_WORD = r"[^\p{L}\p{N}]"


def _span_pattern(w: int) -> str:
    """Zero-width match at every word start capturing the next ``w`` words
    and the separators between them."""
    return rf"(?<!{_WORD})(?=({_WORD}+(?:{_NON_WORD}+{_WORD}+){{{w - 1}}}))"


def _tagged(spans: Column, w: int) -> Column:
    return F.transform(
        spans, lambda x, j: F.struct(j.alias("i"), F.lit(w).alias("w"), x.alias("txt"))
    )


def _edges(keys: list[str]) -> list[tuple[str, str, int]]:
    """(opening punctuation, closing punctuation, words) of the keys that
    begin or end in something other than a letter or digit."""
    found = set()
    for key in keys:
        inner = [i for i, c in enumerate(key) if c.isalnum()]
        if inner and (inner[0] > 0 or inner[-1] + 1 < len(key)):
            found.add((key[:inner[0]], key[inner[-1] + 1:], _py_words(key)))
    return sorted(found)


def _edged_pattern(lead: str, tail: str, w: int) -> str:
    """One match per word start, like ``_span_pattern``; it captures the next
    ``w`` words with the given punctuation around them, or nothing."""
    lead, tail = ("".join("\\" + c for c in part) for part in (lead, tail))
    span = rf"{lead}{_WORD}+(?:{_NON_WORD}+{_WORD}+){{{w - 1}}}{tail}"
    return rf"(?<!{_WORD})(?:(?=({span})(?!{_WORD})){lead}{_WORD}|(?={_WORD}))"


def _candidates(text: Column, k: int, edges: list[tuple[str, str, int]] = ()) -> Column:
    """Every run of 1..k consecutive words starting at a word start, and the
    runs with punctuation around them that ``edges`` names.

    One regular-expression pass per width finds, in order, the span of ``w``
    words at each word start, so the array index is the word index ``i``.
    A span starts where a word starts and ends where a word ends.
    """
    plain = [_tagged(F.regexp_extract_all(text, F.lit(_span_pattern(w)), 1), w) for w in range(1, k + 1)]
    edged = [_tagged(F.regexp_extract_all(text, F.lit(_edged_pattern(lead, tail, w)), 1), w) for lead, tail, w in edges]
    return F.flatten(F.array(*plain, *edged))


def place_mentions(df: DataFrame, key: list[str], text_col: str, gazetteer: DataFrame,
                   k: int | None = None) -> DataFrame:
    """Matched place mentions of every row, chosen and ordered.

    Returns ``key`` columns plus ``entities`` (mentions in text order, first
    spelling of each name ignoring case) and ``best`` (the longest entity,
    the earlier on ties, with its gazetteer lat, lon and country).  Rows with
    no mention are absent.
    """
    if k is None:
        k = max_words(gazetteer)
    gaz = bounded(gazetteer.select("key", "lat", "lon", "country_code"))
    # One key per kind of punctuation around a name and number of words.
    shape = [F.regexp_extract("key", rf"^({_NON_WORD}*)", 1), F.regexp_extract("key", rf"({_NON_WORD}*)\z", 1)]
    odd = gazetteer.filter((shape[0] != "") | (shape[1] != "")).groupBy(*shape, key_words(F.col("key"))).agg(F.min("key").alias("key"))
    edges = _edges([r["key"] for r in odd.select("key").collect()])
    text = F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, MAX_TEXT_CHARS)
    cands = df.select(*key, F.explode(_candidates(text, k, edges)).alias("c")).select(
        *key, "c.i", "c.w", "c.txt", F.lower("c.txt").alias("key_lc")
    )
    cands = cands.filter(F.col("txt") != "")
    matched = cands.join(gaz, cands["key_lc"] == gaz["key"], "inner").select(
        *[cands[c] for c in key],
        F.struct(
            (-F.length(cands["txt"])).alias("neg_len"),
            cands["i"].alias("i"),
            cands["w"].alias("w"),
            cands["txt"].alias("txt"),
            gaz["lat"].alias("lat"),
            gaz["lon"].alias("lon"),
            gaz["country_code"].alias("country_code"),
        ).alias("m"),
    )
    grouped = matched.groupBy(*key).agg(F.sort_array(F.collect_list("m")).alias("ms"))
    # Longest first, then earliest: keep a mention unless it overlaps one kept.
    kept = F.aggregate(
        "ms",
        F.array().cast(grouped.schema["ms"].dataType),
        lambda acc, x: F.when(
            F.exists(acc, lambda y: (y["i"] <= x["i"] + x["w"] - 1) & (x["i"] <= y["i"] + y["w"] - 1)),
            acc,
        ).otherwise(F.concat(acc, F.array(x))),
    )
    in_order = F.sort_array(
        F.transform(
            kept,
            lambda x: F.struct(
                x["i"].alias("i"), x["txt"].alias("txt"), x["lat"].alias("lat"),
                x["lon"].alias("lon"), x["country_code"].alias("country_code"),
            ),
        )
    )
    staged = grouped.select(*key, in_order.alias("_o"))
    first_spelling = F.filter(
        "_o",
        lambda x, idx: ~F.exists(
            F.slice("_o", 1, idx), lambda y: F.lower(y["txt"]) == F.lower(x["txt"])
        ),
    )
    staged = staged.select(*key, first_spelling.alias("_d"))
    best = F.get(
        F.sort_array(
            F.transform(
                "_d",
                lambda x, idx: F.struct(
                    (-F.length(x["txt"])).alias("neg_len"), idx.alias("idx"),
                    x["txt"].alias("name"), x["lat"].alias("lat"), x["lon"].alias("lon"),
                    x["country_code"].alias("country_code"),
                ),
            )
        ),
        0,
    )
    best = F.struct(best["name"].alias("name"), best["lat"].alias("lat"), best["lon"].alias("lon"),
                    best["country_code"].alias("country_code"))
    return staged.select(
        *key, F.transform("_d", lambda x: x["txt"]).alias("entities"),
        F.when(F.size("_d") > 0, best).alias("best"),
    )


# Gazetteers up to this many keys are matched inside each row against a
# literal key set; larger ones go through the exploded join above.
MAX_INLINE_KEYS = 50_000


def _py_words(key: str) -> int:
    import re

    return max(1, len([w for w in re.split(r"[^\w]+|_", key) if w]))


def _choose(mentions: Column) -> tuple[Column, Column]:
    """(entities, best name) from matched mention structs (i, w, txt).

    Longest first, then earliest: a mention is kept unless it overlaps one
    already kept; kept mentions in text order; first spelling of each name
    ignoring case; best is the longest entity, the earlier on ties.
    """
    ranked = F.sort_array(F.transform(mentions, lambda m: F.struct(
        (-F.length(m["txt"])).alias("neg_len"), m["i"].alias("i"), m["w"].alias("w"),
        m["txt"].alias("txt"))))
    kept = F.aggregate(
        ranked,
        F.array().cast("array<struct<neg_len:int,i:int,w:int,txt:string>>"),
        lambda acc, x: F.when(
            F.exists(acc, lambda y: (y["i"] <= x["i"] + x["w"] - 1) & (x["i"] <= y["i"] + y["w"] - 1)),
            acc,
        ).otherwise(F.concat(acc, F.array(x))),
    )
    in_order = F.transform(F.sort_array(F.transform(
        kept, lambda x: F.struct(x["i"].alias("i"), x["txt"].alias("txt")))), lambda x: x["txt"])
    return in_order, in_order


class PlaceIndex:
    """A gazetteer prepared for matching: its keys (when the set is small
    enough to match inside rows), their longest word count, and the lookup
    table, with the broadcast decision made once.  Build it once per job or
    stream and reuse it across micro-batches."""

    def __init__(self, gazetteer: DataFrame, max_inline_keys: int = MAX_INLINE_KEYS):
        keys = [r["key"] for r in gazetteer.select("key").limit(max_inline_keys + 1).collect()]
        self.gazetteer = gazetteer
        self.inline = len(keys) <= max_inline_keys
        self.keys = sorted({k for k in keys if k}) if self.inline else []
        self.k = max([_py_words(x) for x in self.keys] or [1])
        table = gazetteer.select(
            F.col("key").alias("_gkey"), F.col("lat").alias("_glat"), F.col("lon").alias("_glon"),
            F.col("country_code").alias("_gcc"))
        # The key count just read is the size check for broadcasting.
        self.lookup = F.broadcast(table) if self.inline else bounded(table)


def with_place_mentions(df: DataFrame, key: list[str], text_col: str,
                        gazetteer: "DataFrame | PlaceIndex") -> DataFrame:
    """Adds ``entities`` and ``best`` (name, lat, lon, country_code) of the
    place mentions in ``text_col``; rows without a mention get [] and null.

    A gazetteer of at most ``MAX_INLINE_KEYS`` keys (checked) is matched in
    each row: word spans are intersected with the literal key set, so no row
    leaves its partition.  A larger one is matched with an exploded
    broadcast-or-shuffle join and regrouped by ``key``.
    """
    index = gazetteer if isinstance(gazetteer, PlaceIndex) else PlaceIndex(gazetteer)
    if not index.inline:
        found = place_mentions(df.select(*key, text_col), key, text_col, index.gazetteer)
        out = df.join(found, key, "left")
        return out.withColumn(
            "entities", F.coalesce(F.col("entities"), F.array().cast("array<string>"))
        )
    keys, k = index.keys, index.k
    # Few projections on purpose: every DataFrame step re-analyzes the whole
    # plan on the driver.  Arrays used more than once are projected first so
    # they are computed once per row.
    text = F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, MAX_TEXT_CHARS)
    cols = df.columns
    staged = df.select("*", _candidates(text, k, _edges(keys)).alias("_cands"))
    # A long literal list is a hash set that is built once for all rows.
    known = ", ".join(sql_literal(x) for x in keys) or "NULL"
    staged = staged.select("*", F.expr(f"filter(_cands, c -> lower(c.txt) IN ({known}))").alias("_hits"))
    entities, _ = _choose(F.when(F.size("_hits") > 0, F.col("_hits")))
    staged = staged.select(
        *cols, F.coalesce(_first_spelling(entities), F.array().cast("array<string>")).alias("entities")
    )
    best_name = F.get(F.sort_array(F.transform(
        "entities", lambda x, idx: F.struct((-F.length(x)).alias("neg_len"), idx.alias("idx"),
                                            x.alias("name")))), 0)["name"]
    staged = staged.select("*", best_name.alias("_best_name"))
    gaz = index.lookup
    joined = staged.join(gaz, F.lower(staged["_best_name"]) == gaz["_gkey"], "left")
    best = F.when(F.col("_gkey").isNotNull(), F.struct(
        F.col("_best_name").alias("name"), F.col("_glat").alias("lat"), F.col("_glon").alias("lon"),
        F.col("_gcc").alias("country_code")))
    return joined.select(*cols, "entities", best.alias("best"))


def _first_spelling(names: Column) -> Column:
    """Keep the first of names equal ignoring case, in order."""
    return F.filter(
        names,
        lambda x, idx: ~F.exists(F.slice(names, 1, idx), lambda y: F.lower(y) == F.lower(x)),
    )


def extract_places(df: DataFrame, key: list[str], text_col: str,
                   gazetteer: DataFrame) -> DataFrame:
    """Adds ``entities``: gazetteer names mentioned in the text, in text order."""
    return with_place_mentions(df, key, text_col, gazetteer).drop("best")


def geocode_names(df: DataFrame, name_col: str, gazetteer: DataFrame) -> DataFrame:
    """Adds lat, lon and country_code of the stripped, lower-cased name."""
    gaz = bounded(gazetteer.select(
        F.col("key").alias("_gkey"), F.col("lat").alias("_glat"),
        F.col("lon").alias("_glon"), F.col("country_code").alias("_gcc"),
    ))
    keyed = df.withColumn("_nkey", strip_lower(F.col(name_col)))
    out = keyed.join(gaz, (keyed["_nkey"] == gaz["_gkey"]) & (keyed["_nkey"] != ""), "left")
    return out.select(
        *[keyed[c] for c in df.columns],
        F.col("_glat").alias("lat"), F.col("_glon").alias("lon"),
        F.col("_gcc").alias("country_code"),
    )


def needs_location(lat: Column, lon: Column) -> Column:
    """A null or zero coordinate counts as missing."""
    return lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0)


def located_geo(geo: Column, entities: Column, best: Column) -> tuple[Column, Column]:
    """(geo, matched_name) after filling a missing position from ``best``.

    Position from the best entity; country only when missing; name is the
    first entity even when another one matched.
    """
    fill = needs_location(geo["lat"], geo["lon"]) & best.isNotNull()
    cc = geo["country_code"]
    new_geo = F.when(
        fill,
        F.struct(
            best["lat"].alias("lat"),
            best["lon"].alias("lon"),
            F.when(
                (cc.isNull() | (cc == "")) & best["country_code"].isNotNull()
                & (best["country_code"] != ""),
                best["country_code"],
            ).otherwise(cc).alias("country_code"),
            F.get(entities, 0).alias("location_name"),
        ),
    ).otherwise(geo)
    return new_geo, F.when(fill, best["name"])


def region_of(code: Column, regions: dict[str, str] = rules.REGION_OF_COUNTRY) -> Column:
    """Upper-cased country code to region; null or empty gives ``unknown``,
    an unmapped code ``other``."""
    mapping = sql_map(regions)
    return (
        F.when(code.isNull() | (code == ""), F.lit(rules.REGION_UNKNOWN))
        .otherwise(F.coalesce(F.try_element_at(mapping, F.upper(code)), F.lit(rules.REGION_OTHER)))
    )


def assign_region(df: DataFrame, code_col: str = "geo.country_code") -> DataFrame:
    return df.withColumn("region", region_of(F.col(code_col)))


_ASCII_WORD = "[A-Za-z0-9_]"
_ASCII_BOUNDARY = (
    rf"(?:(?<={_ASCII_WORD})(?!{_ASCII_WORD})|(?<!{_ASCII_WORD})(?={_ASCII_WORD}))"
)
_JS_SPACE = r"[\t\n\x0B\f\r \xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def browser_regex(pattern: str, ignore_case: bool = True) -> str:
    """A browser-style pattern as a Java pattern: ASCII word boundaries and
    browser white space.  A leading boundary before a word character only
    needs the look-behind half."""
    body = pattern
    lead = ""
    if body.startswith(r"\b("):
        lead = rf"(?<!{_ASCII_WORD})"
        body = body[2:]
    out = lead + body.replace(r"\b", _ASCII_BOUNDARY).replace(r"\s", _JS_SPACE)
    return ("(?i)" if ignore_case else "") + out


def _first_pattern(hay: Column, patterns, offset: int) -> Column:
    first = None
    for idx, (pat, _) in enumerate(patterns):
        cond = hay.rlike(browser_regex(pat, ignore_case=False))
        val = F.lit(offset + idx)
        first = F.when(cond, val) if first is None else first.when(cond, val)
    return first


def infer_geo(df: DataFrame, patterns=rules.TEXT_PLACE_PATTERNS,
              centres=rules.COUNTRY_CENTRES, group: int = 20) -> DataFrame:
    """Adds ``lat``, ``lon`` and ``via`` for the dashboard map.

    Existing coordinates are kept; else the first ordered text pattern that
    matches title, space, text gives its point; else the country centre.
    Patterns are only tried for rows without coordinates, after one combined
    pattern has shown that some pattern matches; they are tried in groups,
    each its own projection, so generated code stays small.
    """
    has = F.col("geo.lat").isNotNull() & F.col("geo.lon").isNotNull()
    # The patterns are lower case, so matching them case-sensitively against
    # the lower-cased text is a case-insensitive match, and cheaper.
    hay = F.lower(F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "),
                           F.coalesce(F.col("raw_text"), F.lit(""))))
    any_pat = "|".join(f"(?:{browser_regex(p, False)})" for p, _ in patterns)
    staged = df.withColumn("_hay", F.when(~has & hay.rlike(any_pat), hay))
    parts = []
    for g in range(0, len(patterns), group):
        name = f"_pidx{g}"
        staged = staged.withColumn(name, _first_pattern(F.col("_hay"), patterns[g:g + group], g))
        parts.append(name)
    points = F.array(*[F.array(F.lit(float(lo)), F.lit(float(la))) for _, (lo, la) in patterns])
    staged = staged.withColumn("_ppt", F.get(points, F.coalesce(*[F.col(c) for c in parts])))
    cc = F.upper(F.coalesce(F.col("geo.country_code"), F.lit("")))
    centre = F.create_map(
        *[x for code, (clon, clat) in sorted(centres.items())
          for x in (F.lit(code), F.array(F.lit(float(clon)), F.lit(float(clat))))]
    )
    staged = staged.withColumn("_cpt", F.when(~has, F.try_element_at(centre, cc)))
    out = staged.withColumns(
        {
            "lat": F.when(has, F.col("geo.lat")).otherwise(
                F.coalesce(F.get("_ppt", 1), F.get("_cpt", 1))).cast("double"),
            "lon": F.when(has, F.col("geo.lon")).otherwise(
                F.coalesce(F.get("_ppt", 0), F.get("_cpt", 0))).cast("double"),
            "via": F.when(has, F.lit("existing"))
            .when(F.col("_ppt").isNotNull(), F.lit("pattern"))
            .when(F.col("_cpt").isNotNull(), F.lit("centre")),
        }
    )
    return out.drop("_hay", "_ppt", "_cpt", *parts)


def merge_learned_places(learned: DataFrame, lookups: DataFrame) -> DataFrame:
    """The learned overlay after adding resolved lookups.

    ``learned`` has key, lat, lon (one row per key); every lookup with both
    coordinates is added under its stripped, lower-cased name.  A lookup
    beats the overlay and a later lookup an earlier one (ties: larger lat,
    then larger lon).  Misses are not kept; country codes are null.
    """
    old = learned.select(
        "key", F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("at"),
                        F.col("lat"), F.col("lon")).alias("_p")
    )
    new = lookups.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        strip_lower(F.col("name")).alias("key"),
        F.struct(F.lit(1).alias("src"), F.col("looked_up_at").alias("at"),
                 F.col("lat"), F.col("lon")).alias("_p"),
    )
    both = old.unionByName(new)
    return both.groupBy("key").agg(F.max("_p").alias("_p")).select(
        "key", "_p.lat", "_p.lon", F.lit(None).cast("string").alias("country_code")
    )


def write_learned_layer(overlay: DataFrame, path: str) -> None:
    """Write the new learned layer as gazetteer rows (layer ``learned``,
    ``pos`` in key order) into its own folder."""
    from tidemark.operators.latency import ranked_within_groups

    # Positions follow key order; they are numbered per range partition and
    # offset by a small per-task count table, not in one task.
    numbered = ranked_within_groups(overlay.withColumn("_layer", F.lit("learned")), "_layer", "key")
    rows = numbered.select(
        F.col("key").alias("name"), F.col("_layer").alias("layer"), F.col("_i").cast("int").alias("pos"),
        "lat", "lon", "country_code",
    )
    rows.write.mode("overwrite").parquet(path)


def entity_occurrences(live: DataFrame) -> DataFrame:
    """One row per entity name of every live event, with the message key."""
    return live.select(
        "topic", "kafka_partition", "kafka_offset", F.explode("entities").alias("name")
    )


def unresolved_places(live: DataFrame, gazetteer: DataFrame, lookups: DataFrame) -> DataFrame:
    """Entity names neither the gazetteer nor any past lookup can answer,
    with their occurrences and the number of messages naming them."""
    occ = entity_occurrences(live).withColumn("key", strip_lower(F.col("name")))
    occ = occ.filter(F.col("key").isNotNull() & (F.col("key") != ""))
    known = bounded(gazetteer.select("key"))
    asked = lookups.select(strip_lower(F.col("name")).alias("key")).distinct()
    left = occ.join(known, "key", "left_anti").join(asked, "key", "left_anti")
    return left.groupBy("key").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("topic", "kafka_partition", "kafka_offset").alias("messages"),
    )


def geocode_coverage(live: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Gazetteer size by winning layer, and entity lookups answered by the
    base layer, the learned layer or not at all, in one aggregation."""
    occ = entity_occurrences(live).withColumn("_key", strip_lower(F.col("name")))
    gaz = bounded(gazetteer.select(F.col("key").alias("_gkey"), F.col("layer").alias("_layer")))
    hits = occ.join(gaz, (occ["_key"] == gaz["_gkey"]) & (occ["_key"] != ""), "left").select(
        F.lit("lookup").alias("_kind"), F.col("_layer")
    )
    rows = gazetteer.select(F.lit("key").alias("_kind"), F.col("layer").alias("_layer")).unionByName(hits)
    is_key = F.col("_kind") == "key"
    is_lookup = F.col("_kind") == "lookup"
    return rows.agg(
        F.count_if(is_key).alias("gazetteer_size"),
        F.count_if(is_key & (F.col("_layer") == "base")).alias("base_keys"),
        F.count_if(is_key & (F.col("_layer") == "learned")).alias("learned_keys"),
        F.count_if(is_lookup).alias("lookups"),
        F.count_if(is_lookup & (F.col("_layer") == "base")).alias("by_base"),
        F.count_if(is_lookup & (F.col("_layer") == "learned")).alias("by_learned"),
        F.count_if(is_lookup & F.col("_layer").isNull()).alias("missed"),
    )
