"""Event classes, confidences and severity scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import rules
from tidemark.functions import count_contained, first_nonempty, regex_escape, strip
from tidemark.operators.gates import integer_text, number_text


def _hundredths(x: Column) -> Column:
    return (x / F.lit(100.0)).cast("double")


def text_class_from_hits(text: Column, hits: list[Column], classes=rules.TEXT_CLASSES
                     ) -> tuple[Column, Column]:
    kind = None
    conf = None
    for (name, base, _), h in zip(classes, hits):
        c = F.least(F.lit(base) + F.lit(rules.TEXT_STEP) * (h - 1), F.lit(rules.TEXT_CAP))
        cond = h > 0
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
        conf = F.when(cond, c) if conf is None else conf.when(cond, c)
    empty = text.isNull() | (text == "")
    kind = F.when(empty, F.lit(rules.TEXT_DEFAULT[0])).otherwise(
        kind.otherwise(F.lit(rules.TEXT_DEFAULT[0]))
    )
    conf = F.when(empty, F.lit(rules.TEXT_DEFAULT[1])).otherwise(
        conf.otherwise(F.lit(rules.TEXT_DEFAULT[1]))
    )
    return kind, _hundredths(conf)


def text_class(text: Column, classes=rules.TEXT_CLASSES) -> tuple[Column, Column]:
    """(class, confidence) of free text from prioritized keyword lists.

    ``hits`` counts distinct keywords found as substrings of the lower-cased
    text; the first class with a hit wins.  Confidence is
    ``min(base + 0.05 (hits - 1), 0.95)``, computed in whole hundredths.
    """
    lowered = F.lower(text)
    return text_class_from_hits(text, [count_contained(lowered, kw) for _, _, kw in classes], classes)


def with_text_class(df: DataFrame, text_col: str, classes=rules.TEXT_CLASSES) -> DataFrame:
    """Adds ``event_type`` and ``confidence`` of the text in ``text_col``.

    The lower-cased text and each class's hit count are projected as their
    own columns first, so every expression stays small enough for generated
    code.
    """
    staged = df.withColumn("_lc", F.lower(F.col(text_col)))
    hit_cols = {f"_hits_{name}": count_contained("_lc", kw) for name, _, kw in classes}
    staged = staged.withColumns(hit_cols)
    kind, conf = text_class_from_hits(F.col(text_col), [F.col(c) for c in hit_cols], classes)
    return staged.withColumns({"event_type": kind, "confidence": conf}).drop("_lc", *hit_cols)


def classify_text(df: DataFrame, col: str) -> DataFrame:
    """Adds ``event_type`` and ``confidence`` from the text in ``col``."""
    return with_text_class(df, col)


def cameo_class(code: Column) -> tuple[Column, Column]:
    """(class, confidence) from the first two characters of the trimmed code."""
    prefix = F.substring(strip(F.coalesce(code, F.lit(""))), 1, 2)
    kind = F.lit(rules.CAMEO_DEFAULT[0])
    conf = F.lit(rules.CAMEO_DEFAULT[1])
    for name, c, prefixes in reversed(rules.CAMEO_CLASSES):
        hit = prefix.isin(*prefixes)
        kind = F.when(hit, F.lit(name)).otherwise(kind)
        conf = F.when(hit, F.lit(c)).otherwise(conf)
    return kind, _hundredths(conf)


def acled_class(label: Column) -> tuple[Column, Column]:
    """(class, confidence) from an exact lower-cased (untrimmed) label."""
    lowered = F.lower(label)
    kind = F.lit(rules.ACLED_DEFAULT[0])
    conf = F.lit(rules.ACLED_DEFAULT[1])
    for name, cls in reversed(list(rules.ACLED_CLASSES.items())):
        hit = F.coalesce(lowered == name, F.lit(False))
        kind = F.when(hit, F.lit(cls)).otherwise(kind)
        conf = F.when(hit, F.lit(rules.ACLED_CONFIDENCE)).otherwise(conf)
    return kind, _hundredths(conf)


def metadata_value(key: str) -> Column:
    return F.try_element_at(F.col("metadata"), F.lit(key))


def severity(source: Column, metadata_goldstein: Column, metadata_fatalities: Column,
             event_type: Column) -> Column:
    """1-10 severity from the Goldstein scale or fatalities plus a class bonus."""
    g = number_text(metadata_goldstein)
    by_g = None
    for limit, score in rules.GOLDSTEIN_STEPS:
        cond = g < limit
        by_g = F.when(cond, score) if by_g is None else by_g.when(cond, score)
    by_g = by_g.when(g.isNotNull(), rules.GOLDSTEIN_ELSE)
    f = integer_text(metadata_fatalities)
    by_f = None
    for limit, score in rules.FATALITY_STEPS:
        cond = f > limit
        by_f = F.when(cond, score) if by_f is None else by_f.when(cond, score)
    by_f = by_f.when(f.isNotNull(), rules.FATALITY_ELSE)
    base = (
        F.when(source == "gdelt", F.coalesce(by_g, F.lit(rules.SEVERITY_BASE)))
        .when(source == "acled", F.coalesce(by_f, F.lit(rules.SEVERITY_BASE)))
        .otherwise(F.lit(rules.SEVERITY_BASE))
    )
    bonus = F.lit(0)
    for cls, b in rules.SEVERITY_BONUS.items():
        bonus = F.when(event_type == cls, F.lit(b)).otherwise(bonus)
    return F.greatest(F.lit(1), F.least(F.lit(10), base + bonus)).cast("int")


def score_severity(df: DataFrame) -> DataFrame:
    """Adds ``severity`` from ``source``, ``metadata`` and ``event_type``."""
    return df.withColumn(
        "severity",
        severity(F.col("source"), metadata_value("goldstein_scale"),
                 metadata_value("fatalities"), F.col("event_type")),
    )


def enrichment_text(raw_text: Column, title: Column) -> Column:
    """Text a free-text envelope is read from: raw_text, else title, never both."""
    return F.coalesce(first_nonempty(raw_text, title), F.lit(""))


def _whole_word_any(text: Column, words: list[str]) -> Column:
    # Word boundaries as browsers draw them: ASCII letters, digits and "_".
    pattern = r"(?<![A-Za-z0-9_])(" + "|".join(words) + r")(?![A-Za-z0-9_])"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def fallback_class(source: Column, event_type: Column, acled_label: Column,
                   event_code: Column, title: Column, raw_text: Column) -> Column:
    """Keep a non-empty class; else a second rule set by source."""
    label = F.lower(F.coalesce(acled_label, F.lit("")))
    acled = None
    for cls, words in rules.FALLBACK_ACLED:
        cond = F.lit(False)
        for w in words:
            cond = cond | label.contains(w)
        acled = F.when(cond, cls) if acled is None else acled.when(cond, cls)
    acled = acled.otherwise(rules.FALLBACK_ACLED_ELSE)
    root = F.substring(F.coalesce(event_code, F.lit("")), 1, 2)
    cameo = None
    for cls, roots in rules.FALLBACK_CAMEO:
        cond = root.isin(*roots)
        cameo = F.when(cond, cls) if cameo is None else cameo.when(cond, cls)
    cameo = cameo.otherwise(rules.FALLBACK_CAMEO_ELSE)
    hay = F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(raw_text, F.lit(""))))
    words = None
    for cls, ws in rules.FALLBACK_WORDS:
        cond = _whole_word_any(hay, ws)
        words = F.when(cond, cls) if words is None else words.when(cond, cls)
    words = words.otherwise("other")
    derived = F.when(source == "acled", acled).when(source == "gdelt", cameo).otherwise(words)
    return F.when(event_type.isNotNull() & (event_type != ""), event_type).otherwise(derived)


def keyword_impact(texts: DataFrame, text_col: str, classes=rules.TEXT_CLASSES) -> DataFrame:
    """Per class keyword: texts that contain it, texts that contain it as a
    whole word, and texts whose class it alone decides.

    A text counts once per keyword.  It has the class of the first list with a
    hit; a keyword decides it if no other keyword of that list is found.
    Keywords without hits are listed with zeros.  Each text only sends counts
    of the keywords that it contains.
    """
    edge = r"[\p{L}\p{N}]"
    keywords = [(kind, word, f"(?<!{edge}){regex_escape(word)}(?!{edge})") for kind, _, words in classes for word in words]
    known = F.array(*[F.struct(F.lit(kind).alias("event_type"), F.lit(word).alias("keyword"), F.lit(whole).alias("whole"))
                      for kind, word, whole in keywords])
    lowered = texts.select(F.lower(F.col(text_col)).alias("_lc"))
    found = lowered.select("_lc", F.filter(known, lambda k: F.contains(F.col("_lc"), k["keyword"])).alias("_hits"))
    first = F.get("_hits", 0)["event_type"]
    alone = F.size(F.filter("_hits", lambda k: k["event_type"] == first)) == 1
    hits = found.select("_lc", first.alias("_class"), alone.alias("_alone"), F.inline("_hits"))
    counts = hits.groupBy("event_type", "keyword").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.regexp_like("_lc", F.col("whole"))).alias("whole_words"),
        F.count_if(F.col("_alone") & (F.col("event_type") == F.col("_class"))).alias("decisive"))
    listed = texts.sparkSession.range(1).select(F.inline(known)).drop("whole")
    return listed.join(counts, ["event_type", "keyword"], "left").na.fill(0, ["hits", "whole_words", "decisive"])
