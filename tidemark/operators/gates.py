"""Freshness, language, keyword and coded-event gates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import rules
from tidemark.functions import code_point_class, parse_iso_instant, regex_escape


def as_of_literal(as_of: str | datetime) -> Column:
    """A UTC instant given as ISO text or a datetime, as a timestamp literal."""
    if isinstance(as_of, datetime):
        as_of = as_of.isoformat()
    return parse_iso_instant(F.lit(as_of))


def is_fresh(
    source: Column,
    event_time: Column,
    title: Column,
    as_of: str | datetime,
    max_age_days: int = rules.MAX_AGE_DAYS,
    historical_years: str = rules.HISTORICAL_YEAR_PATTERN,
) -> Column:
    """True unless the envelope is stale.

    Conflict-data records always pass.  Others fail when their year is before
    the year of ``as_of`` or they are more than ``max_age_days`` old;
    unparsable and future times pass.  Wiki changes also fail when the title
    names a historical year as a whole word.
    """
    now = as_of_literal(as_of)
    stale_time = (F.year(event_time) < F.year(now)) | (
        event_time < now - F.make_dt_interval(F.lit(max_age_days))
    )
    stale_time = F.coalesce(stale_time, F.lit(False))
    old_title = F.coalesce(
        (source == "wikipedia") & F.coalesce(title, F.lit("")).rlike(historical_years),
        F.lit(False),
    )
    spared = F.coalesce(source == "acled", F.lit(False))
    return spared | ~(stale_time | old_title)


def filter_fresh(envelopes: DataFrame, as_of: str | datetime,
                 max_age_days: int = rules.MAX_AGE_DAYS) -> DataFrame:
    """Envelopes that pass the freshness gate."""
    t = parse_iso_instant(F.col("timestamp"))
    return envelopes.filter(
        is_fresh(F.col("source"), t, F.col("title"), as_of, max_age_days)
    )


_NON_LATIN = code_point_class(rules.NON_LATIN_RANGES)


def latin_sample(title: Column, raw_text: Column,
                 chars: int = rules.LATIN_SAMPLE_CHARS) -> Column:
    return F.substring(
        F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(raw_text, F.lit(""))),
        1,
        chars,
    )


def latin_letters(sample: Column) -> Column:
    return F.regexp_count(sample, F.lit("[A-Za-z]")).cast("int")


def non_latin_letters(sample: Column) -> Column:
    return F.regexp_count(sample, F.lit(_NON_LATIN)).cast("int")


def is_latin(latin: Column, non_latin: Column) -> Column:
    """Mainly Latin script: not (N > 5 and N > 0.3 L) and at least 5 Latin letters."""
    return ~(((non_latin > 5) & (non_latin * 10 > latin * 3)) | (latin < 5))


def with_script_counts(envelopes: DataFrame) -> DataFrame:
    sample = latin_sample(F.col("title"), F.col("raw_text"))
    return envelopes.withColumn("_sample", sample).withColumns(
        {
            "latin": latin_letters(F.col("_sample")),
            "non_latin": non_latin_letters(F.col("_sample")),
        }
    ).drop("_sample")


def filter_latin(envelopes: DataFrame) -> DataFrame:
    """Envelopes written mainly in Latin script, with their letter counts."""
    counted = with_script_counts(envelopes)
    return counted.filter(is_latin(F.col("latin"), F.col("non_latin")))


def keyword_gate(text: Column, keywords: list[str] = rules.GATE_KEYWORDS) -> Column:
    """Lower-cased text contains any keyword as a substring (null fails)."""
    pattern = "|".join(regex_escape(k) for k in keywords)
    return F.coalesce(F.lower(text).rlike(pattern), F.lit(False))


def filter_keywords(df: DataFrame, col: str,
                    keywords: list[str] = rules.GATE_KEYWORDS) -> DataFrame:
    return df.filter(keyword_gate(F.col(col), keywords))


def number_text(col: Column) -> Column:
    """A float from text Python's ``float`` would read, else null."""
    pattern = (
        r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
    )
    return F.when(col.rlike(pattern), (F.trim(col)).try_cast("double"))


def integer_text(col: Column) -> Column:
    """An integer from text Python's ``int`` would read, else null."""
    return F.when(col.rlike(r"^\s*[+-]?\d+\s*$"), (F.trim(col)).try_cast("bigint"))


def is_conflict_code(code: Column, goldstein: Column) -> Column:
    """Trimmed code starts with 18 or 19, or Goldstein is below -5."""
    c = F.trim(code)
    return F.coalesce(c.startswith("18") | c.startswith("19"), F.lit(False)) | F.coalesce(
        goldstein < -5, F.lit(False)
    )


def is_located(lat: Column, lon: Column) -> Column:
    """Both coordinates present; zero is a valid coordinate."""
    return lat.isNotNull() & lon.isNotNull()


def filter_located(df: DataFrame, geo: str = "geo") -> DataFrame:
    """Rows whose place has both coordinates (zero is valid)."""
    return df.filter(is_located(F.col(f"{geo}.lat"), F.col(f"{geo}.lon")))
