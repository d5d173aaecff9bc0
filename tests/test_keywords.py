"""What single keywords do to the class of a text."""

import os
import re

from tidemark import rules
from tidemark.operators.classify import enrichment_text, keyword_impact
from tidemark.plans import jobs
from tidemark.plans.consumer import process_events


def test_keywords_inside_words_and_alone(spark):
    # Made-up headlines.
    texts = [("Housing CRISIS deepens",), ("isis",), ("isis, isis: crisis",), ("",), (None,), ("nothing here",)]
    rows = {r["keyword"]: tuple(r)[2:] for r in keyword_impact(spark.createDataFrame(texts, "t string"), "t").collect()
            if r["event_type"] == "terrorism"}
    assert rows.pop("isis") == (3, 2, 3)
    assert set(rows.values()) == {(0, 0, 0)}


def test_counts_match_a_reading_of_every_story(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    stories = process_events(jobs.envelopes(spark, base), jobs.gazetteer(spark, base), jobs.AS_OF)
    texts = [(r["source"], (r["text"] or "").lower(), r["event_type"]) for r in stories.select(
        "source", "event_type", enrichment_text(stories["raw_text"], stories["title"]).alias("text")).collect()]
    want = []
    for kind, _, words in rules.TEXT_CLASSES:
        for word in words:
            hit = [(t, c) for s, t, c in texts if s not in ("gdelt", "acled") and word in t]
            whole = [t for t, _ in hit if re.search(rf"(?<![^\W_]){re.escape(word)}(?![^\W_])", t)]
            alone = [t for t, c in hit if c == kind and sum(w in t for w in words) == 1]
            want.append((kind, word, len(hit), len(whole), len(alone)))
    assert sorted(map(tuple, jobs.keyword_impact_job(spark, base).collect())) == sorted(want)
    assert sum(w[2] for w in want) > sum(w[4] for w in want) > 0
