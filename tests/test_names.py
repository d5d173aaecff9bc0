"""Unlisted place names: found by their surroundings, in full, and counted."""

import os
import tempfile

from pyspark.sql import functions as F

from tidemark.operators.names import NameFinder, find_names, recall_of, train_names
from tidemark.plans import jobs

STARTS = ["Floods reported in {}. Aid groups called for calm.", "Soldiers moved toward {} today", "Market closed near {}, officials said",
          "The mayor of {} spoke. Roads were closed."]
KNOWN = ["Port Velna", "St. Orlan Bay", "Marben", "Ka'lun", "Tesgor", "Nor-Vessa"]


def test_new_names_are_found_in_full(spark):
    texts = [(s.format(n),) for s in STARTS for n in KNOWN for _ in range(6)]
    # Made-up names that no list holds, one of them seen once, and ordinary capitals.
    texts += [(s.format("Émil Tor"),) for s in STARTS] + [("Floods reported in St. Wenna. The end",), ("Émil Tor, émil tor",), (None,), ("",)]
    table = spark.createDataFrame(texts, "text string")
    keys = spark.createDataFrame([(k.lower(),) for k in KNOWN], "key string")
    finder = train_names(table, "text", keys)
    path = os.path.join(tempfile.mkdtemp(prefix="finder-"), "finder")
    finder.save(spark, path)
    found = find_names(table, "text", NameFinder.load(spark, path), keys)
    assert {r["key"]: r["texts"] for r in found.collect()} == {"émil tor": 5, "st. wenna": 1}
    assert find_names(table.limit(0), "text", finder, keys).collect() == []
    assert find_names(table, "text", train_names(table.limit(0), "text", keys), keys).collect() == []


def test_withheld_names_of_the_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = jobs.find_unlisted_places_job(spark, base).cache()
    texts = jobs.process_events_job(spark, base).filter("source not in ('gdelt', 'acled')").select("raw_text", "title", "entities").collect()
    withheld = jobs.gazetteer(spark, base).filter(F.substring(F.sha2("key", 256), 1, 1).isin(*"0123"))
    mentions = spark.createDataFrame([(e,) for r in texts for e in r["entities"]], "name string")
    assert recall_of(mentions, withheld, found).first()["recall"] >= 0.8
    # Names stand inside sentences, so nearly none is found as the first word of a text.
    read = [(r["raw_text"] or r["title"] or "").lower() for r in texts]
    rows = found.collect()
    assert sum(not any(f" {r['key']}" in t for t in read) for r in rows) <= len(rows) / 20
    assert all(r["texts"] >= 1 for r in rows)
