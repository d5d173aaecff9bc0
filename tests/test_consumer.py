"""The consumer's rows agree with the separately checked steps."""

import os

from pyspark.sql import functions as F

from tidemark.plans import jobs

KEY = ["topic", "kafka_partition", "seq"]


def test_consumer_rows_follow_the_steps(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    out = jobs.process_events_job(spark, base).alias("o")
    fresh = jobs.filter_fresh_job(spark, base).select(*KEY)
    latin = jobs.filter_latin_job(spark, base).select(*KEY)
    gated = fresh.join(latin, KEY)
    # Every survivor passed both gates, and there is one row per story hash.
    assert out.join(gated, KEY, "left_anti").count() == 0
    assert out.count() == out.select("dedupe_hash").distinct().count()
    text = jobs.classify_text_job(spark, base).withColumnsRenamed(
        {"event_type": "t_type", "confidence": "t_conf"})
    cameo = jobs.classify_cameo_job(spark, base).select(*KEY, F.col("event_type").alias("c_type"),
                                                        F.col("confidence").alias("c_conf"))
    acled = jobs.classify_acled_job(spark, base).select(*KEY, F.col("event_type").alias("a_type"),
                                                        F.col("confidence").alias("a_conf"))
    places = jobs.extract_places_job(spark, base).withColumnRenamed("entities", "p_entities")
    geo = jobs.geocode_entities_job(spark, base).select(
        *KEY, F.struct("lat", "lon", "country_code", "location_name").alias("g_geo"))
    j = out.join(text, KEY).join(places, KEY).join(geo, KEY).join(cameo, KEY, "left").join(acled, KEY, "left")
    rows = j.collect()
    assert len(rows) == out.count()
    for r in rows:
        if r["source"] == "gdelt":
            assert (r["event_type"], r["confidence"], r["entities"]) == (r["c_type"], r["c_conf"], [])
        elif r["source"] == "acled":
            assert (r["event_type"], r["confidence"], r["entities"]) == (r["a_type"], r["a_conf"], [])
        else:
            assert (r["event_type"], r["confidence"]) == (r["t_type"], r["t_conf"])
            assert r["entities"] == r["p_entities"]
            assert r["geo"] == r["g_geo"]
            bonus = {"terrorism": 2, "conflict": 1}.get(r["event_type"], 0)
            assert r["severity"] == 5 + bonus


def test_consumer_run_writes_once_and_counts(spark, data_dir):
    import tempfile

    from tidemark.operators.store import EventTable
    from tidemark.plans.consumer import run_consumer

    base = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="consumer-")
    table = EventTable(spark, os.path.join(root, "events"))
    env = jobs.envelopes(spark, base)
    gaz = jobs.gazetteer(spark, base)
    funnel = run_consumer(env, gaz, jobs.AS_OF, table, os.path.join(root, "feed"), "run-1")
    want = {**jobs.consumer_funnel_job(spark, base).first().asDict(), "failed": 0}
    assert funnel == want
    first = sorted(map(tuple, table.latest().drop("write_version").collect()), key=repr)
    run_consumer(env, gaz, jobs.AS_OF, table, os.path.join(root, "feed"), "run-1")
    again = sorted(map(tuple, table.latest().drop("write_version").collect()), key=repr)
    assert first == again and len(first) == funnel["written"]
    feed = spark.read.parquet(os.path.join(root, "feed"))
    assert feed.count() == funnel["written"]
