"""Events that fail are set aside and replayed; all others go through."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.operators.store import EventTable
from tidemark.plans import jobs
from tidemark.plans.consumer import enrich, replay_failed, run_consumer
from tidemark.sources.raw import read_raw_envelopes

KEY = ["topic", "kafka_partition", "seq"]
ANSWER = ["event_id", "source", "geo", "event_type", "confidence", "severity", "entities", "dedupe_hash"]


def rows_of(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_replay_equals_an_undisturbed_run(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = jobs.replay_failed_events_job(spark, base)
    assert rows_of(out, KEY + ANSWER) == rows_of(jobs.process_events_job(spark, base), KEY + ANSWER)
    assert all(r["replayed"] == (r["seq"] % 10 == 0) for r in out.select("seq", "replayed").collect())
    assert 0 < out.filter("replayed").count() < out.count()


def fragile(gazetteer, cause=13):
    def run(rows):
        checked = rows.withColumn("raw_text", F.when(F.lit(1) / (F.col("seq") - cause) != 0, F.col("raw_text")))
        return enrich(checked, gazetteer, keep=["_t"])

    return run
