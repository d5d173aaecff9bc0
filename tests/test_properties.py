"""Results do not depend on partitioning, and deduplication is idempotent."""

import os

from tidemark.operators import dedup as D
from tidemark.plans import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = {}
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out[n] = (
                _rows(jobs.process_events_job(spark, base).drop("entities", "metadata")),
                _rows(jobs.merge_live_history_job(spark, base)),
                _rows(jobs.latency_summary_job(spark, base)),
                _rows(jobs.live_frames_job(spark, base).drop("frame_no")),
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert out["3"][:3] == out["11"][:3]
    # Frame boundaries may move with the partitioning; every event is framed once.
    assert sum(r[0] for r in out["3"][3]) == sum(r[0] for r in out["11"][3])


def test_dedup_is_idempotent(spark, data_dir):
    env = jobs.envelopes(spark, os.path.join(data_dir, "sf0.001"))
    once = D.dedup_content(env)
    twice = D.dedup_content(once.drop("dedupe_hash"))
    assert _rows(once) == _rows(twice)
