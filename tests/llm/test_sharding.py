"""Shards and slots of records, against a plain reading of the rule."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import sharding

DOCS = "doc_id long, text string, shard string, slot string"


def placed(spark, rows, **kw):
    return sharding.shard_records(spark.createDataFrame(rows, DOCS).repartition(5), **kw)


def test_every_record_has_one_slot(spark):
    rows = [(i, f"text {i}", "mine", None) for i in range(3000)]
    rows += [(7, "again", None, None)] * 3 + [(None, None, None, None)] * 1500 + [(9000, "", None, None), (9001, "é" * 500_000, None, None)]
    found = placed(spark, rows)
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()
    got = found.collect()
    data = Counter((i, (t or "").encode()) for i, t, *_ in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        {(i, len(t) + 8, zlib.crc32(t)): n for (i, t), n in data.items()})
    for shard in range(24):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
    assert len({r["shard"] for r in got if r["doc_id"] is None}) == 1 == len({r["shard"] for r in got if r["doc_id"] == 7})


def test_one_more_shard_takes_rows_only_for_itself(spark):
    rows = placed(spark, [(i, None, None, None) for i in range(20000)]).collect()
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert all(r["grown_shard"] == 24 for r in moved) and 650 < len(moved) < 950  # a 25th is 800
    keys = spark.range(20000).withColumn("s", sharding.rendezvous_shard(F.col("id"), [1.0] * 25))
    assert {r["id"]: r["s"] for r in keys.collect()} == {r["doc_id"]: r["grown_shard"] for r in rows}


def test_shards_fill_by_weight(spark):
    shard = sharding.rendezvous_shard(F.col("id"), [1.0, 0.0, 3.0])
    share = {r["s"]: r["count"] for r in spark.range(20000).groupBy(shard.alias("s")).count().collect()}
    assert set(share) == {0, 2} and abs(share[2] - 15000) < 400
    for bad in ([], [0.0], [1.0, -1.0]):
        with pytest.raises(ValueError):
            sharding.rendezvous_shard(F.col("id"), bad)


def test_empty_table_and_written_shards(spark, tmp_path):
    assert placed(spark, []).collect() == []
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    sharding.write_shards(docs, f"{tmp_path}/out", [1.0, 1.0])
    want = {r["doc_id"]: r["shard"] for r in sharding.shard_records(docs, [1.0, 1.0]).collect()}
    assert {r["doc_id"]: r["shard"] for r in spark.read.parquet(f"{tmp_path}/out").collect()} == want
