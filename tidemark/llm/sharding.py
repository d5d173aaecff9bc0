"""Spreading records over weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize, table_path

SHARDS = 24
FRAME_BYTES = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that a key belongs to.

    Every shard draws a number for the key and the highest draw wins, so a
    shard added at the end takes keys only for itself and one removed gives
    away only its own.  The draw ``-weight / ln(u)``, with ``u`` uniform in
    (0, 1), lets each shard win in proportion to its weight; a shard of
    weight 0 gets nothing.  A null key is a key like any other.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")

    def draw(weight: Column, shard: Column) -> Column:
        # The upper 52 bits of the hash, moved to the middle of their step.
        u = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + 0.5) / float(1 << 52)
        return F.struct((-weight / F.ln(u)).alias("draw"), (-shard).alias("shard"))

    offers = F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw)
    return (-F.array_max(F.filter(offers, lambda o: o["draw"] > 0))["shard"]).cast("int")


def number_slots(rows: DataFrame, key: str, shard: str = "shard") -> DataFrame:
    """Adds ``slot``: the place of every row in its shard, from 0 without gaps.

    Rows stay in their task.  Each task sorts its rows by shard and key, and a
    table with one row per task and shard says where the task's stretch of the
    shard begins, so a shard with most of the rows is no single task's work.
    """
    placed = materialize(rows.sortWithinPartitions(shard, key).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    stretches = materialize(placed.groupBy("_task", shard).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = F.sum("_n").over(Window.partitionBy(shard).orderBy("_task")) - F.col("_n")
    starts = stretches.select("_task", shard, (before - F.col("_first")).alias("_shift"))
    return placed.join(starts, ["_task", shard]).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("slot"))


def shard_records(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Where every record goes: the key, ``size`` (UTF-8 bytes of the text and
    ``FRAME_BYTES`` of framing), ``text_crc32``, ``shard``, ``slot`` and
    ``grown_shard``, the shard with one more shard of weight 1.

    Only these short columns are written and numbered, never the texts.  Rows
    that repeat a key share its shard and have slots of their own, and so do
    rows without a key.  A null text counts as empty.  Other columns, whatever
    their names, are not read; an empty table gives no rows.
    """
    payload = F.encode(F.coalesce(F.col(text), F.lit("")), "utf-8")
    rows = docs.select(
        F.col(key), (F.octet_length(payload) + FRAME_BYTES).cast("long").alias("size"),
        F.crc32(payload).alias("text_crc32"), rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, 1.0]).alias("grown_shard"))
    return number_slots(rows, key)


def write_shards(docs: DataFrame, folder: str, weights: Sequence[float] = (1.0,) * SHARDS, key: str = "doc_id",
                 rows_per_file: int = 1_000_000) -> None:
    """Writes whole records into one folder per shard (``shard=N``, or
    ``shard_=N`` if the records have a column ``shard`` of their own).  A shard
    too large for one task is split over several files."""
    name = "shard_" if "shard" in docs.columns else "shard"
    placed = docs.withColumn(name, rendezvous_shard(F.col(key), weights)).hint("rebalance", name)
    placed.write.option("maxRecordsPerFile", rows_per_file).partitionBy(name).parquet(folder)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, with equal shards."""
    placed = shard_records(spark.read.parquet(table_path(base_dir, "documents")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
