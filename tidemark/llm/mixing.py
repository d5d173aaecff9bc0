"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize, table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target size per source, from (``source``, ``source_size``) rows.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size by weight.  No target exceeds ``max_repeats`` times the
    source's size; what a source cannot take is shared out again by weight.
    With sources ordered by cap over weight, those that reach their cap come
    first, so one pass of running sums finds the final level.  The windows
    run over the table of sources, one row each.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    t = sizes.withColumn("_w", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    t = t.withColumn("_cap", F.col("source_size") * float(max_repeats))
    fill = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    t = t.withColumns({
        "_left": F.sum("source_size").over(every)
        - F.coalesce(F.sum("_cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "_open": F.sum("_w").over(fill.rowsBetween(0, Window.unboundedFollowing)),
    })
    t = t.withColumn("_full", F.col("_cap") / F.col("_w") * F.col("_open") <= F.col("_left"))
    level = F.max(F.when(~F.col("_full"), F.col("_left") / F.col("_open"))).over(every)
    t = t.withColumn("_level", level)
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(F.least(F.col("_cap"), F.col("_w") * F.col("_level")))
    return t.select("source", "source_size", target.alias("target"))


def mix_sources(sized: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """How often each document enters the mix.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  Every document of a
    source expects target / source_size copies.  The expected copies are
    summed up along the source, shortest document first, a random offset per
    source is added, and a document is taken once per whole number that its
    step crosses.  Neighbours in that order have like sizes, so the words
    taken stay within a few documents of the target.

    Positions come from range partitions plus a small table of counts per
    task, so a source with most of the rows spreads over all tasks.  The
    result depends on the rows and ``seed`` only.  A null source is a source
    of its own; a null size counts as 0; an empty table gives no rows.
    Returns doc_id, source, size, source_size, target, copies.
    """
    rows = sized.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    keys = ["source", "size", "doc_id"]
    number = F.monotonically_increasing_id()
    placed = materialize(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", number)
        .withColumn("_task", F.shiftright("_at", 33))
    )
    per_task = materialize(placed.groupBy("_task", "source").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"), F.sum("size").alias("_words"),
    ))
    totals = source_targets(per_task.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_repeats)
    before = F.sum("_n").over(Window.partitionBy("source").orderBy("_task")) - F.col("_n")
    offsets = per_task.withColumn("_before", before).alias("o").join(
        totals.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))
    ).select("_task", F.col("o.source").alias("_source"), "_first", "_before", "source_size", "target")
    ranked = placed.join(
        offsets.withColumnRenamed("_task", "_t"),
        (F.col("_task") == F.col("_t")) & F.col("source").eqNullSafe(F.col("_source")),
    )
    rank = F.col("_before") + F.col("_at") - F.col("_first")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(start + rate * (rank + 1)) - F.floor(start + rate * rank)
    return ranked.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of the table: its size, its source's size and target, and
    the words that the mix takes from it, repeats counted."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    mix = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
