"""Delivery latency of probe events: matching, exact and approximate statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize



def reconcile_delivery(probes: DataFrame, timeout_s: int = 30) -> DataFrame:
    """Per sent probe, milliseconds until its first landing within the timeout.

    The send time is the earliest ``sent`` row of (run_id, event_id); a
    landing counts when it lies in [sent_at, sent_at + timeout].
    """
    sent = (
        probes.filter(F.col("kind") == "sent")
        .groupBy("run_id", "event_id")
        .agg(F.min("at").alias("sent_at"))
    )
    landed = probes.filter(F.col("kind") == "landed").select(
        F.col("run_id").alias("_run"), F.col("event_id").alias("_id"), F.col("at").alias("_at")
    )
    window = (
        (sent["run_id"] == landed["_run"]) & (sent["event_id"] == landed["_id"])
        & (landed["_at"] >= sent["sent_at"])
        & (landed["_at"] <= sent["sent_at"] + F.make_dt_interval(secs=F.lit(timeout_s)))
    )
    first = sent.join(landed, window, "left").groupBy("run_id", "event_id", "sent_at").agg(
        F.min("_at").alias("landed_at")
    )
    latency = (F.unix_micros("landed_at") - F.unix_micros("sent_at")) / F.lit(1000.0)
    return first.select(
        "run_id", "event_id", latency.cast("double").alias("latency_ms"),
        F.col("landed_at").isNull().alias("timed_out"),
    )


def _r2(c: Column) -> Column:
    return F.round(c, 2).cast("double")


def ranked_within_groups(df: DataFrame, group: str, value: str) -> DataFrame:
    """Adds ``_i`` (0-based position of ``value`` within its group, ties in
    an arbitrary order) and ``_n`` (group size), without a per-group sort.

    The rows are range-partitioned on (group, value), so a group holding a
    large share of the rows spreads over several tasks.  Each task's row
    positions come from its sorted partition; a small table of per-task,
    per-group counts turns them into positions within the whole group.
    """
    ranged = df.repartitionByRange(group, value).sortWithinPartitions(group, value)
    mid = F.monotonically_increasing_id()
    placed = ranged.withColumn("_mid", mid).withColumns(
        {"_task": F.shiftright("_mid", 33), "_local": F.col("_mid").bitwiseAND((1 << 33) - 1)}
    )
    per_task = placed.groupBy("_task", group).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(group).orderBy("_task")
    offsets = per_task.select(
        "_task", group, "_first",
        (F.sum("_c").over(w) - F.col("_c")).alias("_before"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"),
    )
    # The offset table has one row per (task, group); adaptive execution
    # broadcasts it once its measured size is known, without a second pass
    # over the data to count it.
    joined = placed.join(offsets, ["_task", group])
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_local") - F.col("_first")).alias("_i"),
        "_n",
    )


def latency_summary(deliveries: DataFrame) -> DataFrame:
    """Per run: measured and missed counts, miss %, min, max, mean, and the
    median, p95 and p99 taken as ``sorted[floor(n p)]`` (p95 needs 20 rows,
    p99 100).

    One range-partitioned pass over the deliveries (timed-out ones sort
    first within their run) yields both the per-run figures and the
    positions of the measured latencies, so the probe log is matched once.
    Timed-out probes are ordered by a hash of their id, so that a run with
    very many of them spreads over several tasks.
    """
    spreading = F.when(F.col("latency_ms").isNull(), F.xxhash64("event_id"))
    rows = deliveries.select("run_id", "latency_ms", spreading.alias("_spread"))
    order = ["run_id", "latency_ms", "_spread"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    # Positions are numbered inside the range partitions, so every branch
    # below must read the same numbering: it is written once.
    placed = materialize(ranged.withColumn("_mid", mid).select(
        "run_id", "latency_ms",
        F.shiftright("_mid", 33).alias("_task"),
        F.col("_mid").bitwiseAND((1 << 33) - 1).alias("_local"),
    ))
    lat = F.col("latency_ms")
    per_task = placed.groupBy("_task", "run_id").agg(
        F.count(lat).alias("_c"),
        F.count_if(lat.isNull()).alias("_missed"),
        F.min(F.when(lat.isNotNull(), F.col("_local"))).alias("_first"),
        F.min(lat).alias("_min"), F.max(lat).alias("_max"), F.sum(lat).alias("_sum"),
    )
    w = Window.partitionBy("run_id").orderBy("_task")
    offsets = per_task.filter(F.col("_c") > 0).select(
        "_task", "run_id", "_first",
        (F.sum("_c").over(w) - F.col("_c")).alias("_before"),
        F.sum("_c").over(Window.partitionBy("run_id")).alias("_n"),
    )
    ranked = placed.filter(lat.isNotNull()).join(offsets, ["_task", "run_id"]).select(
        "run_id", "latency_ms", (F.col("_before") + F.col("_local") - F.col("_first")).alias("_i"), "_n",
    )
    i, n = F.col("_i"), F.col("_n")
    picks = ranked.filter(
        (i == F.floor(n / 2)) | (i == F.floor(n * 0.95)) | (i == F.floor(n * 0.99))
    ).groupBy("run_id").agg(
        F.max(F.when(i == F.floor(n / 2), lat)).alias("median_ms"),
        F.max(F.when((i == F.floor(n * 0.95)) & (n >= 20), lat)).alias("p95_ms"),
        F.max(F.when((i == F.floor(n * 0.99)) & (n >= 100), lat)).alias("p99_ms"),
    )
    runs = per_task.groupBy("run_id").agg(
        F.sum("_c").alias("measured"), F.sum("_missed").alias("missed"),
        F.min("_min").alias("min_ms"), F.max("_max").alias("max_ms"),
        (F.sum("_sum") / F.sum("_c")).alias("mean_ms"),
    )
    out = runs.join(picks, "run_id", "left")
    total = F.col("measured") + F.col("missed")
    return out.select(
        "run_id",
        F.col("measured").cast("bigint"),
        F.col("missed").cast("bigint"),
        _r2(F.when(total > 0, F.col("missed") * 100.0 / total)).alias("miss_pct"),
        _r2(F.col("min_ms")).alias("min_ms"),
        _r2(F.col("max_ms")).alias("max_ms"),
        _r2(F.col("mean_ms")).alias("mean_ms"),
        _r2(F.col("median_ms")).alias("median_ms"),
        _r2(F.col("p95_ms")).alias("p95_ms"),
        _r2(F.col("p99_ms")).alias("p99_ms"),
    )


def latency_percentiles_approx(deliveries: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, p95 and p99 per run (rank error about n/accuracy),
    with a bounded sketch per run instead of a full sort.  The fractions are
    raised a little so that a whole n p means the value after it, as in
    ``sorted[floor(n p)]``."""
    q = deliveries.groupBy("run_id").agg(
        F.count("latency_ms").alias("measured"),
        F.percentile_approx("latency_ms", [q + 1e-9 for q in (0.5, 0.95, 0.99)], accuracy).alias("_q"),
    )
    return q.select(
        "run_id",
        F.col("measured").cast("bigint").alias("measured"),
        F.get("_q", 0).alias("p50_ms"),
        F.get("_q", 1).alias("p95_ms"),
        F.get("_q", 2).alias("p99_ms"),
    )
