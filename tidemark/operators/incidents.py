"""Reports of several sources about the same thing, grouped into incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

HOUR = 3_600_000_000
SLOTS = 24
NEVER = -1


def _block(at: str, span: int, level: int) -> Column:
    """Number of the stretch of ``2 ** level`` spans that a time lies in."""
    return F.shiftright(F.expr(f"{at} div {span}"), level)


def _first_after(*keys: str) -> Column:
    """The smallest ``report`` whose ``at`` is greater than the row's own.

    Of rows with equal ``at``, those without a report come first, so that a
    report at the very same time is not taken."""
    later = Window.partitionBy(*keys).orderBy(F.col("at").desc(), F.col("report").asc_nulls_first())
    return F.min("report").over(later.rowsBetween(Window.unboundedPreceding, 0))


def _next_openings(times: DataFrame, span: int) -> DataFrame:
    """Per time (``spot``, ``at``): ``next``, the first report more than
    ``span`` later, and ``before``, the span that holds the report just before
    it (NEVER for the first of a spot).

    The search runs within slots of a 24th of the span, so a spot with most of
    the reports is dealt to many tasks; a slot's first report stands for it
    wherever slots are compared with each other."""
    width = span // SLOTS
    slot = F.expr(f"at div {width}")
    first = materialize(times.groupBy("spot", slot.alias("slot")).agg(F.min("at").alias("first")))
    asked = first.select("spot", (F.col("slot") + SLOTS).alias("at"), F.lit(None).cast("long").alias("report"))
    marks = first.select("spot", F.col("slot").alias("at"), F.col("first").alias("report")).unionByName(asked)
    beyond = marks.withColumn("_next", _first_after("spot")).filter("report is null and _next is not null").select(
        "spot", F.col("at").alias("slot"), F.col("_next").alias("at"), F.col("_next").alias("report"), F.lit(None).cast("long").alias("origin"))
    reports = times.select("spot", slot.alias("slot"), "at", F.col("at").alias("report"), F.lit(None).cast("long").alias("origin"))
    probes = times.select("spot", (slot + SLOTS).alias("slot"), (F.col("at") + span).alias("at"), F.lit(None).cast("long").alias("report"),
                          F.col("at").alias("origin"))
    rows = reports.unionByName(probes).unionByName(beyond)
    found = rows.withColumn("next", _first_after("spot", "slot")).filter("origin is not null")
    previous = F.lag("slot").over(Window.partitionBy("spot").orderBy("slot"))
    leading = first.select("spot", F.col("first").alias("at"), F.coalesce(F.floor(previous / SLOTS), F.lit(NEVER)).cast("long").alias("before"))
    return found.select("spot", F.col("origin").alias("at"), "next").join(leading, ["spot", "at"], "left").select(
        "spot", "at", "next", F.coalesce("before", _block("at", span, 0)).alias("before"))


def openings(times: DataFrame, span: int, last: int) -> DataFrame:
    """The times (``spot``, ``at``) that open an incident: the first of a
    spot, then always the first more than ``span`` after the opening before.

    ``times`` are distinct and lie between 0 and ``last``.  A span holds at
    most one opening.  Which one depends on the opening before, so a plain
    reading would go through a spot step by step.  Here, each level doubles
    the stretch that a jump leads out of and keeps only the times that can be
    the first opening of such a stretch, about half of them.  Going back down,
    the jumps of each level add the openings inside the stretches.  All levels
    together cost about twice the first."""
    levels = (last // span).bit_length()
    jumps = [materialize(_next_openings(times, span))]
    for level in range(levels - 1):
        own, wider = _block("at", span, level), _block("at", span, level + 1)
        can_open = (own % 2 == 0) | (F.shiftright("before", level) < own)
        onward = jumps[-1].select("spot", F.col("at").alias("next"), F.col("next").alias("onward"))
        inside = _block("next", span, level + 1) == wider
        jumps.append(materialize(jumps[-1].filter(can_open).join(onward, ["spot", "next"], "left").select(
            "spot", "at", F.when(inside, F.col("onward")).otherwise(F.col("next")).alias("next"), "before")))
    opened = jumps[0].filter(F.col("before") == NEVER).select("spot", "at")
    for level in reversed(range(levels)):
        inside = _block("next", span, level + 1) == _block("at", span, level + 1)
        opened = opened.join(jumps[level].select("spot", "at", "next"), ["spot", "at"]).select(
            "spot", F.explode(F.when(inside, F.array("at", "next")).otherwise(F.array("at"))).alias("at"))
    return opened


def group_incidents(stored: DataFrame, cell_deg: float = 1.0, hours: int = 24) -> DataFrame:
    """Event-table rows grouped into incidents, one row each.

    Within one event type and degree cell, the earliest report opens an
    incident, which takes in every report up to ``hours`` later; the first one
    after that opens the next.  ``sources`` tells which incidents more than one
    source confirms.  Rows without finite coordinates belong to no incident.  A
    null event type is a type of its own; null sources are not listed."""
    span = hours * HOUR
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("lat", "lon")]
    cell = [F.floor(F.col(c) / cell_deg).cast("bigint").alias(f"cell_{c}") for c in ("lat", "lon")]
    reports = materialize(
        stored.filter(finite[0] & finite[1])
        .groupBy(F.struct("event_type", *cell).alias("spot"), F.unix_micros("event_time").alias("at"))
        .agg(F.min("event_id").alias("first_id"), F.count(F.lit(1)).alias("reports"),
             F.collect_set("source").alias("sources"), F.max("severity").alias("severity")))
    start, end = reports.agg(F.coalesce(F.min("at"), F.lit(0)), F.coalesce(F.max("at"), F.lit(0))).first()
    reports = reports.withColumn("at", F.col("at") - start)
    opened = openings(reports.select("spot", "at"), span, end - start)
    # An incident reaches into the span after the one it was opened in.
    own = F.expr(f"at div {span}")
    reach = opened.select("spot", F.col("at").alias("opening"), F.explode(F.array(own, own + 1)).alias("block"))
    members = reports.withColumn("block", own).join(reach, ["spot", "block"]).filter(
        F.col("at").between(F.col("opening"), F.col("opening") + span))
    found = members.groupBy("spot", "opening").agg(
        F.max("at").alias("ended"), F.min_by("first_id", "at").alias("first_event_id"), F.sum("reports").alias("reports"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"), F.max("severity").alias("severity"))
    return found.select(
        "spot.*", F.timestamp_micros(F.col("opening") + start).alias("started_at"), F.timestamp_micros(F.col("ended") + start).alias("ended_at"),
        "first_event_id", "reports", "sources", "severity")
