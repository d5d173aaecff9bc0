"""Incidents against a step-by-step reading of the rule."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

from tidemark.operators.incidents import group_incidents
from tidemark.plans import jobs

COLUMNS = "event_type string, lat double, lon double, event_time timestamp, event_id string, source string, severity int"
START = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def step_by_step(rows):
    spots = defaultdict(list)
    for r in rows:
        if r[1] is not None and r[2] is not None and math.isfinite(r[1]) and math.isfinite(r[2]):
            spots[r[0], math.floor(r[1]), math.floor(r[2])].append(r)
    out = set()
    for spot, found in spots.items():
        incidents = []
        for r in sorted(found, key=lambda r: (r[3], r[4])):
            if not incidents or r[3] - incidents[-1][0][3] > dt.timedelta(hours=24):
                incidents.append([])
            incidents[-1].append(r)
        for i in incidents:
            severity = max((r[6] for r in i if r[6] is not None), default=None)
            out.add((*spot, i[0][3], i[-1][3], i[0][4], len(i), tuple(sorted({r[5] for r in i})), severity))
    return out


def result(df):
    rows = [tuple(tuple(v) if isinstance(v, list) else v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r)
            for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_generated_reports(spark):
    # Made-up reports: crowded, sparse and exactly one day apart.
    rnd = random.Random(5)
    rows = []
    for spot, (n, days, step) in enumerate([(400, 20, 1), (60, 300, 1), (80, 40, 3600 * 12), (300, 3, 60), (1, 1, 1)]):
        for i in range(n):
            seconds = rnd.randrange(days * 86400) // step * step
            rows.append(("protest", spot + rnd.random(), -0.5, START + dt.timedelta(seconds=seconds), f"{spot}-{i}", rnd.choice("abc"),
                         rnd.choice([None, 3, 7])))
    rows += [(None, 0.0, 0.0, START, "x", "a", None), ("protest", None, 1.0, START, "y", "a", 1), ("protest", float("nan"), 1.0, START, "z", "a", 1),
             ("protest", 9.0, 9.0, START - dt.timedelta(days=30000), "old", "a", 1), ("protest", 9.0, 9.0, START, "new", "a", 1)]
    want = step_by_step(rows)
    rnd.shuffle(rows)
    assert result(group_incidents(spark.createDataFrame(rows, COLUMNS).repartition(5))) == want
    assert group_incidents(spark.createDataFrame([], COLUMNS)).count() == 0


def test_stored_history(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    rows = [(*r[:3], r[3].astimezone(dt.timezone.utc), *r[4:]) for r in jobs.event_rows(spark, base).select(*names).collect()]
    assert result(jobs.group_incidents_job(spark, base)) == step_by_step(rows)
