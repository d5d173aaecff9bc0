"""Vectors against brute force, archives by round trip, notices by hand."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import licenses, vectors, warc

VECTORS = "vec_id long, embedding array<float>, label int"
BAD = [(900, None, 1), (901, [float("nan"), 1.0], 1), (902, [0.0, 0.0], 1), (903, [None, 1.0], 1), (904, [], 1), (905, [1.0, 0.0, 0.0], 1)]


def test_vector_groups_equal_brute_force(spark):
    angle = np.random.default_rng(0).permutation(300) * 0.016
    rows = [(i, [float(np.cos(a)), float(np.sin(a))], i % 2) for i, a in enumerate(angle)]
    rows += [(500 + i, [2.0, 0.0], 1) for i in range(40)] + [(800, [1.0, 0.0], None)]
    got = {r["vec_id"]: r for r in vectors.near_vector_groups(spark.createDataFrame(rows + BAD, VECTORS), cells=6, block=30).collect()}
    assert len(got) == len(rows) + len(BAD)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in [800, *range(900, 906)])
    for label in (0, 1):
        own = [r for r in rows if r[2] == label]
        x = np.array([r[1] for r in own], np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= 0.98
        assert [got[r[0]]["n_links"] for r in own] == (near.sum(axis=1) - 1).tolist()
        smallest = np.array([r[0] for r in own])
        while not np.array_equal(new := np.array([smallest[n].min() for n in near]), smallest):
            smallest = new
        assert [got[r[0]]["component_id"] for r in own] == smallest.tolist()


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(400, 2)) * rng.gamma(1, 2, (400, 1))).astype(np.float32)
    x[50:60] = x[50]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    got = vectors.top_products(spark.createDataFrame(rows + BAD[:5], VECTORS), F.col("vec_id") % 20 == 0, block=50, query_block=7)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(x.astype(float) * 256).astype(np.int64)
    zero = np.zeros(2, np.int64)  # vector 902 takes part, with score 0
    for q in range(0, 400, 20):
        every = [(i, int(v @ whole[q])) for i, v in [*enumerate(whole), (902, zero)] if i != q]
        assert found[q] == sorted(every, key=lambda p: (-p[1], p[0]))[:5]


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é" * 80 + "x" * 2_000_000
    pages = [(1, "http://a/ b", "same" * 40), (2, None, "same" * 40), (3, "http://c", None), (4, "u", ""), (5, "u\r\nX: y", long),
             (6, "u", "tiny"), (7, "u", "tiny"), (2, None, "same" * 40)]
    places = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    got = sorted(warc.read_archives(places).collect(), key=lambda r: r["page_id"])
    assert [r["page_id"] for r in got] == [1, 2, 2, 3, 4, 5, 6, 7]
    text = {p: (h or "") for p, _, h in pages}
    for r in got:
        data = text[r["page_id"]].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if r["page_id"] == 2 else ("response", None))
        assert r["html"] == (None if r["page_id"] == 2 else text[r["page_id"]])
    one = places.filter("page_id = 5").first()
    fields, _ = warc.BundleReader(one["bundle"]).record(one["frame"], one["offset"])
    assert fields["WARC-Record-ID"] == "<urn:x-page:5>" and fields["WARC-Target-URI"] == "u%0D%0AX:%20y"


def test_archives_keep_large_ids_and_spread(spark, tmp_path):
    big = 9007199254740993
    pages = [(big + i, None, "same" * 40) for i in range(3)] + [(None, "u", "same" * 40), (None, "u", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    places = warc.write_archives(table, f"file://{tmp_path}/w")
    got = {(r["page_id"], r["payload_bytes"]): r["refers_to"] for r in warc.read_archives(places).collect()}
    assert got == {(big, 160): None, (big + 1, 160): big, (big + 2, 160): big, (None, 160): None, (None, 1): None}
    many = spark.range(40).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 256), F.lit(20000)).alias("html"))
    read = warc.read_archives(warc.write_archives(many.coalesce(1), f"file://{tmp_path}/m"))
    assert read.withColumn("task", F.spark_partition_id()).select("task").distinct().count() > 3
    assert warc.read_archives(warc.write_archives(many.limit(0), f"file://{tmp_path}/e")).collect() == []


def test_license_notices(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    rows = [(1, f"{filler} licensed UNDER the Apache License,\nversion 2.0 {filler}"), (2, f"{filler} released under the mit license."),
            (3, f"{filler} the license of the version"), (4, None), (5, ""), (6, "a b"), (7, licenses.NOTICES[4][1])]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["license"], r["first_word"]) for r in got.collect()} == {(1, "Apache-2.0", 300), (2, "MIT", 300), (7, "MIT", 0)}
    plan = got._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def _plain_scan(text):
    """Licenses of the notices that some run of words contains for 80%."""
    def shingles(t):
        words = re.sub("[^a-z0-9]+", " ", t.lower()).split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    own, found = shingles(text), set()
    for name, notice in licenses.NOTICES:
        want = set(shingles(notice))
        size = len(shingles(notice))
        at = [i for i, s in enumerate(own) if s in want]
        if any(len(want & set(own[max(0, i - size):i + size + 2])) >= 0.8 * len(want) for i in at):
            found.add(name)
    return found


def test_license_scan_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):
        parts = [" ".join(f"w{n}" for n in rng.integers(0, 500, rng.integers(0, 900)))]
        for k in rng.integers(0, len(licenses.NOTICES), rng.integers(0, 3)):
            words = licenses.NOTICES[k][1].split()
            if rng.random() < 0.5:  # one word changed, near the end or anywhere
                words[rng.integers(0, len(words))] = "else"
            parts += [" ".join(words), "and more words follow " * int(rng.integers(0, 9))]
        rows.append((i, " ".join(parts)))
    # One very long text that ends in a notice.
    rows.append((1000, "so it goes on " * 250_000 + licenses.NOTICES[2][1]))
    got = {}
    for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect():
        got.setdefault(r["doc_id"], set()).add(r["license"])
    assert got.pop(1000) == {"GPL"}
    assert got == {i: w for i, t in rows[:-1] if (w := _plain_scan(t))}
