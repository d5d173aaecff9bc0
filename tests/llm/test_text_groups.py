"""Fingerprints, passages and components against brute force on small rows."""

import numpy as np
import xxhash

from tidemark.llm import graph, passages, simhash

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(rng, n):
    return ["".join(rng.choice(list(LETTERS), 6)) for _ in range(n)]


def test_fingerprint_bits_follow_the_majority_of_shingles():
    shingles = [b"ab c d e", b"c d e f"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    assert simhash.fingerprint("AB c\td  e\nf") == hashes[0] & hashes[1]
    assert simhash.fingerprint("one two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_near_fingerprints_connect_like_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(i) for i in rng.choice(64, rng.integers(0, 5), replace=False)) for b in base for _ in range(30)]
    values = np.unique(np.array(near, np.uint64))
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    links = simhash.near_fingerprints(df, 4, block=10)
    found = {r["node"]: r["component"] for r in graph.components(links, "a", "b").collect()}
    label = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    while not np.array_equal(new := np.array([label[c].min() for c in close]), label):
        label = new
    keys = [found.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(keys, label.tolist()))) == len(set(keys)) == len(set(label.tolist()))


def test_text_groups_with_odd_rows(spark):
    rows = [(3, "a b c d e f", 1), (2, "A  b c d e f", 1), (9, None, 1), (7, "", 1), (7, "", 1), (5, "x" * 50_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.simhash_groups(df).collect())
    assert got == [(2, 2), (3, 2), (5, 5), (7, 7), (7, 7), (9, 7)]
    assert simhash.simhash_groups(df.limit(0)).count() == 0


def test_components_of_a_long_chain_and_of_nothing(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30] + [(5, 5), (None, 4)], "a long, b long")
    found = {r["node"]: r["component"] for r in graph.components(links, "a", "b").collect()}
    assert len(found) == 61 and len({found[i] for i in range(31)}) == 1 and len(set(found.values())) == 2
    assert graph.components(links.limit(0), "a", "b").count() == 0


def test_texts_with_a_run_in_common_choose_a_common_seed():
    rng = np.random.default_rng(2)
    run = rng.integers(1, 2**63, passages.common_run(46), dtype=np.uint64)
    for _ in range(200):
        texts = [np.concatenate([rng.integers(1, 2**63, n, dtype=np.uint64), run, rng.integers(1, 2**63, 40, dtype=np.uint64)])
                 for n in rng.integers(0, 40, 2)]
        at, key = passages.seeds(np.concatenate(texts), np.array([len(t) for t in texts]), 46)
        first = at < len(texts[0])
        assert set(key[first]) & set(key[~first])


def test_near_copies_around_a_seed_are_found_like_by_brute_force():
    rng = np.random.default_rng(6)
    before, after = passages._sides(46)
    key, doc, marks = [], [], []
    for k in range(400):
        passage = rng.integers(1, 256, 50)
        for d in range(3):  # the same passage with another word in the middle, or half of it, in other surroundings
            row = rng.integers(1, 256, before + after + passages.SHINGLE - 1)
            row[before - 3:before + 47] = passage
            row[before + 20] = rng.integers(1, 256) if d else passage[23]
            if (k + d) % 3 == 0:
                row[before + 24:] = rng.integers(1, 256, len(row) - before - 24)
            key.append(k), doc.append(d), marks.append(row)
    part = passages.marked_shingles(np.array(marks, np.uint8))
    row, other = passages.nearest_holders(np.array(key), np.array(doc), part, 46)
    want = {}
    for i in range(len(key)):
        for j in range(i - doc[i], i):
            if passages._alike(part[i:i + 1], part[j:j + 1], 46)[0]:
                want[i] = j
    assert len(want) > 200 and dict(zip(row.tolist(), other.tolist())) == want


def test_texts_that_repeat_a_few_words_are_compared_only_where_most_are_common(monkeypatch):
    rng = np.random.default_rng(7)
    before, after = passages._sides(46)
    width, seed = before + after + passages.SHINGLE - 1, rng.integers(1, 256, 11)
    marks = []
    for k in range(240):  # the same words around the seed, then a few of its own or of an earlier row, again and again
        own = rng.integers(1, 256, 14)
        if k % 8 == 7:
            own = marks[k - 5][before + 11:before + 25].copy()
            own[3] = rng.integers(1, 256) if k % 16 == 7 else own[3]
        marks.append(np.resize(np.concatenate([seed, own]), 25 * 8)[-before % 25:][:width])
    part = passages.marked_shingles(np.array(marks, np.uint8))
    want = {}
    for i in range(1, len(part)):
        good = np.flatnonzero(passages._alike(np.repeat(part[i:i + 1], i, axis=0), part[:i], 46))
        if len(good):
            want[i] = good[-1]
    compared, alike = [], passages._alike
    monkeypatch.setattr(passages, "_alike", lambda a, b, least: compared.append(len(a)) or alike(a, b, least))
    row, other = passages.nearest_holders(np.zeros(len(part), np.int64), np.arange(len(part)), part, 46)
    assert len(want) >= 15 and dict(zip(row.tolist(), other.tolist())) == want
    assert sum(compared) < 4 * len(part)


def test_shared_passages_are_found_and_clean_texts_left_alone(spark):
    rng = np.random.default_rng(3)
    shared = words(rng, 60)
    edited = [*shared[:30], "changed", *shared[31:]]
    texts = {i: [*words(rng, 40 + i), *(edited if i == 4 else shared), *words(rng, 80)] for i in range(1, 7)}
    texts |= {i: words(rng, 200) for i in range(10, 15)}
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(20, None), (21, ""), (22, "short text"), (None, " ".join(shared))]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got} == {2, 3, 4, 5, 6}
    for r in got:
        assert r["of_doc_id"] < r["doc_id"] and r["similarity"] >= 0.8
        assert r["first_word"] == 40 + r["doc_id"] and r["end_word"] == 100 + r["doc_id"]


def test_a_passage_with_words_inserted_in_one_place_is_one_passage():
    rng = np.random.default_rng(4)
    passage = words(rng, 80)
    a = simhash.shingle_hashes(" ".join([*words(rng, 30), *passage, *words(rng, 30)]), 5)
    b = simhash.shingle_hashes(" ".join([*words(rng, 9), *passage[:40], *words(rng, 6), *passage[40:], *words(rng, 9)]), 5)
    for x, y, here, there in [(a, b, (30, 106), (9, 91)), (b, a, (9, 91), (30, 106))]:
        (start, stop, begin, end, share), = passages.verified(x, y, 46)
        assert (start, stop) == here and (begin, end) == there and share >= 0.8


def test_a_passage_is_found_past_similar_texts_and_in_any_partitioning(spark):
    rng = np.random.default_rng(5)
    phrase, other = words(rng, 26), words(rng, 24)
    passage = [*phrase, *other]
    edited = [*passage[:25], "changed", *passage[26:]]
    texts = {1: passage, 60: passage, 61: edited}
    texts |= {i: [*phrase, *words(rng, 20), *other] if i % 2 else [w if k % 12 else "name" + str(i) for k, w in enumerate(passage)]
              for i in range(2, 60)}
    rows = [(i, " ".join([*words(rng, 30), *t, *words(rng, 30)])) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 7):
        got = {r["doc_id"]: r for r in passages.repeated_passages(df.repartition(parts)).collect() if r["doc_id"] >= 60}
        assert set(got) == {60, 61} and got[60]["of_doc_id"] == 1
        assert all(r["first_word"] == 30 and r["end_word"] == 80 for r in got.values())
