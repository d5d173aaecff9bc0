"""Quality by held-out accuracy; personal data by cases written by hand.

All names, addresses and numbers here are made up for the tests."""

import os
import re

import numpy as np

from tidemark.llm import personal, quality, tagger


def test_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    scored = quality.document_quality(spark, base).filter("held_out")
    rows = scored.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").select("quality", "predicted").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in rows]) > 0.95
    assert np.mean([r["predicted"] for r in rows if r["quality"] == 1]) > 0.99


def test_scores_without_labels_and_for_odd_texts(spark):
    docs = spark.createDataFrame([(1, "text", "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert len(rows) == 3 and all(0 <= r["quality_score_"] <= 1 for r in rows) and rows[0]["quality_score"] == "x"


def test_patterns():
    find = personal.pattern_spans
    assert find("a@b@cc.dd") == [("email", 2, 9)]
    assert find("at 10.0.0.255, not 10.0.0.256") == [("ip", 3, 13)]
    assert find("pay 4111 1111-1111 1111 now") == [("card", 4, 23)]
    assert find("pay 4111 1111-1111 1112 now") == []
    assert ("phone", 5, 22) in find("call +1 (555) 010-9999.")
    assert find("x" * 200_000 + " @ 5") == []


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(len(p.lstrip("0")) < 4 and int("0" + p[-3:]) < 256 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", personal._luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= sum(c.isdigit() for c in t) <= 15),
}


def test_patterns_equal_their_plain_reading():
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list(signs), rng.integers(1, 60))) for signs in ("a@.-1", "0125. ", "+1 2(3)-", "4 1-1") for _ in range(3000)]
    texts += ["1.2.3." + "0" * 5000, "1.2.3." + "9" * 5000, "4111 1111 1111 1111", "0" * 5000, "+" + "1" * 5000]
    for text in texts:
        want = {(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text) if ok(m[0])}
        assert set(personal.pattern_spans(text)) == want


def test_tagger_finds_what_the_patterns_miss(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    labelled = personal.labelled_windows(docs)
    held = labelled[::4]
    model = personal.train_tagger([x for i, x in enumerate(labelled) if i % 4])
    total = hits = 0
    for turn in range(3):
        shown = [personal.disguised(text, spans, turn) for text, spans in held]
        for (text, spans), found in zip(shown, personal.find_spans([t for t, _ in shown], model)):
            missed = set(spans) - set(personal.pattern_spans(text))
            total, hits = total + len(missed), hits + len(missed & set(found))
    assert total > 150 and hits / total > 0.85
    # It leaves texts without such data alone.
    plain = [t for t, spans in held if not spans]
    assert sum(map(bool, personal.find_spans(plain, model))) <= len(plain) / 50


def test_tagger_gradients_match_differences():
    model = tagger.SpanTagger(hidden=3)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    rng = np.random.default_rng(0)
    x, tags = rng.integers(0, 128, (4, 7)), rng.integers(0, 9, (4, 7))
    _, grad = model.loss(x, tags)
    for name, value in model.p.items():
        at = (x[0, 0], 2) if name.startswith("in") else (1, 2)
        kept, side = value[at], []
        for shift in (1e-5, -1e-5):
            value[at] = kept + shift
            side.append(model.loss(x, tags)[0])
        value[at] = kept
        assert abs((side[0] - side[1]) / 2e-5 - grad[name][at]) < 1e-6


def test_spans_survive_tagging_and_masking(spark):
    pieces = [f"write to user{i}@mail{i % 7}.example.com or call +1 (555) 010-{1000 + i} from 10.0.{i % 200}.7 today" for i in range(150)]
    model = personal.train_tagger([(p[:96], personal.pattern_spans(p[:96])) for p in pieces], steps=60)
    texts = [*pieces[:20], "", None, "no data here " * 400, "é" * 500 + " a@b.cc " + "é" * 500]
    found = personal.find_spans(texts, model)
    assert found == personal.find_spans(texts, model, skip=False)
    for text, spans in zip(texts, found):
        assert set(personal.pattern_spans(text or "")) <= set(spans)
    assert found[20:23] == [[], [], []]
    assert personal.mask("mail a@b.cc!", [("email", 5, 11)]) == "mail [EMAIL]!"
    docs = spark.createDataFrame([(1, texts[0], "mine"), (2, None, "mine")], "doc_id long, text string, _found string")
    assert personal.find_personal_data(docs.limit(0), model).collect() == []
    rows = personal.find_personal_data(docs, model).orderBy("doc_id").collect()
    assert [r["_found"] for r in rows] == ["mine", "mine"]
    assert "@" not in rows[0]["masked_text"] and rows[1]["masked_text"] is None and rows[1]["spans"] == ""
