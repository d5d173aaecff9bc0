"""Every pipeline stage on documents with odd ids and clashing column names."""

import os

import pytest

import corpus_pipeline as P

DOCS = ("doc_id long, text string, lang string, source string, n_chars long, quality_ok boolean, masked_text string, "
        "row long, doc string, copies long, component_id long")
EXTRA = (False, "mine", 0, "mine", 0, -1)


def prose(i):
    """Made-up sentences that differ from one number to the next."""
    return " ".join(f"In year {i * 7 + k} the town of number {i} built {k + i} houses by river {i * k}." for k in range(12))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def docs(spark):
    rows = [(i, prose(i), "en", "web" if i % 3 else None, 5) for i in range(30)]
    rows += [(None, prose(100 + i), "en", "web", 5) for i in range(4)]  # no id, texts of their own
    rows += [(7, prose(200), "en", "web", 5), (7, prose(201), "en", "web", 5)]  # one id, other texts
    rows += [(50 + i, prose(3), "en", "web", 5) for i in range(3)] + [(60, None, None, None, None), (61, "", "en", "web", 0)]
    rows += [(70, "Write to mary@mail.example.org now. " + prose(300), "en", "web", 5)]
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], DOCS)


@pytest.mark.parametrize("name, stage", P.STAGES)
def test_stage(spark, tables, name, stage):
    table = docs(spark)
    out = stage(spark, table, tables)
    rows = out.collect()
    assert out.columns[:len(table.columns)] == table.columns
    assert name == "token_ids" or out.columns == table.columns
    assert all(tuple(r)[5:11] == EXTRA for r in rows)
    texts = [r["text"] for r in rows]
    if name in ("quality", "personal_data", "token_ids"):
        assert len(rows) == table.count()
    if name == "near_dedup":
        # Texts that only copies share go once; null and empty texts are alike.
        assert len(texts) == len(set(texts)) == 30 + 4 + 2 + 1 + 1
    if name == "personal_data":
        assert not any("@" in (t or "") for t in texts) and sum("[EMAIL]" in (t or "") for t in texts) == 1
        assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)
    if name == "mixing":
        assert {None, prose(100), prose(200), prose(201)} & set(texts) and max(map(texts.count, set(texts) - {prose(3)})) <= 3
    assert stage(spark, table.limit(0), tables).collect() == []


def test_whole_run(spark, data_dir):
    out = P.run(spark, os.path.join(data_dir, "sf0.001"))
    assert 0 < out.count() and out.filter("token_ids is null").isEmpty()
