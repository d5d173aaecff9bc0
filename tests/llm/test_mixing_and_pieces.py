"""Source mixing against its targets, and token ids against the SentencePiece library."""

import os

import sentencepiece

from tidemark.llm import mixing, pieces


def test_targets_stop_at_the_cap_and_the_excess_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 1,200 in all.  By weights 5, 2, 1, 5 a, then c and the null source meet their caps.
    assert got["a"] == 30 and got[None] == 300
    assert abs(sum(got.values()) - 1200) < 1e-6 and got["c"] <= 270 and got["b"] <= 3000
    assert abs(got["b"] / 2 - got["c"]) < 1e-6 or got["c"] == 270


def test_mix_meets_its_targets_whatever_the_partitions(spark):
    rows = [(i, f"s{i % 3}" if i % 2 else "hot", 1 + i * 7 % 50) for i in range(3000)] + [(9001, None, None), (9002, "none", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.mix_sources(df).collect()
    assert len(mix) == len(rows)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(df.repartition(5)).collect()}
    assert {r["doc_id"]: r["copies"] for r in mix} == again and max(again.values()) <= 3
    for source in {"hot", "s0", "s1", "s2"}:
        own = [r for r in mix if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 150
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["", " ", "a  b   c" + " " * 40 + "d", "\ta\n\nb", "日本語 text 😀\x00", "hello world " * 50, "ab" * 500,
             "=" * 50 + " " + "-" * 33 + "\n" * 5, "x" * 20_000, "The quick brown fox, 12.5% of 3,000!", "<s> </s> <0x0A>", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "token_ids")
    for r in pieces.encode_texts(df, model).collect():
        assert r["token_ids_"] == library.encode(r["text"] or "") and r["round_trip"]
    odd = spark.createDataFrame([("a▁b",)], "text string")
    assert not pieces.encode_texts(odd, model).first()["round_trip"]
