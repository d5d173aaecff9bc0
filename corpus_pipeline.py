"""From raw documents to token ids: filter, deduplicate, mask, mix, encode.

``STAGES`` lists (name, function) pairs.  Each function takes (spark, docs,
folder of tables) and returns a DataFrame; every result but the last has the
columns of ``documents`` and is written before the next stage reads it, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, personal, pieces, quality, simhash
from tidemark.session import scratch_dir, table_path


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents (``doc``, with all their columns) next to a number
    (``row``), written once so that the numbers hold.

    Stages tell rows apart by it, so missing and repeated ids do no harm, and
    whatever the documents' columns are called, none is taken for a result."""
    path = scratch_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    return spark.read.parquet(path)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the documents that the quality model accepts."""
    model = quality.train_quality(docs, spark.read.parquet(table_path(base_dir, "labels")))
    held = docs.select(F.struct("*").alias("doc"), "text")
    return quality.score_quality(held, model).filter("quality_ok").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the first row of each group of near-duplicate texts."""
    rows = numbered(spark, docs)
    groups = simhash.simhash_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle=4, max_bits=4)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts characters anew."""
    tagger = personal.train_tagger(personal.labelled_windows(docs))
    found = personal.find_personal_data(docs.select(F.struct("*").alias("doc"), "text"), tagger)
    new = {"text": F.col("masked_text"), "n_chars": F.length("masked_text").cast(docs.schema["n_chars"].dataType)}
    return found.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target sizes."""
    rows = numbered(spark, docs)
    taken = mixing.mix_sources(rows.select(F.col("row").alias("doc_id"), "doc.source", mixing.word_count(F.col("doc.text")).alias("size")))
    copies = taken.filter("copies > 0").select(F.col("doc_id").alias("row"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return rows.join(copies, "row").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Adds token ids to the documents of the mix."""
    return pieces.encode_texts(docs, pieces.read_model())


STAGES = [
    ("quality", drop_poor_texts),
    ("near_dedup", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    root = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
