"""Finding place names that no gazetteer lists, by the words around them."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex as re
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.broadcast import bounded
from tidemark.operators.places import MAX_TEXT_CHARS, _candidates, max_words
from tidemark.session import ship_by_value, spread

MAX_EXAMPLES = 40_000
BUCKETS = 1 << 14
# Hyphens and apostrophes belong to a word.
_NAME_WORD = r"\p{Lu}[\p{L}\p{N}]*(?:['’-][\p{L}\p{N}]+)*"
_WORD = re.compile(r"[\p{L}\p{N}]+(?:['’-][\p{L}\p{N}]+)*")
_PAUSE = re.compile(r"[^\w\s'’-]")
_EDGES = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"


@dataclass
class NameFinder:
    """A linear model over the surroundings of capitalised words.

    ``weights`` belong to hashed features, ``threshold`` is the score from
    which a name counts as a place, and ``joiners`` are the abbreviations after
    which a dot does not end a name (as in "St. Ives")."""

    weights: np.ndarray
    threshold: float
    joiners: tuple[str, ...]

    def names(self, text: str) -> list[tuple[str, list[int]]]:
        """Every capitalised run of words and the features of its surroundings."""
        joined = "|".join(re.escape(j) for j in self.joiners)
        dotted = rf"(?:(?=\p{{Lu}})(?i:{joined})\. )" if joined else r"(?!)"
        run = rf"{_EDGES[0]}(?:{dotted}|{_NAME_WORD} )*{_NAME_WORD}{_EDGES[1]}"
        return [(m[0], _surroundings(text, m.start(), m.end())) for m in re.finditer(run, text)]

    def scores(self, features: list[list[int]]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.weights[np.array(features, np.int64).reshape(-1, _FEATURES)].sum(1)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Keeps the finder as one line of JSON, so that new texts need no training."""
        used = np.flatnonzero(self.weights)
        facts = {"at": used.tolist(), "weights": self.weights[used].tolist(), "threshold": self.threshold, "joiners": self.joiners}
        spark.createDataFrame([(json.dumps(facts),)], "finder string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NameFinder:
        facts = json.loads(spark.read.text(path).first()[0])
        weights = np.zeros(BUCKETS)
        weights[facts["at"]] = facts["weights"]
        return cls(weights, facts["threshold"], tuple(facts["joiners"]))


_FEATURES = 7


def _surroundings(text: str, start: int, end: int) -> list[int]:
    """Hashed features: the words before and after, up to the next punctuation,
    and whether the name opens a sentence.  The name's own letters are left
    out, so that names never seen before are judged alike."""
    before = _PAUSE.split(text[max(0, start - 60):start])[-1]
    after = _PAUSE.split(text[end:end + 40])[0]
    left = ["^", "^", *[w.lower() for w in _WORD.findall(before)]]
    right = [*[w.lower() for w in _WORD.findall(after)], "$"]
    found = ("all", f"1 {left[-1]}", f"2 {left[-2]} {left[-1]}", f"after {right[0]}", f"both {left[-1]} {right[0]}",
             f"first {left[-1] == '^'}", f"caps {text[start:end].isupper()}")
    return [zlib.crc32(f.encode()) % BUCKETS for f in found]


def train_names(texts: DataFrame, text_col: str, keys: DataFrame, steps: int = 300) -> NameFinder:
    """Learns from texts and the names that are known (``key``, lower case).

    Up to ``MAX_EXAMPLES`` capitalised runs, first in hash order, are the
    examples; those with a known name are the positive ones.  Places that
    nobody listed stand among the others, so the score of a place comes out too
    low by a constant factor; the threshold is half of what known names score."""
    ship_by_value(__name__)
    known = {r["key"] for r in bounded_keys(keys)}
    joiners = tuple(sorted({w for k in known for w in re.findall(r"([\p{L}\p{N}]+)\. ", k)}))
    blank = NameFinder(np.zeros(BUCKETS), 0.5, joiners)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(name.lower(), f) for t in batch.column(0).to_pylist() for name, f in blank.names((t or "")[:MAX_TEXT_CHARS])]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], names=["key", "f"])

    found = spread(texts.select(text_col)).mapInArrow(examples, "key string, f array<long>")
    rows = found.orderBy(F.xxhash64("key", "f"), "key").limit(MAX_EXAMPLES).toArrow()
    x = np.array(rows["f"].to_pylist(), np.int64).reshape(-1, _FEATURES)
    y = np.array([k in known for k in rows["key"].to_pylist()], float)
    if not y.any():
        return NameFinder(blank.weights, 2.0, joiners)
    w, speed = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    for _ in range(steps):
        slope = 1 / (1 + np.exp(-w[x].sum(1))) - y
        step = np.bincount(x.ravel(), np.repeat(slope, _FEATURES), BUCKETS) / len(x) + 1e-6 * w
        speed += step**2
        w -= 0.5 * step / np.sqrt(speed)
    model = NameFinder(w, 0.5, joiners)
    model.threshold = float(model.scores(x[y > 0]).mean() / 2)
    return model


def bounded_keys(keys: DataFrame, most: int = 2_000_000) -> list:
    """The known names, which the training needs in one place; more than
    ``most`` are an error, as a sample of them would do."""
    rows = keys.select("key").filter("key is not null").limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} known names; train with a sample of them")
    return rows


def find_names(texts: DataFrame, text_col: str, finder: NameFinder, keys: DataFrame) -> DataFrame:
    """Place names in the texts that are not among ``keys``: ``key`` (lower
    case) and ``texts``, how many texts contain it as whole words.

    A name counts by the mean score of all its occurrences, so one odd sentence
    decides nothing about a frequent word.  Null texts have no names."""
    ship_by_value(__name__)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for t in batch.column(0).to_pylist() for r in finder.names((t or "")[:MAX_TEXT_CHARS])]
            yield pa.RecordBatch.from_arrays([pa.array([n.lower() for n, _ in rows], pa.string()), pa.array(finder.scores([f for _, f in rows]))], names=["key", "score"])

    rows = spread(texts.select(text_col))
    scored = rows.mapInArrow(judge, "key string, score double").groupBy("key").agg(F.avg("score").alias("score"))
    names = scored.filter(F.col("score") >= finder.threshold).join(keys.select("key"), "key", "left_anti").select("key")
    return names.join(texts_with(rows, text_col, names), "key")


def texts_with(texts: DataFrame, text_col: str, names: DataFrame) -> DataFrame:
    """How many texts contain each name (``key``), ignoring case, with no
    letter or digit directly before or after."""
    text = F.lower(F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, MAX_TEXT_CHARS))
    spans = F.array_distinct(F.transform(_candidates(text, max_words(names)), lambda c: c["txt"]))
    return texts.select(F.explode(spans).alias("key")).join(bounded(names), "key").groupBy("key").agg(F.count(F.lit(1)).alias("texts"))


def recall_of(mentions: DataFrame, withheld: DataFrame, found: DataFrame) -> DataFrame:
    """One row: ``mentions`` (``name`` each) of the withheld names, how many
    are of a found name, and their share."""
    known = mentions.select(F.lower("name").alias("key")).join(bounded(withheld.select("key")), "key", "left_semi")
    marked = known.join(found.select("key", F.lit(1).alias("_hit")), "key", "left")
    return marked.agg(F.count(F.lit(1)).alias("mentions"), F.count("_hit").alias("found")).select(
        "mentions", "found", (F.col("found") / F.nullif("mentions", F.lit(0))).alias("recall"))
