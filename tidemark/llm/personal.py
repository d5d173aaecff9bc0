"""Finding and masking personal data: fixed patterns plus a trained tagger."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tagger import KINDS, SpanTagger, signs, spans_of, tags_of
from tidemark.session import table_path

Span = tuple[str, int, int]

# Each pattern also takes up a run that has no match, so that no character is
# tried again from every place in the run; such runs lack the named group.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?P<hit>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(?P<hit>\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"(?P<hit>[0-9](?:[\x20-]?[0-9])+)")
PHONE = re.compile(r"(?P<hit>\+[0-9][\x20().0-9-]+[0-9])")
# What every span holds: a digit, an at sign, or one of them spelled out.
EVIDENCE = re.compile(r"[0-9@]|(?i:[\[(]at[\])]|\bdot\b)")
SPELLED = ((re.compile(r"(?i)\s*[\[(]at[\])]\s*|\s+at\s+|\s*@\s*"), "@"), (re.compile(r"(?i)\s*[\[(]dot[\])]\s*|\s+dot\s+|\s*\[\.\]\s*"), "."))
STEP = 64
MARGIN = 32
MAX_TRAINING_WINDOWS = 3000


def _digits(s: str) -> list[int]:
    return [int(c) for c in s if "0" <= c <= "9"]


def _luhn(s: str) -> bool:
    d = _digits(s)[::-1]
    return 12 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


def _low_parts(s: str) -> bool:
    parts = s.split(".")
    return len(parts) == 4 and all(p.isascii() and p.isdigit() and _small(p.lstrip("0")) for p in parts)


def _small(digits: str) -> bool:
    return len(digits) < 4 and int(digits or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, per kind leftmost and not overlapping."""
    found: list[Span] = []

    def take(kind: str, pattern: re.Pattern, ok) -> None:
        found.extend((kind, m.start(), m.end()) for m in pattern.finditer(text) if m["hit"] and ok(m[0]))

    if "@" in text:
        take("email", EMAIL, lambda s: True)
    take("ip", IP, _low_parts)
    take("card", CARD, _luhn)
    if "+" in text:
        take("phone", PHONE, lambda s: 9 <= len(_digits(s)) <= 15)
    return found


def _plausible(kind: str, s: str) -> bool:
    """Whether a tagged string is what the tagger says, once signs that are
    spelled out are written as such and odd separators are left out."""
    for pattern, sign in SPELLED:
        s = pattern.sub(sign, s)
    if kind == "email":
        found = EMAIL.fullmatch(s)
        return bool(found and found["hit"])
    if kind == "ip":
        return _low_parts(re.sub(r"\s", "", s))
    if kind == "card":
        return _luhn(s) and not re.search(r"[^0-9\s./_-]", s)
    digits = _digits(s)
    return 9 <= len(digits) <= 15 and len(re.findall(r"[0-9]+", s)) > 2 and not re.search(r"[^0-9\s+()./_-]", s)


def _windows(text: str, evidence: list[int], skip: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows and the numbers of the steps that they stand for.

    With ``skip``, stretches of text more than two steps from any EVIDENCE are
    not decoded: a span holds some, so nothing could come of them."""
    steps = np.arange(-(-len(text) // STEP))
    if skip:
        near = np.unique(np.array(evidence) // STEP)
        steps = np.intersect1d(steps, (near[:, None] + np.arange(-2, 3)).ravel())
    coded = np.concatenate([np.zeros(MARGIN, np.int64), signs(text), np.zeros(STEP + MARGIN, np.int64)])
    return coded[steps[:, None] * STEP + np.arange(STEP + 2 * MARGIN)], steps


def find_spans(texts: list[str | None], tagger: SpanTagger, skip: bool = True) -> list[list[Span]]:
    """Spans of every text by start, then kind: all pattern matches, and the
    tagger's spans that overlap none of them.

    The text's windows overlap; each gives the tags of its middle part, and
    spans are read off the joined tags, so none is cut at a window's end."""
    out: list[list[Span]] = []
    tagged: list[tuple[int, np.ndarray, np.ndarray]] = []
    for n, text in enumerate(texts):
        text = text or ""
        evidence = [m.start() for m in EVIDENCE.finditer(text)]
        out.append(pattern_spans(text) if evidence else [])
        if evidence or (text and not skip):
            tagged.append((n, *_windows(text, evidence, skip)))
    if tagged:
        every = np.concatenate([w for _, w, _ in tagged])
        tags = np.concatenate([tagger.decode(every[i:i + 512])[:, MARGIN:MARGIN + STEP] for i in range(0, len(every), 512)])
        at = 0
        for n, w, steps in tagged:
            text, base = texts[n], out[n]
            whole = np.zeros((-(-len(text) // STEP), STEP), np.int64)
            whole[steps] = tags[at:at + len(w)]
            at += len(w)
            for kind, a, b in spans_of(whole.ravel()[:len(text)]):
                piece = text[a:b]
                a, b = a + len(piece) - len(piece.lstrip()), b - len(piece) + len(piece.rstrip())
                free = not any(x < b and a < y for _, x, y in base)
                if free and EVIDENCE.search(text, a, b) and _plausible(kind, text[a:b]):
                    out[n] = [*out[n], (kind, a, b)]
    return [sorted(s, key=lambda x: (x[1], KINDS.index(x[0]), x[2])) for s in out]


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in brackets; of
    overlapping spans the first names the whole stretch."""
    if not spans or text is None:
        return text
    parts, at = [], 0
    for kind, a, b in spans:
        if a >= at:
            parts += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def labelled_windows(docs: DataFrame, max_windows: int = MAX_TRAINING_WINDOWS) -> list[tuple[str, list[Span]]]:
    """Short pieces of text with the pattern matches in them as labels: up to
    ``max_windows`` of those that hold a digit or an '@', first in hash order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                last = -STEP
                for m in EVIDENCE.finditer(text or ""):
                    if m.start() >= last + STEP:
                        last = m.start()
                        begin = max(0, last - STEP // 2)
                        rows.append(text[begin:begin + STEP + STEP // 2])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["piece"])

    pieces = docs.select("text").mapInArrow(cut, "piece string").distinct()
    chosen = pieces.orderBy(F.xxhash64("piece"), "piece").limit(max_windows).toArrow().column("piece").to_pylist()
    return [(p, pattern_spans(p)) for p in chosen]


DISGUISES = {
    "email": (lambda t: t.replace("@", " (at) "), lambda t: t.replace("@", " at ").replace(".", " dot "), lambda t: t.replace("@", "[at]").replace(".", "[dot]")),
    "ip": (lambda t: t.replace(".", "[.]"), lambda t: t.replace(".", " . ")),
    "card": (lambda t: ".".join(_fours(t)), lambda t: " / ".join(_fours(t))),
    "phone": (lambda t: t[1:], lambda t: re.sub(r"[\x20().-]+", "/", t), lambda t: t[1:].replace(" ", ".")),
}


def _fours(text: str) -> list[str]:
    digits = "".join(map(str, _digits(text)))
    return [digits[i:i + 4] for i in range(0, len(digits), 4)]


def disguised(text: str, spans: list[Span], turn: int) -> tuple[str, list[Span]]:
    """The text with its personal data written in ways that the patterns miss,
    and where it then is.  ``turn`` picks the ways."""
    out, found, at = "", [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a >= at:
            ways = DISGUISES[kind]
            changed = ways[turn % len(ways)](text[a:b])
            out += text[at:a]
            found.append((kind, len(out), len(out) + len(changed)))
            out, at = out + changed, b
    return out + text[at:], found


def train_tagger(labelled: list[tuple[str, list[Span]]], steps: int = 200) -> SpanTagger:
    """Fits the tagger to labelled pieces of text, each also shown with its
    data disguised, as the tagger is there for what the patterns miss."""
    width = 2 * STEP
    x, tags = np.zeros((3 * len(labelled), width), np.int64), np.zeros((3 * len(labelled), width), np.int64)
    for n, (text, spans) in enumerate(labelled):
        single = [s for i, s in enumerate(spans) if not any(a < s[2] and s[1] < b for _, a, b in spans[:i])]
        for row, (t, own) in enumerate([(text, single), disguised(text, single, n), disguised(text, single, n // 3 + 1)]):
            x[3 * n + row, :min(len(t), width)] = signs(t[:width])
            tags[3 * n + row, :min(len(t), width)] = tags_of(len(t), own)[:width]
    return SpanTagger().fit(x, tags, steps)


def _code(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """The rows of ``docs`` with ``spans``, ``pattern_spans`` (lists of
    kind:start:end in code points, comma-joined) and ``masked_text``.  Whole
    texts are read; null and empty texts have no spans and stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    free = [f"{n}_" * (n in docs.columns) or n for n in ("spans", "pattern_spans", "masked_text")]

    @F.pandas_udf("all string, base string, masked string")
    def search(texts):
        import pandas as pd

        values = [None if t is None else str(t) for t in texts]
        found = find_spans(values, shared.value)
        base = [_code(sorted(pattern_spans(t), key=lambda x: (x[1], KINDS.index(x[0])))) if s else "" for t, s in zip(values, found)]
        return pd.DataFrame({"all": map(_code, found), "base": base, "masked": [mask(t, s) for t, s in zip(values, found)]})

    out = docs.select(F.struct("*").alias("_row"), search("text").alias("_found"))
    added = [F.col(f"_found.{part}").alias(name) for part, name in zip(("all", "base", "masked"), free)]
    return out.select("_row.*", *added)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(labelled_windows(docs)))
    counts = {f"n_{k}": F.regexp_count("spans", F.lit(f"{k}:")).cast("long") for k in KINDS}
    return found.select("doc_id", *[c.alias(n) for n, c in counts.items()], F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
