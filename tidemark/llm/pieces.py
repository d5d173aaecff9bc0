"""SentencePiece encoding and decoding with a suffix array over each batch.

A text becomes spaces written as U+2581 behind a leading one, cut into
stretches that no piece crosses.  The distinct stretches of a batch are
joined into one string whose suffixes are sorted; every piece of the
vocabulary is looked up by binary search, which gives all places where it
occurs.  These edges are sorted by position and relaxed from left to right.
For merge-based vocabularies the edge that survives at a position is the one
that the merge order allows after the edge before it, so the ids equal those
of the SentencePiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import table_path

SPACE = "▁"
STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
END = 0x110000
MAX_HELD = 600_000
BATCH_CHARS = 3_000_000
MAX_PAIRS = 4_000_000


class PieceCoder:
    """Encodes and decodes with the vocabulary of a SentencePiece model file
    of the merge kind with byte pieces and no text normalization."""

    def __init__(self, model: bytes):
        import sentencepiece

        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(table.get_piece_size())
        self.pieces = [table.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (table.is_control(i) or table.is_unknown(i) or table.is_byte(i) or table.is_unused(i))]
        self.score = {self.pieces[i]: table.get_score(i) for i in plain}
        self.id = {self.pieces[i]: i for i in plain}
        self.byte = {int(self.pieces[i][3:5], 16): i for i in ids if table.is_byte(i)}
        self.raw = [b""] * len(self.pieces)
        for p, i in self.id.items():
            self.raw[i] = p.replace(SPACE, " ").encode()
        for b, i in self.byte.items():
            self.raw[i] = bytes([b])
        self.base = len(self.pieces)
        longest = max(map(len, self.id))
        self.plain = np.array([i for i in plain if self._merged(self.pieces[i]) == [self.pieces[i]]])
        self.length = np.zeros(self.base + 1, np.int64)
        self.length[self.plain] = [len(self.pieces[i]) for i in self.plain]
        self.length[self.base] = 1
        self.code = np.full((len(self.plain), longest), -1, np.int64)
        for row, i in enumerate(self.plain):
            self.code[row, :self.length[i]] = [ord(c) for c in self.pieces[i]]
        self._sides()
        self.pairs = np.array([-1], np.int64)
        self.fits = np.array([False])
        self.held: dict[str, int] = {}
        self._clear()

    def _clear(self) -> None:
        self.held.clear()
        self.ids = [np.empty(0, np.int32)]
        self.sizes = [np.empty(0, np.int64)]

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short string, by merging the best pair until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.score.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _sides(self) -> None:
        """For every piece, the parts that stand at its right and at its left
        end while it is put together, each with the score at which it is used up.

        Pieces whose parts score no better than they do (runs of spaces) have
        no such order and are left out."""
        self.made = {p: s for p, s in self.score.items() if len(p) > 1}
        made = {}
        for piece in sorted(map(self.pieces.__getitem__, self.plain.tolist()), key=len):
            if len(piece) == 1:
                made[piece] = None, [(piece, -np.inf)], [(piece, -np.inf)]
                continue
            cuts = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if made.get(piece[:i]) and made.get(piece[i:])]
            score = self.score[piece]
            a, b = next(((a, b) for a, b in cuts if self._borders(made[a][1], made[b][2], score)), (None, None))
            if a is None or any(len(x) > 1 and self.score[x] <= score for x in (a, b)):
                continue
            right = [(piece, -np.inf), (b, score), *made[b][1][1:]]
            left = [(piece, -np.inf), (a, score), *made[a][2][1:]]
            made[piece] = True, right, left
        self.ends = {self.id[p]: m[1:] for p, m in made.items()}

    def _borders(self, right: list, left: list, until: float = -np.inf) -> bool:
        """Whether no merge above score ``until`` crosses from one piece into the next."""
        score, made = self.score, self.made
        for x, used_x in right:
            for y, used_y in left:
                joint = score.get(x + y)
                if joint is not None:
                    # Among equal scores the merge further left comes first.
                    ready = min(joint, made.get(x, 0.0), made.get(y, 0.0))
                    if ready > used_x and ready >= used_y and ready > until:
                        return False
        return True

    def _fits(self, a: int, b: int) -> bool:
        if self.base in (a, b):
            return True
        if a in self.ends and b in self.ends:
            return self._borders(self.ends[a][0], self.ends[b][1])
        return self._merged(self.pieces[a] + self.pieces[b]) == [self.pieces[a], self.pieces[b]]

    def _follows(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between two neighbouring pieces."""
        wide = self.base + 1
        pair = first * wide + second
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        new = np.unique(pair[self.pairs[at] != pair])
        if len(new):
            if len(self.pairs) > MAX_PAIRS:
                self.pairs, self.fits = self.pairs[:0], self.fits[:0]
                new = np.unique(pair)
            fits = [self._fits(a, b) for a, b in zip((new // wide).tolist(), (new % wide).tolist())]
            at = np.searchsorted(self.pairs, new)
            self.pairs, self.fits = np.insert(self.pairs, at, new), np.insert(self.fits, at, fits)
            at = np.searchsorted(self.pairs, pair)
        return self.fits[at]

    def _edges(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence of every piece in the string.

        Suffixes are ranked by as many characters as fit one number, then by
        twice as many, until the longest piece is covered.  Pieces are looked
        up in the sorted ranks in the same way, part by part."""
        alphabet = np.unique(code)
        alphabet = alphabet[np.isin(alphabet, self.code)]
        bits = max(1, int(len(alphabet)).bit_length())
        width, longest = 62 // bits, self.code.shape[1]

        def symbols(c: np.ndarray) -> np.ndarray:
            at = np.searchsorted(alphabet, c)
            at[at == len(alphabet)] = 0
            return np.where(alphabet[at] == c, at + 1, 0) if len(alphabet) else np.zeros_like(c)

        rows = np.flatnonzero(((symbols(self.code) > 0) | (self.code < 0)).all(axis=1))
        parts = 1
        while width * parts < longest:
            parts *= 2
        wanted = np.full((len(rows), width * parts), -1, np.int64)
        wanted[:, :longest] = self.code[rows][:, :width * parts]
        empty = wanted < 0
        low = np.where(empty, 0, symbols(wanted)).reshape(len(rows), parts, width)
        high = np.where(empty.reshape(low.shape), (1 << bits) - 1, low)
        weight = np.int64(1) << (bits * np.arange(width - 1, -1, -1, dtype=np.int64))
        low, high = low @ weight, high @ weight
        text = np.concatenate([symbols(code), np.zeros(width, np.int64)])
        key = np.zeros(len(code), np.int64)
        for i in range(width):
            key = (key << bits) | text[i:i + len(code)]
        while True:
            order = np.argsort(key)
            ranked = key[order]
            fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))
            if parts == 1:
                break
            rank = np.empty(len(code), np.int64)
            rank[order] = np.cumsum(fresh)
            levels = ranked[fresh]
            low, high = np.searchsorted(levels, low) + 1, np.searchsorted(levels, high, "right")
            many = np.int64(len(levels) + 2)
            key = rank * many
            key[:-width] += rank[width:]
            missing = (low > high).any(axis=2 - 1)
            low, high = low[:, ::2] * many + np.where(low[:, 1::2] == 1, 0, low[:, 1::2]), high[:, ::2] * many + high[:, 1::2]
            low[missing], high[missing] = 1, 0
            width, parts = width * 2, parts // 2
        first = np.searchsorted(ranked, low[:, 0])
        count = np.maximum(np.searchsorted(ranked, high[:, 0], "right") - first, 0)
        at = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        return order[at], np.repeat(self.plain[rows], count)

    def _segment(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches, one after the other, and how many each has."""
        text = "\U0010FFFF".join(stretches)
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32).astype(np.int64)
        size = np.fromiter(map(len, stretches), np.int64, len(stretches))
        begin = np.concatenate(([0], np.cumsum(size + 1)[:-1]))
        code[begin[1:] - 1] = END
        origin = np.repeat(begin, size + 1)[:len(code)]
        start, piece = self._edges(code)
        single = np.ones(len(code), bool)
        single[start[self.length[piece] == 1]] = False
        single[begin[1:] - 1] = False
        start = np.concatenate([start, np.flatnonzero(single)])
        piece = np.concatenate([piece, np.full(int(single.sum()), self.base)])
        end = start + self.length[piece]
        depth = end - origin[start]
        order = np.argsort(depth.astype(np.int16) if depth.max(initial=0) < 1 << 15 else depth, kind="stable")
        start, piece, end, depth = start[order], piece[order], end[order], depth[order]
        last, back = np.full(len(code) + 1, -1), np.zeros(len(code) + 1, np.int64)
        cuts = np.searchsorted(depth, np.arange(1, depth[-1] + 2)) if len(depth) else np.zeros(1, int)
        for a, b in zip(cuts, cuts[1:]):
            s, p, e = start[a:b], piece[a:b], end[a:b]
            ok = s == origin[s]
            ok[~ok] = self._follows(last[s[~ok]], p[~ok])
            last[e[ok]], back[e[ok]] = p[ok], s[ok]
        here, which, found = begin + size, np.arange(len(size)), []
        while len(here):
            found.append((here, which))
            here = back[here]
            more = here > begin[which]
            here, which = here[more], which[more]
        here = np.sort(np.concatenate([h for h, _ in found]))
        ids, owner = last[here], np.searchsorted(begin, here - 1, "right") - 1
        other = np.flatnonzero(ids == self.base)
        if len(other):
            signs, kind = np.unique(code[here[other] - 1], return_inverse=True)
            spelled = [[self.byte[b] for b in chr(c).encode("utf-8", "replace")] for c in signs.tolist()]
            width = np.ones(len(ids), np.int64)
            width[other] = np.array([len(x) for x in spelled])[kind]
            first = (np.cumsum(width) - width)[other]
            ids, owner = np.repeat(ids, width), np.repeat(owner, width)
            for i, spelling in enumerate(spelled):
                for k, byte in enumerate(spelling):
                    ids[first[kind == i] + k] = byte
        return ids.astype(np.int32), np.bincount(owner, minlength=len(size))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text starts
        (one more entry than texts).  Stretches met before are kept, up to a
        fixed number; an empty text has no ids."""
        if len(self.held) > MAX_HELD:
            self._clear()
        held, new, parts, counts = self.held, [], [], []
        for text in texts:
            found = STRETCH.findall(SPACE + text.replace(" ", SPACE)) if text else []
            for s in set(found).difference(held):
                held[s] = len(held)
                new.append(s)
            parts.append(np.fromiter(map(held.__getitem__, found), np.int64, len(found)))
        if new:
            ids, sizes = self._segment(new)
            self.ids, self.sizes = [np.concatenate([*self.ids, ids])], [np.concatenate([*self.sizes, sizes])]
        ids, sizes = self.ids[0], self.sizes[0]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        out, bounds = [], [0]
        for part in parts:
            n = sizes[part]
            total = int(n.sum())
            shift = np.repeat(starts[part] - np.concatenate(([0], np.cumsum(n)[:-1])), n) if total else np.empty(0, np.int64)
            out.append(ids[shift + np.arange(total)])
            bounds.append(bounds[-1] + total)
        return np.concatenate(out) if out else ids[:0], np.array(bounds)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Slices of a column that hold about BATCH_CHARS bytes each, one text at least."""
    sizes = np.cumsum([x or 0 for x in pc.binary_length(texts).to_pylist()])
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + BATCH_CHARS, "right")))
        yield at, to
        at = to


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Adds ``token_ids`` and ``round_trip`` to the rows of ``docs``.

    ``round_trip`` tells whether decoding the ids gives the text back, which
    holds unless the text has U+2581, the format's own sign for a space.
    Whole texts are encoded; null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    free = [f"{n}_" * (n in docs.columns) or n for n in ("token_ids", "round_trip")]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for whole in batches:
            for a, b in _groups(whole.column("text")):
                batch = whole.slice(a, b - a)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                ids, bounds = coder.encode(texts)
                same = [coder.decode(ids[x:y].tolist()) == t for x, y, t in zip(bounds, bounds[1:], texts)]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(same)], [*batch.schema.names, *free])

    from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

    schema = StructType([*docs.schema.fields, StructField(free[0], ArrayType(IntegerType())), StructField(free[1], BooleanType())])
    return docs.mapInArrow(per_batch, schema)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, with the outcome of decoding them again."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    coded = encode_texts(docs, read_model())
    return coded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "round_trip")
