"""Near-duplicate passages by compact windows over min-hashes, compared around common seeds."""

from __future__ import annotations

from collections.abc import Iterator
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.simhash import shingle_hashes
from tidemark.session import materialize, table_path

SHINGLE = 5
MIN_WORDS = 50
SIMILAR = 0.8
CHUNK = 1 << 20
GROUP_ROWS = 50_000
PAIRS = 2000
PIECE = 10_000
NEAR = 500
WEIGHTS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

ROW = ["key", "doc", "at", "part", "other", "other_at"]
SCHEMA = "key long, doc long, at int, part binary, other long, other_at int"


def common_run(least: int) -> int:
    """Shingles in a row that two similar passages of ``least`` shingles or
    more surely share.  A changed place costs each side about as many shingles
    as a shingle has words, so the shortest passages have room for one, and
    the longer of the two runs beside it has half of the common shingles."""
    return max(-(-int(np.ceil(SIMILAR * least)) // 2), 1)


def seed_width(least: int) -> int:
    """Shingles in a seed; the rest of a common run is left for choosing it."""
    return common_run(least) // 3 + 1


def compact_windows(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Rows (position, first, last): within first..last, every stretch that
    holds the position has its minimum there.

    They are the nodes of the Cartesian trees of the segments, as far as they
    span ``least`` values; all segments are split at their minima at once,
    level by level.  The low bits of a value hold its position, so that the
    minimum tells where it is and the leftmost of equal values counts."""
    place = np.uint64((1 << len(hashes).bit_length()) - 1)
    ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    ranked = np.append(ranked, np.uint64(2**64 - 1))
    moved, found = np.zeros(len(starts), np.int64), []
    while True:
        long = ends - starts >= least
        starts, ends, moved = starts[long], ends[long], moved[long]
        if not len(starts):
            return np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        size = ends - starts
        if size.sum() * 2 < len(ranked):  # leave out what is finished
            to = np.cumsum(size) - size
            ranked = np.append(ranked[np.repeat(starts - to, size) + np.arange(size.sum())], ranked[-1])
            starts, ends, moved = to, to + size, moved + starts - to
        at = (np.minimum.reduceat(ranked, np.stack([starts, ends], 1).ravel())[::2] & place).astype(np.int64)
        found.append(np.stack([at, starts + moved, ends - 1 + moved]))
        at = at - moved
        starts, ends, moved = np.stack([starts, at + 1], 1).ravel(), np.stack([at, ends], 1).ravel(), np.repeat(moved, 2)


def seeds(value: np.ndarray, size: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of the chosen short runs of the texts whose shingles
    follow each other in ``value``.  They are the minima of the compact windows
    over the hashes of all short runs: of the runs in any stretch of a window
    the one with the smallest hash is chosen, so two texts with ``common_run``
    shingles in a row in common have chosen the same one in there."""
    width = seed_width(least)
    padded = np.append(value, np.zeros(width, np.uint64))
    key = np.zeros(len(value), np.uint64)
    for i in range(width):
        key = (key ^ padded[i:i + len(value)]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    ends = np.cumsum(size)
    at = np.sort(compact_windows(key, ends - size, ends - width + 1, common_run(least) - width + 1)[0])
    return at, key[at].view(np.int64)


def _sides(least: int) -> tuple[int, int]:
    """Shingles before and from a seed on that a shortest passage around it
    and its counterpart can reach."""
    spare = int(least * (1 / SIMILAR - 1))
    return least - seed_width(least) + spare, least + spare


def word_marks(text: str) -> np.ndarray:
    """Two bytes for each word of a text, neither of them zero."""
    data = np.frombuffer(b" ".join(text.encode("utf-8", "replace").lower().split()), np.uint8)
    start = np.concatenate(([0], np.flatnonzero(data == 32) + 1))
    first = np.zeros(len(data), np.int64)
    first[start] = start
    weight = WEIGHTS[(np.arange(len(data)) - np.maximum.accumulate(first)) % len(WEIGHTS)]
    weight[start[1:] - 1] = 0
    value = np.add.reduceat(weight * data, start)
    return ((value * WEIGHTS[0]) >> np.uint64(48)).astype(np.uint16) | np.uint16(0x0101)


def passage_shingles(marks: np.ndarray) -> np.ndarray:
    """A number for each shingle of a row of two-byte word marks."""
    value = np.zeros(max(len(marks) - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE):
        value = (value ^ marks[i:i + len(value)]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
    return value


def marked_shingles(marks: np.ndarray) -> np.ndarray:
    """Two bytes for each shingle of rows of word marks; zero where a word is missing."""
    width = marks.shape[1] - SHINGLE + 1
    value, whole = np.zeros((len(marks), width), np.uint32), np.ones((len(marks), width), bool)
    for i in range(SHINGLE):
        value = (value ^ marks[:, i:i + width]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        whole &= marks[:, i:i + width] != 0
    return np.where(whole, np.maximum(value >> np.uint32(16), 1), 0).astype(np.uint16)


def _whole_groups(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Sorted rows in pieces that never cut a group of equal first columns."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= limit:
            table = pa.Table.from_batches(held)
            key = table.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            held, rows = table.slice(cut).to_batches(), len(table) - cut
            if cut:
                yield table.slice(0, cut)
    if rows:
        yield pa.Table.from_batches(held)


DIGEST = "doc long, marks binary, rest binary, at binary, keys binary"


def digests(docs: DataFrame, least: int) -> DataFrame:
    """What the search needs of every text that is long enough: its word marks,
    and the places and keys of its seeds.  Texts are read once; all later steps
    move these digests, which are a fraction of their size.  The second bytes
    of the marks are apart, as the search around seeds does without them, and
    a place is given by its distance from the one before."""

    def per_piece(ids: list[int], found: list[np.ndarray], marks: list[np.ndarray]) -> pa.RecordBatch:
        size = np.array([len(f) for f in found])
        at, key = seeds(np.concatenate(found), size, least)
        ends = np.cumsum(size)
        cuts = np.searchsorted(at, ends)
        places = np.split(at - np.repeat(ends - size, np.diff(cuts, prepend=0)), cuts[:-1])
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([(m >> 8).astype(np.uint8).tobytes() for m in marks], pa.binary()),
            pa.array([m.astype(np.uint8).tobytes() for m in marks], pa.binary()),
            pa.array([np.diff(p, prepend=0).astype(np.uint16).tobytes() for p in places], pa.binary()),
            pa.array([k.tobytes() for k in np.split(key, cuts[:-1])], pa.binary())], ["doc", "marks", "rest", "at", "keys"])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, marks, held = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = shingle_hashes(text.as_py(), SHINGLE)
                if len(hashes) >= least:
                    ids.append(doc)
                    found.append(hashes)
                    marks.append(word_marks(text.as_py()))
                    held += len(hashes)
                if held >= CHUNK:
                    yield per_piece(ids, found, marks)
                    ids, found, marks, held = [], [], [], 0
        if ids:
            yield per_piece(ids, found, marks)

    return materialize(docs.mapInArrow(per_batch, DIGEST))


def _places(steps: bytes) -> np.ndarray:
    """The places of the seeds of a digest."""
    return np.cumsum(np.frombuffer(steps, np.uint16), dtype=np.int32)


def _shared_seeds(texts: DataFrame) -> DataFrame:
    """(``doc``, ``at``) of the seeds that two documents or more have.  Of the
    documents that meet within one piece of a task only the first is looked
    up again, so a passage in very many documents sends few rows to any one task."""
    names, schema = ["key", "doc", "at", "shared"], "key long, doc long, at int, shared boolean"

    def shared(key: np.ndarray, doc: np.ndarray, known: np.ndarray) -> np.ndarray:
        start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        many = (np.minimum.reduceat(doc, start) != np.maximum.reduceat(doc, start)) | np.logical_or.reduceat(known, start)
        return np.repeat(many, np.diff(np.append(start, len(key))))

    def per_piece(held: list[tuple]) -> pa.RecordBatch:
        key, doc, at = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((at, doc, key))
        key, doc, at = key[order], doc[order], at[order]
        many = shared(key, doc, np.zeros(len(key), bool)) if len(key) else np.zeros(0, bool)
        again = np.concatenate(([False], key[1:] == key[:-1]))[:len(key)] & many
        key = np.where(again, doc * 0x9E3779B1 + at, key)  # spreads what is settled over the tasks
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(at), pa.array(many)], names)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for doc, at, keys in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(keys, np.int64)
                held.append((own, np.full(len(own), doc), _places(at)))
                rows += len(own)
                if rows >= 6 * GROUP_ROWS:
                    yield per_piece(held)
                    held, rows = [], 0
        if held:
            yield per_piece(held)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 6 * GROUP_ROWS):
            key, doc, at, known = (c.to_numpy() for c in table.columns)
            many = shared(key, doc, known)
            yield pa.RecordBatch.from_arrays([pa.array(doc[many]), pa.array(at[many])], ["doc", "at"])

    rows = texts.select("doc", "at", "keys").mapInArrow(per_batch, schema)
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(pick, "doc long, at int")


def _alike(a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Which rows of ``a`` and ``b``, the shingles around a common seed, have a
    passage in common there."""
    good = np.zeros(len(a), bool)
    for some in np.array_split(np.arange(len(a)), len(a) // PAIRS + 1):
        equal = a[some][:, :, None] == b[some][:, None, :]
        enough = np.ones(len(some), bool)
        for side, axis in (a, 2), (b, 1):
            common = np.pad((equal.any(axis=axis) & (side[some] != 0)).cumsum(axis=1, dtype=np.int16), ((0, 0), (1, 0)))
            enough &= (common[:, least:] - common[:, :-least]).max(axis=1) >= SIMILAR * least
        for i in some[enough]:
            good[i] = bool(verified(a[i][a[i] != 0], b[i][b[i] != 0], least))
    return good


def _before(label: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row the last row of the document before it that has the same
    label, or -1.  Rows of a label are in the order of their documents."""
    order = np.argsort(label, kind="stable")
    label, doc = label[order], doc[order]
    fresh = np.concatenate(([True], (label[1:] != label[:-1]) | (doc[1:] != doc[:-1])))[:len(label)]
    last = np.maximum.accumulate(np.where(fresh, np.arange(len(label)), 0)) - 1
    found = np.full(len(label), -1)
    found[order] = np.where((last >= 0) & (label == label[last]), order[last], -1)
    return found


def _last_places(part: np.ndarray) -> np.ndarray:
    """For each shingle the column of its row where it stood before, or -1."""
    order = np.argsort(part, axis=1, kind="stable")
    value = np.take_along_axis(part, order, 1)
    again = (value[:, 1:] == value[:, :-1]) & (value[:, 1:] != 0)
    last = np.full(part.shape, -1, np.int16)
    np.put_along_axis(last, order[:, 1:], np.where(again, order[:, :-1], -1).astype(np.int16), 1)
    return last


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``size`` of them, one after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _nearest_similar(group: np.ndarray, doc: np.ndarray, part: np.ndarray, best: np.ndarray, least: int) -> None:
    """Fills ``best`` where it is -1 with the nearest row of an earlier document
    of the group that has a passage in common.

    The different shingles that two rows share are counted.  A passage has at
    least as many as the poorest stretch of its row, and most of them are
    common; so texts that repeat a few words need few, but nearly all of their
    own.  Only rows that share enough are compared, the nearest first, until
    one has the passage; equal rows are compared once.  Rows further off are
    looked at only where the near ones have none."""
    rows, last = len(part), _last_places(part)
    kinds = np.full(rows, part.shape[1])
    for i in range(part.shape[1] - least + 1):  # missing shingles count one by one
        kinds = np.minimum(kinds, np.count_nonzero(last[:, i:i + least] < i, axis=1))
    spare = least - int(np.ceil(SIMILAR * least))
    row, column = np.nonzero((last < 0) & (part != 0))
    _, label, often = np.unique(group[row] << 16 | part[row, column], return_inverse=True, return_counts=True)
    row, label = row[often[label] > 1], label[often[label] > 1]
    holders = np.sort(label * rows + row)
    begin = np.searchsorted(row, np.arange(rows + 1))
    equal = np.unique(np.ascontiguousarray(part).view(f"V{part.itemsize * part.shape[1]}")[:, 0], return_inverse=True)[1]
    start = np.searchsorted(group, group)

    def compare(own: np.ndarray, since: np.ndarray, until: np.ndarray) -> None:
        """Looks for each of the rows ``own`` at those from ``since`` to ``until``."""
        size, width = begin[own + 1] - begin[own], until - since
        cell = np.cumsum(width) - width - since
        item, mine = label[_spans(begin[own], size)] * rows, np.repeat(np.arange(len(own)), size)
        low = np.searchsorted(holders, item + since[mine])
        count = np.searchsorted(holders, item + until[mine]) - low
        there = holders[_spans(low, count)] - np.repeat(item, count)
        shared = np.bincount(there + np.repeat(cell[mine], count), minlength=width.sum())
        here, there = np.repeat(own, width), _spans(since, width)
        able = (shared / kinds[here] >= SIMILAR) & (shared >= kinds[there] - spare) & (doc[here] != doc[there])
        here, there = here[able][::-1], there[able][::-1]
        nearest = np.sort(np.unique(here * rows + equal[there], return_index=True)[1])
        here, there = here[nearest], there[nearest]
        while len(here):
            first = np.concatenate(([True], here[1:] != here[:-1]))
            a, b = here[first], there[first]
            _, one, which = np.unique(equal[a] * rows + equal[b], return_index=True, return_inverse=True)
            good = _alike(part[a[one]], part[b[one]], least)[which]
            best[a[good]] = b[good]
            left = ~first & (best[here] < 0)
            here, there = here[left], there[left]

    own, reach = np.flatnonzero(best < 0), NEAR
    until = own
    while len(own):
        since = np.maximum(until - reach, start[own])
        work = np.cumsum((until - since) * part.shape[1]) // (4 * CHUNK)
        for some in np.split(np.arange(len(own)), np.flatnonzero(np.diff(work)) + 1):
            compare(own[some], since[some], until[some])
        left = (best[own] < 0) & (since > start[own])
        own, until, reach = own[left], since[left], 2 * reach


def nearest_holders(key: np.ndarray, doc: np.ndarray, part: np.ndarray, least: int, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the nearest row of an earlier document that has the same key
    and a passage in common around it.  Rows are sorted by key and document.

    Every stretch of ``least`` shingles around the seed is a label of its own,
    so an exact repeat is found whatever stands between.  Rows without one are
    compared with all earlier rows that share enough shingles, until one has
    the passage.  With ``same``, only rows that are equal as far as any
    stretch reaches count."""
    spare = int(least * (1 / SIMILAR - 1))
    weight = np.random.default_rng(7).integers(1, 2**63, part.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total, zeros = np.zeros((part.shape[1] + 1, len(key)), np.uint64), np.zeros((part.shape[1] + 1, len(key)), np.int16)
    for i, w in enumerate(weight):
        total[i + 1], zeros[i + 1] = total[i] + part[:, i] * w, zeros[i] + (part[:, i] == 0)
    own = key.view(np.uint64)
    if same:
        other = _before(own ^ (total[-1 - spare] - total[spare]), doc)
        return np.flatnonzero(other >= 0), other[other >= 0]
    best = np.full(len(key), -1)
    for i in range(spare, part.shape[1] - spare - least + 1):
        inside = np.flatnonzero(zeros[i + least] == zeros[i])
        other = _before((own ^ (total[i + least] - total[i]))[inside], doc[inside])
        best[inside] = np.maximum(best[inside], np.where(other >= 0, inside[other], -1))
    del total, zeros
    start = np.searchsorted(key, key)
    open_ = np.bincount(start, (best < 0) & (doc != doc[start]), len(key))[start] > 0
    rows = np.flatnonzero(open_)  # of the keys where a row may still find one
    piece = np.searchsorted(start[rows], start[rows]) // PIECE
    for some in np.split(rows, np.flatnonzero(np.diff(piece)) + 1) if len(rows) else []:
        found = np.where(best[some] < 0, -1, 0)
        _nearest_similar(start[some], doc[some], part[some], found, least)
        new = (best[some] < 0) & (found >= 0)
        best[some[new]] = some[found[new]]
    return np.flatnonzero(best >= 0), best[best >= 0]


def _candidates(texts: DataFrame, least: int) -> DataFrame:
    """Stretches of two documents that have a passage in common."""
    before, after = _sides(least)
    wanted = materialize(_shared_seeds(texts).groupBy("doc").agg(F.collect_set("at").alias("places")))

    def linked(key: np.ndarray, doc: np.ndarray, at: np.ndarray, part: np.ndarray, same: bool) -> tuple[pa.RecordBatch, np.ndarray]:
        row, other = nearest_holders(key, doc, marked_shingles(part), least, same)
        links = [pa.array(doc[row] * 0x9E3779B1 + at[row]), pa.array(doc[row]), pa.array(at[row]),
                 pa.nulls(len(row), pa.binary()), pa.array(doc[other]), pa.array(at[other])]
        return pa.RecordBatch.from_arrays(links, ROW), row

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words around each seed, a byte for each.  Rows that are equal to an earlier
        one of the piece all around are linked at once and stay behind."""
        def per_piece() -> Iterator[pa.RecordBatch]:
            key, doc, at, part = (np.concatenate(c) for c in zip(*held))
            order = np.lexsort((at, doc, key))
            key, doc, at, part = key[order], doc[order], at[order], part[order]
            links, row = linked(key, doc, at, part, True)
            yield links
            on = np.ones(len(key), bool)
            on[row] = False
            yield pa.RecordBatch.from_arrays([
                pa.array(key[on]), pa.array(doc[on]), pa.array(at[on]), pa.array([p.tobytes() for p in part[on]], pa.binary()),
                pa.nulls(int(on.sum()), pa.int64()), pa.nulls(int(on.sum()), pa.int32())], ROW)

        held, rows = [], 0
        for batch in batches:
            for doc, marks, at, keys, places in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4)):
                at, key = _places(at), np.frombuffer(keys, np.int64)
                wanted = np.isin(at, places.values.to_numpy())
                at, key = at[wanted], key[wanted]
                marks = np.pad(np.frombuffer(marks, np.uint8), (before, after))
                around = np.lib.stride_tricks.sliding_window_view(marks, before + after + SHINGLE - 1)[at]
                held.append((key, np.full(len(at), doc), at, around))
                rows += len(at)
                if rows >= GROUP_ROWS:
                    yield from per_piece()
                    held, rows = [], 0
        if rows:
            yield from per_piece()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, GROUP_ROWS):
            done = table.column("other").is_valid()
            yield from table.filter(done).to_batches()
            table = table.filter(table.column("other").is_null())
            if len(table):
                key, doc, at = (table.column(i).to_numpy() for i in range(3))
                part = np.frombuffer(b"".join(table.column("part").to_pylist()), np.uint8).reshape(len(table), -1)
                yield linked(key, doc, at, part, False)[0]

    rows = texts.join(wanted, "doc").select("doc", "marks", "at", "keys", "places").mapInArrow(surroundings, SCHEMA)
    links = rows.repartition("key").sortWithinPartitions("key", "doc", "at").mapInArrow(link, SCHEMA).filter("other is not null")
    names = ["doc", "other", "start", "stop", "other_start", "other_stop"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, GROUP_ROWS):
            doc, other, at, there = (c.to_numpy().astype(np.int64) for c in table.columns)
            apart = (doc[1:] != doc[:-1]) | (other[1:] != other[:-1]) | (at[1:] - at[:-1] > before + after)
            first = np.flatnonzero(np.concatenate(([True], apart)))
            last = np.append(first[1:], len(doc)) - 1
            columns = [doc[first], other[first], np.maximum(at[first] - before, 0), at[last] + after,
                       np.maximum(np.minimum.reduceat(there, first) - before, 0), np.maximum.reduceat(there, first) + after]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return links.select("doc", "other", "at", "other_at").repartition("doc", "other").sortWithinPartitions(
        "doc", "other", "at").mapInArrow(join, ", ".join(f"{n} long" for n in names))


def verified(a: np.ndarray, b: np.ndarray, least: int, similar: float = SIMILAR) -> list[tuple[int, int, int, int, float]]:
    """(start, stop, other start, other stop, similarity) of the passages that
    two stretches of shingles share.  A run of common shingles counts if its
    set is similar enough to that of its whole counterpart, however wide the
    gaps; else the side with the widest gap is cut there and both parts are
    tried, the larger one first."""
    a, b = a.tolist(), b.tolist()
    found, open_ = [], [(range(len(a)), range(len(b)))]
    while open_:
        run, there = open_.pop()
        both = {a[i] for i in run} & {b[i] for i in there}
        run, there = [i for i in run if a[i] in both], [i for i in there if b[i] in both]
        if not run or run[-1] - run[0] + 1 < least or any(f[0] <= run[0] and run[-1] < f[1] for f in found):
            continue
        part, match = set(a[run[0]:run[-1] + 1]), set(b[there[0]:there[-1] + 1])
        share = len(part & match) / len(part | match)
        if share >= similar:
            found.append((run[0], run[-1] + 1, there[0], there[-1] + 1, share))
            continue
        gaps, beyond = list(map(sub, run[1:], run)) or [1], list(map(sub, there[1:], there)) or [1]
        gap, split = max(gaps), max(beyond)
        if max(gap, split) == 1:
            continue
        if gap >= split:
            cut = gaps.index(gap) + 1
            halves = [(run[:cut], there), (run[cut:], there)]
        else:
            cut = beyond.index(split) + 1
            halves = [(run, there[:cut]), (run, there[cut:])]
        open_ += sorted(halves, key=lambda h: (len(h[0]), len(h[1])))
    return found


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that a document with a smaller
    id has as well, word for word or nearly so (0.8 of the five-word shingles).

    ``docs`` has ``doc_id`` and ``text``.  Returns doc_id, first_word and
    end_word (exclusive) of the passage, of_doc_id with its first_word, and
    the similarity.  Each document is linked with a smaller one that has the
    passage, so a passage in very many documents gives one row for each, not
    one per pair; the document with the smallest id keeps it.  Repeats and near
    copies are found whatever stands between them.
    Null, empty and short texts and rows without an id have no passages; an
    empty table gives no rows.  Rows that repeat an id are one document, so
    nothing is reported between them.  Other columns are not read.
    """
    least = min_words - SHINGLE + 1
    texts = digests(docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text"), least)
    pairs = materialize(_candidates(texts, least).withColumn("pair", F.monotonically_increasing_id()))
    sides = pairs.select("doc", "pair", "start", "stop", F.lit(0).alias("side")).unionAll(
        pairs.select("other", "pair", "other_start", "other_stop", F.lit(1)))
    wanted = materialize(sides.groupBy("doc").agg(F.collect_list(F.struct("pair", "side", "start", "stop")).alias("parts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for marks, rest, parts in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                marks, parts = np.frombuffer(marks, np.uint8).astype(np.uint16) << 8 | np.frombuffer(rest, np.uint8), parts.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([p["pair"] for p in parts], pa.int64()), pa.array([p["side"] for p in parts], pa.int32()),
                    pa.array([marks[p["start"]:p["stop"] + SHINGLE - 1].tobytes() for p in parts], pa.binary())], ["pair", "side", "part"])

    parts = texts.select("doc", "marks", "rest").join(wanted, "doc").select("marks", "rest", "parts").mapInArrow(cut, "pair long, side int, part binary")
    both = parts.groupBy("pair").agg(F.max(F.when(F.col("side") == 0, F.col("part"))).alias("a"),
                                     F.max(F.when(F.col("side") == 1, F.col("part"))).alias("b"))
    ready = both.join(pairs, "pair").select("doc", "other", "start", "other_start", "a", "b")
    names = ["doc_id", "first_word", "end_word", "of_doc_id", "of_first_word", "similarity"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, start, begin, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                for x, y, u, _, share in verified(*(passage_shingles(np.frombuffer(x, np.uint16)) for x in (a, b)), least):
                    rows.append((doc, start + x, start + y + SHINGLE - 1, other, begin + u, share))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else
                                             [pa.array([], t) for t in [pa.int64()] * 5 + [pa.float64()]], names)

    return ready.mapInArrow(verify, "doc_id long, first_word long, end_word long, of_doc_id long, of_first_word long, similarity double").distinct()


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of every document of the table."""
    return repeated_passages(spark.read.parquet(table_path(base_dir, "documents")))
